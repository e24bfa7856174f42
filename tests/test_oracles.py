"""Every query with an SQL statement of its result is compared with DuckDB
running that statement over the same raw tables: on the smallest scale and on
the copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from arbora.plans import clustering, dataflow, profiling, series, spatial
from oracle import assert_same_rows, duck_rows

CASES = [
    (profiling.scan_call_records, profiling.CALL_RECORDS_SQL),
    (profiling.call_line_errors, profiling.CALL_LINE_ERRORS_SQL),
    (profiling.scan_cell_regions, profiling.CELL_REGIONS_SQL),
    (profiling.known_cell_records, profiling.KNOWN_CELL_RECORDS_SQL),
    (profiling.unknown_cells, profiling.UNKNOWN_CELLS_SQL),
    (profiling.busier_users, profiling.BUSIER_USERS_SQL),
    (profiling.lookup_region, profiling.LOOKUP_REGION_SQL),
    (profiling.commuting_matrix, profiling.COMMUTING_MATRIX_SQL),
    (profiling.region_moves, profiling.REGION_MOVES_SQL),
    (profiling.calendar_features, profiling.CALENDAR_FEATURES_SQL),
    (profiling.week_window_slots, profiling.WEEK_WINDOW_SLOTS_SQL),
    (profiling.user_profiling, profiling.USER_PROFILING_SQL),
    (profiling.activity_profile, profiling.USER_PROFILING_SQL),
    (profiling.profile_by_window, profiling.PROFILE_BY_WINDOW_SQL),
    (profiling.profile_normalize, profiling.PROFILE_NORMALIZE_SQL),
    (profiling.profile_merge, profiling.USER_PROFILING_SQL),
    (profiling.profile_upsert, profiling.USER_PROFILING_SQL),
    (profiling.profile_vector, profiling.PROFILE_VECTOR_SQL),
    (profiling.profile_preview, profiling.PROFILE_PREVIEW_SQL),
    (profiling.profile_window_vectors, profiling.PROFILE_WINDOW_VECTORS_SQL),
    (profiling.call_records_ingest, profiling.CALL_RECORDS_INGEST_SQL),
    (clustering.scan_vectors_bracketed, clustering.SCAN_VECTORS_SQL),
    (clustering.vector_centroid, clustering.VECTOR_CENTROID_SQL),
    (clustering.assign_nearest, clustering.ASSIGN_NEAREST_SQL),
    (clustering.cluster_centroids, clustering.CLUSTER_CENTROIDS_SQL),
    (clustering.cluster_sse, clustering.CLUSTER_SSE_SQL),
    (dataflow.word_count, dataflow.WORD_COUNT_SQL),
    (dataflow.tokenize, dataflow.TOKENIZE_SQL),
    (dataflow.multiples_count, dataflow.MULTIPLES_COUNT_SQL),
    (dataflow.filter_multiples, dataflow.FILTER_MULTIPLES_SQL),
    (dataflow.bag_sum, dataflow.BAG_SUM_SQL),
    (dataflow.collect_bag, dataflow.COLLECT_BAG_SQL),
    (dataflow.dataset_totals, dataflow.DATASET_TOTALS_SQL),
    (dataflow.cross_product_count, dataflow.CROSS_PRODUCT_COUNT_SQL),
    (dataflow.generate_sequence, dataflow.GENERATE_ONES_SQL),
    (dataflow.generate_sequence_positions, dataflow.GENERATE_SEQUENCE_SQL),
    (dataflow.nested_aggregate, dataflow.NESTED_AGGREGATE_SQL),
    (dataflow.cross_product, dataflow.CROSS_PRODUCT_SQL),
    (dataflow.nested_map, dataflow.NESTED_MAP_SQL),
    (dataflow.nested_map_deep, dataflow.NESTED_MAP_DEEP_SQL),
    (dataflow.nested_filter, dataflow.NESTED_FILTER_SQL),
    (dataflow.nested_first_match, dataflow.NESTED_FIRST_MATCH_SQL),
    (dataflow.nested_reduce, dataflow.NESTED_REDUCE_SQL),
    (series.run_configs, series.RUN_CONFIGS_SQL),
    (series.log_series, series.LOG_SERIES_SQL),
    (series.run_failures, series.RUN_FAILURES_SQL),
    (series.series_stats, series.SERIES_STATS_SQL),
    (series.steady_state_stats, series.STEADY_STATE_STATS_SQL),
    (series.scheduler_speedup, series.SCHEDULER_SPEEDUP_SQL),
    (spatial.scan_particles, spatial.SCAN_PARTICLES_SQL),
    (spatial.filter_box, spatial.FILTER_BOX_SQL),
    (spatial.assign_quadrant, spatial.ASSIGN_QUADRANT_SQL),
    (spatial.quadtree_cells, spatial.QUADTREE_CELLS_SQL),
    (spatial.quadtree_probe, spatial.QUADTREE_PROBE_SQL),
    (spatial.quadtree_leaf_depths, spatial.QUADTREE_LEAF_DEPTHS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[f"{q.__module__.split('.')[-1]}.{q.__name__}" for q, _ in CASES])
def test_matches_sql(spark, data_root, folder, query, sql):
    tables = os.path.join(data_root, folder)
    df = query(spark, tables)
    cols = [c for c in df.columns]
    assert_same_rows(df.collect(), duck_rows(tables, sql), cols)


def test_flagship_totals_at_sf001(spark, sf_dir):
    """The profile's counts add up to the records that have a known cell."""
    profile = profiling.activity_profile(spark, sf_dir)
    total = profile.agg({"n": "sum"}).first()[0]
    assert total == profiling.lookup_region(spark, sf_dir).count()


def test_run_failures_on_the_scale_with_failed_runs(spark, data_root):
    """Failed runs exist only at the largest scale; compare there too."""
    tables = os.path.join(data_root, "sf0.1")
    df = series.run_failures(spark, tables)
    rows = df.collect()
    assert rows
    assert_same_rows(rows, duck_rows(tables, series.RUN_FAILURES_SQL), df.columns)
