"""Clustering jobs over the bracketed vector text table.

Functions named after a report take ``(spark, tables_dir)`` and return a
DataFrame. The divisive jobs also write their node tables and log leaf sizes.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbora.operators import clustering as cl
from arbora.session import read_table, shared_dir
from arbora.sources import generators
from arbora.sources.vectors import DEFAULT_DIM, bracketed_vectors

log = logging.getLogger("arbora.clustering")

DIM = DEFAULT_DIM


def _vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bracketed_vectors(read_table(spark, tables_dir, "vector_lines").select("line_no", "line"), DIM)


def run_scan_vectors(spark: SparkSession, lines_path: str, out_dir: str, dim: int = DIM) -> DataFrame:
    """Parse bracketed vector lines: the invalid ones (with their line_no) are
    written to ``out_dir/quarantine`` and counted; the valid vectors are returned."""
    from arbora.sources.vectors import bracketed_vector_errors

    lines = spark.read.parquet(lines_path).select("line_no", "line")
    bracketed_vector_errors(lines, dim).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    log.info("quarantined %d vector lines", spark.read.parquet(f"{out_dir}/quarantine").count())
    return bracketed_vectors(lines, dim)


def scan_vectors_bracketed(spark: SparkSession, tables_dir: str) -> DataFrame:
    from arbora.session import table_path

    return run_scan_vectors(spark, table_path(tables_dir, "vector_lines"), shared_dir(spark, "vectors"))


def vector_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.vector_centroid(_vectors(spark, tables_dir), DIM)


def assign_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.assign_nearest(_vectors(spark, tables_dir), DIM)


def cluster_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.cluster_centroids(_vectors(spark, tables_dir), DIM)


def cluster_sse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.cluster_sse(_vectors(spark, tables_dir), DIM)


def sample_seeds(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    return cl.sample_seeds(_vectors(spark, tables_dir), seed)


def two_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.two_means(_vectors(spark, tables_dir), DIM)


def two_means_mllib(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.two_means_mllib(_vectors(spark, tables_dir), max_iter=20, seed=0)


def run_bisect_largest_first(spark: SparkSession, points: DataFrame, dim: int, out_dir: str, id_col: str = "line_no", n_leaves: int = 8) -> cl.Tree:
    """Largest-first divisive clustering; writes the node table to ``out_dir/nodes``."""
    tree = cl.bisect_largest_first(points, dim, id_col=id_col, n_leaves=n_leaves)
    tree.node_frame(spark).write.mode("overwrite").parquet(f"{out_dir}/nodes")
    leaves = {n.node_id: n.size for n in tree.nodes.values() if n.is_leaf}
    log.info("largest-first clustering: %d leaves, sizes %s", len(leaves), leaves)
    return tree


def bisect_largest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    points = _vectors(spark, tables_dir)
    tree = run_bisect_largest_first(spark, points, DIM, shared_dir(spark, "bisect_largest_first"))
    return tree.labels(["line_no"])


def cluster_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = shared_dir(spark, "cluster_tree")
    run_bisect_largest_first(spark, _vectors(spark, tables_dir), DIM, out)
    return spark.read.parquet(f"{out}/nodes")


def cluster_members(spark: SparkSession, tables_dir: str, node_id: int | None = None) -> DataFrame:
    """Vectors of one node of the largest-first clustering, by default its largest leaf."""
    tree = cl.bisect_largest_first(_vectors(spark, tables_dir), DIM)
    return tree.members(node_id).select("line_no", "node_id", "vector")


def cluster_count_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remaining error for each number of clusters, to help choose one."""
    curve = cl.bisect_largest_first(_vectors(spark, tables_dir), DIM).error_curve()
    return spark.createDataFrame(curve, "k int, sse double, explained double, largest long")


def _report_leaves(labelled: DataFrame, expected: int | None = None) -> dict[int, int]:
    sizes = {r["node_id"]: r["size"] for r in cl.leaf_sizes(labelled).collect()}
    log.info("leaf sizes: %s", sizes)
    if expected is not None and sum(sizes.values()) != expected:
        raise AssertionError(f"leaf sizes add up to {sum(sizes.values())}, not the {expected} input rows")
    return sizes


def bisect_level_wise(spark: SparkSession, tables_dir: str, levels: int = 3, max_iter: int = 20, seed: int = 0) -> DataFrame:
    """Every leaf split at each level by a fitted two-centre model (MLlib-style
    iteration cap and tolerance)."""
    splitter = cl.TwoMeansSplitter(DIM, max_steps=max_iter, tol=1e-4, seed=seed)
    labelled = cl.hierarchical_split(_vectors(spark, tables_dir), splitter, levels)
    _report_leaves(labelled)
    return labelled.select("line_no", F.col("node_id").alias("leaf_id"), "depth")


def level_wise_tree(spark: SparkSession, tables_dir: str, levels: int = 3, max_iter: int = 20, seed: int = 0) -> DataFrame:
    """Node table of the level-wise clustering: every node's parent, depth, size,
    centre and leaf flag, derived from the leaf of each vector."""
    splitter = cl.TwoMeansSplitter(DIM, max_steps=max_iter, tol=1e-4, seed=seed)
    labelled = cl.hierarchical_split(_vectors(spark, tables_dir), splitter, levels, keep=("line_no", "vector"))
    return cl.heap_node_table(labelled, DIM)


def hierarchical_kmeans(spark: SparkSession, tables_dir: str, maxdepth: int = 3) -> DataFrame:
    """Each node fitted with exactly three assignment/update rounds; all nodes of a
    level in the same jobs; leaf sizes are checked against the input count."""
    points = _vectors(spark, tables_dir)
    splitter = cl.TwoMeansSplitter(DIM, max_steps=3, tol=None, seed=0)
    labelled = cl.hierarchical_split(points, splitter, max(1, maxdepth))
    _report_leaves(labelled, expected=points.count())
    return labelled.select("line_no", F.col("node_id").alias("leaf_id"))


def hierarchical_kmeans_tree(spark: SparkSession, tables_dir: str, maxdepth: int = 3) -> DataFrame:
    """Node table of the clustering that ``hierarchical_kmeans`` makes."""
    splitter = cl.TwoMeansSplitter(DIM, max_steps=3, tol=None, seed=0)
    labelled = cl.hierarchical_split(_vectors(spark, tables_dir), splitter, max(1, maxdepth), keep=("line_no", "vector"))
    return cl.heap_node_table(labelled, DIM)


def hierarchical_split(spark: SparkSession, tables_dir: str, levels: int = 4) -> DataFrame:
    """Recursive partition with a data-fitted rule: cut each node's widest
    dimension at its median (a k-d tree of the vectors)."""
    labelled = cl.hierarchical_split(_vectors(spark, tables_dir), cl.MedianSplitter(DIM), levels)
    return labelled.select("line_no", "node_id", "depth")


def split_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.split_audit(_vectors(spark, tables_dir), hierarchical_kmeans(spark, tables_dir))


def generate_points(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    return generators.points(read_table(spark, tables_dir, "vector_lines").select("line_no"), seed)


# ---------------------------------------------------------------------------
# SQL statements of the same results.

VECTORS_CTE = r"""
vparts AS (
    SELECT line_no, string_split(replace(replace(line, '[', ''), ']', ''), ',') AS p FROM vector_lines
), vvals AS (
    SELECT line_no, p, list_transform(p, lambda x:
        CASE WHEN regexp_full_match(trim(x, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
             THEN try_cast(trim(x, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END) AS v
    FROM vparts
), vectors AS (
    SELECT line_no, v AS vector FROM vvals
    WHERE len(p) = 5 AND list_bool_and(list_transform(v, lambda x: x IS NOT NULL AND isfinite(x)))
)"""

SCAN_VECTORS_SQL = f"WITH {VECTORS_CTE} SELECT line_no, vector FROM vectors"

VECTOR_CENTROID_SQL = f"""WITH {VECTORS_CTE}
SELECT count(*)::BIGINT AS n, [avg(vector[1]), avg(vector[2]), avg(vector[3]), avg(vector[4]), avg(vector[5])] AS center
FROM vectors"""

DISTANCES_SQL = """list_sum(list_transform(vector, lambda x: (x - 250) * (x - 250))) AS d0,
       list_sum(list_transform(vector, lambda x: (x - 750) * (x - 750))) AS d1"""

ASSIGN_NEAREST_SQL = f"""WITH {VECTORS_CTE}, d AS (SELECT line_no, vector, {DISTANCES_SQL} FROM vectors)
SELECT line_no, CASE WHEN d0 < d1 THEN 0 ELSE 1 END AS side, d0, d1 FROM d"""

CLUSTER_SSE_SQL = f"""WITH {VECTORS_CTE}, d AS (SELECT line_no, vector, {DISTANCES_SQL} FROM vectors),
a AS (SELECT CASE WHEN d0 < d1 THEN 0 ELSE 1 END AS side, least(d0, d1) AS dist FROM d)
SELECT s.side, count(a.side)::BIGINT AS n, coalesce(sum(a.dist), 0.0) AS sse
FROM (VALUES (0), (1)) s(side) LEFT JOIN a ON a.side = s.side GROUP BY s.side"""

CLUSTER_CENTROIDS_SQL = f"""WITH {VECTORS_CTE}, d AS (SELECT line_no, vector, {DISTANCES_SQL} FROM vectors),
a AS (SELECT CASE WHEN d0 < d1 THEN 0 ELSE 1 END AS side, vector FROM d),
m AS (
    SELECT s.side, count(a.side)::BIGINT AS n, s.old,
           [coalesce(avg(a.vector[1]), s.old[1]), coalesce(avg(a.vector[2]), s.old[2]), coalesce(avg(a.vector[3]), s.old[3]),
            coalesce(avg(a.vector[4]), s.old[4]), coalesce(avg(a.vector[5]), s.old[5])] AS center
    FROM (VALUES (0, [250.0, 250.0, 250.0, 250.0, 250.0]), (1, [750.0, 750.0, 750.0, 750.0, 750.0])) s(side, old)
    LEFT JOIN a ON a.side = s.side GROUP BY s.side, s.old)
SELECT side, n, center, list_sum(list_transform(range(1, 6), lambda i: (center[i] - old[i]) * (center[i] - old[i]))) AS moved
FROM m"""
