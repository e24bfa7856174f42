"""Nearest points, activity shifts and noisy series, against plain computations and their laws."""

from __future__ import annotations

import os
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from arbora.operators import clustering as cl
from arbora.operators import nested
from arbora.operators import series as ser
from arbora.operators import spatial as sp
from arbora.plans import profiling, series, spatial
from arbora.plans.tables import ingest_call_records

POINT = "line_no long, id long, x double, y double, mass double"


def _check_nearest(points) -> None:
    rows = points.collect()
    x, y = (np.array([r[c] for r in rows]) for c in ("x", "y"))
    place = {r.line_no: k for k, r in enumerate(rows)}
    found = sp.nearest_points(points).collect()
    assert sorted(r.line_no for r in found) == sorted(place)
    for r in found:
        k = place[r.line_no]
        far = np.hypot(x - x[k], y - y[k])
        assert r.neighbour_line_no != r.line_no and far[place[r.neighbour_line_no]] == pytest.approx(r.distance, rel=1e-12)
        far[k] = np.inf
        assert r.distance == pytest.approx(far.min(), rel=1e-12)


def test_nearest_points_equal_all_pairs(spark, data_root):
    _check_nearest(spatial.filter_box(spark, os.path.join(data_root, "sf0.001")))
    rng = random.Random(4)
    clump = [(0.7 + rng.random() / 1e5, 0.3 + rng.random() / 1e5) for _ in range(300)]  # crowded, with lone points around it
    rows = [*clump, clump[0], clump[0], (0.0, 0.0), (1.0, 1.0), (1.0, 0.0), (0.5, 0.5), (0.25, 0.75), (0.69, 0.3), (0.7, 0.32), (0.1, 0.9000001), (0.1, 0.9)]
    _check_nearest(spark.createDataFrame([(k, k % 7, *p, 1.0) for k, p in enumerate(rows)], POINT))


def test_nearest_of_one_or_no_point(spark):
    one = spark.createDataFrame([(5, 1, 0.3, 0.4, 2.0)], POINT)
    assert sp.nearest_points(one).collect() == [(5, 1, None, None)]
    assert sp.nearest_points(one.where("false")).count() == 0
    twins = sp.nearest_points(one.union(one.withColumn("line_no", F.lit(6))))
    assert sorted(map(tuple, twins.collect())) == [(5, 1, 6, 0.0), (6, 1, 5, 0.0)]


def test_stored_tree_places_rows_it_was_not_fitted_on(spark, tmp_path):
    rows = [(k, [float(k % 4 * 100 + k % 3), float(k % 2 * 50)]) for k in range(80)]
    points = spark.createDataFrame(rows, "line_no long, vector array<double>")
    tree = cl.bisect_largest_first(points, 2, n_leaves=4)
    tree.split_frame(spark).write.parquet(str(tmp_path / "splits"))
    splits = spark.read.parquet(str(tmp_path / "splits"))
    placed = {r.line_no: r.leaf_id for r in cl.place_in_tree(points, splits, 2).collect()}
    assert placed == {r.line_no: r.leaf_id for r in tree.labels(["line_no"]).collect()} and len(set(placed.values())) == 4
    assert {r.leaf_id for r in cl.place_in_tree(points, splits.where("false"), 2).collect()} == {0}


def test_activity_shift(spark, tmp_path):
    """Made-up calls: night callers and day callers; user 3 changes from day to night, 4 and 5 are seen in one window only."""
    calls = []
    for user, before, after in ((1, 0, 0), (2, 1, 1), (3, 1, 0), (4, 0, None), (5, None, 1)):
        for week in range(8):
            slot = before if week < 4 else after
            if slot is not None:
                calls += [(user, 7, f"2016-03-{7 + 7 * week:02d}" if week < 4 else f"2016-04-{7 * week - 24:02d}", slot)] * 5
    regional = spark.createDataFrame(calls, "user_id long, region int, day string, time_slot int").withColumn("ts", F.expr("cast(day || ' 01:00:00' as timestamp_ntz)"))
    found = {r.user_id: (r.leaf_before, r.leaf_after) for r in profiling.run_profile_shift(regional, str(tmp_path / "splits"), n_leaves=2).collect()}
    night, day = found[1][0], found[2][0]
    assert night != day and found == {1: (night, night), 2: (day, day), 3: (day, night), 4: (night, None), 5: (None, day)}


def test_first_ingest_may_hold_no_valid_line(spark, tmp_path):
    """Made-up bad lines, delivered twice, then a good one."""
    lines = spark.createDataFrame([("a.csv", 1, "bad"), ("a.csv", 2, "")], "source_file string, line_no long, line string")
    lines.write.parquet(str(tmp_path / "bad"))
    spark.createDataFrame([("b.csv", 1, "1;;;2016-03-21 09:00:00;0;;;;;c1;c2;voice")], lines.schema).write.parquet(str(tmp_path / "good"))
    stored = [str(tmp_path / "records"), str(tmp_path / "quarantine")]
    counts = [ingest_call_records(spark, str(tmp_path / batch), *stored).count() for batch in ("bad", "bad", "good", "good")]
    assert counts == [0, 0, 1, 1] and spark.read.parquet(stored[1]).count() == 2


def plain_warmup(values: list[float]) -> int:
    cost = [sum((v - statistics.fmean(values[d:])) ** 2 for v in values[d:]) / (len(values) - d) ** 2 for d in range(len(values) // 2 + 1)]
    best = min(range(len(cost)), key=lambda d: (cost[d] > min(cost) * (1 + 1e-9) + 1e-18, d))
    return best if cost[best] < cost[0] / 2 else 0


def test_warmup_lengths(spark, data_root):
    rng = random.Random(2)
    runs = {"flat": [0.1] * 9, "one": [4.0], "two": [9.0, 1.0], "late": [5.0, 5.0, 5.0, 50.0], "exact": [900.0, 400.0, 0.3, 0.3, 0.3, 0.3, 0.3]}
    runs |= {f"noisy{k}": [500 / (i + 1) if i < k else 10 + rng.random() for i in range(30)] for k in range(9)}
    moved = {f"{c}{run}": [f(v) for v in values] for run, values in runs.items() for c, f in (("", float), ("x", lambda v: 8 * v), ("+", lambda v: v + 1000))}
    frame = spark.createDataFrame([(run, k + 1, v) for run, values in moved.items() for k, v in enumerate(values)], "run_id string, seq int, value double")
    found = {r.run_id: r for r in ser.warmup_lengths(frame).collect()}
    for run, values in moved.items():
        r, rest = found[run], values[plain_warmup(runs[run.lstrip("x+")]) :]
        assert (r.n, r.warmup) == (len(values), len(values) - len(rest))
        assert r["mean"] == pytest.approx(statistics.fmean(rest)) and r["std"] == pytest.approx(statistics.pstdev(rest), abs=1e-9)
    assert found["flat"].warmup == 0 and found["exact"].warmup == 2 and found["noisy4"].warmup == 4
    tables = os.path.join(data_root, "sf0.001")
    assert series.warmup_length(spark, tables).count() == series.log_series(spark, tables).select("run_id").distinct().count()


def test_ratio_intervals_hold_the_true_ratio(spark):
    rng = random.Random(7)
    rows = [(g, side, rng.gauss(30 if side else 20, 4)) for g in range(200) for side in (True, False) for _ in range(25)]
    rows += [(900, True, 0.3)] * 7 + [(900, False, 0.1)] * 3 + [(901, True, 1.0), (902, True, 1.0), (902, False, 0.0)]
    frame = spark.createDataFrame(rows, "g long, side boolean, value double")
    found = {r.g: r for r in ser.ratio_interval(frame, ["g"], F.col("side"), redraws=1000).collect()}
    assert set(found) == {*range(200), 900} and found[900].low == found[900].speedup == found[900].high == pytest.approx(3)
    assert all(r.low <= r.speedup <= r.high for r in found.values())
    assert 0.87 <= sum(found[g].low <= 1.5 <= found[g].high for g in range(200)) / 200 <= 0.99


def test_redraws_are_dealt_over_tasks(spark):
    values = spark.range(4000).selectExpr("0L AS g", "id % 2 = 0 AS side", "if(id % 2 = 0, 3D, 2D) + id % 7 / 10 AS value")
    found = ser.ratio_interval(values, ["g"], F.col("side"), redraws=400)
    assert "repartition" in found._jdf.queryExecution().logical().toString().lower()
    row = found.first()
    assert 1.4 < row.low < row.speedup < row.high < 1.5


def test_users_with_equal_activity_share_a_cluster(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    vectors = {(r.user_id, r.region): tuple(r.vector) for r in profiling.profile_vector(spark, tables).collect()}
    leaves = {(r.user_id, r.region): r.leaf_id for r in profiling.profile_clusters(spark, tables, n_leaves=2).collect()}
    assert set(leaves) == set(vectors) and set(leaves.values()) == {1, 2}
    assert len({(vectors[k], leaf) for k, leaf in leaves.items()}) == len(set(vectors.values()))


def test_threshold_aggregates_equal_those_of_pairs(spark):
    rng = random.Random(9)
    numbers = lambda n: [rng.choice([None, *range(-5, 30)]) for _ in range(n)]
    outer = spark.createDataFrame(list(enumerate(numbers(300))), "id long, bound long")
    inner = spark.createDataFrame(list(zip(numbers(400), numbers(400))), "at long, value long")
    reductions = {"n": F.count("value"), "total": F.sum("value.v"), "smallest": F.min("value.v"), "largest": F.max("value.v")}
    for held in (inner, inner.where("false"), inner.where("at > 28")):
        found = nested.aggregate_above(outer.withColumn("n", F.lit("x")), held, "bound", "at", "value").drop("bound")
        pairs = nested.aggregate_pairs(outer, held.withColumnRenamed("value", "v"), ["id"], F.struct("v"), F.col("at") > F.col("bound"), reductions)
        assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, map(tuple, pairs.collect())))
