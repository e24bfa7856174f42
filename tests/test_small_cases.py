"""Small inputs built here, worked out by hand, including odd rows."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from arbora.operators import clustering as cl
from arbora.operators import dataflow as flow
from arbora.operators import nested
from arbora.operators import profiling as prof
from arbora.operators import series as ser
from arbora.operators import spatial as sp
from arbora.sources import calls, logs
from arbora.sources import particles as parts
from arbora.sources.vectors import bracketed_vectors, spaced_vectors


def test_sum_is_64_bit_and_multiples(spark):
    bags = spark.range(100000).select(F.lit(0).alias("dataset_id"), F.col("id"), F.col("id").cast("int").alias("value"))
    r = flow.bag_sum(bags).first()
    assert r["total"] == 4_999_950_000 and r["n_values"] == 100000 and r["n_nulls"] == 0
    assert flow.multiples_count(bags).first()["n_multiples"] == 3031


def test_null_values_are_counted_but_never_multiples(spark):
    bags = spark.createDataFrame([(1, 1, None), (1, 2, 0), (2, 3, 33), (2, 4, None)], "dataset_id int, id long, value int")
    assert flow.multiples_count(bags).first().asDict() == {"n_rows": 4, "n_multiples": 2}
    totals = {r["dataset_id"]: r.asDict() for r in flow.dataset_totals(bags).collect()}
    assert totals[1] == {"dataset_id": 1, "n_rows": 2, "n_values": 1, "total": 0}
    pairs = {(r[0], r[1]): r[2] for r in flow.cross_product_count(bags).collect()}
    assert pairs == {(1, 1): 4, (1, 2): 4, (2, 1): 4, (2, 2): 4}


def test_single_space_split_rule(spark):
    lines = spark.createDataFrame(
        [("f", 1, "a b a"), ("f", 2, "a  b"), ("f", 3, "b "), ("f", 4, ""), ("f", 5, "  "), ("f", 6, " c"), ("f", 7, "x\ty")],
        "file string, line_no long, line string",
    )
    counts = {r["word"]: r["n"] for r in flow.word_count(lines).collect()}
    assert counts == {"a": 3, "b": 3, "c": 1, "": 3, "x\ty": 1}
    toks = [(r["line_no"], r["pos"], r["token"]) for r in flow.tokenize(lines).orderBy("line_no", "pos").collect()]
    assert (2, 1, "") in toks and (6, 0, "") in toks and not any(t[0] == 5 for t in toks)


def test_nested_queries_small(spark):
    outer = spark.createDataFrame([(1, "a"), (2, "bb"), (3, "a")], "line_no int, line string")
    inner = spark.createDataFrame([(2, "yy"), (1, "x")], "line_no int, line string")
    mapped = {r["line_no"]: r["joined"] for r in nested.nested_map(outer, inner, ["line_no"], "line", "line_no", "line", nested.concat).collect()}
    assert mapped == {1: ["ax", "ayy"], 2: ["bbx", "bbyy"], 3: ["ax", "ayy"]}
    kept = nested.nested_map(outer, inner, ["line_no"], "line", "line_no", "line", nested.concat, keep=nested.longer_than(3), out="matches")
    got = {r["line_no"]: r["matches"] for r in kept.collect()}
    assert got == {1: [], 2: ["bbyy"], 3: []}
    first = {r["line_no"]: r["first_match"] for r in nested.first_element(kept, ["line_no"], "matches", "first_match").collect()}
    assert first == {1: None, 2: "bbyy", 3: None}
    sums = {r["line_no"]: r["total"] for r in nested.length_sum(outer, inner, ["line_no"], "line", "line").collect()}
    assert sums == {1: 5, 2: 7, 3: 5}
    empty = inner.filter("false")
    assert all(r["total"] is None for r in nested.length_sum(outer, empty, ["line_no"], "line", "line").collect())
    assert all(r["joined"] == [] for r in nested.nested_map(outer, empty, ["line_no"], "line", "line_no", "line", nested.concat).collect())


def test_far_field_adds_masses_at_one_position(spark):
    rows = [(1, 1, 0.25, 0.25, 2.0), (2, 2, 0.25, 0.25, 3.0), (3, 3, 0.25, 0.75, 4.0)]
    points = spark.createDataFrame(rows, "line_no long, id long, x double, y double, mass double")
    found = {r["line_no"]: r["potential"] for r in sp.far_field_sum(points).collect()}
    assert found == pytest.approx({1: 9.4 * 2 * 4 / 0.5, 2: 9.4 * 3 * 4 / 0.5, 3: 9.4 * 4 * 5 / 0.5})
    alone = sp.far_field_sum(points.where("line_no < 3")).collect()
    assert sorted((r["line_no"], r["potential"]) for r in alone) == [(1, 0.0), (2, 0.0)]


def test_far_field_stores_no_pairs(spark, monkeypatch):
    rng = np.random.default_rng(3)
    x, y, m = rng.random((3, 1500))
    x[:400], y[:400] = 0.3 + x[:400] / 1e5, 0.6 + y[:400] / 1e5  # crowded leaves of the deepest level
    points = spark.createDataFrame([(k, k, *map(float, p)) for k, p in enumerate(zip(x, y, m))], "line_no long, id long, x double, y double, mass double")
    apart = np.hypot(x[:, None] - x, y[:, None] - y)
    exact = 9.4 * m * (np.divide(1, apart, out=np.zeros_like(apart), where=apart > 0) @ m)
    stored = []
    keep = sp.reliable_checkpoint
    monkeypatch.setattr(sp, "reliable_checkpoint", lambda frame: stored.append(keep(frame)) or stored[-1])
    for size in (sp.AREA_POINTS, 200):
        monkeypatch.setattr(sp, "AREA_POINTS", size)
        found = {r["line_no"]: r["potential"] for r in sp.far_field_sum(points).collect()}
        assert [found[k] for k in range(1500)] == pytest.approx(exact, rel=1e-5)
    assert max(frame.count() for frame in stored) < 20 * 1500


# Made-up call export lines and lookup lines for the test, including bad ones.
CALL_LINES = [
    ("a.csv", 1, "1;;;2016-03-21 09:00:00;0;;;;;c1;c2"),
    ("a.csv", 2, "1;;;2016-03-22 09:00:00;0;;;;;c1;c2;voice"),
    ("a.csv", 2, "1;;;2016-03-22 09:00:00;0;;;;;c1;c2;voice"),
    ("a.csv", 3, "1;;;2016-04-03 20:00:00;2;;;;;c1;c2;voice"),
    ("a.csv", 4, "1;;;2016-04-18 12:00:00;1;;;;;c1;c2;voice"),
    ("a.csv", 5, "2;;;2016-03-21 09:00:00;0;;;;;zz;c1;voice"),
    ("a.csv", 6, "user_id;msisdn;type;ts;slot;d;t;b;o;start;end"),
    ("a.csv", 7, ""),
    ("a.csv", 8, "NULL;;;2016-03-21 09:00:00;0;;;;;c1;c2"),
    ("a.csv", 9, "3;;;2016-02-30 09:00:00;0;;;;;c1;c2"),
    ("a.csv", 10, "3;;;2016-03-21T09:00:00;0;;;;;c1;c2"),
    ("a.csv", 11, "3;;;2016-03-21 09:00:00;;;;;;c1;c2"),
    ("a.csv", 12, "3;;;2016-03-21 09:00:00;0;;;;; c1;c2"),
]
CELL_LINES = [(1, "cell;region"), (2, "c1;3"), (3, ""), (4, "c1; 7\r"), (5, "c9"), (6, "c8;n/a")]


def _calls(spark):
    lines = spark.createDataFrame(CALL_LINES, "source_file string, line_no long, line string")
    cells = calls.cell_regions(spark.createDataFrame(CELL_LINES, "line_no long, line string"))
    return lines, cells


def test_call_records_and_quarantine(spark):
    lines, cells = _calls(spark)
    records = calls.call_records(lines)
    assert sorted(r["line_no"] for r in records.collect()) == [1, 2, 3, 4, 5, 12]
    reasons = {r["line_no"]: r["reason"] for r in calls.call_line_errors(lines).collect()}
    assert reasons == {6: "bad_user_id", 7: "too_few_fields", 8: "bad_user_id", 9: "bad_timestamp", 10: "bad_timestamp", 11: "bad_time_slot"}
    assert {r["cell"]: r["region"] for r in cells.collect()} == {"c1": 7}
    unknown = {r["start_cell"]: (r["n_records"], r["n_users"]) for r in prof.unknown_cells(records, cells).collect()}
    assert unknown == {"zz": (1, 1), " c1": (1, 1)}


def test_profile_rates_and_vector(spark):
    lines, cells = _calls(spark)
    regional = prof.lookup_region(calls.call_records(lines), cells)
    profile = prof.activity_profile(regional)
    got = {(r["week_slot"], r["is_weekend"], r["time_slot"]): r["n"] for r in profile.collect()}
    assert got == {(0, False, 0): 2, (1, True, 2): 1, (-1, False, 1): 1}
    rates = {(r["week_slot"], r["time_slot"]): r["rate"] for r in prof.profile_normalize(profile).collect()}
    assert rates == {(0, 0): 0.4, (1, 2): 0.5, (-1, 1): 0.2}
    vec = prof.profile_vector(prof.profile_normalize(profile)).first()["vector"]
    assert len(vec) == 24 and vec[0] == 0.4 and vec[11] == 0.5 and sum(vec) == pytest.approx(0.9)


def test_calendar_keys_use_iso_rules(spark):
    df = spark.createDataFrame([("f", 1, 1, datetime(2016, 1, 1, 0, 0), 0)], "source_file string, line_no long, user_id long, ts timestamp_ntz, time_slot int")
    r = prof.calendar_features(df).first()
    assert (r["iso_weekday"], r["iso_week"], r["year"], r["is_weekend"]) == (5, 53, 2016, False)


def test_series_warmup(spark):
    values = [9, 9, 9, 9, 9, 2, 4, 4, 4, 5, 5, 7, 9]
    series = spark.createDataFrame([("r", i + 1, float(v)) for i, v in enumerate(values)], "run_id string, seq int, value double")
    r = ser.steady_state_stats(series).first()
    assert (r["n"], r["mean"], r["std"]) == (8, 5.0, 2.0)
    short = spark.createDataFrame([("s", i + 1, 1.0) for i in range(5)], "run_id string, seq int, value double")
    assert ser.steady_state_stats(short).count() == 0


def test_log_parsing(spark):
    # Made-up console output of two runs for the test.
    rows = [
        ("r1", 1, "conf: (sum,true,4,5000000,32,15,1)"),
        ("r1", 2, "time: 1.0,2.0"),
        ("r1", 3, "  time: 3.5,4.5,5.5  "),
        ("r2", 1, "conf: (sum,maybe,4,5000000,32,15,1)"),
        ("r2", 2, "time: 1.0,x"),
    ]
    df = spark.createDataFrame(rows, "run_id string, line_no int, line string")
    assert [r["run_id"] for r in logs.run_configs(df).collect()] == ["r1"]
    got = sorted((r["run_id"], r["seq"], r["value"]) for r in logs.log_series(df).collect())
    assert got == [("r1", 1, 3.5), ("r1", 2, 4.5), ("r1", 3, 5.5)]


def test_runs_without_timings(spark):
    # Made-up console output: one run finished, one failed before timing.
    rows = [
        ("ok", 1, "options: --master m --algo sum --nelems 500 --partitions 32 --runs 15 --nsched 4"),
        ("ok", 2, "time: 1.0,2.0"),
        ("bad", 1, "options: --master m --algo wordcount --nelems 9 --partitions 64 --runs 5"),
        ("bad", 2, "ERROR Executor lost"),
    ]
    df = spark.createDataFrame(rows, "run_id string, line_no int, line string")
    got = [r.asDict() for r in logs.run_failures(df).collect()]
    assert got == [{"run_id": "bad", "algo": "wordcount", "nelems": 9, "partitions": 64, "runs": 5, "nsched": None, "n_lines": 2}]


def test_vector_parsers(spark):
    lines = spark.createDataFrame(
        [(1, "[1.0,2.0]"), (2, "[1.5e2, -3]"), (3, "[]"), (4, ""), (5, "[1.0,,2.0]"), (6, "[1.0,2.0,3.0]"), (7, "[1e999,1]")],
        "line_no long, line string",
    )
    got = {r["line_no"]: r["vector"] for r in bracketed_vectors(lines, 2).collect()}
    assert got == {1: [1.0, 2.0], 2: [150.0, -3.0]}
    spaced = spark.createDataFrame([(1, "1.0 2.0 "), (2, "1.0  2.0"), (3, "3 4")], "line_no long, line string")
    assert {r["line_no"]: r["vector"] for r in spaced_vectors(spaced, 2).collect()} == {1: [1.0, 2.0], 3: [3.0, 4.0]}


def test_two_means_small(spark):
    pts = spark.createDataFrame([(i, v) for i, v in enumerate([[0.0, 0.0], [0.0, 2.0], [10.0, 0.0], [10.0, 2.0]])], "line_no long, vector array<double>")
    res = {r["side"]: r for r in cl.two_means(pts, 2, restarts=5).collect()}
    assert res[0]["sse"] + res[1]["sse"] == pytest.approx(4.0)
    assert sorted([res[0]["center"], res[1]["center"]]) == [[0.0, 1.0], [10.0, 1.0]]
    tie = spark.createDataFrame([(0, [5.0, 1.0])], "line_no long, vector array<double>")
    assert cl.assign_nearest(tie, 2, (0.0, 1.0), (10.0, 1.0)).first()["side"] == 1


def test_particles_and_quadtree_small(spark):
    # Made-up particle lines: valid, doubled space, fifth field, trailing space.
    lines = spark.createDataFrame(
        [(1, "0 0.1 0.1 1"), (2, "1 0.4 0.1 2"), (3, "2 0.7 0.9 3 "), (4, "3  0.5 0.5 1"), (5, "4 0.5 0.5 1 9")],
        "line_no long, line string",
    )
    pts = parts.particles(lines)
    assert sorted(r["line_no"] for r in pts.collect()) == [1, 2, 3]
    cells = {(r["level"], r["ix"], r["iy"]): r for r in sp.quadtree_cells(pts).collect()}
    assert len(cells) == 5 and cells[(0, 0, 0)]["mass"] == 6.0
    assert cells[(1, 0, 0)]["mass"] == 3.0 and (cells[(1, 0, 0)]["cx"], cells[(1, 0, 0)]["cy"]) == (0.25, 0.25)
    assert sum(1 for c in cells.values() if c["is_leaf"]) == 3
    probe = spark.createDataFrame([(0.1, 0.1)], "px double, py double")
    dist = sorted(round(r["distance"], 9) for r in sp.probe_distances(pts, probe).collect())
    assert dist == [0.0, 0.3, 1.0]


def test_quadrants_and_box_edges(spark):
    pts = spark.createDataFrame(
        [(1, 0, 0.5, 0.5, 1.0), (2, 1, 0.25, 0.75, 1.0), (3, 2, 1.0, 0.0, 1.0), (4, 3, 1.0000001, 0.5, 1.0)],
        "line_no long, id long, x double, y double, mass double",
    )
    inside = sp.filter_box(pts)
    assert sorted(r["line_no"] for r in inside.collect()) == [1, 2, 3]
    q = {r["line_no"]: r["name"] for r in sp.assign_quadrant(inside).collect()}
    assert q == {1: "NE", 2: "NW", 3: "SE"}


@pytest.mark.parametrize("scale", [1e-7, 1.0, 1e14])
def test_two_means_of_very_small_and_large_values(spark, scale):
    points = spark.createDataFrame([(k, [scale * x, -scale]) for k, x in enumerate((1.0, 2.0, 11.0, 12.0))], "line_no long, vector array<double>")
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    sides = cl.two_means(points, 2, tol=0.0).collect()
    assert sorted(r["center"][0] / scale for r in sides) == pytest.approx([1.5, 11.5])
    assert [r["sse"] / scale**2 for r in sides] == pytest.approx([0.5, 0.5])
    assert {k: spark.conf.get(k) for k in before} == before


def test_members_and_error_curve_of_a_tree(spark):
    values = [1.0, 2.0, 11.0, 12.0, 12.0, 50.0]
    points = spark.createDataFrame([(k, [x]) for k, x in enumerate(values)], "line_no long, vector array<double>")
    tree = cl.bisect_largest_first(points, 1, n_leaves=3)
    assert tree.members(0).count() == 6 and tree.members(99).count() == 0
    assert {n: tree.members(n).count() for n in tree.nodes} == {n.node_id: n.size for n in tree.nodes.values()}
    largest = tree.members().select("node_id").distinct().collect()
    assert len(largest) == 1 and tree.nodes[largest[0][0]].size == max(n.size for n in tree.nodes.values() if n.is_leaf)
    curve = tree.error_curve()
    leaves = [[r["vector"][0] for r in tree.members(n.node_id).collect()] for n in tree.nodes.values() if n.is_leaf]
    spread = lambda xs: sum((x - sum(xs) / len(xs)) ** 2 for x in xs)
    assert [k for k, *_ in curve] == [1, 2, 3]
    assert curve[0][1:] == (pytest.approx(spread(values)), 0.0, 6)
    assert curve[-1][1] == pytest.approx(sum(map(spread, leaves))) and curve[-1][3] == max(map(len, leaves))
