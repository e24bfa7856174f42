"""Queries without a single fixed answer are checked by their laws: brute-force
equivalents, round trips, invariants and plan shape."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from arbora.functions.vectors import SumGrid, nearer_second_expr
from arbora.operators import clustering as cl
from arbora.operators import dataflow as flow
from arbora.operators import kmeans
from arbora.operators import spatial as sp
from arbora.plans import clustering, dataflow, profiling, series, spatial
from arbora.sources import generators


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _vectors(spark, tables):
    rows = clustering.scan_vectors_bracketed(spark, tables).collect()
    return {r["line_no"]: np.array(r["vector"]) for r in rows}


def _nearer_own_side(labels, centres, vecs):
    for lid, side in labels.items():
        d = [float(((vecs[lid] - np.array(c)) ** 2).sum()) for c in centres]
        expected = 0 if d[0] < d[1] else 1
        assert side == expected


def test_two_means_laws(spark, small):
    vecs = _vectors(spark, small)
    res = {r["side"]: r for r in clustering.two_means(spark, small).collect()}
    assert res[0]["n"] + res[1]["n"] == len(vecs)
    centres = [res[0]["center"], res[1]["center"]]
    sides = {k: (0 if ((v - centres[0]) ** 2).sum() < ((v - centres[1]) ** 2).sum() else 1) for k, v in vecs.items()}
    for s in (0, 1):
        members = np.array([vecs[k] for k, x in sides.items() if x == s])
        assert len(members) == res[s]["n"]
        assert float(((members.mean(axis=0) - np.array(centres[s])) ** 2).sum()) <= 0.01
        assert float(((members - np.array(centres[s])) ** 2).sum()) == pytest.approx(res[s]["sse"], rel=1e-9)


def test_largest_first_tree_is_consistent(spark, small):
    vecs = _vectors(spark, small)
    pts = clustering.scan_vectors_bracketed(spark, small)
    tree = cl.bisect_largest_first(pts, 5, n_leaves=6)
    labels = {r["line_no"]: r["leaf_id"] for r in tree.labels(["line_no"]).collect()}
    nodes = {n.node_id: n for n in tree.nodes.values()}
    assert set(labels) == set(vecs)
    leaves = {k for k, n in nodes.items() if n.is_leaf}
    assert len(leaves) == 6 and set(labels.values()) <= leaves
    assert Counter(labels.values()) == {k: nodes[k].size for k in leaves if nodes[k].size}
    assert nodes[0].size == len(vecs)
    for k, n in nodes.items():
        kids = [c for c in nodes.values() if c.parent_id == k]
        if kids:
            assert sum(c.size for c in kids) == n.size
    # Each split took the largest leaf of its time, ties to the highest id.
    alive = {0}
    for s, split in enumerate(tree.splits, start=1):
        best = max(alive, key=lambda k: (nodes[k].size, k))
        assert split.node_id == best
        alive -= {best}
        alive |= {2 * s - 1, 2 * s}
        sides = {r["line_no"]: k for k, child in enumerate((split.child0, split.child1)) for r in tree.members(child).collect()}
        _nearer_own_side(sides, (split.c0, split.c1), vecs)


def test_level_wise_and_hierarchical_cover_every_row(spark, small):
    n = clustering.scan_vectors_bracketed(spark, small).count()
    for df in (clustering.bisect_level_wise(spark, small), clustering.hierarchical_kmeans(spark, small), clustering.hierarchical_split(spark, small)):
        rows = df.collect()
        assert len(rows) == n and len({r["line_no"] for r in rows}) == n
    level = clustering.bisect_level_wise(spark, small).collect()
    assert len({r["leaf_id"] for r in level}) <= 8
    audit = clustering.split_audit(spark, small).first()
    assert audit["ok"] and audit["input_rows"] == n


def test_mllib_labels_are_near_best_two_means(spark, sf_dir):
    vecs = _vectors(spark, sf_dir)
    pred = {r["line_no"]: r["prediction"] for r in clustering.two_means_mllib(spark, sf_dir).collect()}
    assert set(pred.values()) == {0, 1}
    x = np.array([vecs[k] for k in sorted(vecs)])
    lab = np.array([pred[k] for k in sorted(vecs)])
    sse = sum(float(((x[lab == s] - x[lab == s].mean(axis=0)) ** 2).sum()) for s in (0, 1))
    rng = np.random.default_rng(0)
    best = np.inf
    for _ in range(10):
        c = x[rng.choice(len(x), 2, replace=False)]
        for _ in range(100):
            side = (((x - c[1]) ** 2).sum(1) <= ((x - c[0]) ** 2).sum(1)).astype(int)
            c = np.array([x[side == s].mean(axis=0) if (side == s).any() else c[s] for s in (0, 1)])
        best = min(best, sum(float(((x[side == s] - c[s]) ** 2).sum()) for s in (0, 1)))
    assert sse <= 1.05 * best


def test_sample_seeds_ignores_partitioning(spark, small):
    pts = clustering.scan_vectors_bracketed(spark, small)
    a = sorted(r["line_no"] for r in cl.sample_seeds(pts, 7).collect())
    b = sorted(r["line_no"] for r in cl.sample_seeds(pts.repartition(5).orderBy(F.rand(3)), 7).collect())
    assert a == b and len(a) == 2


def test_far_field_matches_brute_force(spark, small):
    pts = spatial.filter_box(spark, small)
    got = {r["line_no"]: r["potential"] for r in sp.far_field_sum(pts, theta=0.1).collect()}
    rows = pts.collect()
    x = np.array([r["x"] for r in rows]); y = np.array([r["y"] for r in rows]); m = np.array([r["mass"] for r in rows])
    d = np.hypot(x[:, None] - x[None, :], y[:, None] - y[None, :])
    with np.errstate(divide="ignore"):
        inv = np.where(d > 0, 1.0 / d, 0.0)
    exact = 9.4 * m * (inv @ m)
    for r, e in zip(rows, exact):
        assert got[r["line_no"]] == pytest.approx(e, rel=1e-3, abs=1e-12)


def test_quadtree_mass_is_conserved(spark, small):
    cells = {(r["level"], r["ix"], r["iy"]): r for r in spatial.quadtree_cells(spark, small).collect()}
    for (lv, ix, iy), c in cells.items():
        kids = [cells[k] for k in [(lv + 1, 2 * ix + a, 2 * iy + b) for a in (0, 1) for b in (0, 1)] if k in cells]
        if kids:
            assert sum(k["n"] for k in kids) == c["n"]
            assert sum(k["mass"] for k in kids) == pytest.approx(c["mass"])
        else:
            assert c["is_leaf"]


def test_written_particles_read_back(spark, small):
    src = {r["line_no"]: r for r in spatial.scan_particles(spark, small).collect()}
    written = spatial.write_particles(spark, small).collect()
    assert len(written) == len(src)
    for r in written:
        i, x, y, m = r["text"].split(" ")
        s = src[r["line_no"]]
        assert int(i) == s["id"] and abs(float(x) - s["x"]) <= 5e-7 and abs(float(y) - s["y"]) <= 5e-7 and abs(float(m) - s["mass"]) <= 5e-7


def _uniform_ok(values, lo, hi):
    n = len(values)
    counts = np.histogram(values, bins=10, range=(lo, hi))[0]
    sd = np.sqrt(n * 0.1 * 0.9)
    return all(abs(c - n / 10) <= 5 * sd for c in counts)


def test_generators_are_uniform_and_partition_free(spark, sf_dir):
    ints = dataflow.generate_uniform_ints(spark, sf_dir)
    vals = [r["value"] for r in ints.collect()]
    assert _uniform_ok(vals, 0, 10000) and min(vals) >= 0 and max(vals) < 10000
    bags = dataflow._bags(spark, sf_dir)
    again = generators.uniform_ints(bags.repartition(7))
    assert sorted(map(tuple, ints.collect())) == sorted(map(tuple, again.collect()))
    parts = spatial.generate_particles(spark, sf_dir).collect()
    for c in ("x", "y", "mass"):
        assert _uniform_ok([r[c] for r in parts], 0, 1)
    pts = clustering.generate_points(spark, sf_dir).collect()
    assert all(v == int(v) and 0 <= v < 1000 for r in pts for v in r["vector"])


def test_sequence_positions_are_dense_per_bag(spark, small):
    rows = dataflow.generate_sequence_positions(spark, small).collect()
    per = {}
    for r in rows:
        per.setdefault(r["dataset_id"], []).append((r["id"], r["value"]))
    for items in per.values():
        items.sort()
        assert [v for _, v in items] == list(range(len(items)))


def test_top_tokens_and_distinct_users(spark, small):
    exact = {r["word"]: r["n"] for r in dataflow.word_count(spark, small).collect()}
    top = dataflow.top_tokens_approx(spark, small).collect()
    assert len(top) == min(100, len(exact))
    assert all(exact[r["word"]] == r["n_est"] for r in top)
    cutoff = sorted(exact.values(), reverse=True)[len(top) - 1]
    assert {w for w, n in exact.items() if n > cutoff} <= {r["word"] for r in top}
    regional = profiling.lookup_region(spark, small)
    truth = {
        (r[0], r[1], r[2]): r[3]
        for r in regional.groupBy("region", F.extract(F.lit("YEAROFWEEK"), "ts"), F.weekofyear("ts")).agg(F.count_distinct("user_id")).collect()
    }
    est = {(r[0], r[1], r[2]): r[3] for r in profiling.distinct_users_approx(spark, small).collect()}
    assert set(est) == set(truth)
    for k, t in truth.items():
        assert (est[k] == t) if t <= 10 else abs(est[k] - t) <= 0.1 * t


def test_quantiles_within_rank_tolerance(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    q = series.series_quantiles_approx(spark, tables).collect()
    values = series._steady_with_config(spark, tables).collect()
    groups = {}
    for r in values:
        groups.setdefault((r["algo"], r["dsched"], r["partitions"]), []).append(r["value"])
    assert {(r["algo"], r["dsched"], r["partitions"]) for r in q} == set(groups)
    for r in q:
        vals = sorted(groups[(r["algo"], r["dsched"], r["partitions"])])
        n = len(vals)
        assert r["n"] == n
        for p, frac in ((r["p50"], 0.5), (r["p95"], 0.95)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == p]
            assert ranks and min(abs(k - frac * n) for k in ranks) <= max(1, 0.01 * n) + 1


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm(spark, small):
    profile_plan = _plan(profiling.activity_profile(spark, small))
    assert "BroadcastHashJoin" in profile_plan and "Python" not in profile_plan
    assert "BroadcastNestedLoopJoin" in _plan(dataflow.nested_reduce(spark, small))
    bags = dataflow._bags(spark, small)
    assert _plan(flow.repartition_roundtrip(bags)).count("Exchange RoundRobinPartitioning") == 3


def test_scan_prunes_columns(spark, small):
    plan = profiling.activity_profile(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<source_file:string,line_no:bigint,line:string>" in plan


def test_clustering_does_not_depend_on_partitioning(spark, small):
    pts = clustering.scan_vectors_bracketed(spark, small)
    a = cl.bisect_largest_first(pts, 5, n_leaves=4)
    b = cl.bisect_largest_first(pts.repartition(5), 5, n_leaves=4)
    assert sorted(map(tuple, a.labels(["line_no"]).collect())) == sorted(map(tuple, b.labels(["line_no"]).collect()))
    assert [(n.node_id, n.size, n.center) for n in a.nodes.values()] == [(n.node_id, n.size, n.center) for n in b.nodes.values()]


def test_level_wise_tree_is_consistent(spark, small):
    nodes = {r["node_id"]: r for r in clustering.level_wise_tree(spark, small).collect()}
    labels = clustering.bisect_level_wise(spark, small).collect()
    vecs = _vectors(spark, small)
    assert nodes[0]["size"] == len(vecs) and nodes[0]["parent_id"] is None and nodes[0]["depth"] == 0
    assert np.allclose(nodes[0]["center"], np.mean(list(vecs.values()), axis=0))
    for k, n in nodes.items():
        kids = [c for c in nodes.values() if c["parent_id"] == k]
        assert n["is_leaf"] == (not kids)
        if kids:
            assert sum(c["size"] for c in kids) == n["size"] and len(kids) == 2
    assert Counter(r["leaf_id"] for r in labels) == {k: n["size"] for k, n in nodes.items() if n["is_leaf"]}


def test_hierarchical_tree_matches_its_leaves(spark, small):
    nodes = {r["node_id"]: r for r in clustering.hierarchical_kmeans_tree(spark, small).collect()}
    sizes = Counter(r["leaf_id"] for r in clustering.hierarchical_kmeans(spark, small).collect())
    assert sizes == {k: n["size"] for k, n in nodes.items() if n["is_leaf"]}
    assert max(n["depth"] for n in nodes.values()) <= 3
    assert nodes[0]["center"] == pytest.approx(clustering.vector_centroid(spark, small).first()["center"])


def test_pair_count_pairs_bag_counts_not_rows(spark, small):
    """The ordered pairs are formed from one count per bag: every input to the
    pairing join is an aggregate, never a scan of the bag rows."""
    plan = _plan(dataflow.cross_product_count(spark, small))
    join_at = plan.index("BroadcastNestedLoopJoin")
    below = plan[join_at:]
    first_agg = below.find("HashAggregate")
    first_scan = below.find("FileScan")
    assert first_agg != -1 and (first_scan == -1 or first_agg < first_scan)


def test_array_sums_equal_those_of_expressions(spark):
    """Tasks add vectors up as arrays, to the same exact sums as SQL."""
    rng = np.random.default_rng(5)
    rows = [(k % 3, [float(x) for x in rng.normal(size=24) * 10.0 ** rng.integers(-6, 6)]) for k in range(500)]
    points = spark.createDataFrame(rows, "_g long, vector array<double>").repartition(7)
    grid = SumGrid.of(points)
    values = np.array([v for _, v in rows])
    high, low = grid.parts("vector[0]")
    in_sql = sorted((r.v, r.h, r.l) for r in points.selectExpr("vector[0] AS v", f"{high} AS h", f"{low} AS l").collect())
    assert in_sql == sorted(zip(values[:, 0].tolist(), *(part.tolist() for part in grid.split(values[:, 0]))))
    pair = (rows[0][1], rows[3][1])
    found = kmeans.side_stats(points, {0: [pair]}, 24, grid, errors=True)
    mine = values[::3]
    apart = np.stack([((mine - c) ** 2).sum(axis=1) for c in pair])
    assert set(found) == {0}
    for side, on in zip(found[0][0], (apart[0] < apart[1], apart[0] >= apart[1])):
        assert side.n == on.sum() and side.mean == pytest.approx(mine[on].mean(axis=0), rel=1e-9)
        assert side.sse == pytest.approx(apart.min(axis=0)[on].sum(), rel=1e-9)


def test_clustering_steps_read_blocks_of_vectors(spark):
    """Blocks hold many points each; draws and sides equal those of SQL on single rows, ties included."""
    rng = np.random.default_rng(8)
    rows = [(k % 2, k, [float(x) / 5 for x in rng.poisson(0.4, 24)]) for k in range(4000)]
    points = spark.createDataFrame(rows, "_g long, _id long, vector array<double>").repartition(3)
    blocks = kmeans.pack(points, 24, range(2))
    assert blocks.count() <= 6 and sum(blocks.map(lambda b: b[2].shape[1]).collect()) == len(rows)
    pairs = kmeans.seed_pairs(blocks)
    for g, seed in ((g, seed) for g in (0, 1) for seed in (0, 1)):
        drawn = [r.vector for r in points.where(f"_g = {g}").orderBy(F.expr(f"xxhash64({seed}L, _id)")).limit(50).collect()]
        assert list(pairs[g][seed]) == [drawn[0], next(v for v in drawn if v != drawn[0])]
    # Points without a first element are as near to one centre as to the other.
    pair = ([0.2] + [0.1] * 23, [-0.2] + [0.1] * 23)
    divided = kmeans.divide(blocks, {1: (pair, (3, 4))})
    sizes = divided.map(lambda b: (b[0], b[2].shape[1])).reduceByKey(lambda a, b: a + b).collectAsMap()
    in_sql = points.where("_g = 1").groupBy(nearer_second_expr("vector", *pair, 24).alias("side")).count().collect()
    assert sizes == {0: 2000} | {3 + r.side: r["count"] for r in in_sql} and sizes[3] > 0 < sizes[4]
