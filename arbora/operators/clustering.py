"""Vector statistics, two-centre k-means and divisive (hierarchical) clustering.

Points frames carry an id column, a ``vector`` column of fixed length ``dim``
and any pass-through columns. Iterative routines persist their input, keep
only centres and counts on the driver, and label points with column
expressions or small broadcast tables of centres.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from arbora.functions.vectors import SumGrid, element_sums, nearer_first, sq_dist_py, squared_distance, vector_columns
from arbora.operators import kmeans
from arbora.session import checkpoint_and_cache, reliable_checkpoint

DEFAULT_C0 = (250.0, 250.0, 250.0, 250.0, 250.0)
DEFAULT_C1 = (750.0, 750.0, 750.0, 750.0, 750.0)
DEFAULT_TOL = 0.001
DEFAULT_RESTARTS = 3
MAX_STEPS = 100


# ---------------------------------------------------------------------------
# One-pass statistics.

def vector_centroid(points: DataFrame, dim: int) -> DataFrame:
    v = F.col("vector")
    return points.agg(F.count(F.lit(1)).alias("n"), F.array(*[F.avg(v[i]) for i in range(dim)]).alias("center"))


def assign_nearest(points: DataFrame, dim: int, c0: Sequence[float] = DEFAULT_C0, c1: Sequence[float] = DEFAULT_C1) -> DataFrame:
    v = F.col("vector")
    d0 = squared_distance(v, c0, dim)
    d1 = squared_distance(v, c1, dim)
    return points.select("line_no", F.when(d0 < d1, 0).otherwise(1).alias("side"), d0.alias("d0"), d1.alias("d1"))


def _per_side(points: DataFrame, dim: int, c0: Sequence[float], c1: Sequence[float]) -> DataFrame:
    """One row with counts, SSE and element sums of both sides (single aggregation)."""
    v = F.col("vector")
    d0 = squared_distance(v, c0, dim)
    d1 = squared_distance(v, c1, dim)
    tagged = points.select("vector", F.when(d0 < d1, 0).otherwise(1).alias("_side"), F.least(d0, d1).alias("_d"))
    aggs = []
    for side in (0, 1):
        on = F.col("_side") == side
        aggs += [F.count_if(on).alias(f"n{side}"), F.sum(F.when(on, F.col("_d"))).alias(f"sse{side}")]
        aggs += [s.alias(f"s{side}_{i}") for i, s in enumerate(element_sums(v, dim, on))]
    return tagged.agg(*aggs)


def cluster_centroids(points: DataFrame, dim: int, c0: Sequence[float] = DEFAULT_C0, c1: Sequence[float] = DEFAULT_C1) -> DataFrame:
    """Each side's new centre (old centre when empty) and its squared movement."""
    sums = _per_side(points, dim, c0, c1)
    rows = []
    for side, old in ((0, c0), (1, c1)):
        n = F.col(f"n{side}")
        centre = F.array(*[F.when(n > 0, F.col(f"s{side}_{i}") / n).otherwise(F.lit(float(old[i]))) for i in range(dim)])
        moved = squared_distance(centre, old, dim)
        rows.append(F.struct(F.lit(side).alias("side"), n.alias("n"), centre.alias("center"), moved.alias("moved")))
    return sums.select(F.inline(F.array(*rows)))


def cluster_sse(points: DataFrame, dim: int, c0: Sequence[float] = DEFAULT_C0, c1: Sequence[float] = DEFAULT_C1) -> DataFrame:
    sums = _per_side(points, dim, c0, c1)
    rows = [
        F.struct(F.lit(s).alias("side"), F.col(f"n{s}").alias("n"), F.coalesce(F.col(f"sse{s}"), F.lit(0.0)).alias("sse"))
        for s in (0, 1)
    ]
    return sums.select(F.inline(F.array(*rows)))


def sample_seeds(points: DataFrame, seed: int, id_col: str = "line_no") -> DataFrame:
    """Two rows with different vectors, drawn by the smallest ``hash(seed, id)`` keys.

    The draw depends only on the seed and the ids, not on partitioning or order.
    """
    keyed = points.withColumn("_h", F.struct(F.xxhash64(F.lit(int(seed)), F.col(id_col)), F.col(id_col)))
    first = keyed.agg(F.min_by(F.struct(id_col, "vector"), "_h").alias("_p")).select("_p.*")
    rest = keyed.join(F.broadcast(first.select(F.col("vector").alias("_v0"))), how="cross").filter(F.col("vector") != F.col("_v0"))
    second = rest.agg(F.min_by(F.struct(id_col, "vector"), "_h").alias("_p")).select("_p.*")
    return first.unionByName(second).filter(F.col(id_col).isNotNull())


# ---------------------------------------------------------------------------
# Restarted two-centre k-means.

@dataclass
class TwoMeansResult:
    centres: tuple[list[float], list[float]] | None
    sides: tuple[kmeans.SideStats, ...] = ()
    restart: int = -1


def two_means_fit_many(
    blocks: RDD[kmeans.Block],
    nodes: Sequence[int],
    dim: int,
    grid: SumGrid,
    restarts: int = DEFAULT_RESTARTS,
    tol: float = DEFAULT_TOL,
    max_steps: int = MAX_STEPS,
) -> dict[int, TwoMeansResult]:
    """Restarted 2-means of several nodes at once, each on its own points.

    ``blocks`` are packed with one seed per restart, and ``grid`` fits their vectors'
    elements. All nodes and restarts advance in the same jobs. Per node the restart with the
    lowest SSE wins, the earliest on a tie; a node with fewer than two distinct
    vectors gets a result without centres.
    """
    wanted = [int(n) for n in nodes]
    final = kmeans.lloyd(blocks, kmeans.seed_pairs(blocks, wanted), dim, grid, max_steps, tol)
    stats = kmeans.side_stats(blocks, final, dim, grid, errors=True)
    out: dict[int, TwoMeansResult] = {n: TwoMeansResult(None) for n in wanted}
    for node, runs in stats.items():
        best = min(range(restarts), key=lambda k: (runs[k][0].sse + runs[k][1].sse, k))
        out[node] = TwoMeansResult(final[node][best], runs[best], best)
    return out


def two_means_fit(points: DataFrame, dim: int, restarts: int = DEFAULT_RESTARTS, tol: float = DEFAULT_TOL, max_steps: int = MAX_STEPS) -> TwoMeansResult:
    """Best of ``restarts`` runs (seed = restart number) by SSE, earliest on a tie.

    ``points`` has ``_id`` and ``vector``. All restarts run in the same jobs. The
    result has no centres when the points hold fewer than two distinct vectors.
    """
    blocks = kmeans.pack(points.withColumn("_g", F.lit(0).cast("long")), dim, range(restarts))
    fit = two_means_fit_many(blocks, [0], dim, SumGrid.of(points), restarts, tol, max_steps)[0]
    blocks.unpersist()
    return fit


TWO_MEANS_SCHEMA = StructType(
    [
        StructField("side", IntegerType(), False),
        StructField("center", ArrayType(DoubleType()), False),
        StructField("n", LongType(), False),
        StructField("sse", DoubleType(), False),
    ]
)


def two_means(points: DataFrame, dim: int, id_col: str = "line_no", restarts: int = DEFAULT_RESTARTS, tol: float = DEFAULT_TOL) -> DataFrame:
    """Two clusters of all points: per side its final centre, size and SSE."""
    pts = points.select(F.col(id_col).cast("long").alias("_id"), "vector").persist(StorageLevel.MEMORY_AND_DISK)
    fit = two_means_fit(pts, dim, restarts, tol)
    pts.unpersist()
    spark = points.sparkSession
    if fit.centres is None:
        return spark.createDataFrame([], TWO_MEANS_SCHEMA)
    rows = [(s, [float(x) for x in fit.centres[s]], fit.sides[s].n, fit.sides[s].sse) for s in (0, 1)]
    return spark.createDataFrame(rows, TWO_MEANS_SCHEMA)


# ---------------------------------------------------------------------------
# Largest-first divisive clustering.

NODE_SCHEMA = StructType(
    [
        StructField("node_id", LongType(), False),
        StructField("parent_id", LongType(), True),
        StructField("depth", IntegerType(), False),
        StructField("size", LongType(), False),
        StructField("center", ArrayType(DoubleType()), True),
        StructField("is_leaf", BooleanType(), False),
    ]
)


SPLIT_SCHEMA = "node_id long, c0 array<double>, c1 array<double>, child0 long, child1 long"


@dataclass
class Node:
    node_id: int
    parent_id: int | None
    depth: int
    size: int
    center: list[float] | None
    sse: float
    is_leaf: bool = True


@dataclass
class Split:
    node_id: int
    c0: list[float]
    c1: list[float]
    child0: int
    child1: int


@dataclass
class Tree:
    nodes: dict[int, Node]
    splits: list[Split]
    labelled: DataFrame

    def labels(self, keep: Sequence[str], out: str = "leaf_id") -> DataFrame:
        """Input rows with the id of their leaf."""
        return self.labelled.select(*keep, F.col("_node").alias(out))

    def members(self, node_id: int | None = None) -> DataFrame:
        """Input rows of one node, by default the largest leaf (ties to the highest id).

        An inner node holds the rows of all leaves below it; an unknown one holds none.
        """
        if node_id is None:
            node_id = max((n for n in self.nodes.values() if n.is_leaf), key=lambda n: (n.size, n.node_id)).node_id
        below = {node_id}
        for n in sorted(self.nodes):  # parents come before their children
            if self.nodes[n].parent_id in below:
                below.add(n)
        return self.labelled.where(F.col("_node").isin(sorted(below))).withColumn("node_id", F.lit(node_id).cast("long"))

    def error_curve(self) -> list[tuple[int, float, float, int]]:
        """After each split: leaves, squared distances to the leaf means, the share they explain, largest leaf."""
        leaves, out = {0}, []
        for split in [None, *self.splits]:
            if split:
                leaves = leaves - {split.node_id} | {split.child0, split.child1}
            sse = math.fsum(self.nodes[n].sse for n in leaves)
            explained = 1 - sse / self.nodes[0].sse if split else 0.0
            out.append((len(leaves), sse, explained, max(self.nodes[n].size for n in leaves)))
        return out

    def split_frame(self, spark) -> DataFrame:
        """The splits as a table that :func:`place_in_tree` applies to any rows."""
        return spark.createDataFrame([(s.node_id, s.c0, s.c1, s.child0, s.child1) for s in self.splits], SPLIT_SCHEMA)

    def node_frame(self, spark) -> DataFrame:
        rows = [(n.node_id, n.parent_id, n.depth, n.size, n.center, n.is_leaf) for n in sorted(self.nodes.values(), key=lambda n: n.node_id)]
        return spark.createDataFrame(rows, NODE_SCHEMA)


def bisect_largest_first(
    points: DataFrame,
    dim: int,
    id_col: str = "line_no",
    n_leaves: int = 8,
    restarts: int = DEFAULT_RESTARTS,
    tol: float = DEFAULT_TOL,
    max_steps: int = MAX_STEPS,
) -> Tree:
    """Split the largest leaf (ties to the highest id) with restarted 2-means until
    there are ``n_leaves`` leaves or no leaf can split.

    Split ``s`` (from 1) makes nodes ``2s-1`` (side 0) and ``2s`` (side 1). A leaf
    with fewer than two distinct vectors is never split.

    A leaf's 2-means fit depends only on its own points, which do not change
    until it is split, so the fits of all leaves that may still be split are
    computed together, in the same jobs, whenever the next leaf to split has no
    fit yet. Splits are then applied in largest-first order from the stored
    fits. The fits read cached blocks of vectors, divided by node before each round; the
    input rows get their leaf in ``_node`` at the end.
    """
    labelled = checkpoint_and_cache(points.withColumn("_id", F.col(id_col).cast("long")))
    grid = SumGrid.of(labelled)
    blocks = kmeans.pack(labelled.withColumn("_g", F.lit(0).cast("long")), dim, range(restarts))
    center, error = None, 0.0
    if grid.rows:
        # With two equal centres, all points are on the second side.
        whole = lambda c: kmeans.side_stats(blocks, {0: [(c, c)]}, dim, grid, errors=True)[0][0][1]
        center = whole([0.0] * dim).mean
        error = whole(center).sse
    nodes = {0: Node(0, None, 0, grid.rows, center, error)}
    splits: list[Split] = []
    pending: list[Split] = []
    fits: dict[int, TwoMeansResult] = {}
    blocked: set[int] = set()
    generation = 0
    while sum(1 for n in nodes.values() if n.is_leaf) < n_leaves:
        candidates = sorted((n for n in nodes.values() if n.is_leaf and n.node_id not in blocked and n.size > 1), key=lambda n: (-n.size, -n.node_id))
        if not candidates:
            break
        target = candidates[0]
        if target.node_id not in fits:
            if pending:
                generation += 1
                blocks = _divide(blocks, pending, generation)
            pending = []
            remaining = n_leaves - sum(1 for n in nodes.values() if n.is_leaf)
            to_fit = [n.node_id for n in candidates if n.node_id not in fits][: max(1, remaining)]
            fits.update(two_means_fit_many(blocks, to_fit, dim, grid, restarts, tol, max_steps))
            continue
        fit = fits.pop(target.node_id)
        if fit.centres is None:
            blocked.add(target.node_id)
            continue
        s = len(splits) + 1
        a, b = 2 * s - 1, 2 * s
        split = Split(target.node_id, fit.centres[0], fit.centres[1], a, b)
        splits.append(split)
        pending.append(split)
        target.is_leaf = False
        for child, side in ((a, 0), (b, 1)):
            st = fit.sides[side]
            # The fit measures distances to its centres; the members' mean is nearer by this much.
            error = max(0.0, st.sse - st.n * sq_dist_py(st.mean, fit.centres[side])) if st.n else 0.0
            nodes[child] = Node(child, target.node_id, target.depth + 1, st.n, st.mean, error)
    blocks.unpersist()
    return Tree(nodes, splits, labelled.withColumn("_node", _leaf({s.node_id: s for s in splits}, dim)))


def place_in_tree(points: DataFrame, splits: DataFrame, dim: int, out: str = "leaf_id") -> DataFrame:
    """Add the leaf that each ``vector`` reaches in a fitted tree, stored by ``Tree.split_frame``.

    At every split a vector goes to the nearer centre, a tie to the second. The rows need
    not be those that the tree was fitted on; without splits all are in node 0. The table
    has one row less than the tree has leaves, so every task gets all splits.
    """
    return points.withColumn(out, _leaf({r.node_id: r for r in splits.collect()}, dim))


def _leaf(splits: dict[int, Split | Row], dim: int) -> Column:
    """The leaf that ``vector`` reaches."""
    rules = {n: ((s.c0, s.c1), (s.child0, s.child1)) for n, s in splits.items()}
    if not rules:
        return F.lit(0).cast("long")

    @F.arrow_udf("long")
    def reached(vectors: pa.Array) -> pa.Array:
        columns = vector_columns(vectors, dim)
        leaf = np.zeros(len(vectors), np.int64)
        for node, (pair, children) in sorted(rules.items()):  # parents come before their children
            at = np.flatnonzero(leaf == node)
            leaf[at] = np.where(nearer_first(columns[:, at], *pair), *children)
        return pa.array(leaf)

    return reached("vector")


CHECKPOINT_EVERY = 8


def _divide(blocks: RDD[kmeans.Block], splits: Sequence[Split], generation: int) -> RDD[kmeans.Block]:
    """Move the points of each split node to the child of its nearer centre.

    Each generation is cached and the previous cache released. An executor loss
    repeats the few divisions since the last checkpoint; every ``CHECKPOINT_EVERY``
    generations the blocks go to the shared folder to keep these few.
    """
    fresh = kmeans.divide(blocks, {s.node_id: ((s.c0, s.c1), (s.child0, s.child1)) for s in splits})
    if generation % CHECKPOINT_EVERY == 0:
        fresh.checkpoint()
    fresh.count()
    blocks.unpersist()
    return fresh


# ---------------------------------------------------------------------------
# Level-wise recursive splitting with pluggable rules.

class Splitter:
    """A rule that divides every node of a level in two.

    ``fit`` sees the labelled points (``node_id``, ``_id``, ``vector``) and returns
    a small frame with one row per node to split: ``node_id`` plus the rule's
    parameters. ``route`` is a column giving 0 or 1 for a point joined with its
    node's parameters. Nodes absent from ``fit``'s result stay leaves.
    """

    def fit(self, labelled: DataFrame, level: int) -> DataFrame:
        raise NotImplementedError

    def route(self) -> Column:
        raise NotImplementedError


class TwoMeansSplitter(Splitter):
    """Per node: two distinct seeded starting centres, then Lloyd steps."""

    def __init__(self, dim: int, max_steps: int, tol: float | None = None, seed: int = 0):
        self.dim, self.max_steps, self.tol, self.seed = dim, max_steps, tol, seed

    def fit(self, labelled: DataFrame, level: int) -> DataFrame:
        blocks = kmeans.pack(labelled.select(F.col("node_id").alias("_g"), "_id", "vector"), self.dim, [self.seed])
        final = kmeans.lloyd(blocks, kmeans.seed_pairs(blocks), self.dim, SumGrid.of(labelled), self.max_steps, self.tol)
        blocks.unpersist()
        return kmeans.centres_frame(labelled.sparkSession, {g: runs[0] for g, runs in final.items()}).withColumnRenamed("_g", "node_id")

    def route(self) -> Column:
        return kmeans.routed_side("vector", self.dim)


class MedianSplitter(Splitter):
    """Per node: cut the dimension with the widest range at its approximate median
    (at the midpoint when more than half the values equal the minimum), like a
    k-d tree."""

    def __init__(self, dim: int, accuracy: int = 10000):
        self.dim, self.accuracy = dim, accuracy

    def fit(self, labelled: DataFrame, level: int) -> DataFrame:
        v = F.col("vector")
        spans = labelled.groupBy("node_id").agg(*[(F.max(v[i]) - F.min(v[i])).alias(f"w{i}") for i in range(self.dim)])
        widths = F.array(*[F.struct(F.col(f"w{i}").alias("w"), F.lit(-i).alias("neg_i")) for i in range(self.dim)])
        axes = spans.select("node_id", F.array_max(widths).alias("_best")).select(
            "node_id", (-F.col("_best.neg_i")).alias("_axis"), F.col("_best.w").alias("_w")
        ).filter(F.col("_w") > 0)
        on_axis = labelled.join(F.broadcast(axes), "node_id").select("node_id", "_axis", F.get(v, F.col("_axis")).alias("_x"))
        cuts = on_axis.groupBy("node_id", "_axis").agg(
            F.percentile_approx("_x", 0.5, self.accuracy).alias("_med"), F.min("_x").alias("_lo"), F.max("_x").alias("_hi")
        )
        cut = F.when(F.col("_med") > F.col("_lo"), F.col("_med")).otherwise((F.col("_lo") + F.col("_hi")) / 2)
        # One row per node, read once to count the splits and once to apply them.
        return reliable_checkpoint(cuts.select("node_id", "_axis", cut.alias("_cut")))

    def route(self) -> Column:
        return F.when(F.get(F.col("vector"), F.col("_axis")) < F.col("_cut"), F.lit(0)).otherwise(F.lit(1))


def hierarchical_split(points: DataFrame, splitter: Splitter, levels: int, id_col: str = "line_no", keep: Sequence[str] = ("line_no",)) -> DataFrame:
    """Recursively divide the points: ``levels`` rounds, each splitting every node
    the splitter fits; node ``k``'s children are ``2k+1`` and ``2k+2``.

    Each level's labelled points are checkpointed to the shared folder and
    cached for the level's fitting jobs, so the lineage stays short and an
    executor loss recomputes at most one level; the previous level's cache is
    released as soon as the next level exists. Returns ``keep`` columns, ``node_id``
    (the leaf) and ``depth``.
    """
    cols = [c for c in dict.fromkeys([*keep, id_col]) if c != "vector"]
    labelled = points.select(*cols, "vector").withColumn("_id", F.col(id_col).cast("long"))
    labelled = labelled.withColumn("node_id", F.lit(0).cast("long")).withColumn("depth", F.lit(0))
    labelled = checkpoint_and_cache(labelled)
    for level in range(levels):
        params = splitter.fit(labelled, level)
        param_cols = [c for c in params.columns if c != "node_id"]
        n_params = params.count()
        if n_params == 0:
            break
        joined = labelled.join(F.broadcast(params.withColumn("_split", F.lit(True))), "node_id", "left")
        splits = F.col("_split").isNotNull()
        child = 2 * F.col("node_id") + 1 + splitter.route().cast("long")
        nxt = joined.select(
            *[c for c in labelled.columns if c not in ("node_id", "depth")],
            F.when(splits, child).otherwise(F.col("node_id")).alias("node_id"),
            F.when(splits, F.col("depth") + 1).otherwise(F.col("depth")).alias("depth"),
        )
        labelled = checkpoint_and_cache(nxt.drop(*param_cols, "_split"), previous=labelled)
    return labelled.select(*keep, "node_id", "depth")


def heap_node_table(labelled: DataFrame, dim: int, leaf_col: str = "node_id", depth_col: str = "depth") -> DataFrame:
    """Node table of a tree numbered like a heap (children of ``k`` are ``2k+1``
    and ``2k+2``), from the leaf and depth of every point alone.

    A leaf ``k`` at depth ``d`` has its ancestor at depth ``j`` at
    ``((k + 1) >> (d - j)) - 1``, so each point is exploded into its path and
    one grouped aggregate gives every node's size, centre (exact mean), depth,
    parent and leaf flag. Columns as in the largest-first node table.
    """
    path = F.expr(f"transform(sequence(0, {depth_col}), j -> shiftright({leaf_col} + 1, {depth_col} - j) - 1)")
    on_path = labelled.select("vector", F.col(leaf_col).alias("_leaf"), F.explode(path).alias("node_id"))
    grid = SumGrid.of(labelled)
    nodes = on_path.groupBy("node_id").agg(
        F.count(F.lit(1)).alias("size"),
        F.max(F.col("node_id") == F.col("_leaf")).alias("is_leaf"),
        *[grid.sum(f"vector[{i}]").alias(f"_s{i}") for i in range(dim)],
    )
    depth = F.floor(F.log2(F.col("node_id") + 1)).cast("int")
    centre = F.array(*[(F.col(f"_s{i}") / F.col("size")).cast("double") for i in range(dim)])
    return nodes.select(
        F.col("node_id").cast("long"),
        F.when(F.col("node_id") > 0, F.floor((F.col("node_id") - 1) / 2)).cast("long").alias("parent_id"),
        depth.alias("depth"),
        F.col("size").cast("long"),
        centre.alias("center"),
        "is_leaf",
    )


def leaf_sizes(labelled: DataFrame, leaf_col: str = "node_id") -> DataFrame:
    return labelled.groupBy(leaf_col).agg(F.count(F.lit(1)).alias("size"))


def split_audit(inputs: DataFrame, assigned: DataFrame, leaf_col: str = "leaf_id") -> DataFrame:
    """One row checking that the leaf sizes add up to the input count."""
    inp = inputs.agg(F.count(F.lit(1)).alias("input_rows"), F.count_distinct("vector").alias("distinct_vectors"))
    sizes = assigned.groupBy(leaf_col).agg(F.count(F.lit(1)).alias("_n"))
    leaves = sizes.agg(
        F.count(F.lit(1)).alias("n_leaves"), F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("leaf_size_total")
    )
    rows = assigned.agg(F.count(F.lit(1)).alias("assigned_rows"))
    joined = inp.crossJoin(rows).crossJoin(leaves)
    ok = (F.col("input_rows") == F.col("assigned_rows")) & (F.col("assigned_rows") == F.col("leaf_size_total"))
    return joined.select("input_rows", "distinct_vectors", "assigned_rows", "n_leaves", "leaf_size_total", ok.alias("ok"))


# ---------------------------------------------------------------------------
# Library k-means.

def two_means_mllib(points: DataFrame, max_iter: int = 20, seed: int = 0, id_col: str = "line_no", n_init: int = 5) -> DataFrame:
    """Spark ML ``KMeans`` with k = 2, the best of ``n_init`` fits.

    ``KMeans`` has no multiple-start option, and one k-means|| start can settle in
    a poor local optimum, so fits with seeds ``seed .. seed + n_init - 1`` run
    on the cached features and the one with the lowest training cost labels the
    points. Input with one distinct vector gets label 0 for every row.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    feats = points.select(id_col, array_to_vector("vector").alias("features")).persist(StorageLevel.MEMORY_AND_DISK)
    if points.select("vector").distinct().limit(2).count() < 2:
        return feats.select(id_col, F.lit(0).alias("prediction"))
    models = [KMeans(k=2, maxIter=max_iter, seed=seed + i, featuresCol="features").fit(feats) for i in range(n_init)]
    best = min(models, key=lambda m: m.summary.trainingCost)
    return best.transform(feats).select(id_col, F.col("prediction").cast("int"))
