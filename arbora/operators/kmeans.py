"""Grouped two-centre k-means (Lloyd's algorithm) for many groups at once.

Points are packed into blocks first (:func:`pack`): arrays of many vectors of one group,
which every step reads as they are. All groups, and all restarts of a group, advance
together: one aggregation per step that reads each point once. Only centres and counts
(one row per group) travel to the driver, and each step reads only the groups still moving.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbora.functions.vectors import SumGrid, nearer_first, nearer_second_expr, sq_dist_py, squared_distances, vector_columns

#: Two centres.
Pair = tuple[list[float], list[float]]
#: A group, the draw keys of some of its points (one row per seed) and their vectors (one per column).
Block = tuple[int, np.ndarray, np.ndarray]


@dataclass
class SideStats:
    n: int
    mean: list[float] | None
    sse: float | None = None


def _arrays_frame(spark: SparkSession, rows: dict[int, list[list[float]]], names: Sequence[str]) -> DataFrame:
    """One row per group: ``_g`` and named arrays of doubles."""
    columns = [pa.array([r[k] for r in rows.values()], pa.list_(pa.float64())) for k in range(len(names))]
    return spark.createDataFrame(pa.table([pa.array(rows, pa.int64()), *columns], ["_g", *names]))


def centres_frame(spark: SparkSession, centres: dict[int, Pair]) -> DataFrame:
    return _arrays_frame(spark, {g: list(pair) for g, pair in centres.items()}, ["_c0", "_c1"])


def pack(points: DataFrame, dim: int, seeds: Sequence[int] = ()) -> RDD[Block]:
    """Cached blocks of a frame with ``_g`` (group key, long), ``vector`` and, for draws, ``_id``.

    Each point has the key ``hash(seed, id)`` for every seed.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column(0).to_numpy(zero_copy_only=False)
            vectors = vector_columns(batch.column(1), dim)
            keys = np.array([batch.column(2 + k).to_numpy(zero_copy_only=False) for k in range(len(seeds))], np.int64).reshape(len(seeds), len(groups))
            found = np.unique(groups)
            members = [groups == g for g in found]
            parts = [[x[:, m].tobytes() for m in members] for x in (keys, vectors)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), *(pa.array(x, pa.binary()) for x in parts)], ["_g", "keys", "vectors"])

    draws = [F.expr(f"xxhash64({s}L, _id)").alias(f"_key{k}") for k, s in enumerate(seeds)]
    rows = points.select("_g", "vector", *draws).mapInArrow(blocks, "_g long, keys binary, vectors binary").rdd
    n_seeds = len(seeds)

    def block(row) -> Block:
        vectors = np.frombuffer(row[2]).reshape(dim, -1)
        return row[0], np.frombuffer(row[1], np.int64).reshape(n_seeds, vectors.shape[1]), vectors

    return rows.map(block).persist(StorageLevel.MEMORY_AND_DISK)


def divide(blocks: RDD[Block], splits: dict[int, tuple[Pair, tuple[int, int]]]) -> RDD[Block]:
    """Blocks whose points moved on from each split group to the child group of the nearer centre."""

    def parts(block: Block) -> Iterator[Block]:
        group, keys, vectors = block
        if group not in splits:
            yield block
            return
        pair, children = splits[group]
        first = nearer_first(vectors, *pair)
        for child, side in zip(children, (first, ~first)):
            if side.any():
                yield child, keys[:, side], vectors[:, side]

    return blocks.flatMap(parts).persist(StorageLevel.MEMORY_AND_DISK)


#: A point's draw key and vector.
Draw = tuple[int, tuple[float, ...]]


def _first_two(draws: Sequence[Draw]) -> list[Draw]:
    """The draw with the smallest key and the smallest-key one whose vector differs, if any."""
    first = min(draws)
    return [first, *sorted(d for d in draws if d[1] != first[1])[:1]]


def seed_pairs(blocks: RDD[Block], groups: Sequence[int] | None = None) -> dict[int, list[Pair]]:
    """Per group and seed of the blocks, two distinct vectors drawn without replacement.

    The first centre is the point with the smallest key, the second the smallest-key point
    whose vector differs. The draw depends only on seeds and ids, not on partitioning.
    Groups with fewer than two distinct vectors are left out.
    """
    wanted = None if groups is None else set(groups)

    def draw(block: Block) -> tuple[int, list[list[Draw]]]:
        group, keys, vectors = block
        out = []
        for key in keys:
            first = int(np.argmin(key))
            others = np.flatnonzero((vectors != vectors[:, first : first + 1]).any(axis=0))
            places = [first, *([int(others[np.argmin(key[others])])] if len(others) else [])]
            out.append([(int(key[k]), tuple(vectors[:, k].tolist())) for k in places])
        return group, out

    members = blocks.filter(lambda block: wanted is None or block[0] in wanted)
    drawn = members.map(draw).reduceByKey(lambda a, b: [_first_two(x + y) for x, y in zip(a, b)], 1).collect()
    return {g: [(list(a[1]), list(b[1])) for a, b in draws] for g, draws in drawn if all(len(d) == 2 for d in draws)}


def _sums_by_side(vectors: np.ndarray, pairs: np.ndarray, grid: SumGrid, errors: bool) -> np.ndarray:
    """Count and element sums of all vectors (one per column), then of each run's first side.

    ``errors`` adds four sums per run: both parts of the squared distances, each of all
    vectors and of the first side.
    """
    values = np.ones((1 + 2 * len(vectors), vectors.shape[1]))
    values[1::2], values[2::2] = grid.split(vectors)
    sides = np.ones((1 + len(pairs), vectors.shape[1]))
    for side, pair in zip(sides[1:], pairs):
        side[:] = nearer_first(vectors, *pair)
    spread = []
    if errors:
        for side, pair in zip(sides[1:], pairs):
            nearest = np.minimum(*(squared_distances(vectors, centre) for centre in pair))
            spread += [s for part in grid.squared(len(vectors)).split(nearest) for s in (part.sum(), part @ side)]
    return np.concatenate([(sides @ values.T).ravel(), spread])


def side_stats(points: RDD[Block] | DataFrame, runs: dict[int, list[Pair]], dim: int, grid: SumGrid, errors: bool = False) -> dict[int, list[tuple[SideStats, SideStats]]]:
    """Assign every point to the nearer centre of each run of its group; count and mean per side.

    ``points`` are blocks, or a frame to pack. ``errors`` adds the sum of squared distances
    to the centres. Every task sums its own points as arrays. Sums are exact on ``grid``, so
    centres, and with them every later assignment, do not depend on partitioning; the second
    side is the group's total less the first.
    """
    if not runs:
        return {}
    n_runs = len(next(iter(runs.values())))
    centres = {g: np.array(pairs, dtype=float) for g, pairs in runs.items()}

    def add_up(part: Iterator[Block]) -> Iterator[tuple[int, np.ndarray]]:
        totals = {}
        for g, _, vectors in part:
            if g in centres:
                totals[g] = totals.get(g, 0.0) + _sums_by_side(vectors, centres[g], grid, errors)
        return iter(totals.items())

    blocks = pack(points, dim) if isinstance(points, DataFrame) else points
    rows = blocks.mapPartitions(add_up).reduceByKey(np.add, 1).collect()
    width, out = 1 + 2 * dim, {}
    for group, sums in rows:
        row = sums.tolist()
        total, out[group] = row[:width], []
        for k in range(n_runs):
            first = row[width * (k + 1) : width * (k + 2)]
            pair = tuple(_side(s) for s in (first, [a - b for a, b in zip(total, first)]))
            if errors:
                high, high0, low, low0 = row[width * (n_runs + 1) + 4 * k :][:4]
                pair[0].sse, pair[1].sse = high0 + low0, (high - high0) + (low - low0)
            out[group].append(pair)
    return out


def _side(sums: list[float]) -> SideStats:
    n = int(sums[0])
    return SideStats(n, [(a + b) / n for a, b in zip(sums[1::2], sums[2::2])] if n else None)


def lloyd(points: RDD[Block], runs: dict[int, list[Pair]], dim: int, grid: SumGrid, max_steps: int, tol: float | None = None) -> dict[int, list[Pair]]:
    """Run assignment and mean-update steps for all runs of all groups together.

    A run stops once the summed squared movement of its two centres is at most
    ``tol`` (when given) or after ``max_steps`` steps; an empty side keeps its
    centre. Later steps pass over groups whose runs have all stopped.
    """
    centres = {g: list(pairs) for g, pairs in runs.items()}
    moving = {(g, k) for g, pairs in runs.items() for k in range(len(pairs))}
    for _ in range(max_steps):
        if not moving:
            break
        stats = side_stats(points, {g: centres[g] for g in sorted({g for g, _ in moving})}, dim, grid)
        for g, k in sorted(moving):
            old = centres[g][k]
            new = tuple(side.mean if side.n else c for side, c in zip(stats[g][k], old))
            centres[g][k] = new
            if tol is not None and sq_dist_py(old[0], new[0]) + sq_dist_py(old[1], new[1]) <= tol:
                moving.discard((g, k))
    return centres


def routed_side(vector_col: str, dim: int) -> F.Column:
    """Side of a point given joined centre columns ``_c0`` and ``_c1``."""
    return nearer_second_expr(vector_col, "_c0", "_c1", dim)
