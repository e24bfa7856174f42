"""Nearest neighbours by inner product, from one navigable small-world graph per shard.

A graph has layers: each holds a random quarter of the layer below, and every vector
keeps a few diverse neighbours in each of its layers. Graphs are stored as flat arrays,
one row per shard. Searches descend through the layers of every shard, and the shards'
results are merged. Vectors of a shard have similar lengths, since a much longer one
would leave no digits for the distances between the others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbora.session import read_table, reliable_checkpoint


def _nearest(vectors: np.ndarray, rows: np.ndarray, among: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` vectors of ``among`` nearest to each of ``rows``, nearest first; -1 where there are fewer."""
    out = np.full((len(rows), n), -1, np.int32)
    norms = (vectors[among] ** 2).sum(axis=1)
    for start in range(0, len(rows), 512):
        block = rows[start : start + 512]
        far = norms - 2 * vectors[block] @ vectors[among].T
        far[among == block[:, None]] = np.inf
        k = min(n, len(among) - 1)
        if k > 0:
            best = np.argpartition(far, k - 1, axis=1)[:, :k]
            best = np.take_along_axis(best, np.argsort(np.take_along_axis(far, best, 1), axis=1), 1)
            out[start : start + 512, :k] = np.where(np.isinf(np.take_along_axis(far, best, 1)), -1, among[best])
    return out


def _diverse(vectors: np.ndarray, rows: np.ndarray, candidates: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` candidates each, passing over those nearer to a chosen one than to the row; spare places take the passed-over."""
    out = np.full((len(rows), n), -1, np.int32)
    for k, (row, near) in enumerate(zip(rows, candidates)):
        near = near[near >= 0]
        if not len(near):
            continue
        points = vectors[near]
        own = ((points - vectors[row]) ** 2).sum(axis=1)
        square = (points**2).sum(axis=1)
        between = square[:, None] + square - 2 * points @ points.T
        open_, chosen = np.ones(len(near), bool), []
        while len(chosen) < n and open_.any():
            best = int(np.argmax(open_))
            chosen.append(best)
            open_ &= between[best] >= own
            open_[best] = False
        spare = [x for x in range(len(near)) if x not in set(chosen)][: n - len(chosen)]
        out[k, : len(chosen) + len(spare)] = near[chosen + spare]
    return out


def build_graph(vectors: np.ndarray, links: int = 16, pool: int = 48, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Flat neighbour array ``[layer, vector, place]`` (-1: none) and the number of layers of each vector.

    Vectors are extended so that the smallest distance to a query is its largest inner
    product. Half of the places of a vector hold its own choice, half others' links to it.
    """
    n = len(vectors)
    levels = np.minimum(1 + np.floor(-np.log(1 - np.random.default_rng(seed).random(n)) / np.log(4)).astype(int), 12)
    while levels.max() > 1 and (levels == levels.max()).sum() < 4:
        levels = np.minimum(levels, levels.max() - 1)
    graph = np.full((levels.max(), n, 2 * links), -1, np.int32)
    for layer in range(levels.max()):
        rows = np.flatnonzero(levels > layer)
        near = _nearest(vectors, rows, rows, pool)
        if layer + 1 < levels.max():  # a few far links from the layer above
            near = np.hstack([near, _nearest(vectors, rows, np.flatnonzero(levels > layer + 1), links // 2)])
        own = _diverse(vectors, rows, near, links)
        graph[layer, rows, :links] = own
        back, place = own.ravel(), np.tile(np.arange(links), len(rows))
        order = np.lexsort((place, back))
        order = order[back[order] >= 0]
        to = back[order]
        rank = np.arange(len(to)) - np.searchsorted(to, to)
        fits = rank < links
        graph[layer, to[fits], links + rank[fits]] = np.repeat(rows, links)[order][fits]
    return graph, levels


def search_graph(vectors: np.ndarray, graph: np.ndarray, levels: np.ndarray, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest vectors found for each query, nearest first, with their squared distances (less the query's norm)."""
    n, q = len(vectors), len(queries)
    norms = (vectors**2).sum(axis=1)
    far = lambda ids: norms[ids] - 2 * np.einsum("qd,qkd->qk", queries, vectors[ids])
    at = np.full((q, 1), int(np.argmax(levels)))
    for layer in range(graph.shape[0] - 1, -1, -1):
        beam = width if layer == 0 else 4
        ids = np.concatenate([at, np.full((q, max(0, beam - at.shape[1])), -1)], axis=1)
        dist = np.where(ids >= 0, far(np.maximum(ids, 0)), np.inf)
        seen = np.zeros((q, n + 1), bool)
        np.put_along_axis(seen, np.where(ids >= 0, ids, n), True, 1)
        done = ids < 0
        while not done.all():
            pick = np.argmin(np.where(done, np.inf, dist), axis=1)
            active = np.flatnonzero(~done.all(axis=1))
            pick = pick[active]
            done[active, pick] = True
            near = graph[layer, ids[active, pick]]
            near = np.where(seen[active[:, None], near], -1, near)
            near.sort(axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            seen[active[:, None], near] = True
            d = norms[near] - 2 * np.einsum("qd,qkd->qk", queries[active], vectors[near])
            d = np.where(near >= 0, d, np.inf)
            all_ids, all_d = np.hstack([ids[active], near]), np.hstack([dist[active], d])
            all_done = np.hstack([done[active], near < 0])
            best = np.argpartition(all_d, beam - 1, axis=1)[:, :beam]
            ids[active], dist[active], done[active] = (np.take_along_axis(x, best, 1) for x in (all_ids, all_d, all_done))
        order = np.argsort(dist, axis=1)
        at, dist = np.take_along_axis(ids, order, 1), np.take_along_axis(dist, order, 1)
    return at, dist


def valid_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the rows whose vector is neither null, empty nor zero and has finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = rows.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    return vectors.where("vec_id is not null and embedding is not null").where(F.coalesce(finite, F.lit(False)) & F.exists("embedding", lambda x: x != 0))


def norm_band(embedding: str = "embedding") -> Column:
    """Number of the band of vector norms, each four times as wide as the one below; norm 1 lies in the middle of band 0."""
    square = F.aggregate(embedding, F.lit(0.0), lambda total, x: total + x * x)
    return F.round(F.log2(F.greatest(F.least(square, F.lit(1e308)), F.lit(1e-307))) / 4).cast("int")


def nearest_vectors(rows: DataFrame, queries: DataFrame, k: int = 20, shard_vectors: int = 8192, width: int = 160, query_block: int = 512) -> DataFrame:
    """The ``k`` largest inner products found for each query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    ``rows`` and ``queries`` have ``vec_id`` and ``embedding``; a query is no candidate of its
    own. Equal vectors stand in the graph once and give their smallest ids first, so large
    groups of copies neither fill a neighbourhood nor lose a result. Ties go to the smaller
    id. Vectors that are null, zero or not finite take no part, nor do vectors of another
    length than the query; of rows with one id and vector, one counts.
    """
    vectors = valid_vectors(rows).distinct()
    asked = valid_vectors(queries).distinct()
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = vectors.withColumn("_n", F.row_number().over(copies)).where(F.col("_n") <= k + 1)
    distinct = reliable_checkpoint(distinct.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    distinct = distinct.withColumns({"length": F.size("embedding"), "band": norm_band()})
    sizes = distinct.groupBy("length", "band").agg(F.ceil(F.count("*") / shard_vectors).cast("int").alias("shards"))
    shard = F.pmod(F.xxhash64("embedding"), F.col("shards")).cast("int")
    sharded = distinct.join(sizes, ["length", "band"]).withColumn("shard", shard)

    def build(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("embedding", key=lambda c: c.map(tuple))
        points = np.stack(part.embedding.to_numpy())
        norms = (points**2).sum(axis=1)
        wide = np.hstack([points / np.sqrt(norms.max()), np.sqrt(1 - norms / norms.max())[:, None]]).astype(np.float32)
        graph, levels = build_graph(wide)
        ids = np.concatenate(part.ids.to_numpy())
        return pd.DataFrame(
            [[*(int(part[c].iloc[0]) for c in ("length", "band", "shard")), points.tobytes(), wide.tobytes(), graph.tobytes(), levels.tobytes(), ids.tobytes(), np.cumsum([0, *map(len, part.ids)]).tobytes()]],
            columns=["length", "band", "shard", "points", "wide", "graph", "levels", "ids", "ends"],
        )

    binary = ", ".join(f"{c} binary" for c in ("points", "wide", "graph", "levels", "ids", "ends"))
    index = reliable_checkpoint(sharded.groupBy("length", "band", "shard").applyInPandas(build, f"length int, band int, shard int, {binary}"))
    blocks = asked.withColumn("length", F.size("embedding")).groupBy("length").agg(F.ceil(F.count("*") / query_block).cast("int").alias("blocks"))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    stored = index.join(blocks.toDF("length", "every_block"), "length").withColumn("block", each("every_block")).drop("every_block")
    wanted = (
        asked.withColumn("length", F.size("embedding")).join(blocks, "length").withColumn("block", F.pmod(F.xxhash64("vec_id", "embedding"), F.col("blocks")).cast("int"))
        .join(sizes, "length").withColumn("shard", each("shards"))
        .select("length", "band", "shard", "block", "vec_id", "embedding")
    )

    def search(graph: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if graph.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        g, length = graph.iloc[0], int(graph.length.iloc[0])
        points = np.frombuffer(g.points).reshape(-1, length)
        wide, levels = np.frombuffer(g.wide, np.float32).reshape(len(points), -1), np.frombuffer(g.levels, np.int64)
        ids, ends = np.frombuffer(g.ids, np.int64), np.frombuffer(g.ends, np.int64)
        exact = np.stack(block.embedding.to_numpy())
        unit = exact / np.linalg.norm(exact, axis=1, keepdims=True)
        asked = np.hstack([unit, np.zeros((len(exact), 1))]).astype(np.float32)
        near, _ = search_graph(wide, np.frombuffer(g.graph, np.int32).reshape(levels.max(), len(points), -1), levels, asked, width)
        out = []
        for query, point, found in zip(block.vec_id, exact, near):
            found = found[found >= 0]
            scores = (points[found] * point).sum(axis=1)
            held = ends[found + 1] - ends[found]
            members = np.concatenate([ids[ends[f] : ends[f + 1]] for f in found])
            scores = np.repeat(scores, held)
            order = np.lexsort((members, -scores))
            order = order[members[order] != query][:k]
            out.append(pd.DataFrame({"query_id": query, "vec_id": members[order], "score": scores[order]}))
        return pd.concat(out)

    found = stored.groupBy("length", "band", "shard", "block").cogroup(wanted.groupBy("length", "band", "shard", "block")).applyInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    merged = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best))
    return merged.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of all vectors for every twentieth id."""
    rows = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(rows, rows.where("vec_id % 20 = 0"))
