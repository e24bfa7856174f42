"""Connected components of an edge table, by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbora.session import reliable_checkpoint


def _with_least(pairs: DataFrame) -> DataFrame:
    """Attach to each pair ``(node, other)`` the least id among the node and its others."""
    least = pairs.groupBy("node").agg(F.min("other").alias("low"))
    return pairs.join(least, "node").withColumn("low", F.least("low", "node"))


def components(edges: DataFrame) -> DataFrame:
    """The least reachable id of every id in ``edges(a, b)``: columns ``id``, ``component``.

    Alternates two steps until nothing changes: link each node's larger neighbours to
    its least neighbour, then its smaller ones. Nodes with very many neighbours cost a
    grouped minimum and a join, which Spark combines before the shuffle and splits when
    skewed. Each step's edges go to the shared checkpoint folder. Null ids and
    self-links are ignored; an empty table gives an empty one.
    """
    pairs = edges.dropna().select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    pairs = reliable_checkpoint(pairs.where("high != low").distinct())
    before = None
    while True:
        both = pairs.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            pairs.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        large = _with_least(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other")).where("node != other").distinct()
        small = _with_least(large)
        small = small.select(F.col("other").alias("high"), "low").union(small.select(F.col("node").alias("high"), "low"))
        pairs = reliable_checkpoint(small.where("high != low").distinct())
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low") % 1_000_003)).first()
        if now == before:
            break
        before = now
    stars = pairs.select(F.col("high").alias("id"), F.col("low").alias("component"))
    return stars.union(stars.select(F.col("component").alias("id"), "component").distinct())
