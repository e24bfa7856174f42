"""Mixing sources to target shares by Poisson replication.

Each document is repeated a Poisson-distributed number of times whose mean is its
source's target repetition rate. The number is the inverse of the distribution at a
uniform value hashed from the document, so a run can be repeated exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arbora.session import read_table


def poisson_ends(rate: Column) -> Column:
    """Cumulated probabilities of 0, 1, 2, ... up to far in the tail of the distribution.

    Rates above 500 are cut into equal parts of at most 500 by the caller.
    """
    far = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    first = F.struct(F.exp(-rate).alias("p"), F.array(F.exp(-rate)).alias("ends"))
    return F.aggregate(
        F.sequence(F.lit(1), far),
        first,
        lambda acc, k: F.struct(
            (acc["p"] * rate / k).alias("p"),
            F.concat(acc["ends"], F.array(F.element_at(acc["ends"], -1) + acc["p"] * rate / k)).alias("ends"),
        ),
        lambda acc: acc["ends"],
    )


def uniform(*parts: Column | str) -> Column:
    """A value in [0, 1) hashed from the given columns."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") / F.lit(float(1 << 53))


def mix_sources(docs: DataFrame, temperature: float = 0.7, weights: dict[str, float] | None = None, size: float = 1.0, seed: int = 1) -> DataFrame:
    """Repeat or leave out documents so that sources have their target shares of the text.

    ``weights`` gives target shares by ``source``; sources that it lacks get none. By
    default a source's share is its UTF-8 bytes to the power ``temperature``, which lifts
    small sources. The result holds about ``size`` times the bytes of the input, in
    globally shuffled order, with ``copy`` (from 0) telling repetitions apart; a column of
    that name is replaced. A null source is a source of its own, null and empty texts
    count one byte, and wholly identical rows share one draw. An empty table stays empty.
    """
    docs = docs.drop("copy")
    kept = docs.columns
    inner = docs.toDF(*(f"c{k}" for k in range(len(kept))))
    text, source = (F.col(f"c{kept.index(c)}") for c in ("text", "source"))
    inner = inner.withColumn("_source", F.coalesce(F.concat(F.lit("="), source), F.lit("")))
    have = inner.groupBy("_source").agg(F.sum(F.greatest(F.coalesce(F.octet_length(text), F.lit(0)), F.lit(1))).cast("double").alias("_bytes"))
    if weights is None:
        have = have.withColumn("_weight", F.pow("_bytes", F.lit(temperature)))
    else:
        given = docs.sparkSession.createDataFrame([(f"={k}", float(w)) for k, w in weights.items()], "_source string, _weight double")
        have = have.join(given, "_source", "left").fillna(0.0, ["_weight"])
    total, weight = have.agg(F.sum("_bytes"), F.sum("_weight")).first()
    rates = (
        have.withColumn("_rate", F.lit(size * (total or 0.0) / (weight or 1.0)) * F.col("_weight") / F.col("_bytes"))
        .withColumn("_parts", F.greatest(F.ceil(F.col("_rate") / 500), F.lit(1)).cast("int"))
        .withColumn("_ends", poisson_ends(F.col("_rate") / F.col("_parts")))
        .select("_source", "_parts", "_ends")
    )
    hashed = F.xxhash64(*inner.columns, F.lit(seed))
    count = F.aggregate(
        F.sequence(F.lit(1), F.col("_parts")),
        F.lit(0),
        lambda n, part: n + F.size(F.filter("_ends", lambda end: end <= uniform("_hash", part))),
    )
    mixed = (
        inner.withColumn("_hash", hashed)
        .join(rates, "_source")
        .withColumn("_n", count)
        .where("_n > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
        .withColumn("_order", F.xxhash64("_hash", "copy", F.lit(seed)))
    )
    shuffled = mixed.repartition("_order").sortWithinPartitions("_order")
    return shuffled.select(*(F.col(f"c{k}").alias(c) for k, c in enumerate(kept)), "copy")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, mixed so that large sources weigh less than their size."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
