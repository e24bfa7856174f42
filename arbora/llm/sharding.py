"""Uniform shuffle of a table into shards whose row counts differ by one at most.

A communication matrix holds how many rows each input partition sends to each shard.
Its rows are drawn from the multivariate hypergeometric distribution, so the counts
are those of a uniformly random assignment with the shard sizes given in advance.
Each partition is permuted, deals its rows out by its counts, and each shard is
permuted again.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbora.session import read_table, reliable_checkpoint

_ROW = (1 << 33) - 1


def communication_matrix(rows: list[int], n_shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard, for the partitions' row counts."""
    rng = np.random.default_rng(seed)
    total = sum(rows)
    left = np.full(n_shards, total // n_shards)
    left[: total % n_shards] += 1
    sent = np.zeros((len(rows), n_shards), np.int64)
    for k, n in enumerate(rows):
        sent[k] = rng.multivariate_hypergeometric(left, n, method="marginals")
        left -= sent[k]
    return sent


def shuffle_into_shards(rows: DataFrame, n_shards: int = 24, seed: int = 1, block_rows: int = 20_000) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard) to every row.

    Repeated rows and nulls are rows like any other. Columns named ``shard`` or ``slot``
    are replaced. The rows are first frozen in the shared checkpoint folder, since the
    matrix holds for that partitioning alone. Slots come from blocks of about
    ``block_rows`` rows, so no task has to order a whole shard.
    """
    rows = rows.drop("shard", "slot")
    spark, kept = rows.sparkSession, rows.columns
    inner = [f"c{k}" for k in range(len(kept))]
    frozen = reliable_checkpoint(rows.toDF(*inner)).withColumn("_at", F.monotonically_increasing_id())
    counts = sorted(frozen.groupBy(F.shiftright("_at", 33).alias("p")).count().collect())
    total = sum(n for _, n in counts)
    blocks = max(1, -(-total // (n_shards * block_rows)))
    ends = communication_matrix([n for _, n in counts], n_shards, seed).cumsum(axis=1).tolist()
    matrix = spark.createDataFrame([(p, x) for (p, _), x in zip(counts, ends)], "_part long, _ends array<long>")

    mixed = frozen.withColumn("_key", F.xxhash64("_at", F.lit(seed))).sortWithinPartitions("_key")
    dealt = (
        mixed.withColumn("_rank", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_rank", 33))
        .withColumn("_rank", F.col("_rank").bitwiseAND(F.lit(_ROW)))
        .join(matrix, "_part")
        .withColumn("shard", F.size(F.filter("_ends", lambda end: end <= F.col("_rank"))))
        .withColumn("_order", F.xxhash64("_at", F.lit(seed + 1)))
        .withColumn("_block", F.pmod(F.shiftrightunsigned("_order", 20), F.lit(blocks)))
    )
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "_block").count().select("shard", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("shard", "_block").orderBy("_order", "_at")
    placed = dealt.withColumn("_slot", F.row_number().over(within) - 1).join(starts, ["shard", "_block"])
    return placed.select(*(F.col(c).alias(name) for c, name in zip(inner, kept)), "shard", (F.col("_start") + F.col("_slot")).alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt out to 24 shards of equal row counts, with their sizes and checksums."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(docs, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
