"""Basic dataflow over integer bags and text: filter, count, sum, per-bag totals,
redistribution, word counting and the cross product of small inputs."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arbora.functions.text import space_tokens
from arbora.session import reliable_checkpoint

DEFAULT_DIVISOR = 33


def is_multiple(value: Column, divisor: int = DEFAULT_DIVISOR) -> Column:
    """True when ``value`` is not null and divisible by ``divisor`` (0 included)."""
    return value.isNotNull() & (value % divisor == 0)


def filter_multiples(bags: DataFrame, divisor: int = DEFAULT_DIVISOR) -> DataFrame:
    return bags.filter(is_multiple(F.col("value"), divisor))


def materialize(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Persist ``df`` and fill the cache with one pass, as a benchmark warm-up does."""
    df = df.persist(level)
    df.count()
    return df


def multiples_count(bags: DataFrame, divisor: int = DEFAULT_DIVISOR) -> DataFrame:
    return bags.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(is_multiple(F.col("value"), divisor)).alias("n_multiples"),
    )


def bag_sum(bags: DataFrame) -> DataFrame:
    """Exact 64-bit total of the non-null values, never wrapping at 32 bits."""
    return bags.agg(
        F.coalesce(F.sum(F.col("value").cast("long")), F.lit(0)).cast("long").alias("total"),
        F.count("value").alias("n_values"),
        F.count_if(F.col("value").isNull()).alias("n_nulls"),
    )


def dataset_totals(bags: DataFrame) -> DataFrame:
    """Sum and counts of every bag in one grouped job (partial aggregation per task)."""
    return bags.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("value").alias("n_values"),
        F.sum(F.col("value").cast("long")).alias("total"),
    )


def repartition_roundtrip(df: DataFrame, hops: tuple[int, ...] = (8192, 32, 8192)) -> DataFrame:
    """Redistribute rows through each partition count in turn, rows unchanged.

    The optimizer merges adjacent repartitions into the last one. A filter on the
    partition id after each hop (always true, but not removable because it is
    not deterministic) keeps every shuffle in the physical plan.
    """
    out = df
    for n in hops:
        out = out.repartition(n).filter(F.spark_partition_id() >= 0)
    return out


def cross_product_count(bags: DataFrame) -> DataFrame:
    """Pairs in the product of every ordered pair of bags, without forming them.

    Each bag is reduced to its row count first; only the per-bag counts, one row
    per bag, are paired.
    """
    sizes = bags.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n"))
    right = sizes.select(F.col("dataset_id").alias("right_dataset"), F.col("n").alias("n_right"))
    left = sizes.select(F.col("dataset_id").alias("left_dataset"), F.col("n").alias("n_left"))
    return left.join(right, how="cross").select(
        "left_dataset", "right_dataset", (F.col("n_left") * F.col("n_right")).alias("n_pairs")
    )


def tokenize(lines: DataFrame, keys: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """One row per token with its 0-based position, split at single spaces."""
    return lines.select(*keys, F.posexplode(space_tokens(F.col("line"))).alias("pos", "token")).select(
        *keys, F.col("pos").cast("int"), "token"
    )


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of every token; hot tokens are combined map-side before the shuffle."""
    tokens = lines.select(F.explode(space_tokens(F.col("line"))).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_tokens(lines: DataFrame, k: int = 100, tracked: int = 20_000) -> DataFrame:
    """The ``k`` most frequent tokens with their estimated counts, from one pass.

    Each task keeps a frequent-items sketch of at most ``tracked`` tokens, and only the
    sketches are merged. Counts are exact while there are fewer distinct tokens.
    """
    tokens = lines.select(F.explode(space_tokens(F.col("line"))).alias("word"))
    found = tokens.selectExpr(f"inline(approx_top_k(word, {int(k)}, {int(tracked)}))")
    return found.select(F.col("item").alias("word"), F.col("count").cast("double").alias("n_est"))


def group_positions(df: DataFrame, group: str, order: str, out: str = "position") -> DataFrame:
    """0-based rank of each row within its group by ``order`` (unique per group).

    Skew-safe: rows are range-partitioned on ``(group, order)``, so one large
    group spreads over many tasks. Each task numbers its rows locally; a small
    table of per-task, per-group counts gives every task its offset within the
    group.
    """
    n = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ordered = df.repartitionByRange(int(n), group, order).sortWithinPartitions(group, order)
    indexed = ordered.withColumn("_task", F.spark_partition_id()).withColumn("_idx", F.monotonically_increasing_id())
    indexed = reliable_checkpoint(indexed)
    blocks = indexed.groupBy("_task", group).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_idx").alias("_first"))
    before = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_task", group, "_first", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    joined = indexed.join(offsets, ["_task", group])
    rank = F.col("_off") + F.col("_idx") - F.col("_first")
    return joined.withColumn(out, rank).drop("_task", "_idx", "_first", "_off")
