"""Nested queries: for each outer row, a map, filter or reduce over a whole inner
dataset.

Where each result row holds values of all inner rows, the inner side is folded into one
row with an ordered array, which every outer row reads through higher-order array
functions: the outer side streams through without a shuffle, and no pair rows exist
before the result. The inner side must therefore fit in a row, as the results must.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arbora.session import reliable_checkpoint

MIN_LENGTH = 3

Combine = Callable[[Column, Column], Column]


def nested_map(
    outer: DataFrame,
    inner: DataFrame,
    outer_cols: list[str],
    outer_value: str,
    inner_order: str,
    inner_value: str,
    combine: Combine,
    keep: Callable[[Column], Column] | None = None,
    out: str = "joined",
) -> DataFrame:
    """For each outer row, the array of ``combine(outer_value, inner_value)`` over all
    inner rows in ascending ``inner_order``, optionally filtered by ``keep``.

    Equal outer rows stay separate rows; an outer row with no kept value gets an
    empty array, never null.
    """
    packed = inner.agg(
        F.sort_array(F.collect_list(F.struct(F.col(inner_order).alias("o"), F.col(inner_value).alias("v")))).alias("_inner")
    )
    mapped = F.transform(F.col("_inner"), lambda x: combine(F.col(outer_value), x["v"]))
    if keep is not None:
        mapped = F.filter(mapped, keep)
    return outer.join(packed, how="cross").select(*outer_cols, mapped.alias(out))


def concat(o: Column, v: Column) -> Column:
    return F.concat(o, v)


def longer_than(min_length: int = MIN_LENGTH) -> Callable[[Column], Column]:
    return lambda s: F.length(s) > min_length


def first_element(arrays: DataFrame, outer_cols: list[str], array_col: str, out: str) -> DataFrame:
    """The first element of each array, or null for an empty one."""
    return arrays.select(*outer_cols, F.get(F.col(array_col), 0).alias(out))


def length_sum(outer: DataFrame, inner: DataFrame, outer_cols: list[str], outer_line: str, inner_line: str) -> DataFrame:
    """``total`` = sum over inner rows of ``len(outer) + len(inner)``, in code points.

    The sum separates into ``n_inner * len(outer) + sum(len(inner))``, so the inner
    side is reduced to one row of two numbers and no pairs are formed. An empty
    inner side gives null.
    """
    stats = inner.agg(F.count(F.lit(1)).alias("_n"), F.sum(F.length(inner_line).cast("long")).alias("_len"))
    total = F.when(F.col("_n") > 0, F.col("_n") * F.length(F.col(outer_line)).cast("long") + F.col("_len"))
    return outer.join(F.broadcast(stats), how="cross").select(*outer_cols, total.cast("long").alias("total"))


def aggregate_pairs(outer: DataFrame, inner: DataFrame, key: list[str], value: Column, condition: Column, reductions: dict[str, Column]) -> DataFrame:
    """Reduce ``value`` over the inner rows that meet ``condition``, for each outer row.

    ``value`` and ``condition`` may mix columns of both sides, whose names must differ;
    ``reductions`` are named aggregates of the column ``value``. ``key`` tells outer rows
    apart. An outer row without such inner rows stays and reduces a single null. Spark sends
    the whole inner side to every task, so it must be small; for thresholds on a large one
    use :func:`aggregate_above`. Pairs are reduced in the task that forms them, so only one row per outer row is shuffled.
    """
    pairs = outer.join(inner.withColumn("_met", F.lit(True)), condition, "left")
    values = pairs.select(*key, F.when(F.col("_met"), value).alias("value"))
    return values.groupBy(*key).agg(*[r.alias(name) for name, r in reductions.items()])


def aggregate_above(outer: DataFrame, inner: DataFrame, bound: str, at: str, value: str) -> DataFrame:
    """Add ``n``, ``total``, ``smallest`` and ``largest`` of ``value`` over the inner rows whose ``at`` exceeds each outer row's ``bound``.

    The result of :func:`aggregate_pairs` for a condition of this form, without its pairs,
    so both sides may be large. Inner rows and distinct bounds are sorted together from
    high to low and dealt out in ranges. Each task keeps running results over its range,
    and a table of one row per task adds those of the ranges before. ``n`` is 0 and the
    others are null where no inner row is above, or the bound is null; inner rows with a
    null ``at`` are above none. Columns of these four names are replaced.
    """
    results = ["n", "total", "smallest", "largest"]
    outer, spark = outer.drop(*results), outer.sparkSession
    points = inner.where(F.col(at).isNotNull()).select(F.col(at).alias("at"), F.lit(False).alias("asks"), F.col(value).alias("value"))
    bounds = outer.select(F.col(bound).alias("at")).dropna().distinct().select("at", F.lit(True).alias("asks"), F.lit(None).cast(inner.schema[value].dataType).alias("value"))
    # A bound stands before the inner rows that equal it.
    order = [F.desc("at"), F.desc("asks")]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = reliable_checkpoint(points.union(bounds).repartitionByRange(tasks, *order).withColumn("task", F.spark_partition_id()))

    count = F.count(F.when(~F.col("asks"), F.lit(1)))
    so_far = dict(zip(results, (count, F.sum("value"), F.min("value"), F.max("value"))))
    within = Window.partitionBy("task").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = dealt.withColumns({c: r.over(within) for c, r in so_far.items()}).where("asks")
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    merge = dict(zip(results, (F.sum, F.sum, F.min, F.max)))
    ranges = dealt.groupBy("task").agg(*(r.alias(c) for c, r in so_far.items()))
    earlier = ranges.select("task", *(merge[c](c).over(before).alias(f"_{c}") for c in results))

    joined = running.join(earlier, "task")
    both = {
        "n": F.col("n") + F.coalesce("_n", F.lit(0)),
        "total": F.coalesce(F.col("total") + F.col("_total"), "total", "_total"),
        "smallest": F.least("smallest", "_smallest"),
        "largest": F.greatest("largest", "_largest"),
    }
    found = joined.select(F.col("at").alias("_bound"), *(c.alias(name) for name, c in both.items()))
    return outer.join(found, outer[bound] == found["_bound"], "left").drop("_bound").fillna(0, ["n"])
