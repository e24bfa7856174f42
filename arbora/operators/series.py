"""Statistics of measurement series: mean and population deviation, warm-up
removal, pooled comparisons of two variants and approximate quantiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WARMUP = 5
REDRAWS_PER_PORTION = 50


def series_stats(series: DataFrame, key: str = "run_id") -> DataFrame:
    return series.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_pop("value").alias("std")
    )


def steady_values(series: DataFrame, warmup: int = DEFAULT_WARMUP, key: str = "run_id") -> DataFrame:
    """Values after the first ``warmup`` positions, only for series longer than ``warmup``.

    Series length is the highest ``seq`` (positions are 1..n), so no window or
    per-series sort is needed.
    """
    lengths = series.groupBy(key).agg(F.max("seq").alias("_len"))
    long_enough = lengths.filter(F.col("_len") > warmup).select(key)
    return series.filter(F.col("seq") > warmup).join(long_enough, key, "left_semi")


def steady_state_stats(series: DataFrame, warmup: int = DEFAULT_WARMUP, key: str = "run_id") -> DataFrame:
    return series_stats(steady_values(series, warmup, key), key)


def variant_comparison(
    values: DataFrame, group: list[str], variant: str, baseline_value, candidate_value, runs_key: str = "run_id"
) -> DataFrame:
    """Per group, pooled statistics of a baseline and a candidate variant and the
    ratio ``mean(baseline) / mean(candidate)`` (null when either side is missing)."""
    out = []
    for label, val in (("default", baseline_value), ("distributed", candidate_value)):
        on = F.col(variant) == F.lit(val)
        out += [
            F.count_distinct(F.when(on, F.col(runs_key))).alias(f"runs_{label}"),
            F.avg(F.when(on, F.col("value"))).alias(f"mean_{label}"),
            F.stddev_pop(F.when(on, F.col("value"))).alias(f"std_{label}"),
        ]
    stats = values.groupBy(*group).agg(*out)
    return stats.withColumn("speedup", F.try_divide(F.col("mean_default"), F.col("mean_distributed")))


def approx_quantiles(values: DataFrame, group: list[str], accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median and 95th percentile per group
    (rank error at most ``1 / accuracy`` of the group size)."""
    q = F.percentile_approx("value", [0.5, 0.95], accuracy)
    return values.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        *group, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")
    )


def warmup_lengths(series: DataFrame, key: str = "run_id") -> DataFrame:
    """How many first values of each series are warm-up, and the mean and deviation after them.

    Leaving out the first ``d`` values (at most half of them) costs the squared deviations
    of the rest from their mean, over the square of their number. The cheapest ``d`` is the
    warm-up if it costs less than half of leaving out none; else there is no warm-up. Sums
    run from the end of the series and from its last value, so that large first values
    take no digits from the steady ones; costs that differ by rounding are equal.
    """
    rest = Window.partitionBy(key).orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    off = series.withColumn("last", F.first("value").over(rest)).withColumn("off", F.col("value") - F.col("last"))
    off = off.select(key, "seq", "value", "last", F.count("*").over(rest).alias("m"), F.sum("off").over(rest).alias("s"), F.sum(F.col("off") * F.col("off")).over(rest).alias("q"))
    spread = F.greatest(F.col("q") - F.col("s") * F.col("s") / F.col("m"), F.lit(0.0))
    cut = F.struct((F.col("seq") - 1).alias("warmup"), (spread / F.col("m") / F.col("m")).alias("cost"), (F.col("last") + F.col("s") / F.col("m")).alias("mean"), F.sqrt(spread / F.col("m")).alias("std"))
    runs = off.groupBy(key).agg(F.count("*").alias("n"), F.max(F.abs("value")).alias("largest"), F.sort_array(F.collect_list(cut)).alias("cuts"))
    runs = runs.withColumn("cuts", F.expr("slice(cuts, 1, int(n div 2) + 1)"))
    least = runs.withColumn("bar", F.expr("array_min(transform(cuts, c -> c.cost)) * (1 + 1e-9D) + pow(largest * 1e-15D, 2)"))
    best = least.withColumn("best", F.expr("filter(cuts, c -> c.cost <= bar)[0]"))
    chosen = F.when(F.col("best.cost") < F.col("cuts")[0]["cost"] / 2, F.col("best")).otherwise(F.col("cuts")[0])
    return best.withColumn("cut", chosen).select(key, "n", F.col("cut.warmup").cast("int").alias("warmup"), "cut.mean", "cut.std")


def ratio_interval(values: DataFrame, group: list[str], is_baseline: Column, percent: float = 95.0, redraws: int = 2000, seed: int = 1) -> DataFrame:
    """Ratio of the baseline's mean ``value`` to the other side's, with a bootstrap interval.

    Each redraw takes from either side as many values as it has, with replacement, and
    ``low`` and ``high`` enclose the middle ``percent`` of the ratios. Draws are hashed from
    the group, the redraw and the draw's number, so a run can be repeated. Groups need
    values above 0 on both sides. The redraws of a side are dealt over tasks in portions, each
    with the side's values; no row holds more than one side's values.
    """
    sides = values.groupBy(*group, is_baseline.alias("baseline")).agg(F.sort_array(F.collect_list("value")).alias("held"))
    sides = sides.where("baseline is not null and size(held) > 0 and held[0] > 0")
    # Means are taken from the smallest value, so that equal values give exactly their own mean.
    whole = "held[0] + aggregate(held, 0D, (t, x) -> t + (x - held[0])) / size(held)"
    key = ", ".join(group)
    drawn = f"held[int(pmod(xxhash64({key}, baseline, redraw, draw, {int(seed)}L), size(held)))] - held[0]"
    portions = sides.withColumn("start", F.explode(F.sequence(F.lit(1), F.lit(redraws), F.lit(REDRAWS_PER_PORTION))))
    portions = portions.repartition(4 * values.sparkSession.sparkContext.defaultParallelism, *group, "baseline", "start")
    redrawn = portions.withColumn("redraw", F.expr(f"explode(sequence(start, least(start + {REDRAWS_PER_PORTION - 1}, {int(redraws)})))"))
    draws = redrawn.withColumn("draw", F.expr("explode(sequence(1, size(held)))"))
    mean = F.min(F.col("held")[0]) + F.sum(F.expr(drawn)) / F.count("*")
    means = draws.groupBy(*group, "redraw", "baseline").agg(mean.alias("mean"))
    both = lambda frame, *by: frame.groupBy(*group, *by).agg(F.max(F.when(F.col("baseline"), F.col("mean"))).alias("a"), F.max(F.when(~F.col("baseline"), F.col("mean"))).alias("b"))
    ratios = both(means, "redraw").where("a is not null and b is not null").withColumn("ratio", F.col("a") / F.col("b"))
    tail = (100 - percent) / 200
    ends = ratios.groupBy(*group).agg(F.percentile_approx("ratio", [tail, 1 - tail], 100_000).alias("ends"))
    found = both(sides.withColumn("mean", F.expr(whole))).join(ends, group)
    return found.select(*group, (F.col("a") / F.col("b")).alias("speedup"), F.col("ends")[0].alias("low"), F.col("ends")[1].alias("high"))
