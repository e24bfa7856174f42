"""Activity profiling of call records.

A profile counts calls per ``(user_id, region, week_slot, is_weekend, time_slot)``.
Records get their region from the cell lookup by an equi-join on the start cell;
the lookup is small and is broadcast after a size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arbora.functions import calendar as cal

DEFAULT_WEEKS = (12, 13, 14, 15)
PROFILE_KEY = ["user_id", "region", "week_slot", "is_weekend", "time_slot"]
PROFILE_COLUMNS = [*PROFILE_KEY, "n"]
# Slots of the profile vector: 2 day types x 3 time slots per week.
SLOTS_PER_WEEK = 6
TIME_SLOTS = 3


def known_cell_records(records: DataFrame, cells: DataFrame) -> DataFrame:
    """Records whose start cell is in the lookup (exact, case-sensitive match; never an empty one)."""
    keys = cells.select("cell").where("cell != ''")
    return records.join(keys, records["start_cell"] == keys["cell"], "left_semi")


def unknown_cells(records: DataFrame, cells: DataFrame) -> DataFrame:
    """Start cells missing from the lookup, with record and distinct-user counts."""
    keys = cells.select("cell")
    missing = records.join(keys, records["start_cell"] == keys["cell"], "left_anti")
    return missing.groupBy("start_cell").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_distinct("user_id").alias("n_users")
    )


def lookup_region(records: DataFrame, cells: DataFrame) -> DataFrame:
    """Attach the region of the start cell; records with unknown cells drop out."""
    lookup = cells.where("cell != ''").select(F.col("cell").alias("start_cell"), "region")
    return records.join(lookup, "start_cell", "inner").select(*records.columns, "region")


def calendar_features(records: DataFrame) -> DataFrame:
    ts = F.col("ts")
    return records.select(
        "source_file",
        "line_no",
        "user_id",
        "ts",
        cal.iso_weekday(ts).alias("iso_weekday"),
        cal.iso_week(ts).alias("iso_week"),
        F.year(ts).cast("int").alias("year"),
        cal.is_weekend(ts).alias("is_weekend"),
        "time_slot",
    )


def week_window_slots(records: DataFrame, weeks: Sequence[int] = DEFAULT_WEEKS) -> DataFrame:
    week = cal.iso_week(F.col("ts"))
    return records.select(
        "source_file", "line_no", week.alias("iso_week"), cal.week_slot(week, weeks).alias("week_slot")
    )


def activity_profile(
    regional: DataFrame,
    weeks: Sequence[int] = DEFAULT_WEEKS,
    drop_outside: bool = False,
    iso_year: int | None = None,
) -> DataFrame:
    """Count records per profile key.

    ``regional`` holds records with their region (see :func:`lookup_region`).
    Records whose ISO week is not in ``weeks`` get slot -1 unless ``drop_outside``.
    Week numbers pool across years unless ``iso_year`` restricts them.
    """
    ts = F.col("ts")
    keyed = regional.select(
        "user_id",
        "region",
        cal.week_slot(cal.iso_week(ts), weeks).alias("week_slot"),
        cal.is_weekend(ts).alias("is_weekend"),
        "time_slot",
        *([cal.iso_year(ts).alias("_iso_year")] if iso_year is not None else []),
    )
    if iso_year is not None:
        keyed = keyed.filter(F.col("_iso_year") == iso_year).drop("_iso_year")
    if drop_outside:
        keyed = keyed.filter(F.col("week_slot") >= 0)
    return keyed.groupBy(*PROFILE_KEY).agg(F.count(F.lit(1)).alias("n"))


def shifted_window(profile: DataFrame, weeks: Sequence[int], window: Sequence[int]) -> DataFrame:
    """The part of a profile over ``weeks`` that lies in ``window``, with slots counted from its first week."""
    slots = F.array(*(F.lit(list(weeks).index(w)) for w in window))
    slot = F.array_position(slots, F.col("week_slot")).cast("int") - 1
    return profile.withColumn("week_slot", slot).where("week_slot >= 0")


def profile_by_window(regional: DataFrame, window_weeks: int = 4) -> DataFrame:
    """Profile over every window of ``window_weeks`` ISO weeks; windows start at
    weeks divisible by ``window_weeks`` and every record falls in its own window."""
    ts = F.col("ts")
    week = cal.iso_week(ts)
    keyed = regional.select(
        "user_id",
        "region",
        cal.iso_year(ts).alias("iso_year"),
        (week - week % window_weeks).cast("int").alias("window_start"),
        (week % window_weeks).cast("int").alias("week_slot"),
        cal.is_weekend(ts).alias("is_weekend"),
        "time_slot",
    )
    key = ["user_id", "region", "iso_year", "window_start", "week_slot", "is_weekend", "time_slot"]
    return keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))


def profile_normalize(profile: DataFrame) -> DataFrame:
    """Calls per day of the day type: weekend counts over 2 days, weekdays over 5."""
    days = F.when(F.col("is_weekend"), F.lit(2.0)).otherwise(F.lit(5.0))
    return profile.withColumn("rate", F.col("n").cast("double") / days)


def profile_merge(*profiles: DataFrame) -> DataFrame:
    """Add the counts of equal keys across profiles (a missing side counts 0)."""
    union = profiles[0].select(*PROFILE_COLUMNS)
    for p in profiles[1:]:
        union = union.unionByName(p.select(*PROFILE_COLUMNS))
    return union.groupBy(*PROFILE_KEY).agg(F.sum("n").cast("long").alias("n"))


def profile_vector(rates: DataFrame, n_weeks: int = len(DEFAULT_WEEKS), keys: Sequence[str] = ("user_id", "region")) -> DataFrame:
    """One dense vector of rates per ``keys`` (by default per user and region).

    Entry ``week_slot * 6 + (3 if weekend) + time_slot`` holds the rate; entries
    without a row are 0.0. Rows outside the window or with a time slot outside
    0..2 are left out. Built with conditional sums, so the grouping is a normal
    hash aggregate with partial aggregation.
    """
    size = n_weeks * SLOTS_PER_WEEK
    part = rates.filter(
        F.col("week_slot").between(0, n_weeks - 1) & F.col("time_slot").between(0, TIME_SLOTS - 1)
    )
    index = F.col("week_slot") * SLOTS_PER_WEEK + F.when(F.col("is_weekend"), 3).otherwise(0) + F.col("time_slot")
    part = part.select(*keys, index.alias("_i"), "rate")
    cells = [F.sum(F.when(F.col("_i") == i, F.col("rate")).otherwise(F.lit(0.0))) for i in range(size)]
    return part.groupBy(*keys).agg(F.array(*cells).alias("vector"))


def commuting_matrix(regional: DataFrame) -> DataFrame:
    """Users by the region they spend nights in and the region of their weekday daytime.

    Each is the region with most of a user's records of that kind, the lowest on a tie;
    users without records of both kinds are left out.
    """
    day = (F.col("time_slot") == 1) & ~cal.is_weekend(F.col("ts"))
    counts = regional.groupBy("user_id", "region").agg(F.count_if(F.col("time_slot") == 0).alias("night"), F.count_if(day).alias("day"))
    most = "max_by(region, struct({0}, -region)) FILTER (WHERE {0} > 0)"
    users = counts.groupBy("user_id").agg(F.expr(most.format("night")).alias("home_region"), F.expr(most.format("day")).alias("day_region"))
    return users.dropna().groupBy("home_region", "day_region").agg(F.count("*").alias("n_users"))


def region_moves(regional: DataFrame) -> DataFrame:
    """Moves between regions from one record of a user to the next, by time.

    Neighbours are found within each user's hours first, then between the last record
    of an hour and the first of the user's next one, so that a user with a large part of
    all records is spread over many tasks.
    """
    order = ["ts", "source_file", "line_no"]
    records = regional.select("user_id", F.date_trunc("hour", "ts").alias("hour"), "region", *order)
    within = Window.partitionBy("user_id", "hour").orderBy(*order)
    near = records.select("user_id", F.lag("region").over(within).alias("from_region"), F.lag("ts").over(within).alias("left"), "region", "ts")
    record, place = F.struct("region", "ts"), F.struct(*order)
    ends = records.groupBy("user_id", "hour").agg(F.min_by(record, place).alias("first"), F.max_by(record, place).alias("last"))
    before = F.lag("last").over(Window.partitionBy("user_id").orderBy("hour"))
    across = ends.withColumn("before", before).select("user_id", "before.region", "before.ts", "first.region", "first.ts").toDF(*near.columns)
    moves = near.union(across).where("from_region != region")
    gap = F.expr("CAST(CAST(ts - left AS INTERVAL SECOND) AS BIGINT)")
    users = moves.groupBy("from_region", F.col("region").alias("to_region"), "user_id").agg(F.count("*").alias("n"), F.sum(gap).alias("gap"))
    return users.groupBy("from_region", "to_region").agg(
        F.sum("n").alias("n_moves"), F.count("*").alias("n_users"), (F.sum("gap") / F.sum("n")).alias("mean_gap_s")
    )


def profile_preview(profile: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` profile rows in key order (a top-k, not a full sort)."""
    return profile.orderBy(*PROFILE_KEY).limit(n)


def distinct_users_by_week(regional: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct users per (region, ISO year, ISO week).

    Uses mergeable HLL sketches (relative standard error about 1.6 % at the
    default precision); small groups are counted exactly by the sketch's list mode,
    and estimates are rounded to whole users.
    """
    ts = F.col("ts")
    keyed = regional.select("region", cal.iso_year(ts).alias("iso_year"), cal.iso_week(ts).alias("iso_week"), "user_id")
    sketch = F.hll_sketch_agg("user_id", lg_config_k)
    return keyed.groupBy("region", "iso_year", "iso_week").agg(
        F.round(F.hll_sketch_estimate(sketch)).cast("double").alias("n_users_est")
    )
