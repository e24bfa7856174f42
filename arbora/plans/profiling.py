"""Activity-profiling jobs over a folder of raw tables.

Every function named after a report takes ``(spark, tables_dir)``, reads the raw
``call_lines`` / ``cell_lines`` tables from that folder and returns the report
as a DataFrame. :func:`run_user_profiling` is the batch job that also writes the
profile and quarantine tables. The ``*_SQL`` constants state the same results in
plain SQL over the raw tables and serve as test oracles.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbora.operators import clustering, nested
from arbora.operators import profiling as prof
from arbora.session import reliable_checkpoint, shared_dir, table_path
from arbora.sources import calls

log = logging.getLogger("arbora.profiling")


def read_call_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw call export lines (a parquet path or glob) with an explicit schema."""
    return spark.read.schema(calls.CALL_LINE_SCHEMA).parquet(path)


def read_cell_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(calls.CELL_LINE_SCHEMA).parquet(path)


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calls.call_records(read_call_lines(spark, table_path(tables_dir, "call_lines")))


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calls.cell_regions(read_cell_lines(spark, table_path(tables_dir, "cell_lines")))


def _regional(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.lookup_region(_records(spark, tables_dir), _cells(spark, tables_dir))


def scan_call_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _records(spark, tables_dir)


def call_line_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calls.call_line_errors(read_call_lines(spark, table_path(tables_dir, "call_lines")))


def scan_cell_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lookup dimension; invalid lookup lines are ignored and counted."""
    lines = read_cell_lines(spark, table_path(tables_dir, "cell_lines"))
    log.info("ignored %d invalid lookup lines", calls.invalid_cell_lines(lines).count())
    return calls.cell_regions(lines)


def known_cell_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.known_cell_records(_records(spark, tables_dir), _cells(spark, tables_dir))


def unknown_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.unknown_cells(_records(spark, tables_dir), _cells(spark, tables_dir))


def lookup_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _regional(spark, tables_dir)


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.calendar_features(_records(spark, tables_dir))


def week_window_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.week_window_slots(_records(spark, tables_dir))


def activity_profile(spark: SparkSession, tables_dir: str, weeks: Sequence[int] = prof.DEFAULT_WEEKS) -> DataFrame:
    """The profile as one lazy plan: scan, parse, de-duplicate, broadcast join, count."""
    return prof.activity_profile(_regional(spark, tables_dir), weeks)


@dataclass
class ProfilingRun:
    profile_path: str
    quarantine_path: str
    kept_records: int
    quarantined_lines: int
    invalid_lookup_lines: int


def run_user_profiling(
    spark: SparkSession,
    calls_glob: str,
    lookup_path: str,
    out_dir: str,
    weeks: Sequence[int] = prof.DEFAULT_WEEKS,
) -> ProfilingRun:
    """Batch job: parse the exports, quarantine bad lines, profile, write both tables.

    The kept-record count is read back from the written profile (the sum of
    ``n``), so the raw input is scanned once for the profile and once for the
    quarantine.
    """
    lines = read_call_lines(spark, calls_glob)
    cell_lines = read_cell_lines(spark, lookup_path)
    cells = calls.cell_regions(cell_lines)
    invalid_lookup = calls.invalid_cell_lines(cell_lines).count()

    profile_path = f"{out_dir}/profile"
    quarantine_path = f"{out_dir}/quarantine"
    regional = prof.lookup_region(calls.call_records(lines), cells)
    prof.activity_profile(regional, weeks).write.mode("overwrite").parquet(profile_path)
    calls.call_line_errors(lines).write.mode("overwrite").parquet(quarantine_path)

    written = spark.read.parquet(profile_path)
    kept = written.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    quarantined = spark.read.parquet(quarantine_path).count()
    log.info("kept %d call records; quarantined %d lines; ignored %d lookup lines", kept, quarantined, invalid_lookup)
    return ProfilingRun(profile_path, quarantine_path, int(kept), int(quarantined), int(invalid_lookup))


def user_profiling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship job over a tables folder; returns the written profile table."""
    run = run_user_profiling(
        spark,
        table_path(tables_dir, "call_lines"),
        table_path(tables_dir, "cell_lines"),
        shared_dir(spark, "user_profiling"),
    )
    return spark.read.parquet(run.profile_path).select(*prof.PROFILE_COLUMNS)


def profile_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.profile_by_window(_regional(spark, tables_dir))


def profile_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.profile_normalize(activity_profile(spark, tables_dir))


def profile_merge(spark: SparkSession, tables_dir: str, marker: str = "_201603") -> DataFrame:
    """Profiles of two disjoint sets of export files, merged by key.

    Part A holds the files whose name contains ``marker``; part B all others.
    """
    lines = read_call_lines(spark, table_path(tables_dir, "call_lines"))
    cells = _cells(spark, tables_dir)
    in_a = F.col("source_file").contains(marker)
    part_a = prof.activity_profile(prof.lookup_region(calls.call_records(lines.filter(in_a)), cells))
    part_b = prof.activity_profile(prof.lookup_region(calls.call_records(lines.filter(~in_a)), cells))
    return prof.profile_merge(part_a, part_b)


def profile_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.profile_vector(prof.profile_normalize(activity_profile(spark, tables_dir)))


def profile_window_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity vectors of every user and region in every four-week window, so
    users can be compared across windows (24 per-day rates per window)."""
    rates = prof.profile_normalize(prof.profile_by_window(_regional(spark, tables_dir)))
    return prof.profile_vector(rates, keys=("user_id", "region", "iso_year", "window_start"))


def profile_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.profile_preview(activity_profile(spark, tables_dir))


def commuting_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.commuting_matrix(_regional(spark, tables_dir))


def region_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.region_moves(_regional(spark, tables_dir))


def distinct_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.distinct_users_by_week(_regional(spark, tables_dir))


# ---------------------------------------------------------------------------
# SQL statements of the same results, over views named after the raw tables.

CALL_RECORDS_CTE = r"""
call_fields AS (
    SELECT source_file, line_no, line, string_split(line, ';') AS f FROM call_lines
), call_parsed AS (
    SELECT source_file, line_no, line, len(f) AS nf,
        CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS user_id,
        CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
             THEN try_strptime(f[4], '%Y-%m-%d %H:%M:%S') END AS ts,
        CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN try_cast(f[5] AS INTEGER) END AS time_slot,
        f[10] AS start_cell, f[11] AS end_cell
    FROM call_fields
), call_classified AS (
    SELECT *, CASE WHEN nf < 11 THEN 'too_few_fields'
                   WHEN user_id IS NULL THEN 'bad_user_id'
                   WHEN ts IS NULL THEN 'bad_timestamp'
                   WHEN time_slot IS NULL THEN 'bad_time_slot' END AS reason
    FROM call_parsed
), records AS (
    SELECT DISTINCT source_file, line_no, user_id, start_cell, end_cell, ts, time_slot
    FROM call_classified WHERE reason IS NULL
), cell_parsed AS (
    SELECT line_no, string_split(line, ';') AS f FROM cell_lines
), cell_valid AS (
    SELECT line_no, f[1] AS cell,
        CASE WHEN len(f) >= 2
              AND regexp_full_match(regexp_replace(f[2], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '-?[0-9]+')
             THEN try_cast(regexp_replace(f[2], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) END AS region
    FROM cell_parsed
), cells AS (
    SELECT cell, arg_max(region, line_no) AS region FROM cell_valid WHERE region IS NOT NULL GROUP BY cell
), regional AS (
    SELECT r.*, c.region FROM records r JOIN cells c ON r.start_cell = c.cell
)"""

PROFILE_KEY_SQL = """
    user_id, region,
    CAST(coalesce(list_position([12, 13, 14, 15], week(ts)), 0) - 1 AS INTEGER) AS week_slot,
    isodow(ts) >= 6 AS is_weekend, time_slot"""

CALL_RECORDS_SQL = f"WITH {CALL_RECORDS_CTE} SELECT * FROM records"

CALL_LINE_ERRORS_SQL = f"""WITH {CALL_RECORDS_CTE}
SELECT DISTINCT source_file, line_no, line, reason FROM call_classified WHERE reason IS NOT NULL"""

CELL_REGIONS_SQL = f"WITH {CALL_RECORDS_CTE} SELECT cell, region FROM cells"

KNOWN_CELL_RECORDS_SQL = f"""WITH {CALL_RECORDS_CTE}
SELECT * FROM records WHERE start_cell IN (SELECT cell FROM cells)"""

UNKNOWN_CELLS_SQL = f"""WITH {CALL_RECORDS_CTE}
SELECT start_cell, count(*)::BIGINT AS n_records, count(DISTINCT user_id)::BIGINT AS n_users
FROM records WHERE start_cell NOT IN (SELECT cell FROM cells) GROUP BY start_cell"""

LOOKUP_REGION_SQL = f"WITH {CALL_RECORDS_CTE} SELECT * FROM regional"

COMMUTING_MATRIX_SQL = f"""WITH {CALL_RECORDS_CTE}, counts AS (
    SELECT user_id, region, count(*) FILTER (WHERE time_slot = 0) AS night,
           count(*) FILTER (WHERE time_slot = 1 AND isodow(ts) < 6) AS day
    FROM regional GROUP BY ALL),
homes AS (SELECT user_id, region FROM counts WHERE night > 0
          QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY night DESC, region) = 1),
days AS (SELECT user_id, region FROM counts WHERE day > 0
         QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY day DESC, region) = 1)
SELECT h.region AS home_region, d.region AS day_region, count(*)::BIGINT AS n_users
FROM homes h JOIN days d USING (user_id) GROUP BY ALL"""

REGION_MOVES_SQL = f"""WITH {CALL_RECORDS_CTE}, steps AS (
    SELECT user_id, region AS to_region, lag(region) OVER w AS from_region, epoch(ts) - epoch(lag(ts) OVER w) AS gap
    FROM regional WINDOW w AS (PARTITION BY user_id ORDER BY ts, source_file, line_no))
SELECT from_region, to_region, count(*)::BIGINT AS n_moves, count(DISTINCT user_id)::BIGINT AS n_users, avg(gap) AS mean_gap_s
FROM steps WHERE from_region != to_region GROUP BY ALL"""

CALENDAR_FEATURES_SQL = f"""WITH {CALL_RECORDS_CTE}
SELECT source_file, line_no, user_id, ts, CAST(isodow(ts) AS INTEGER) AS iso_weekday,
       CAST(week(ts) AS INTEGER) AS iso_week, CAST(year(ts) AS INTEGER) AS year,
       isodow(ts) >= 6 AS is_weekend, time_slot
FROM records"""

WEEK_WINDOW_SLOTS_SQL = f"""WITH {CALL_RECORDS_CTE}
SELECT source_file, line_no, CAST(week(ts) AS INTEGER) AS iso_week,
       CAST(coalesce(list_position([12, 13, 14, 15], week(ts)), 0) - 1 AS INTEGER) AS week_slot
FROM records"""

USER_PROFILING_SQL = f"""WITH {CALL_RECORDS_CTE}, keyed AS (SELECT {PROFILE_KEY_SQL} FROM regional)
SELECT user_id, region, week_slot, is_weekend, time_slot, count(*)::BIGINT AS n
FROM keyed GROUP BY ALL"""

PROFILE_BY_WINDOW_SQL = f"""WITH {CALL_RECORDS_CTE}, keyed AS (
    SELECT user_id, region, CAST(isoyear(ts) AS INTEGER) AS iso_year,
           CAST(week(ts) - week(ts) % 4 AS INTEGER) AS window_start,
           CAST(week(ts) % 4 AS INTEGER) AS week_slot, isodow(ts) >= 6 AS is_weekend, time_slot
    FROM regional)
SELECT *, count(*)::BIGINT AS n FROM keyed GROUP BY ALL"""

PROFILE_NORMALIZE_SQL = f"""WITH {CALL_RECORDS_CTE}, keyed AS (SELECT {PROFILE_KEY_SQL} FROM regional),
profile AS (SELECT *, count(*)::BIGINT AS n FROM keyed GROUP BY ALL)
SELECT *, n / CASE WHEN is_weekend THEN 2.0 ELSE 5.0 END::DOUBLE AS rate FROM profile"""

# One conditional sum per vector entry, 0 to 23.
VECTOR_ENTRIES_SQL = ", ".join(f"coalesce(sum(rate) FILTER (WHERE i = {j}), 0.0)" for j in range(24))

PROFILE_VECTOR_SQL = f"""WITH {CALL_RECORDS_CTE}, keyed AS (SELECT {PROFILE_KEY_SQL} FROM regional),
profile AS (SELECT *, count(*)::BIGINT AS n FROM keyed GROUP BY ALL),
rated AS (
    SELECT user_id, region, week_slot * 6 + CASE WHEN is_weekend THEN 3 ELSE 0 END + time_slot AS i,
           n / CASE WHEN is_weekend THEN 2.0 ELSE 5.0 END::DOUBLE AS rate
    FROM profile WHERE week_slot BETWEEN 0 AND 3 AND time_slot BETWEEN 0 AND 2)
SELECT user_id, region, [{VECTOR_ENTRIES_SQL}] AS vector
FROM rated GROUP BY user_id, region"""

PROFILE_WINDOW_VECTORS_SQL = f"""WITH {CALL_RECORDS_CTE}, keyed AS (
    SELECT user_id, region, CAST(isoyear(ts) AS INTEGER) AS iso_year,
           CAST(week(ts) - week(ts) % 4 AS INTEGER) AS window_start,
           CAST(week(ts) % 4 AS INTEGER) AS week_slot, isodow(ts) >= 6 AS is_weekend, time_slot
    FROM regional),
profile AS (SELECT *, count(*)::BIGINT AS n FROM keyed GROUP BY ALL),
rated AS (
    SELECT user_id, region, iso_year, window_start,
           week_slot * 6 + CASE WHEN is_weekend THEN 3 ELSE 0 END + time_slot AS i,
           n / CASE WHEN is_weekend THEN 2.0 ELSE 5.0 END::DOUBLE AS rate
    FROM profile WHERE time_slot BETWEEN 0 AND 2)
SELECT user_id, region, iso_year, window_start, [{VECTOR_ENTRIES_SQL}] AS vector
FROM rated GROUP BY user_id, region, iso_year, window_start"""

PROFILE_PREVIEW_SQL = f"""WITH {CALL_RECORDS_CTE}, keyed AS (SELECT {PROFILE_KEY_SQL} FROM regional)
SELECT user_id, region, week_slot, is_weekend, time_slot, count(*)::BIGINT AS n
FROM keyed GROUP BY ALL ORDER BY user_id, region, week_slot, is_weekend, time_slot LIMIT 10"""


def profile_clusters(spark: SparkSession, tables_dir: str, n_leaves: int = 8) -> DataFrame:
    """Users grouped by activity pattern: largest-first divisive clustering of the
    24-entry profile vectors of every (user, region)."""
    return _pattern_tree(profile_vector(spark, tables_dir), len(prof.DEFAULT_WEEKS), n_leaves).labels(["user_id", "region"])


def _pattern_tree(vectors: DataFrame, n_weeks: int, n_leaves: int) -> clustering.Tree:
    points = vectors.withColumn("_pid", F.xxhash64("user_id", "region"))
    return clustering.bisect_largest_first(points, prof.SLOTS_PER_WEEK * n_weeks, id_col="_pid", n_leaves=n_leaves)


def run_profile_shift(
    regional: DataFrame, splits_path: str, weeks_before: Sequence[int] = (10, 11, 12, 13), weeks_after: Sequence[int] = (14, 15, 16, 17), n_leaves: int = 8
) -> DataFrame:
    """Whose behaviour changed: the cluster of every (user, region) in two windows of equally many weeks.

    The vectors of the first window are clustered, and the tree's splits are stored at
    ``splits_path``. Vectors of both windows then go down the stored tree, so equal ones get
    equal leaves. A leaf is null where the window has no activity of the user and region.
    """
    if len(weeks_before) != len(weeks_after):
        raise ValueError("both windows need the same number of weeks")
    spark, weeks = regional.sparkSession, sorted({*weeks_before, *weeks_after})
    profile = reliable_checkpoint(prof.activity_profile(regional, weeks, drop_outside=True))
    before, after = (prof.profile_vector(prof.profile_normalize(prof.shifted_window(profile, weeks, w)), len(w)) for w in (weeks_before, weeks_after))
    _pattern_tree(before, len(weeks_before), n_leaves).split_frame(spark).write.parquet(splits_path)
    splits, size = spark.read.parquet(splits_path), prof.SLOTS_PER_WEEK * len(weeks_before)
    leaves = [clustering.place_in_tree(v, splits, size, leaf).drop("vector") for v, leaf in ((before, "leaf_before"), (after, "leaf_after"))]
    return leaves[0].join(leaves[1], ["user_id", "region"], "full")


def profile_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_profile_shift(_regional(spark, tables_dir), f"{shared_dir(spark, 'profile_shift')}/splits")


def busier_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How concentrated traffic is: for every user, their records, and the number and share of all records of busier users."""
    users = _records(spark, tables_dir).groupBy("user_id").agg(F.count("*").alias("n_records"))
    users = reliable_checkpoint(users)
    above = nested.aggregate_above(users, users, "n_records", "n_records", "n_records")
    every = users.agg(F.sum("n_records").alias("every"))
    share = F.coalesce("total", F.lit(0)) / F.col("every")
    return above.crossJoin(F.broadcast(every)).select("user_id", "n_records", F.col("n").alias("n_busier"), share.alias("busier_share"))


BUSIER_USERS_SQL = f"""WITH {CALL_RECORDS_CTE}, users AS (SELECT user_id, count(*)::BIGINT AS n_records FROM records GROUP BY user_id),
levels AS (SELECT n_records, count(*) AS users, sum(n_records) AS total FROM users GROUP BY n_records),
above AS (SELECT a.n_records, coalesce(sum(b.users), 0)::BIGINT AS n_busier, coalesce(sum(b.total), 0) / (SELECT sum(n_records) FROM users) AS busier_share
          FROM levels a LEFT JOIN levels b ON b.n_records > a.n_records GROUP BY a.n_records)
SELECT user_id, n_records, n_busier, busier_share::DOUBLE AS busier_share FROM users JOIN above USING (n_records)"""


def call_records_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the exports into a fresh record table, then ingest them again:
    the second run finds every key stored and adds nothing."""
    from arbora.plans.tables import ingest_call_records

    base = shared_dir(spark, "call_records")
    calls_path = table_path(tables_dir, "call_lines")
    ingest_call_records(spark, calls_path, f"{base}/records", f"{base}/quarantine")
    return ingest_call_records(spark, calls_path, f"{base}/records", f"{base}/quarantine")


def profile_upsert(spark: SparkSession, tables_dir: str, batch_files: int = 16) -> DataFrame:
    """Merge the exports into a stored profile in batches of files: a first run
    stops after two batches, a second run resumes and skips what was merged."""
    from arbora.plans.tables import upsert_profile

    table_dir = shared_dir(spark, "profile_table")
    calls_path = table_path(tables_dir, "call_lines")
    cells_path = table_path(tables_dir, "cell_lines")
    upsert_profile(spark, calls_path, cells_path, table_dir, batch_files, max_batches=2)
    return upsert_profile(spark, calls_path, cells_path, table_dir, batch_files)

CALL_RECORDS_INGEST_SQL = f"WITH {CALL_RECORDS_CTE} SELECT *, CAST(ts AS DATE) AS call_date FROM records"
