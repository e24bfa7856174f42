"""Benchmark-log reports over the ``run_logs`` table.

Functions named after a report take ``(spark, tables_dir)``; ``*_SQL`` constants
state the same results in SQL over the raw table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbora.operators import series as ser
from arbora.session import read_table
from arbora.sources import logs


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_logs").select("run_id", "line_no", "line")


def run_configs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.run_configs(_logs(spark, tables_dir))


def run_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.run_failures(_logs(spark, tables_dir))


def log_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.log_series(_logs(spark, tables_dir))


def series_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ser.series_stats(log_series(spark, tables_dir))


def steady_state_stats(spark: SparkSession, tables_dir: str, warmup: int = ser.DEFAULT_WARMUP) -> DataFrame:
    return ser.steady_state_stats(log_series(spark, tables_dir), warmup)


def _steady_with_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _logs(spark, tables_dir)
    steady = ser.steady_values(logs.log_series(raw))
    return steady.join(logs.run_configs(raw), "run_id")


def scheduler_speedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default (dsched false) against distributed (dsched true) scheduling per
    workload, size and partition count, pooled over runs."""
    values = _steady_with_config(spark, tables_dir)
    return ser.variant_comparison(values, ["algo", "nelems", "partitions"], "dsched", False, True)


def warmup_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many repetitions each run needed to warm up, and its steady time after that."""
    return ser.warmup_lengths(log_series(spark, tables_dir))


def speedup_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The speed-up of ``scheduler_speedup`` with the interval that holds 95 % of what chance could have given."""
    return ser.ratio_interval(_steady_with_config(spark, tables_dir), ["algo", "nelems", "partitions"], ~F.col("dsched"))


def series_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ser.approx_quantiles(_steady_with_config(spark, tables_dir), ["algo", "dsched", "partitions"])


# ---------------------------------------------------------------------------
# SQL statements of the same results.

LOGS_CTE = r"""
conf_last AS (
    SELECT run_id, arg_max(line, line_no) AS conf FROM run_logs
    WHERE starts_with(line, 'conf: (') AND ends_with(line, ')') GROUP BY run_id
), has_t AS (
    SELECT run_id, bool_or(contains(line, 'time:')) AS has_times FROM run_logs GROUP BY run_id
), conf_f AS (
    SELECT c.run_id, string_split(substr(conf, 8, length(conf) - 8), ',') AS f, h.has_times
    FROM conf_last c JOIN has_t h USING (run_id)
), configs AS (
    SELECT run_id, f[1] AS algo,
           CASE f[2] WHEN 'true' THEN true WHEN 'false' THEN false END AS dsched,
           CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN try_cast(f[3] AS INTEGER) END AS nsched,
           CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN try_cast(f[4] AS BIGINT) END AS nelems,
           CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN try_cast(f[5] AS INTEGER) END AS partitions,
           CASE WHEN regexp_full_match(f[6], '-?[0-9]+') THEN try_cast(f[6] AS INTEGER) END AS runs,
           CASE WHEN regexp_full_match(f[7], '-?[0-9]+') THEN try_cast(f[7] AS INTEGER) END AS nrdds,
           has_times, len(f) AS nf
    FROM conf_f
), valid_configs AS (
    SELECT run_id, algo, dsched, nsched, nelems, partitions, runs, nrdds, has_times FROM configs
    WHERE nf = 7 AND dsched IS NOT NULL AND nsched IS NOT NULL AND nelems IS NOT NULL
      AND partitions IS NOT NULL AND runs IS NOT NULL AND nrdds IS NOT NULL
), time_last AS (
    SELECT run_id, arg_max(line, line_no) AS line FROM run_logs WHERE contains(line, 'time:') GROUP BY run_id
), time_items AS (
    SELECT run_id, string_split(string_split(regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), ' ')[2], ',') AS items
    FROM time_last
), time_vals AS (
    SELECT run_id, list_transform(items, lambda s: CASE WHEN regexp_full_match(s, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                                                        THEN try_cast(s AS DOUBLE) END) AS v
    FROM time_items WHERE items IS NOT NULL
), series AS (
    SELECT run_id, CAST(generate_subscripts(v, 1) AS INTEGER) AS seq, unnest(v) AS value FROM time_vals
    WHERE list_bool_and(list_transform(v, lambda x: x IS NOT NULL AND isfinite(x)))
), steady AS (
    SELECT * FROM series WHERE seq > 5 AND run_id IN (SELECT run_id FROM series GROUP BY run_id HAVING max(seq) > 5)
)"""

RUN_CONFIGS_SQL = f"WITH {LOGS_CTE} SELECT * FROM valid_configs"
LOG_SERIES_SQL = f"WITH {LOGS_CTE} SELECT run_id, seq, value FROM series"
SERIES_STATS_SQL = f"""WITH {LOGS_CTE}
SELECT run_id, count(*)::BIGINT AS n, avg(value) AS mean, stddev_pop(value) AS std FROM series GROUP BY run_id"""
STEADY_STATE_STATS_SQL = f"""WITH {LOGS_CTE}
SELECT run_id, count(*)::BIGINT AS n, avg(value) AS mean, stddev_pop(value) AS std FROM steady GROUP BY run_id"""
SCHEDULER_SPEEDUP_SQL = f"""WITH {LOGS_CTE}, v AS (SELECT s.*, c.algo, c.nelems, c.partitions, c.dsched FROM steady s JOIN valid_configs c USING (run_id))
SELECT algo, nelems, partitions,
       count(DISTINCT run_id) FILTER (WHERE NOT dsched)::BIGINT AS runs_default,
       avg(value) FILTER (WHERE NOT dsched) AS mean_default,
       stddev_pop(value) FILTER (WHERE NOT dsched) AS std_default,
       count(DISTINCT run_id) FILTER (WHERE dsched)::BIGINT AS runs_distributed,
       avg(value) FILTER (WHERE dsched) AS mean_distributed,
       stddev_pop(value) FILTER (WHERE dsched) AS std_distributed,
       avg(value) FILTER (WHERE NOT dsched) / avg(value) FILTER (WHERE dsched) AS speedup
FROM v GROUP BY algo, nelems, partitions"""

RUN_FAILURES_SQL = r"""WITH per_run AS (
    SELECT run_id, arg_max(line, line_no) FILTER (WHERE starts_with(line, 'options:')) AS opts,
           bool_or(contains(line, 'time:')) AS timed, count(*)::BIGINT AS n_lines
    FROM run_logs GROUP BY run_id)
SELECT run_id,
       nullif(regexp_extract(opts, '--algo (\S+)', 1), '') AS algo,
       try_cast(nullif(regexp_extract(opts, '--nelems (\S+)', 1), '') AS BIGINT) AS nelems,
       try_cast(nullif(regexp_extract(opts, '--partitions (\S+)', 1), '') AS INTEGER) AS partitions,
       try_cast(nullif(regexp_extract(opts, '--runs (\S+)', 1), '') AS INTEGER) AS runs,
       try_cast(nullif(regexp_extract(opts, '--nsched (\S+)', 1), '') AS INTEGER) AS nsched,
       n_lines
FROM per_run WHERE NOT timed"""
