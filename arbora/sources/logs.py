"""Console output of benchmark runs: configuration lines and timing lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbora.functions.text import fields, parse_finite_double, parse_int, parse_long, strip_space

CONF_FIELDS = ("algo", "dsched", "nsched", "nelems", "partitions", "runs", "nrdds")


def run_configs(logs: DataFrame) -> DataFrame:
    """Each run's configuration from its last ``conf: (...)`` line.

    The seven comma-separated fields are algo, dsched, nsched, nelems,
    partitions, runs and nrdds; a run whose line is missing or does not parse has
    no row. ``has_times`` tells whether the run printed any timing line.
    """
    line = F.col("line")
    is_conf = line.startswith("conf: (") & line.endswith(")")
    per_run = logs.groupBy("run_id").agg(
        F.max_by(F.when(is_conf, line), F.when(is_conf, F.col("line_no"))).alias("_conf"),
        F.max(line.contains("time:")).alias("has_times"),
    )
    inner = F.expr("substring(_conf, 8, length(_conf) - 8)")
    f = fields(inner, ",")
    ds = F.get(f, 1)
    parsed = per_run.filter(F.col("_conf").isNotNull()).select(
        "run_id",
        F.size(f).alias("_n"),
        F.get(f, 0).alias("algo"),
        F.when(ds == "true", True).when(ds == "false", False).alias("dsched"),
        parse_int(F.get(f, 2)).alias("nsched"),
        parse_long(F.get(f, 3)).alias("nelems"),
        parse_int(F.get(f, 4)).alias("partitions"),
        parse_int(F.get(f, 5)).alias("runs"),
        parse_int(F.get(f, 6)).alias("nrdds"),
        "has_times",
    )
    ok = F.col("_n") == len(CONF_FIELDS)
    for c in CONF_FIELDS[1:]:
        ok = ok & F.col(c).isNotNull()
    return parsed.filter(ok).select("run_id", *CONF_FIELDS, "has_times")


def log_series(logs: DataFrame) -> DataFrame:
    """Each run's repetition times from its last line containing ``time:``.

    The line is stripped, split at single spaces, and its second token split on
    ',' into decimals; ``seq`` is the 1-based position. Runs whose items do not
    all parse give no rows.
    """
    is_time = F.col("line").contains("time:")
    last = logs.filter(is_time).groupBy("run_id").agg(F.max_by("line", "line_no").alias("_line"))
    token = F.get(F.split(strip_space(F.col("_line")), " ", -1), 1)
    items = F.transform(fields(token, ","), lambda s: parse_finite_double(s))
    ok = token.isNotNull() & F.forall(items, lambda v: v.isNotNull())
    series = last.select("run_id", F.when(ok, items).alias("_items")).filter(F.col("_items").isNotNull())
    return series.select("run_id", F.posexplode("_items").alias("_pos", "value")).select(
        "run_id", (F.col("_pos") + 1).cast("int").alias("seq"), "value"
    )


def run_failures(logs: DataFrame) -> DataFrame:
    """Runs that printed no timing line, with the workload read from their last
    ``options:`` line (null where a flag is missing) and how many lines they printed.

    Separates failed runs from slow ones: a run is listed when none of its lines
    contains ``time:``.
    """
    line = F.col("line")
    is_opts = line.startswith("options:")
    per_run = logs.groupBy("run_id").agg(
        F.max_by(F.when(is_opts, line), F.when(is_opts, F.col("line_no"))).alias("_opts"),
        F.max(line.contains("time:")).alias("_timed"),
        F.count(F.lit(1)).alias("n_lines"),
    )

    def flag(name: str) -> F.Column:
        return F.nullif(F.regexp_extract(F.col("_opts"), f"--{name} (\\S+)", 1), F.lit(""))

    return per_run.filter(~F.col("_timed")).select(
        "run_id",
        flag("algo").alias("algo"),
        flag("nelems").try_cast("long").alias("nelems"),
        flag("partitions").try_cast("int").alias("partitions"),
        flag("runs").try_cast("int").alias("runs"),
        flag("nsched").try_cast("int").alias("nsched"),
        "n_lines",
    )
