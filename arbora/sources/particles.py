"""Weighted-point text lines ``id x y mass``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arbora.operators.dataflow import group_positions
from arbora.sources.text import read_text_files


# A whole valid line: integer id and three decimals, single spaces, trailing spaces allowed.
PARTICLE_LINE_PATTERN = (
    r"^-?[0-9]+( [+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?){3} *\z"
)


def _classify(lines: DataFrame) -> DataFrame:
    """One regular expression decides the shape of the line; the fields are then
    plain casts of a single split (ids must fit a long, numbers must be finite)."""
    f = F.split(F.col("line"), " ", -1)
    x, y, m = (F.get(f, i).try_cast("double") for i in (1, 2, 3))
    parsed = lines.select(
        "line_no",
        "line",
        F.col("line").rlike(PARTICLE_LINE_PATTERN).alias("_shape"),
        F.get(f, 0).try_cast("long").alias("id"),
        x.alias("x"),
        y.alias("y"),
        m.alias("mass"),
    )
    ok = F.col("_shape") & F.col("id").isNotNull()
    for c in ("x", "y", "mass"):
        ok = ok & (F.abs(F.col(c)) < F.lit(float("inf")))
    return parsed.withColumn("_ok", F.coalesce(ok, F.lit(False)))


def particles(lines: DataFrame) -> DataFrame:
    """Valid lines: exactly four single-space fields, an integer id and three finite
    decimals. Repeated ids, coincident and outside points are all kept."""
    return _classify(lines).filter("_ok").select("line_no", "id", "x", "y", "mass")


def particle_errors(lines: DataFrame) -> DataFrame:
    """Quarantine of :func:`particles`: the invalid lines with their line_no."""
    return _classify(lines).filter(~F.col("_ok")).select("line_no", "line")


def particle_text(points: DataFrame) -> F.Column:
    """``id x y mass`` with six decimals, single spaces, no trailing space."""
    return F.format_string("%d %.6f %.6f %.6f", F.col("id"), F.col("x"), F.col("y"), F.col("mass"))


def write_particle_text(points: DataFrame, folder: str) -> None:
    """Write one text line per point, in ``line_no`` order across the part files.

    Rows are range-partitioned on ``line_no`` and sorted within each task, so
    part files taken in name order hold the lines in order.
    """
    n = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = points.select("line_no", particle_text(points).alias("value")).repartitionByRange(n, "line_no")
    ordered.sortWithinPartitions("line_no").select("value").write.mode("overwrite").text(folder)


def read_back_particle_text(points: DataFrame, folder: str) -> DataFrame:
    """The written lines paired with the ``line_no`` of the row each came from.

    The k-th line of the folder (part files in name order) belongs to the row of
    rank k by ``line_no``; both ranks are computed without a global sort.
    """
    spark = points.sparkSession
    lines = read_text_files(spark, folder)
    per_file = lines.groupBy("file").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    placed = lines.join(F.broadcast(offsets), "file").select((F.col("_off") + F.col("line_no") - 1).alias("_pos"), F.col("line").alias("text"))
    ranks = group_positions(points.select("line_no").withColumn("_all", F.lit(0)), "_all", "line_no", "_pos")
    return ranks.join(placed, "_pos").select("line_no", "text")
