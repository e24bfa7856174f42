"""Call-detail exports and the cell-to-region lookup.

Raw lines are parsed by field position. Every delivery is keyed by
``(source_file, line_no)``; copies of a delivery are identical rows, so each key
yields at most one record or one quarantine row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from arbora.functions.text import fields, parse_int, parse_long, strip_space

CALL_LINE_SCHEMA = StructType(
    [
        StructField("source_file", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("line", StringType(), False),
    ]
)
CELL_LINE_SCHEMA = StructType(
    [StructField("line_no", LongType(), False), StructField("line", StringType(), False)]
)

# Field positions in a call export line (0-based).
USER_ID_FIELD = 0
TIMESTAMP_FIELD = 3
TIME_SLOT_FIELD = 4
START_CELL_FIELD = 9
END_CELL_FIELD = 10
MIN_FIELDS = 11

# 'yyyy-MM-dd HH:mm:ss' with hours 00-23 and minutes/seconds 00-59; the date
# itself is validated by building the timestamp.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

# The shape of a valid line in one expression: an integer user id, two free
# fields, the timestamp, an integer time slot and at least six more fields
# (eleven or more in all). Ranges (long, int, real date) are checked by casts.
LINE_PATTERN = (
    r"^-?[0-9]+;[^;]*;[^;]*;"
    r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r";-?[0-9]+(;[^;]*){6}(;|\z)"
)

KEY = ["source_file", "line_no"]
RECORD_COLUMNS = ["source_file", "line_no", "user_id", "start_cell", "end_cell", "ts", "time_slot"]


def _timestamp(s: F.Column) -> F.Column:
    """'yyyy-MM-dd HH:mm:ss' (shape already checked) as timestamp_ntz; null unless
    it names a real calendar time."""

    def part(start: int, length: int) -> F.Column:
        return F.substring(s, start, length).cast("int")

    return F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2))


def _wall_clock(s: F.Column) -> F.Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' into timestamp_ntz; null unless a real time."""
    return F.when(s.rlike(TIMESTAMP_PATTERN), _timestamp(s))


def classify_call_lines(lines: DataFrame) -> DataFrame:
    """Parse every raw line once, giving typed fields and the first failed rule.

    ``reason`` is null for a valid line, else one of ``too_few_fields``,
    ``bad_user_id``, ``bad_timestamp``, ``bad_time_slot``, checked in that order.
    Copies are not removed here; see :func:`call_records` and :func:`call_line_errors`.
    """
    f = fields(F.col("line"), ";")
    parsed = lines.select(
        "source_file",
        "line_no",
        "line",
        F.size(f).alias("_n"),
        parse_long(F.get(f, USER_ID_FIELD)).alias("user_id"),
        _wall_clock(F.get(f, TIMESTAMP_FIELD)).alias("ts"),
        parse_int(F.get(f, TIME_SLOT_FIELD)).alias("time_slot"),
        F.get(f, START_CELL_FIELD).alias("start_cell"),
        F.get(f, END_CELL_FIELD).alias("end_cell"),
    )
    reason = (
        F.when(F.col("_n") < MIN_FIELDS, "too_few_fields")
        .when(F.col("user_id").isNull(), "bad_user_id")
        .when(F.col("ts").isNull(), "bad_timestamp")
        .when(F.col("time_slot").isNull(), "bad_time_slot")
    )
    return parsed.withColumn("reason", reason).drop("_n")


def call_records(lines: DataFrame) -> DataFrame:
    """Valid call records, one per delivered ``(source_file, line_no)``.

    One regular expression on the whole line filters first; only matching lines
    are split and cast, and the casts reject values out of range (a long user
    id, an int time slot, a real date). Copies of a delivery are identical rows,
    so grouping on the whole typed record removes them with a hash aggregate
    after the raw text is dropped; the validity flag travels as an aggregate, so
    the filter on it stays after the parse instead of repeating it.
    """
    f = fields(F.col("line"), ";")
    user_id = F.get(f, USER_ID_FIELD).try_cast("long")
    ts = _timestamp(F.get(f, TIMESTAMP_FIELD))
    time_slot = F.get(f, TIME_SLOT_FIELD).try_cast("int")
    ok = user_id.isNotNull() & ts.isNotNull() & time_slot.isNotNull()
    flagged = lines.filter(F.col("line").rlike(LINE_PATTERN)).select(
        "source_file",
        "line_no",
        user_id.alias("user_id"),
        F.get(f, START_CELL_FIELD).alias("start_cell"),
        F.get(f, END_CELL_FIELD).alias("end_cell"),
        ts.alias("ts"),
        time_slot.alias("time_slot"),
        ok.alias("_ok"),
    )
    deduped = flagged.groupBy(*RECORD_COLUMNS).agg(F.max("_ok").alias("_ok"))
    return deduped.filter(F.col("_ok")).select(*RECORD_COLUMNS)


def call_line_errors(lines: DataFrame) -> DataFrame:
    """Quarantine rows: every invalid delivery once, with the raw line and reason."""
    return (
        classify_call_lines(lines)
        .filter(F.col("reason").isNotNull())
        .select("source_file", "line_no", "line", "reason")
        .dropDuplicates(KEY)
    )


def classify_cell_lines(lines: DataFrame) -> DataFrame:
    """Cell lookup lines with ``cell`` (verbatim field 0) and ``region`` (null if invalid)."""
    f = fields(F.col("line"), ";")
    return lines.select(
        "line_no",
        "line",
        F.get(f, 0).alias("cell"),
        F.when(F.size(f) >= 2, parse_int(strip_space(F.translate(F.get(f, 1), "\r\n", "")))).alias("region"),
    )


def cell_regions(lines: DataFrame) -> DataFrame:
    """One region per cell; among a cell's valid lines the highest ``line_no`` wins."""
    valid = classify_cell_lines(lines).filter(F.col("region").isNotNull())
    return valid.groupBy("cell").agg(F.max_by("region", "line_no").alias("region"))


def invalid_cell_lines(lines: DataFrame) -> DataFrame:
    """Lookup lines that were ignored: header, blank, missing ';' or a non-integer region."""
    return classify_cell_lines(lines).filter(F.col("region").isNull()).select("line_no", "line")
