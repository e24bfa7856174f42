"""ISO-8601 calendar keys of a wall-clock ``timestamp_ntz`` column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_weekday(ts: Column) -> Column:
    """1 for Monday to 7 for Sunday (``dayofweek`` would start on Sunday)."""
    return (F.weekday(ts) + 1).cast("int")


def iso_week(ts: Column) -> Column:
    return F.weekofyear(ts).cast("int")


def iso_year(ts: Column) -> Column:
    """ISO week-numbering year: 2016-01-01 belongs to week 53 of 2015."""
    return F.extract(F.lit("YEAROFWEEK"), ts).cast("int")


def is_weekend(ts: Column) -> Column:
    """True on Saturday and Sunday."""
    return F.weekday(ts) >= 5


def week_slot(week: Column, weeks: Sequence[int]) -> Column:
    """0-based position of ``week`` in ``weeks`` (first occurrence), -1 if absent."""
    if not weeks:
        return F.lit(-1)
    listed = F.array(*[F.lit(int(w)) for w in weeks])
    return (F.array_position(listed, week) - 1).cast("int")
