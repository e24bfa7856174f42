"""String expressions shared by the text parsers.

All checks are written as built-in column expressions so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional minus sign and ASCII digits, nothing else.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# Finite decimal: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# White space removed around numeric fields.
EDGE_SPACE_PATTERN = r"^[ \t\r\n]+|[ \t\r\n]+\z"


def fields(line: Column, sep: str) -> Column:
    """Split on a literal one-character separator, keeping every empty field."""
    return F.split(line, "\\" + sep if sep in ".[]()|*+?^$\\{}" else sep, -1)


def space_tokens(line: Column) -> Column:
    """Split at single spaces the way the JVM's ``String.split(" ")`` does.

    Leading and inner empty tokens are kept and trailing empty tokens dropped, so
    an empty line gives one empty token and a line of only spaces gives none.
    Tabs and other white space stay inside tokens.
    """
    stripped = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )


def strip_space(s: Column) -> Column:
    return F.regexp_replace(s, EDGE_SPACE_PATTERN, "")


def parse_long(s: Column) -> Column:
    """A long when ``s`` is an optional minus and digits fitting 64 bits, else null."""
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("bigint"))


def parse_int(s: Column) -> Column:
    """An int when ``s`` is an optional minus and digits fitting 32 bits, else null."""
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("int"))


def parse_finite_double(s: Column) -> Column:
    """A double when ``s`` is a finite decimal number, else null."""
    d = F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))
    return F.when(F.abs(d) < F.lit(float("inf")), d)
