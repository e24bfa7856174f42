"""Vector text lines: bracketed ``[1.0,2.0]`` and space-separated ``1.0 2.0``.

A line's shape is checked by one regular expression; the values are then plain
casts of a single split, unrolled per element (``dim`` is fixed).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_DIM = 5

NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
SPACE = r"[ \t\r\n]*"


def _parse(lines: DataFrame, text: Column, shape: Column, sep: str, dim: int) -> DataFrame:
    """``line_no, line, vector`` with ``vector`` null for an invalid line.

    The cast to double trims surrounding white space, which the shape check
    allows; infinite values (such as ``1e999``) are invalid.
    """
    parts = F.split(text, sep, -1)
    vals = [F.get(parts, i).try_cast("double") for i in range(dim)]
    ok = F.coalesce(shape, F.lit(False))
    for v in vals:
        ok = ok & F.coalesce(F.abs(v) < F.lit(float("inf")), F.lit(False))
    return lines.select("line_no", "line", F.when(ok, F.array(*vals)).alias("vector"))


def _valid(lines: DataFrame, text: Column, shape: Column, sep: str, dim: int) -> DataFrame:
    """Valid lines only: the cheap shape filter first, then the unrolled element
    casts and their finiteness check as plain columns (no per-element lambdas)."""
    parts = F.split(text, sep, -1)
    shaped = lines.filter(shape).select("line_no", *[F.get(parts, i).try_cast("double").alias(f"_v{i}") for i in range(dim)])
    finite = F.lit(True)
    for i in range(dim):
        finite = finite & (F.abs(F.col(f"_v{i}")) < F.lit(float("inf")))
    return shaped.filter(finite).select("line_no", F.array(*[F.col(f"_v{i}") for i in range(dim)]).alias("vector"))


def _bracketed_text(dim: int) -> tuple[Column, Column]:
    text = F.translate(F.col("line"), "[]", "")
    item = SPACE + NUMBER + SPACE
    return text, text.rlike("^" + item + ("," + item) * (dim - 1) + r"\z")


def _bracketed(lines: DataFrame, dim: int) -> DataFrame:
    text, shape = _bracketed_text(dim)
    return _parse(lines, text, shape, ",", dim)


def bracketed_vectors(lines: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """Every '[' and ']' removed, fields split on ',' and stripped of white space;
    exactly ``dim`` finite decimals make a valid line."""
    text, shape = _bracketed_text(dim)
    return _valid(lines, text, shape, ",", dim)


def bracketed_vector_errors(lines: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """The quarantine of :func:`bracketed_vectors`: invalid lines with their line_no."""
    return _bracketed(lines, dim).filter(F.col("vector").isNull()).select("line_no", "line")


def spaced_vectors(lines: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """Fields split at single spaces after trailing spaces are removed; exactly
    ``dim`` finite decimals make a valid line."""
    shape = F.col("line").rlike("^" + NUMBER + (" " + NUMBER) * (dim - 1) + r" *\z")
    return _valid(lines, F.col("line"), shape, " ", dim)
