"""Seeded data generators that take their row count and ids from an existing table.

Each generator keeps one output row per input row, so its work grows with the
table it is given; values depend only on the seed and the row id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbora.functions.hashing import uniform_int, uniform_unit
from arbora.operators.dataflow import group_positions

DEFAULT_INT_SEED = 1117
DEFAULT_INT_BOUND = 10000
POINT_BOUND = 1000


def sequence_bags(rows: DataFrame, kind: str = "ones") -> DataFrame:
    """Bags with the ids and sizes of ``rows``: all ones, or ``0..size-1`` in id order."""
    if kind == "ones":
        return rows.select("dataset_id", "id", F.lit(1).alias("value"))
    if kind == "sequence":
        ranked = group_positions(rows.select("dataset_id", "id"), "dataset_id", "id", "value")
        return ranked.select("dataset_id", "id", F.col("value").cast("int"))
    raise ValueError(f"unknown kind {kind!r}; expected 'ones' or 'sequence'")


def uniform_ints(rows: DataFrame, bound: int = DEFAULT_INT_BOUND, seed: int = DEFAULT_INT_SEED) -> DataFrame:
    """One integer in ``[0, bound)`` per row id."""
    return rows.select("id", uniform_int(seed, 0, F.col("id"), bound).cast("int").alias("value"))


def points(rows: DataFrame, seed: int = 0, id_col: str = "line_no", bound: int = POINT_BOUND, dim: int = 2) -> DataFrame:
    """Points with ``dim`` independent whole-number coordinates in ``[0, bound)``."""
    coords = [uniform_int(seed, i, F.col(id_col), bound).cast("double") for i in range(dim)]
    return rows.select(F.col(id_col).alias("id"), F.array(*coords).alias("vector"))


def particles(rows: DataFrame, length: float = 1.0, max_mass: float = 1.0, seed: int = 0, id_col: str = "line_no") -> DataFrame:
    """Weighted points: position uniform in ``[0, length)^2``, mass uniform in ``[0, max_mass)``."""
    rid = F.col(id_col)
    return rows.select(
        rid.alias("id"),
        (uniform_unit(seed, 0, rid) * length).alias("x"),
        (uniform_unit(seed, 1, rid) * length).alias("y"),
        (uniform_unit(seed, 2, rid) * max_mass).alias("mass"),
    )
