"""Dense-vector expressions over ``array<double>`` columns of a known length.

Sums are unrolled per element, which keeps them in generated code (array
higher-order functions are interpreted).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centre = Column | Sequence[float]


def _element(c: Centre, i: int) -> Column:
    if isinstance(c, Column):
        return c[i]
    return F.lit(float(c[i]))


def squared_distance(v: Column, c: Centre, dim: int) -> Column:
    """Squared Euclidean distance between ``v`` and a centre (column or literal)."""
    terms = [(v[i] - _element(c, i)) * (v[i] - _element(c, i)) for i in range(dim)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


@dataclass(frozen=True)
class SumGrid:
    """Sums of doubles that do not depend on the order in which partial sums arrive.

    Each value is split into two parts, rounded to multiples of two powers of two. Both
    are coarse enough for ``rows`` values of at most ``largest`` to add up without
    rounding, so only the final total is rounded.
    """

    largest: float
    rows: int

    @classmethod
    def of(cls, points: DataFrame, column: str = "vector") -> SumGrid:
        """The grid for the elements of an array column."""
        row = points.agg(F.expr(f"max(greatest(array_max({column}), -array_min({column})))"), F.count(F.lit(1))).first()
        return cls(row[0] or 0.0, row[1])

    def squared(self, dim: int) -> SumGrid:
        """The grid for squared distances between vectors of such elements."""
        return SumGrid(4.0 * dim * self.largest * self.largest, self.rows)

    def _rounders(self) -> tuple[float, float]:
        """Adding and taking away a large number rounds to the spacing of doubles near it."""
        bits = max(self.rows, 2).bit_length()
        top = max(math.frexp(self.largest)[1], -800) + bits
        return 1.5 * 2.0**top, 1.5 * 2.0 ** (top - 53 + bits)

    def parts(self, value: str) -> tuple[str, str]:
        """SQL of a value's two parts; their separate sums, added, are its sum."""
        large, small = self._rounders()
        high = f"(({value} + {large}D) - {large}D)"
        return high, f"((({value} - {high}) + {small}D) - {small}D)"

    def split(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same two parts of an array's values."""
        large, small = self._rounders()
        high = (values + large) - large
        return high, ((values - high) + small) - small

    def sum(self, value: str) -> Column:
        high, low = self.parts(value)
        return F.expr(f"sum({high}) + sum({low})")


def element_sums(v: Column, dim: int, where: Column) -> list[Column]:
    """``sum(v[i])`` per element over the rows matching ``where``."""
    return [F.sum(F.when(where, v[i])) for i in range(dim)]


def sq_dist_py(a: Sequence[float], b: Sequence[float]) -> float:
    return float(sum((x - y) * (x - y) for x, y in zip(a, b)))


# ---------------------------------------------------------------------------
# The same on arrays that hold one vector per column. Terms are added in the same order,
# so distances equal those of the expressions to the last bit.

def vector_columns(vectors: pa.Array, dim: int) -> np.ndarray:
    """A list column as an array with one row per element; nulls become NaN."""
    return np.stack([pc.list_element(vectors, i).to_numpy(zero_copy_only=False) for i in range(dim)]).astype(float, copy=False)


def squared_distances(vectors: np.ndarray, centre: Sequence[float]) -> np.ndarray:
    return sum((v - c) * (v - c) for v, c in zip(vectors, centre))


def nearer_first(vectors: np.ndarray, c0: Sequence[float], c1: Sequence[float]) -> np.ndarray:
    """Whether each vector is strictly nearer ``c0`` than ``c1``.

    One product with the line through both centres decides for all vectors but those so near
    the middle that rounding could matter; for these, the distances are compared.
    """
    a, b = np.asarray(c0, float), np.asarray(c1, float)
    gap = 2 * ((b - a) @ vectors) - (b @ b - a @ a)
    rounding = 16 * (len(a) + 2) * np.finfo(float).eps * (np.einsum("ij,ij->j", vectors, vectors) + a @ a + b @ b)
    first = gap < 0
    close = np.flatnonzero(~(np.abs(gap) > rounding))
    if len(close):
        near = vectors[:, close]
        first[close] = squared_distances(near, a) < squared_distances(near, b)
    return first


# ---------------------------------------------------------------------------
# The same expressions written as one SQL expression each. Iterative jobs build
# a new plan per step; one parsed expression costs a single call into the JVM,
# where the column-by-column form above costs hundreds for wide vectors.

def _operand(c: str | Sequence[float], i: int) -> str:
    if isinstance(c, str):
        return f"{c}[{i}]"
    return f"CAST({float(c[i])!r} AS DOUBLE)"


def squared_distance_sql(v: str, c: str | Sequence[float], dim: int) -> str:
    """SQL text of the squared distance between array column ``v`` and a centre
    given as an array column name or a literal sequence."""
    return " + ".join(f"({v}[{i}] - {_operand(c, i)}) * ({v}[{i}] - {_operand(c, i)})" for i in range(dim))


def nearer_second_expr(v: str, c0: str | Sequence[float], c1: str | Sequence[float], dim: int) -> Column:
    """0 when ``v`` is strictly nearer ``c0``, else 1, as one SQL expression."""
    return F.expr(f"CASE WHEN ({squared_distance_sql(v, c0, dim)}) < ({squared_distance_sql(v, c1, dim)}) THEN 0 ELSE 1 END")
