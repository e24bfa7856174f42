"""Seeded, partitioning-independent pseudo-random columns.

Values are functions of ``(seed, stream, row id)`` through 64-bit xxHash, so the
same seed and ids give the same values however the rows are partitioned or
ordered (``rand(seed)`` changes with the partitioning).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_53 = float(2**53)


def seeded_hash(seed: int, stream: int, row_id: Column) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.lit(int(stream)), row_id)


def uniform_int(seed: int, stream: int, row_id: Column, bound: int) -> Column:
    """An integer in ``[0, bound)``."""
    return F.pmod(seeded_hash(seed, stream, row_id), F.lit(int(bound)))


def uniform_unit(seed: int, stream: int, row_id: Column) -> Column:
    """A double in ``[0, 1)`` from the top 53 bits of the hash."""
    return F.shiftrightunsigned(seeded_hash(seed, stream, row_id), 11).cast("double") / F.lit(TWO_POW_53)
