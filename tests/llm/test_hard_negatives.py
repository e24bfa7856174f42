"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from arbora.llm.hard_negatives import hard_negatives


def plain_negatives(rows: list[tuple], every: int, positives: int, negatives: int) -> list[tuple]:
    valid = [r for r in rows if None not in r and r[2] and all(x is not None and math.isfinite(x) for x in r[2])]
    vectors = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in valid}
    out = []
    for anchor, (label, point) in vectors.items():
        if anchor % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(point, v)), i, other == label) for i, (other, v) in vectors.items() if i != anchor and len(v) == len(point))
        for score, i, _ in [s for s in scores if s[2]][:positives]:
            fits = [(s, j) for s, j, same in scores if not same and 30 * -score <= 100 * -s <= 90 * -score][:negatives]
            out += [(anchor, i, k + 1, j, -score, -s) for k, (s, j) in enumerate(fits)]
    return sorted(out)


def test_equals_all_pairs(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 20))
    rows = [(k, int(rng.integers(3)), (centres[k % 6] + rng.normal(size=20) * 0.4).round(2).tolist()) for k in range(400)]
    rows += [(k, k % 3, rows[0][2]) for k in range(400, 460)]  # copies, so many scores are equal
    rows += [(460, 1, [0.0] * 20), (461, None, rows[1][2]), (None, 1, rows[1][2]), (465, 1, None), (470, 1, []), (480, 2, [None, 1.0] * 10), (490, 2, [math.inf] * 20), (500, 0, [math.nan] * 20)]
    rows += [(k, k % 2, [1.0, k / 1000, -0.5]) for k in range(505, 530)] + [(530, 7, rows[3][2])]
    table = spark.createDataFrame([(*r, "extra") for r in rows], "vec_id long, label int, embedding array<double>, score string")
    expected = plain_negatives(rows, 5, 4, 6)
    assert len(expected) > 1000
    for block, chunk in ((64, 10), (8192, 4096)):
        found = hard_negatives(table.union(table.limit(3)), F.col("vec_id") % 5 == 0, 4, 6, block_vectors=block, anchor_chunk=chunk)
        assert sorted(map(tuple, found.collect())) == expected
    assert hard_negatives(table.where("false"), F.col("vec_id") % 5 == 0).count() == 0
