"""Hard negatives match a plain comparison of all vectors, for any size of numbers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatlake.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def expected(rows: list[tuple], every: int) -> list[tuple]:
    usable = {
        i: (label, [math.floor(256 * x) for x in v])
        for i, v, label in rows
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)
    }
    out = []
    for anchor, (label, own) in usable.items():
        if anchor % every:
            continue
        scores = sorted(
            (-sum(a * b for a, b in zip(own, v)), i, other) for i, (other, v) in usable.items() if i != anchor
        )
        for top, positive, _ in [s for s in scores if s[2] == label][:5]:
            window = [s for s in scores if s[2] != label and 80 * -top <= 100 * -s[0] <= 100 * -top]
            out += [(anchor, positive, r + 1, i, -top, -s) for r, (s, i, _) in enumerate(window[:5])]
    return sorted(out)


@pytest.mark.parametrize("size, blocks", [(1.0, 4096), (0.01, 16), (5000.0, 50)])
def test_matches_comparing_all(spark, monkeypatch, size, blocks):
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", blocks)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 6)
    rng = random.Random(3)
    rows = []
    for i in range(300):
        vector = [float(np.float32(rng.gauss(0.2, 1) * size)) for _ in range(12)]
        rows.append((i, rows[-1][1] if i % 9 == 1 else vector, 0 if i % 3 == 0 else i % 5))
    rows += [
        (300, None, 1), (310, [1.0, None], 1), (320, [math.inf] * 12, 1), (330, [math.nan] * 12, 2),
        (340, rows[5][1], None), (None, rows[5][1], 1), (350, [size], 1), (360, [], 1),
    ]
    df = spark.createDataFrame([(*r, "x") for r in rows + rows[:4]], SCHEMA).repartition(5)
    found = hard_negatives.mine(df, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == expected(rows, 10)


def test_products_are_exact():
    rng = np.random.default_rng(1)
    for dims, largest in [(1, 1), (64, 300), (700, 1 << 20), (3, (1 << 26) - 1)]:
        a, b = (rng.integers(-largest, largest + 1, (20, dims)) for _ in range(2))
        a[0], b[0], b[1] = largest, largest, -largest
        got = hard_negatives.exact_products(a, b, hard_negatives.moduli(dims, largest))
        assert (got == a @ b.T).all()


def test_empty_and_too_large(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    huge = spark.createDataFrame([(1, [1e30], 1, "")], SCHEMA)
    with pytest.raises(ValueError, match="too large"):
        hard_negatives.mine(huge, F.lit(True))
