"""Hard negatives against a brute-force version, on vectors that the tests make up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldtally.llm import hard_negatives
from fieldtally.llm.storage import text_session

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def _brute(rows, every: int, positives: int = 5, negatives: int = 3) -> list[tuple]:
    good = [r for r in rows if r[1] is not None and r[2] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    width = max((len(r[1]) for r in good), default=0)
    vectors = np.array([[int(np.floor(256 * float(np.float32(x)))) for x in r[1]] + [0] * (width - len(r[1])) for r in good], np.int64)
    out = []
    for a, anchor in enumerate(good):
        if anchor[0] % every:
            continue
        scores = (vectors @ vectors[a]).tolist()
        order = sorted((-s, r[0], r[2]) for s, r in zip(scores, good, strict=True) if r[0] != anchor[0])
        for score, positive, _ in [x for x in order if x[2] == anchor[2]][:positives]:
            near = [x for x in order if x[2] != anchor[2] and 50 * -score <= 100 * -x[0] <= 95 * -score]
            out += [(anchor[0], positive, k + 1, x[1], -score, -x[0]) for k, x in enumerate(near[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.05, 0.3, 2.0])
def test_equal_to_comparing_all_rows(spark, monkeypatch, spread):
    # Small blocks, so that anchors and rows fall into several.
    monkeypatch.setattr(hard_negatives, "_VALUES_AT_ONCE", 2000)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 12))
    vectors = [(centres[i % 6] + spread * rng.normal(size=12)).astype(np.float32).tolist() for i in range(900)]
    # Coarse vectors give many equal scores.
    vectors[::3] = [np.round(v).tolist() for v in vectors[::3]]
    rows = [(i, v, int(rng.integers(4)), "x") for i, v in enumerate(vectors)]
    odd = [(1000, None, 1, "x"), (1010, [0.0] * 12, 1, "x"), (1020, [1.0, None] * 6, 1, "x"), (1030, [float("nan")] * 12, 1, "x")]
    odd += [(1040, vectors[0], None, "x"), (1050, [float("inf")] * 12, 2, "x"), (1060, [1.0, 2.0], 2, "x"), (1070, [], 2, "x")]
    rows += odd
    found = hard_negatives.hard_negatives(text_session(spark).createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == _brute(rows, 10)


def test_repeated_rows_and_empty_tables(spark):
    rows = text_session(spark).createDataFrame([(0, [1.0], 0, "x"), (0, [1.0], 0, "x"), (1, [1.0], 0, "x"), (2, [0.75], 1, "x")], SCHEMA)
    found = hard_negatives.hard_negatives(rows, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 65536, 49152)]
    assert hard_negatives.hard_negatives(rows.limit(0), F.col("vec_id") == 0).count() == 0
    assert hard_negatives.hard_negatives(rows, F.lit(None).cast("boolean")).count() == 0
