"""Mined negatives against a full comparison in Python, on vectors made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eventide.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, embedding array<long>, id string"


def _brute(rows, wanted=5):
    rows = [r for r in rows if r[0] is not None and r[1] is not None and r[2] is not None and None not in r[2]]

    def best(anchor, others):
        return sorted(((sum(a * b for a, b in zip(anchor[2], r[2])), r[0]) for r in others), key=lambda x: (-x[0], x[1]))
    out = set()
    for a in rows:
        if a[0] % 10 == 0:
            others = best(a, [r for r in rows if r[1] != a[1]])
            for score, positive in best(a, [r for r in rows if r[1] == a[1] and r[0] != a[0]])[:wanted]:
                inside = [(s, i) for s, i in others if 80 * score <= 100 * s <= 100 * score][:wanted]
                out |= {(a[0], positive, k + 1, i, score, s) for k, (s, i) in enumerate(inside)}
    return out


@pytest.mark.parametrize("block_rows,size", [(8192, 100), (60, 100), (60, 1 << 28)])
def test_equals_a_full_comparison(spark, monkeypatch, block_rows, size):
    monkeypatch.setattr(mining, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(mining, "BLOCK_ANCHORS", block_rows // 6)
    rng = random.Random(2)
    centres = [[rng.randint(-size, size) for _ in range(20)] for _ in range(6)]
    rows = [(i, i % 3, [c + rng.randint(-size // 3, size // 3) for c in rng.choice(centres)], "x") for i in range(300)]
    rows += [(1000 + i, i % 3, rows[0][2], "x") for i in range(30)]
    rows += [(2000, None, rows[0][2], None), (2010, 1, None, None), (2020, 1, [1, None], None), (2030, 1, [5] * 3, None),
             (2040, 2, [], None), (2050, 9, rows[0][2], None), (None, 1, rows[0][2], None)]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = mining.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(set(got)) > 500 and set(map(tuple, got)) == _brute(rows)


def test_no_vectors(spark):
    assert mining.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
