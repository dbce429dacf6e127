"""Log files that roll by size and age, against a plan made line by line."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random

import pytest
from eventide.operators.rolling import with_file_numbers

SCHEMA = "folder string, at long, id long, place int, size long"


def _plan(rows, max_bytes, max_age):
    out, folder = {}, None
    for f, at, i, p, size in sorted(rows):
        if f != folder:
            folder, number, first = f, 0, None
        if first is None or at - first >= max_age or used + size > max_bytes:
            number, first, used = number + 1, at, 0
        used += size
        out[i, p] = number
    return out


@pytest.mark.parametrize("max_bytes,max_age", [(10**9, 50), (300, 50), (300, 10**6), (7, 3), (60, 20)])
def test_plan_equals_one_made_line_by_line(spark, max_bytes, max_age):
    rng = random.Random(max_bytes)
    rows = [(f"h{i % 3}", rng.randint(0, 400) if i % 2 else 77, i // 2, i % 2, rng.choice([1, 5, 20, 90])) for i in range(900)]
    lines = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = with_file_numbers(lines, "folder", "at", ["id", "place"], "size", max_bytes, max_age).collect()
    assert len(got) == len(rows) and {(r.id, r.place): r.file_no for r in got} == _plan(rows, max_bytes, max_age)
