"""Jobs over the stored tables, checked against DuckDB statements of the same results."""

from __future__ import annotations

import math
import os
import time
from collections import Counter

import duckdb
import pytest

from eventide.config import SHUFFLE_CLEANUP, stage

TABLES = ["txn_events", "txn_topic", "state_snapshots", "source_offsets", "sink_lines"]


def _norm(rows):
    out = Counter()
    for r in rows:
        out[tuple("NaN" if isinstance(v, float) and math.isnan(v)
                  else round(v, 9) if isinstance(v, float) else v for v in r)] += 1
    return out


def _duck(base):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    return con


@pytest.fixture(scope="module")
def duck(data_dir):
    base = os.path.join(data_dir, "sf0.01")
    return base, _duck(base)


@pytest.fixture(scope="module")
def duck_odd(data_dir):
    """The small copy with NULLs, repeated rows and repeated keys."""
    base = os.path.join(data_dir, "odd")
    if not os.path.isdir(base):
        pytest.skip("no odd tables")
    return base, _duck(base)


def _check(spark, base, con, module, name):
    df = getattr(module, name)(spark, base)
    rel = con.execute(getattr(module, name.upper() + "_SQL"))
    assert [d[0] for d in rel.description] == df.columns
    assert _norm(df.collect()) == _norm(rel.fetchall())


def test_written_tables_leave_no_shuffle_files(spark):
    def shuffle_files():
        blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in blocks.mkString("\n").split("\n") if "/shuffle_" in name}
    before, setting = shuffle_files(), spark.conf.get(SHUFFLE_CLEANUP)
    table = stage(spark.range(1000).repartition(3), "shuffled")
    deadline = time.time() + 10
    while shuffle_files() - before and time.time() < deadline:
        time.sleep(0.1)
    assert not shuffle_files() - before
    assert table.count() == 1000 and spark.conf.get(SHUFFLE_CLEANUP) == setting
