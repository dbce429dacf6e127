"""Whole-window functions see each (key, window) group once and whole."""

import pandas as pd

from eventide.operators.window_apply import window_apply
from tests.fixtures import TXN_SCHEMA


def _summary(key, start, end, rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"key": [key], "start": [start], "end": [end], "n": [len(rows)],
                         "seqs": [",".join(str(s) for s in rows["seq"])]})


def test_groups_are_whole_across_arrow_batches(spark):
    # Made-up rows: 3 keys (one NULL) over a few windows, many rows per group.
    rows = [(s, f"t{s}", "u", [None, "a", "b"][s % 3], 1.0, (s // 7) * 4000, s) for s in range(1, 400)]
    df = spark.createDataFrame(rows, TXN_SCHEMA)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        out = window_apply(df, _summary, "key string, start long, end long, n long, seqs string").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expect = {}
    for s, _t, _u, k, _a, e, _arr in rows:
        expect.setdefault((k, e - e % 10000), []).append(s)
    got = {(r.key, r.start): (r.n, r.seqs, r.end) for r in out}
    assert len(out) == len(expect)
    assert got == {k: (len(v), ",".join(map(str, sorted(v))), k[1] + 10000) for k, v in expect.items()}
