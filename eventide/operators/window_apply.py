"""Whole-window functions: a caller's code over every (key, window) group.

The caller's function receives the key, the window bounds and all rows of the
window as a pandas DataFrame (in arrival order) and returns any number of
rows. Rows are hash-partitioned by (key, window) with one shuffle and sorted
within each partition, then streamed through ``mapInPandas``: each Arrow batch
is split into its groups, and a group that continues into the next batch is
held back until it is complete. A group is the traffic of one key in one
window, so it stays as small as the window is short; no group ever needs the
rest of its partition in memory.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.timewin import window_start

# Window functions defined here travel to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def window_apply(df: DataFrame, fn: Callable[[object, int, int, pd.DataFrame], pd.DataFrame], schema: str,
                 key: str = "category", window_ms: int = 10_000, order: str = "seq",
                 time_col: str = "event_time_ms") -> DataFrame:
    """Run ``fn(key, start_ms, end_ms, rows)`` on every (key, window) and union the results."""
    t = F.coalesce(F.col(time_col).cast("long"), F.lit(0).cast("long"))
    # An explicit partition count: the work per row is Python, so the
    # partitions must not be merged into a few tasks after the shuffle.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (df.withColumn("_ws", window_start(t, window_ms))
            .withColumn("_knull", F.col(key).isNull())
            .repartition(parts, key, "_ws")
            .sortWithinPartitions("_knull", key, "_ws", order))

    def groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending = None
        for pdf in batches:
            if pending is not None:
                pdf = pd.concat([pending, pdf], ignore_index=True)
            ids = ((pdf["_knull"] != pdf["_knull"].shift())
                   | (pdf[key].fillna("") != pdf[key].fillna("").shift())
                   | (pdf["_ws"] != pdf["_ws"].shift())).cumsum()
            last = ids.iloc[-1]
            pending = pdf[ids == last]
            done = pdf[ids != last]
            out = [_run(g) for _gid, g in done.groupby(ids[ids != last], sort=False)]
            if out:
                yield pd.concat(out, ignore_index=True)
        if pending is not None and len(pending):
            yield _run(pending)

    def _run(g: pd.DataFrame) -> pd.DataFrame:
        start = int(g["_ws"].iloc[0])
        k = None if bool(g["_knull"].iloc[0]) else g[key].iloc[0]
        return fn(k, start, start + window_ms, g.drop(columns=["_ws", "_knull"]).reset_index(drop=True))

    return rows.mapInPandas(groups, schema)


def largest_in_window(key, start_ms: int, end_ms: int, rows: pd.DataFrame) -> pd.DataFrame:
    """Example window function: count, ordered total and the largest transaction of the window."""
    amounts = rows["amount"].astype("float64").fillna(0.0)
    total = 0.0
    for a in amounts.to_numpy():
        total += a
    top = int(amounts.to_numpy().argmax()) if len(rows) else 0
    return pd.DataFrame({
        "window_start_ms": [start_ms], "window_end_ms": [end_ms], "category": [key],
        "txn_count": [len(rows)], "total": [total], "largest_txn_id": [rows["txn_id"].iloc[top]],
        "largest_amount": [float(amounts.iloc[top])]})


LARGEST_SCHEMA = ("window_start_ms long, window_end_ms long, category string, txn_count long, total double, "
                  "largest_txn_id string, largest_amount double")
