"""Event-time watermarks and lateness on tables.

A stream with a bounded out-of-orderness ``B`` keeps a watermark ``B`` behind
the largest event time seen so far, over all keys. A tumbling window of size
``W`` closes once that watermark passes its end; with an allowed lateness
``G`` it keeps accepting records for a while and re-emits a corrected
count for each of them, and records later still go to a side output.

On a table the order of arrival is ``seq``. For every row, ``M`` is the
largest event time among rows with a smaller ``seq``; with ``E`` the end of
the row's window the row is

* ``on_time`` when there is no earlier row or ``M < E + B``,
* ``allowed_late`` when ``E + B <= M < E + B + G``,
* ``too_late`` when ``M >= E + B + G``.

Lateness is judged on the window, not on the row: a row far behind the
others is on time while its window is still open.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.money import amount_or_zero
from eventide.functions.timewin import window_start
from eventide.operators.blocks import BlockLayout, Scan, keyed_scan, plan_blocks
from eventide.operators.totals import group_totals

ON_TIME, ALLOWED_LATE, TOO_LATE = "on_time", "allowed_late", "too_late"


@dataclass(frozen=True)
class Profile:
    """Window size, out-of-orderness bound and allowed lateness, in ms."""

    window_ms: int = 10_000
    bound_ms: int = 5_000
    grace_ms: int = 5_000


STANDARD = Profile(10_000, 5_000, 5_000)
SCALED = Profile(3_600_000, 1_800_000, 1_800_000)


def event_time(df: DataFrame, column: str = "event_time_ms"):
    """Event time with an unknown (NULL) time counted as 0."""
    return F.coalesce(F.col(column).cast("long"), F.lit(0).cast("long"))


def table_layout(df: DataFrame, order: str = "seq", time_col: str = "event_time_ms") -> BlockLayout:
    """Blocks of the order column plus the table's largest event time, in one aggregate."""
    return plan_blocks(df, order, extra={"max_event_ms": F.max(event_time(df, time_col))})


def with_max_before(df: DataFrame, order: str = "seq", time_col: str = "event_time_ms",
                    name: str = "max_before_ms", layout: BlockLayout | None = None) -> DataFrame:
    """Add the largest event time among rows with a smaller ``order`` value.

    Rows sharing an order value (exact repeats) see the same maximum; the
    first rows get NULL. Computed block by block with a carried maximum, so
    no task ever holds more than one block.
    """
    return keyed_scan(df, [], order, [Scan(name, event_time(df, time_col), "max", inclusive=False)],
                      layout=layout)


def classify(df: DataFrame, profile: Profile = STANDARD, order: str = "seq",
             time_col: str = "event_time_ms", layout: BlockLayout | None = None) -> DataFrame:
    """Add ``window_start_ms``, ``window_end_ms``, ``max_before_ms`` and ``lateness``."""
    out = with_max_before(df, order, time_col, layout=layout)
    out = out.withColumn("window_start_ms", window_start(event_time(out, time_col), profile.window_ms))
    out = out.withColumn("window_end_ms", F.col("window_start_ms") + F.lit(profile.window_ms))
    m = F.col("max_before_ms")
    end = F.col("window_end_ms")
    lateness = (F.when(m.isNull() | (m < end + F.lit(profile.bound_ms)), F.lit(ON_TIME))
                .when(m < end + F.lit(profile.bound_ms + profile.grace_ms), F.lit(ALLOWED_LATE))
                .otherwise(F.lit(TOO_LATE)))
    return out.withColumn("lateness", lateness)


def largest_event_time(df: DataFrame, time_col: str = "event_time_ms"):
    """The largest event time of the table (one number, via a small aggregate)."""
    return df.agg(F.max(event_time(df, time_col))).first()[0]


def window_panes(classified: DataFrame, profile: Profile = STANDARD, key: str = "category",
                 flush: bool = False, order: str = "seq",
                 table_max_event_time: int | None = None) -> DataFrame:
    """Window results with allowed lateness, from rows tagged by ``classify``.

    Per (key, window): one ``on_time`` pane with the on-time count once the
    window is closed (the table's largest event time reaches ``end + B``, or
    ``flush``); then one ``late_update`` pane per allowed-late row in arrival
    order, carrying the cumulative count of accepted rows so far. Counts are
    cumulative; consumers keep the largest per window.
    """
    if not flush and table_max_event_time is None:
        table_max_event_time = largest_event_time(classified)
    accepted = classified.filter(F.col("lateness") != TOO_LATE)
    per_window = accepted.groupBy(key, "window_start_ms", "window_end_ms").agg(
        F.sum(F.when(F.col("lateness") == ON_TIME, 1).otherwise(0)).cast("long").alias("_on_time"))
    closed = F.lit(True) if flush else (
        F.lit(table_max_event_time) >= F.col("window_end_ms") + F.lit(profile.bound_ms))
    on_time_panes = (per_window.filter((F.col("_on_time") > 0) & closed)
                     .select("window_start_ms", "window_end_ms", key,
                             F.lit("on_time").alias("pane"), F.col("_on_time").alias("txn_count")))
    late = accepted.filter(F.col("lateness") == ALLOWED_LATE)
    w = Window.partitionBy(key, "window_start_ms").orderBy(order)
    late = late.withColumn("_k", F.row_number().over(w)).select(key, "window_start_ms", "window_end_ms", "_k")
    on_counts = per_window.select(F.col(key).alias("_key"), F.col("window_start_ms").alias("_ws"), "_on_time")
    late = late.join(on_counts, late[key].eqNullSafe(on_counts["_key"])
                     & (late["window_start_ms"] == on_counts["_ws"]), "left")
    late_panes = late.select("window_start_ms", "window_end_ms", key,
                             F.lit("late_update").alias("pane"),
                             (F.coalesce(F.col("_on_time"), F.lit(0)) + F.col("_k")).cast("long").alias("txn_count"))
    return on_time_panes.unionByName(late_panes)


def closed_window_summary(df: DataFrame, profile: Profile = Profile(10_000, 5_000, 0),
                          key: str = "category", order: str = "seq",
                          time_col: str = "event_time_ms") -> DataFrame:
    """Windows as a watermark-closed stream without lateness emits them.

    Only on-time rows count (``M < end + B``); a window is emitted once the
    table's largest event time reaches ``end + B``.
    """
    layout = table_layout(df, order, time_col)
    classified = classify(df, Profile(profile.window_ms, profile.bound_ms, 0), order, time_col, layout)
    return closed_windows(classified, profile, layout.extra("max_event_ms"), key, order)


def closed_windows(classified: DataFrame, profile: Profile, table_max_event_time: int | None,
                   key: str = "category", order: str = "seq") -> DataFrame:
    """The on-time count and total of every closed window, from rows tagged by ``classify``."""
    on_time = classified.filter((F.col("lateness") == ON_TIME)
                                & (F.lit(table_max_event_time) >= F.col("window_end_ms") + F.lit(profile.bound_ms)))
    return (group_totals(on_time, [key, "window_start_ms", "window_end_ms"],
                         amount_or_zero("amount"), order)
            .select("window_start_ms", "window_end_ms", key, "txn_count", "total"))


__all__ = ["Profile", "STANDARD", "SCALED", "classify", "with_max_before", "window_panes",
           "closed_window_summary", "closed_windows", "largest_event_time", "table_layout"]
