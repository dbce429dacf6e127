"""Small hand-built transaction tables (made up for the tests)."""

from __future__ import annotations

TXN_SCHEMA = ("seq long, txn_id string, user_id string, category string, amount double, "
              "event_time_ms long, arrival_ms long")

# A trace that hits every lateness boundary to the millisecond
# (window 10 s, bound 5 s, grace 5 s). Made up for the tests.
GOLDEN = [
    (1, "t1", "alice", "grocery", 10.0, 101000),
    (2, "t2", "bob", "grocery", 20.5, 109999),
    (3, "t3", "alice", "travel", 5.25, 110000),
    (4, "t4", "carol", "fuel", 1.0, 114999),
    (5, "t5", "bob", "grocery", 4.5, 102000),
    (6, "t6", "alice", "travel", 7.75, 115000),
    (7, "t7", "bob", "grocery", 2.0, 103000),
    (8, "t8", "dave", "dining", 3.0, 104000),
    (9, "t9", "carol", "fuel", 6.0, 119999),
    (10, "t10", "erin", "grocery", 8.0, 105000),
    (11, "t11", "alice", "travel", 9.0, 120000),
    (12, "t12", "bob", "grocery", 1.5, 106000),
    (13, "t13", "carol", "fuel", 2.25, 125000),
]

GOLDEN_LATENESS = ["on_time"] * 6 + ["allowed_late", "allowed_late", "on_time", "allowed_late",
                                     "on_time", "too_late", "on_time"]
GOLDEN_RUNNING = [(1, 10.0), (1, 20.5), (2, 15.25), (1, 1.0), (2, 25.0), (3, 23.0), (3, 27.0),
                  (1, 3.0), (2, 7.0), (1, 8.0), (4, 32.0), (4, 28.5), (3, 9.25)]


def golden_df(spark):
    rows = [(s, t, u, c, a, e, 1_000_000 + 500 * s) for s, t, u, c, a, e in GOLDEN]
    return spark.createDataFrame(rows, TXN_SCHEMA)
