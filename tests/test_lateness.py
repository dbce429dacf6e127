"""Lateness classes, panes and closed windows on the hand-worked trace."""

from pyspark.sql import functions as F

from eventide.functions import text
from eventide.operators import lateness
from eventide.operators.lateness import Profile
from tests.fixtures import GOLDEN_LATENESS, TXN_SCHEMA, golden_df


def test_classes_match_trace(spark):
    out = lateness.classify(golden_df(spark)).orderBy("seq").collect()
    assert [r.lateness for r in out] == GOLDEN_LATENESS
    assert [r.max_before_ms for r in out][:3] == [None, 101000, 109999]


def test_panes_match_trace(spark):
    c = lateness.classify(golden_df(spark))
    panes = lateness.window_panes(c, Profile(), "category", flush=False)
    lines = panes.select(text.pane_line("window_start_ms", "window_end_ms", "category", "txn_count")
                         .alias("l")).collect()
    assert sorted(r.l for r in lines) == sorted([
        "window[100000 - 110000] category=grocery count=3",
        "window[100000 - 110000] category=grocery count=4",
        "window[100000 - 110000] category=dining count=1",
        "window[100000 - 110000] category=grocery count=5",
        "window[110000 - 120000] category=fuel count=2",
        "window[110000 - 120000] category=travel count=2",
    ])


def test_closed_summary_matches_trace(spark):
    out = lateness.closed_window_summary(golden_df(spark))
    lines = out.select(text.summary_line("window_start_ms", "window_end_ms", "category", "txn_count",
                                         "total").alias("l")).collect()
    assert sorted(r.l for r in lines) == sorted([
        "window[100000 - 110000] category=grocery count=3 total=35.0",
        "window[110000 - 120000] category=fuel count=2 total=7.0",
        "window[110000 - 120000] category=travel count=2 total=13.0",
    ])


def test_every_row_gets_one_class_and_repeats_agree(spark):
    rows = [(s, f"t{s}", "u", "c", 1.0, 100000 - 3000 * (s % 4), s) for s in range(1, 40)]
    rows += [rows[5], rows[5], rows[17]]
    df = spark.createDataFrame(rows, TXN_SCHEMA)
    c = lateness.classify(df)
    assert c.count() == len(rows)
    per_seq = c.groupBy("seq").agg(F.countDistinct("lateness").alias("n"), F.countDistinct("max_before_ms"))
    assert per_seq.filter("n > 1").count() == 0


def test_blocks_do_not_change_the_maximum(spark):
    rows = [(s, f"t{s}", "u", "c", 1.0, (s * 7919) % 100003, s) for s in range(1, 3000)]
    df = spark.createDataFrame(rows, TXN_SCHEMA)
    one = lateness.with_max_before(df).select("seq", "max_before_ms")
    from eventide.operators import blocks
    many = blocks.keyed_scan(df, [], "seq",
                             [blocks.Scan("max_before_ms", F.col("event_time_ms"), "max", inclusive=False)],
                             rows_per_block=97).select("seq", "max_before_ms")
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    best, expect = None, {}
    for s, *_rest in rows:
        expect[s] = best
        e = (s * 7919) % 100003
        best = e if best is None else max(best, e)
    got = {r.seq: r.max_before_ms for r in many.collect()}
    assert got == expect
