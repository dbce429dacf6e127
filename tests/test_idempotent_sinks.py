"""Batch handlers that must give the same tables when a micro-batch is applied twice."""

import tempfile

from eventide.sources.topic import parse_records
from eventide.streaming.landing import Landing, read_landed
from eventide.streaming.upsert import TotalsUpsert

ROWS = "record_id long, user_id string, amount double, arrival_ms long"


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_upsert_twice_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/totals"
    up = TotalsUpsert(root)
    b0 = spark.createDataFrame([(1, "a", 1.005, 10), (2, None, 2.0, 11), (3, "a", 0.5, 12)], ROWS)
    b1 = spark.createDataFrame([(4, "a", 2.675, 20), (5, "b", None, 21)], ROWS)
    up(b0, 0)
    up(b1, 1)
    first = _sorted(up.current(spark))
    up(b1, 1)
    assert _sorted(up.current(spark)) == first
    s = 0.0
    for a in (1.005, 0.5, 2.675):
        s += a
    expected_a = (3, int((s * 100 + 0.5) // 1) / 100, 20)
    assert ("a",) + expected_a in first
    assert (None, 1, 2.0, 11) in first and ("b", 1, 0.0, 21) in first


def test_landing_twice_keeps_each_record_once(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land = Landing(f"{root}/typed", f"{root}/quarantine")
    # Topic records made up for the test, one of them unreadable and one delivered twice.
    recs = spark.createDataFrame([
        (0, 1, '{"userId":"a","amount":1.0,"eventTime":5}', 3_600_000),
        (0, 2, '{"userId":"b"', 3_600_500),
        (0, 2, '{"userId":"b"', 3_600_500),
        (1, 7, '{"userId":"c","amount":"2.5","eventTime":"9"}', 7_300_000)],
        "kafka_partition int, kafka_offset long, value string, arrival_ms long")
    batch = parse_records(recs)
    land(batch, 0)
    land(batch, 0)
    land(batch, 5)
    out = read_landed(spark, f"{root}/typed", f"{root}/quarantine")
    got = sorted((r.kafka_partition, r.kafka_offset, r.status, r.user_id, r.raw_value) for r in out.collect())
    assert got == [(0, 1, "ok", "a", None), (0, 2, "invalid", None, '{"userId":"b"'), (1, 7, "ok", "c", None)]
