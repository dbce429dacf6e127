"""The strict ingest over a small feed written by the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventide.config import fresh_dir
from eventide.plans import topic_streams

FEED = "record_id long, topic string, kafka_partition int, kafka_offset long, msg_key string, value string"
# Made up for the test: messages cut short.
BROKEN, ALSO_BROKEN, SANDBOX = '{"userId":"u","amo', '{"userId":', "not json"


def _base(spark, broken: bool):
    rows = [(i, "transactions", i % 3, 100 + i, "u", f'{{"userId":"u{i}","amount":{i}}}') for i in range(20)]
    rows.append((3, "txn-sandbox", 0, 5, None, SANDBOX))
    if broken:
        # Record 11 is the first in arrival order, though partition 0 has a smaller offset.
        rows[11] = (11, "transactions", 2, 900, "u", BROKEN)
        rows[12] = (12, "transactions", 0, 112, "u", ALSO_BROKEN)
    folder = fresh_dir(spark, "strict-feed")
    (spark.createDataFrame([*rows, rows[4], rows[11]], FEED).withColumn("record_ts", F.timestamp_millis("record_id"))
     .repartition(3).write.parquet(f"{folder}/strict_topic.parquet"))
    return folder


@pytest.mark.parametrize("batches", [1, 2, 7])
def test_stops_twice_at_the_first_unreadable_record(spark, batches):
    rows = topic_streams.topic_ingest_failfast_stream(spark, _base(spark, True), batches).collect()
    assert sorted(r.user_id for r in rows if r.kind == "record") == sorted(f"u{i}" for i in range(11))
    assert all(r.run is None and r.raw_value is None for r in rows if r.kind == "record")
    failed = sorted((r.run, r.kafka_partition, r.kafka_offset, r.raw_value) for r in rows if r.kind == "failure")
    assert failed == [(1, 2, 900, BROKEN), (2, 2, 900, BROKEN)]


def test_a_readable_feed_ends_without_failure(spark):
    rows = topic_streams.topic_ingest_failfast_stream(spark, _base(spark, False), 3).collect()
    assert sorted(r.kafka_offset for r in rows) == list(range(100, 120)) and {r.kind for r in rows} == {"record"}
