"""Results do not depend on the session time zone."""

import os

import duckdb

from eventide.plans import events, topic


def test_epoch_times_ignore_the_session_zone(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    expect = {r[0]: r[1] for r in duckdb.sql(
        f"SELECT kafka_offset, epoch_us(record_ts) // 1000 FROM '{base}/txn_topic.parquet' "
        f"WHERE topic = 'transactions' AND kafka_partition = 0").fetchall()}
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {r.kafka_offset: r.arrival_ms for r in topic.topic_ingest(spark, base)
               .filter("kafka_partition = 0").select("kafka_offset", "arrival_ms").collect()}
        rewinds = topic.offset_rewinds(spark, base).collect()
        resumed = events.running_totals_resumed(spark, base).count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == expect
    assert [r.committed_at_ms for r in rewinds] == [r.committed_at_ms for r in topic.offset_rewinds(spark, base).collect()]
    assert resumed == events.running_totals_resumed(spark, base).count()
