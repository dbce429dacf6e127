"""Records far behind the others, in streams and in the arrival clock."""

from __future__ import annotations

import datetime as dt

from eventide.config import fresh_dir
from eventide.streaming import jobs
from eventide.streaming.replay import file_stream, run_to_end

TOPIC_TYPES = ("record_id long, topic string, kafka_partition int, kafka_offset long, msg_key string, "
               "value string, record_ts timestamp_ntz")


def _record(i, hour):
    # made up for the test
    value = f'{{"txnId":"t{i}","userId":"u","category":"c","amount":1.0,"eventTime":{i}}}'
    return (i, "transactions", 0, i, "u", value, dt.datetime(2026, 5, 11, hour))


def test_record_hours_behind_an_earlier_batch_is_kept(spark):
    work = fresh_dir(spark, "late")
    for rows in ([_record(1, 12)], [_record(2, 10), _record(3, 12)]):
        spark.createDataFrame(rows, TOPIC_TYPES).coalesce(1).write.mode("append").parquet(f"{work}/source")
    stream = file_stream(spark, f"{work}/source", spark.read.parquet(f"{work}/source").schema)
    run_to_end(jobs.parsed_records(stream).writeStream.format("parquet").option("path", f"{work}/sink")
               .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    assert {r.kafka_offset for r in spark.read.parquet(f"{work}/sink").where("ok").collect()} == {1, 2, 3}


def _run_live(spark, records, start):
    """Run a job over records as a topic delivers them, in two micro-batches, and return its output folder."""
    work = fresh_dir(spark, "live")
    for half in ("kafka_offset < 3000", "kafka_offset >= 3000"):
        records.where(half).coalesce(1).write.mode("append").parquet(f"{work}/source")
    stream = file_stream(spark, f"{work}/source", records.schema)
    run_to_end(start(stream, f"{work}/out", f"{work}/checkpoint", {"availableNow": True}))
    return f"{work}/out"
