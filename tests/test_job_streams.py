"""The five jobs as streams, stopped at different times, over a small topic written by the test."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from eventide.config import fresh_dir
from eventide.operators.lateness import Profile
from eventide.plans import topic, topic_streams
from eventide.plans.topic_streams import run_with_restart
from eventide.streaming import jobs
from eventide.streaming.replay import stage_in_order

TOPIC_TYPES = ("record_id long, topic string, kafka_partition int, kafka_offset long, msg_key string, "
               "value string, record_ts timestamp_ntz")
BROKEN = '{"userId":"u","amo'


@pytest.fixture(scope="module")
def base(spark):
    """Records made up for the test: one copy, one cut short, one an hour behind in event time."""
    start, rows = dt.datetime(2026, 5, 11, 12), []
    for i in range(24):
        event = 1_778_500_800_000 + i * 4_000 - (3_600_000 if i == 15 else 7_000 if i % 5 == 4 else 0)
        value = f'{{"txnId":"t{i}","userId":"u{i % 3}","category":"c{i % 2}","amount":{i}.25,"eventTime":{event}}}'
        rows.append((i, "transactions", 0, 100 + i, f"u{i % 3}", BROKEN if i == 9 else value,
                     start + dt.timedelta(seconds=i * 4 + (60 if i > 18 else 0))))
    folder = fresh_dir(spark, "small-topic")
    spark.createDataFrame([*rows, rows[5]], TOPIC_TYPES).repartition(3).write.parquet(f"{folder}/txn_topic.parquet")
    return folder


def _rows(df, columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


@pytest.mark.parametrize("name", ["running_totals", "category_summary", "late_data_audit", "inactivity_monitor"])
def test_stopped_jobs_give_the_batch_result(spark, base, name):
    expected = getattr(topic, f"{name}_job")(spark, base)
    whole = _rows(expected, expected.columns)
    assert whole
    assert _rows(getattr(topic_streams, f"{name}_job")(spark, base), expected.columns) == whole
    first = 1_778_500_800_000
    for stop in (first + 20_000, first + 70_000):
        assert _rows(getattr(topic_streams, f"{name}_restart")(spark, base, stop), expected.columns) == whole


def test_every_job_keeps_unreadable_records(spark, base):
    def windows(*stream, console):
        return jobs.start_window_job(*stream, Profile(), True, console)
    for start in (jobs.start_transaction_log_job, jobs.start_running_totals_job, windows, jobs.start_inactivity_job):
        root = run_with_restart(spark, base, start, restart=False)
        kept = jobs.read_sink(spark, root, "quarantine").collect()
        assert [(r.kafka_offset, r.raw_value) for r in kept] == [(109, BROKEN)]


def test_ranges_are_written_by_several_tasks(spark):
    path = fresh_dir(spark, "ranges")
    files = stage_in_order(spark.range(100), "id", path, batches=2, rows_per_file=10)
    assert files == 5 and len(spark.read.parquet(path).inputFiles()) == 10
    assert spark.read.parquet(path).count() == 100


def test_parsing_a_batch_is_shared_between_tasks(spark):
    assert stage_in_order(spark.range(200_000), "id", fresh_dir(spark, "ranges"), batches=2) == 2


def test_copies_leave_the_topic_before_its_files_are_planned(spark, base):
    records = topic_streams._topic(spark, base)
    assert records.count() == 24
    assert "Exchange" not in records._jdf.queryExecution().toString()
