"""Topic and table jobs without SQL, checked against brute-force Python over the same rows."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from eventide.functions.jsonmsg import parse_transaction
from eventide.plans import events, topic
from eventide.sources.tables import topic_records
from eventide.sources.topic import parse_records, topic_transactions


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _cents(s):
    return 0.0 if math.isnan(s) else math.floor(s * 100 + 0.5) / 100


def test_ingest_rejects_by_hour(spark, base):
    rows = topic_transactions(spark, base).select("record_id", "arrival_ms", "ok", "txn_id").collect()
    seen, expect = set(), {}
    for r in sorted(rows, key=lambda r: r.record_id):
        h = r.arrival_ms - r.arrival_ms % 3_600_000
        e = expect.setdefault(h, [0, 0, 0, 0])
        e[0] += 1
        e[1 if r.ok else 2] += 1
        if r.ok and r.txn_id is not None:
            if r.txn_id in seen:
                e[3] += 1
            seen.add(r.txn_id)
    got = {r.hour_start_ms: [r.records, r.valid, r.invalid, r.resent]
           for r in topic.ingest_rejects_by_hour(spark, base).collect()}
    assert got == expect


def test_delay_quantiles_are_actual_delays_near_their_rank(spark, base):
    df = events.txn_events(spark, base).filter(F.col("event_time_ms").isNotNull())
    delays = {}
    for r in df.select("category", (F.col("arrival_ms") - F.col("event_time_ms")).alias("d")).collect():
        delays.setdefault(r.category, []).append(r.d)
    for r in events.event_delay_quantiles(spark, base).collect():
        values = sorted(delays[r.category])
        n = len(values)
        assert r.rows == n
        for q, v in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms), (0.999, r.p999_ms)):
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - q * n) for k in ranks) <= 0.001 * n + 1


def test_json_export_parses_back_to_the_row(spark, base):
    out = events.json_export(spark, base)
    src = events.txn_events(spark, base)
    joined = out.join(src, "seq").select(
        "value", "msg_key", "txn_id", "user_id", "category", "amount", "event_time_ms").limit(5000).collect()
    for r in joined:
        obj = json.loads(r.value)
        assert list(obj) == ["txnId", "userId", "category", "amount", "eventTime"]
        assert r.msg_key == r.user_id and obj["userId"] == r.user_id and obj["category"] == r.category
        assert obj["txnId"] == r.txn_id and obj["eventTime"] == (r.event_time_ms or 0)
        if r.amount is None:
            assert obj["amount"] == 0.0
        elif math.isnan(r.amount):
            assert obj["amount"] == "NaN"
        else:
            assert obj["amount"] == r.amount
    back = out.select("seq", parse_transaction(F.col("value")).alias("p")).join(src, "seq")
    mismatched = back.filter(
        ~F.col("p.ok")
        | ~F.col("p.user_id").eqNullSafe(F.col("user_id")) | ~F.col("p.category").eqNullSafe(F.col("category"))
        | ~F.col("p.txn_id").eqNullSafe(F.col("txn_id"))
        | ~(F.col("p.event_time_ms") == F.coalesce("event_time_ms", F.lit(0)))
        | ~((F.col("p.amount") == F.coalesce("amount", F.lit(0.0))) | (F.isnan("p.amount") & F.isnan("amount"))))
    assert mismatched.count() == 0


def test_running_totals_from_snapshot(spark, base):
    k = 2
    snaps = spark.read.parquet(f"{base}/state_snapshots.parquet").filter(F.col("snapshot_id") == k).collect()
    opening = {r.user_id: (r.txn_count, r.amount_total) for r in snaps}
    commits = spark.read.parquet(f"{base}/source_offsets.parquet").filter(
        (F.col("group_id") == "user-running-totals") & (F.col("snapshot_id") == k)).collect()
    start = {}
    for c in sorted(commits, key=lambda c: (c.committed_at, c.commit_id)):
        start[c.kafka_partition] = c.next_offset
    rows = topic_transactions(spark, base).filter("ok").select(
        "kafka_partition", "kafka_offset", "record_id", "user_id", "amount").collect()
    state, expect = {}, {}
    for r in sorted(rows, key=lambda r: r.record_id):
        if r.kafka_offset < start.get(r.kafka_partition, -1):
            continue
        n, s = state.get(r.user_id, opening.get(r.user_id, (0, 0.0)))
        n, s = n + 1, s + (r.amount if r.amount is not None else 0.0)
        state[r.user_id] = (n, s)
        expect[(r.kafka_partition, r.kafka_offset)] = (r.user_id, n, _cents(s))
    got = {(r.kafka_partition, r.kafka_offset): (r.user_id, r.running_count, r.running_total)
           for r in topic.running_totals_from_snapshot(spark, base, k).collect()}
    assert got == expect


def test_quarantine_replay_handles_every_unreadable_record_once(spark, base):
    rows = topic.quarantine_replay_job(spark, base).collect()
    bad = {(feed, r.kafka_partition, r.kafka_offset): r.value for feed in ("txn_topic", "strict_topic")
           for r in parse_records(topic_records(spark, base, table=feed)).where("not ok").collect()}
    assert len(rows) == len(bad) and {(r.feed, r.kafka_partition, r.kafka_offset): r.raw_value for r in rows} == bad
    assert {r.status for r in rows} == {"recovered", "lost"}
    for r in rows:
        if r.status == "lost":
            assert r.user_id is None and r.amount is None
        elif r.raw_value.startswith("["):
            (sent,) = json.loads(r.raw_value)
            assert (r.txn_id, r.category) == (sent["txnId"], sent["category"])
