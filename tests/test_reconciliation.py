"""Checks of savepoints, published messages, text output and exact totals, each with a planted fault."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from eventide.config import fresh_dir
from eventide.plans import events, topic
from eventide.sources.messages import publish_log, read_log, with_key_position
from tests.fixtures import TXN_SCHEMA

TOPIC_TYPES = ("record_id long, topic string, kafka_partition int, kafka_offset long, msg_key string, "
               "value string, record_ts timestamp_ntz")
NOON = dt.datetime(2026, 5, 11, 12)


def _cents(x):
    return 0.0 if math.isnan(x) else math.floor(x * 100 + 0.5) / 100


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")


def _savepoints(spark, lost=None):
    """Two partitions and four savepoints of a sound job, made up for the test; ``lost`` is left out of the topic."""
    rng, records, state, saved, commits = random.Random(5), [], {}, [], []
    ends = {0: 100, 1: 100}
    for i in range(200):
        p, user = i % 2, rng.choice(["u1", "u2", None, "null"])
        amount = rng.choice([1.005, 2.675, 0.1, 12.5])
        key = "null" if user is None else f'"{user}"'
        records.append((i, "transactions", p, ends[p], user, f'{{"userId":{key},"amount":{amount}}}', NOON))
        ends[p] += 1
        if i >= 20:
            n, s = state.get(user, (0, 0.0))
            state[user] = (n + 1, s + amount)
        if i in (19, 60, 130, 199):
            k = len(commits) // 2 + 1
            saved += [(k, u, n, s, NOON) for u, (n, s) in state.items()] or [(k, "old", 3, 4.0, NOON)]
            state = state or {"old": (3, 4.0)}
            commits += [(10 * k + q, "user-running-totals", k, "transactions", q, ends[q], NOON) for q in (0, 1)]
    folder = fresh_dir(spark, "savepoints")
    _write(spark, folder, "txn_topic", [r for r in records if r[0] != lost] + records[30:32], TOPIC_TYPES)
    _write(spark, folder, "state_snapshots", saved + saved[-2:],
           "snapshot_id long, user_id string, txn_count long, amount_total double, taken_at timestamp_ntz")
    _write(spark, folder, "source_offsets", commits,
           "commit_id long, group_id string, snapshot_id long, topic string, kafka_partition int, next_offset long, "
           "committed_at timestamp_ntz")
    return folder, saved


def test_sound_savepoints_have_no_gap(spark):
    folder, saved = _savepoints(spark)
    rows = topic.savepoint_reconcile(spark, folder).collect()
    assert {(r.snapshot_id, r.user_id, r.actual_count, r.actual_total) for r in rows} == \
        {(k, u, n, _cents(s)) for k, u, n, s, _t in saved if k > 1}
    assert len(rows) == 15 and all(r.count_gap == 0 and r.expected_total == r.actual_total for r in rows)


def test_a_lost_record_shows_in_its_savepoint_only(spark):
    rows = topic.savepoint_reconcile(spark, _savepoints(spark, lost=100)[0]).collect()
    assert [(r.snapshot_id, r.count_gap) for r in rows if r.count_gap] == [(3, 1)]


@pytest.mark.parametrize("rows_per_block", [10, 10_000])
def test_a_published_log_keeps_each_keys_order(spark, rows_per_block):
    keys = [None, "null", "busy", "busy", "busy", "", " x\t", "café"]
    rows = [(i, keys[i * 7 % 8 if i % 3 else 2], f'"{i}"\n\u0001 ') for i in range(300)]
    path = fresh_dir(spark, "log")
    publish_log(spark.createDataFrame(rows, "seq long, key string, value string"), path, "seq", 3, rows_per_block)
    read = with_key_position(read_log(spark, path, "seq long"), rows_per_block).collect()
    assert sorted((r.seq, r.key, r.value) for r in read) == rows
    for key in set(keys) - {None}:
        own = sorted((r for r in read if r.key == key), key=lambda r: r.seq)
        assert [r.key_position for r in own] == list(range(1, len(own) + 1))
        assert len({r.kafka_partition for r in own}) == 1
    assert all(r.key_position is None for r in read if r.key is None)
    for p in range(3):
        assert sorted(r.kafka_offset for r in read if r.kafka_partition == p) == \
            list(range(sum(r.kafka_partition == p for r in read)))


def test_publish_roundtrip_returns_every_transaction(spark):
    nan = float("nan")
    rows = [(1, "t1", "a", "x", None, 5, 1), (2, "t2", None, None, nan, None, 2), (2, "t2", None, None, nan, None, 2),
            (3, None, "null", 'q"\\\r\n', -1.5, 7, 3), (4, "t4", "a", "", 1e21, -1, 4)]
    folder = fresh_dir(spark, "events")
    _write(spark, folder, "txn_events", rows, TXN_SCHEMA)
    got = sorted(map(str, map(tuple, events.publish_roundtrip(spark, folder).collect())))
    assert got == sorted(map(str, [
        ("a", 1, "t1", "a", "x", 0.0, 5), (None, None, "t2", None, None, nan, 0), (None, None, "t2", None, None, nan, 0),
        ("null", 1, None, "null", 'q"\\\r\n', -1.5, 7), ("a", 2, "t4", "a", "", 1e21, -1)]))
