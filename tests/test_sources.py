"""Generated transactions, keyed messages and console output."""

import json

import pyarrow as pa
from pyspark.sql import functions as F

from eventide.sources.generate import generate_transactions
from eventide.sources.messages import keyed_messages, publish
from eventide.streaming import jobs

# made up for the tests
USERS, CATEGORIES = ["u1", "u2", "u3"], ["books", "tools"]


def test_generation_ignores_partitioning(spark):
    a = generate_transactions(spark, 5000, USERS, CATEGORIES, seed=7, partitions=1)
    b = generate_transactions(spark, 5000, USERS, CATEGORIES, seed=7, partitions=13)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    stats = a.agg(F.min("amount"), F.max("amount"), F.countDistinct("user_id"), F.countDistinct("category"),
                  F.avg((F.col("event_time_ms") < F.col("arrival_ms")).cast("double"))).first()
    assert 0.0 <= stats[0] and stats[1] <= 500.0 and stats[2] == len(USERS) and stats[3] == len(CATEGORIES)
    assert 0.07 < stats[4] < 0.13
    assert generate_transactions(spark, 10, USERS, CATEGORIES, seed=8).collect() != generate_transactions(spark, 10, USERS, CATEGORIES, seed=7).collect()


def test_publish_offline_writes_keyed_json(spark, tmp_path):
    df = generate_transactions(spark, 50, USERS, CATEGORIES, seed=1)
    publish(keyed_messages(df), path=str(tmp_path / "out"))
    back = spark.read.json(str(tmp_path / "out")).collect()
    assert len(back) == 50
    assert all(json.loads(r.value)["userId"] == r.key for r in back)


def test_console_prints_every_line(spark, tmp_path, monkeypatch):
    df = spark.createDataFrame([(f"line {i}",) for i in range(50)], "line string")
    printed = []
    monkeypatch.setattr(jobs, "print_lines", lambda lines: printed.extend(r.line for r in lines.collect()))
    jobs.FanOut(str(tmp_path), {"copy": ("parquet", lambda b: b, [])}, console=True)(df, 0)
    assert sorted(printed) == sorted(f"line {i}" for i in range(50))


def test_lines_are_printed_by_the_batch(capsys):
    batches = [pa.record_batch({"line": lines}) for lines in (["a", "b\nc"], ["d"])]
    assert [len(b) for b in jobs.line_printer()(batches)] == [0, 0]
    assert capsys.readouterr().out == "a\nb\nc\nd\n"
