"""Lenient transaction parsing and JSON export."""

import json

from pyspark.sql import functions as F

from eventide.functions.jsonmsg import mended_message, parse_transaction, transaction_json

# Message texts made up for the tests, one per parsing rule.
CASES = [
    ('{"userId":"a","x":1}', (True, "a", 0.0, 0)),
    ('{"USERID":"a"}', (True, None, 0.0, 0)),
    ('{"userId":42}', (True, "42", 0.0, 0)),
    ('{"userId":1.50}', (True, "1.50", 0.0, 0)),
    ('{"x":{"userId":7.0},"userId": 1e3}', (True, "1e3", 0.0, 0)),
    ('{"userId":2.0,"userId":-0.0}', (True, "-0.0", 0.0, 0)),
    ('{"userId":1.50} {"userId":1.5}', (True, "1.50", 0.0, 0)),
    ('{"x":{"y":[{"userId":7.0}]},"userId":7.00,"z":{"userId":7}}', (True, "7.00", 0.0, 0)),
    ('{"note":"\\"userId\\":3.0 {","userId":3.00,"b":"}"} ] "', (True, "3.00", 0.0, 0)),
    ('\n\t{"userId":"a"}', (True, "a", 0.0, 0)),
    ('{"userId":"a","userId":"b"}', (True, "b", 0.0, 0)),
    ('{"userId":"a"} junk', (True, "a", 0.0, 0)),
    ('{"amount":"12.5","eventTime":"7"}', (True, None, 12.5, 7)),
    ('{"eventTime":1.9}', (True, None, 0.0, 1)),
    ('{"eventTime":-2.7}', (True, None, 0.0, -2)),
    ("{'userId':'a'}", (False, None, None, None)),
    ('{"amount":NaN}', (False, None, None, None)),
    ('{"userId":{"a":1}}', (False, None, None, None)),
    ('{"userId":[1]}', (False, None, None, None)),
    ("null", (False, None, None, None)),
    ("", (False, None, None, None)),
    ('[{"userId":"a"}]', (False, None, None, None)),
    ("{bad", (False, None, None, None)),
    (None, (False, None, None, None)),
    ('{"amount":"abc"}', (False, None, None, None)),
    ('{"eventTime":"7.5"}', (False, None, None, None)),
    ('{\n  "userId" : "caf\\u00e9 ",\n  "amount" : 1e3\n}\n', (True, "café ", 1000.0, 0)),
    ('{"userId":null,"category":null,"amount":null,"eventTime":null}', (True, None, 0.0, 0)),
]


def test_parse_cases(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _e) in enumerate(CASES)], "i int, value string")
    got = df.select("i", parse_transaction(F.col("value")).alias("p")).orderBy("i").collect()
    for (value, expect), row in zip(CASES, got):
        p = row.p
        assert (p.ok, p.user_id, p.amount, p.event_time_ms) == expect, value


def test_export_round_trips(spark):
    rows = [("t1", "a\"b", None, 12.5, 7), ("t2", None, "café", None, None), ("t3", "u", "c", float("nan"), 1),
            ("t4", "u", "c", 12345678.9, -5)]
    df = spark.createDataFrame(rows, "txn_id string, user_id string, category string, amount double, et long")
    out = df.select(transaction_json("txn_id", "user_id", "category", "amount", "et").alias("v")).collect()
    parsed = [json.loads(r.v) for r in out]
    assert [list(p) for p in parsed] == [["txnId", "userId", "category", "amount", "eventTime"]] * 4
    assert parsed[0] == {"txnId": "t1", "userId": 'a"b', "category": None, "amount": 12.5, "eventTime": 7}
    assert parsed[1] == {"txnId": "t2", "userId": None, "category": "café", "amount": 0.0, "eventTime": 0}
    assert parsed[2]["amount"] == "NaN" and parsed[3]["amount"] == 12345678.9
    back = spark.createDataFrame([(r.v,) for r in out], "v string") \
        .select(parse_transaction(F.col("v")).alias("p")).collect()
    assert [r.p.user_id for r in back] == ['a"b', None, "u", "u"]


def test_failfast_stops_at_an_invalid_record(spark, tmp_path):
    import pytest
    from eventide.plans import topic
    # Topic records made up for the test: one valid message, one truncated.
    rows = [(1, "transactions", 0, 10, "u", '{"userId":"u","amount":1.0,"eventTime":5}'),
            (2, "transactions", 0, 11, "u", '{"userId":"u","amo')]
    df = spark.createDataFrame(rows, "record_id long, topic string, kafka_partition int, kafka_offset long, "
                                     "msg_key string, value string") \
        .withColumn("record_ts", F.current_timestamp())
    df.write.parquet(str(tmp_path / "txn_topic.parquet"))
    with pytest.raises(Exception, match="partition 0, offset 11"):
        topic.topic_ingest_failfast(spark, str(tmp_path)).count()
    ok = spark.read.parquet(str(tmp_path / "txn_topic.parquet")).filter("record_id = 1")
    ok.write.parquet(str(tmp_path / "good" / "txn_topic.parquet"))
    assert topic.topic_ingest_failfast(spark, str(tmp_path / "good")).count() == 1


def test_mended_messages(spark):
    # Made up for the test: slips that are mended, and others that are not.
    nan = float("nan")
    cases = [
        ("{'userId':'a','amount':1.50}", ("a", 1.5)), ("{'userId':'it\\'s \"x\" \\\\ \\u00e9'}", ('it\'s "x" \\ é', 0.0)),
        ('{"userId":"it\'s","amount": NaN }', ("it's", nan)), ("[{'userId':1.50,'amount':NaN}]", ("1.50", nan)),
        (' [ {"userId":"a"} ] junk', ("a", 0.0)), ("{'userId':'[x]'}", ("[x]", 0.0)), ("{'userId':'x\n'}", None),
        ('{"userId":NaN}', None), ('{"amount":Infinity}', None), ("[{},{}]", None), ("[]", None), ("[[{}]]", None),
        ('[1]', None), ("{'userId':'a", None), ('[{"userId":"a"}', None), ("{'userId':{'a':1}}", None), ("", None),
        ("null", None), (None, None), ('{"userId":"\\q"}', None), ("{userId:'a'}", None), ("{'userId':\"a'}", None)]
    df = spark.createDataFrame([(i, v) for i, (v, _e) in enumerate(cases)], "i int, value string")
    got = df.select("i", parse_transaction(mended_message("value")).alias("p")).orderBy("i").collect()
    for (value, expect), row in zip(cases, got):
        assert str((row.p.user_id, row.p.amount) if row.p.ok else None) == str(expect), value
