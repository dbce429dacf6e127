"""The transaction topic as typed records.

Records of the ``transactions`` topic are parsed with the lenient message
rules (``eventide.functions.jsonmsg``). Each record keeps its coordinates
(partition, offset), its delivery order ``record_id`` and its arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.config import stage
from eventide.functions.jsonmsg import json_fields, typed_transaction
from eventide.sources.tables import TOPIC, epoch_ms, topic_records

TYPED = ["txn_id", "user_id", "category", "amount", "event_time_ms"]


def parse_records(records: DataFrame, value: str = "value") -> DataFrame:
    """Add ``ok`` and the typed transaction fields to topic records."""
    # The JSON is parsed in its own projection, once per record; the typed
    # fields are then read from the parsed value.
    parsed = records.withColumn("_j", json_fields(F.col(value))) \
        .withColumn("_p", typed_transaction(F.col("_j"), F.col(value)))
    return parsed.select(*records.columns, F.col("_p.ok").alias("ok"), *[F.col(f"_p.{c}").alias(c) for c in TYPED])


def topic_transactions(spark: SparkSession, base: str, topic: str = TOPIC) -> DataFrame:
    """Every record of the topic once, parsed: coordinates, order, arrival, fields, ok, value."""
    records = topic_records(spark, base, topic)
    records = records.withColumn("arrival_ms", epoch_ms(records, "record_ts"))
    return parse_records(records)


def valid_transactions(spark: SparkSession, base: str, topic: str = TOPIC,
                       columns: list[str] | None = None, landed: bool = True) -> DataFrame:
    """Only the records that parse; invalid ones belong to the quarantine.

    With ``landed`` the parsed rows (only ``columns``) are written once to the
    shared folder and read back, so a job that scans its input several times
    parses each message once.
    """
    valid = topic_transactions(spark, base, topic).filter(F.col("ok"))
    if columns:
        valid = valid.select(*columns)
    return stage(valid, "landed-transactions") if landed else valid
