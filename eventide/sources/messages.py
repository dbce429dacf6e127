"""Keyed transaction messages: build them from a table, publish them and read them back.

The producer keys each message by user, so one user's messages stay in one
partition of the topic and keep their order; the value is one JSON object
with the five wire fields.

Without a broker the topic is a message log in files: one folder per partition,
JSON lines within, each with its offset. As on a topic, all messages of a key
share a partition and keep their order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.jsonmsg import transaction_json
from eventide.operators.blocks import DEFAULT_ROWS_PER_BLOCK, Scan, keyed_scan

LOG_SCHEMA = "kafka_partition int, kafka_offset long, key string, value string"


def keyed_messages(df: DataFrame, *more: str) -> DataFrame:
    """``key`` (the user, NULL kept) and ``value`` (the JSON object) per transaction, and the columns in ``more``."""
    return df.select(*more, F.col("user_id").alias("key"),
                     transaction_json("txn_id", "user_id", "category", "amount", "event_time_ms").alias("value"))


def publish(messages: DataFrame, servers: str | None = None, topic: str = "transactions",
            path: str | None = None) -> None:
    """Write keyed messages to a Kafka topic, or offline as JSON lines to a new folder.

    The Kafka path needs the Kafka connector on the cluster's classpath.
    """
    if servers:
        (messages.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
    elif path:
        messages.select("key", "value").write.mode("errorifexists").json(path)
    else:
        raise ValueError("give Kafka servers or an output path")


def publish_log(messages: DataFrame, path: str, order: str, partitions: int = 12,
                rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> None:
    """Write ``key``, ``value`` and any further columns as a new message log at ``path``.

    A key's hash decides its partition; messages without a key are dealt by their
    place in ``order``. Offsets count each partition's messages in ``order`` from 0.
    They are assigned block by block, so a partition with a very busy key is
    numbered and written by many tasks.
    """
    dealt = F.pmod(F.xxhash64(F.coalesce("key", F.col(order).cast("string"))), F.lit(partitions)).cast("int")
    numbered = keyed_scan(messages.withColumn("kafka_partition", dealt), ["kafka_partition"], order,
                          [Scan("kafka_offset", F.lit(1).cast("long"))], rows_per_block=rows_per_block)
    (numbered.withColumn("kafka_offset", F.col("kafka_offset") - F.lit(1))
     .write.partitionBy("kafka_partition").option("ignoreNullFields", "false").mode("errorifexists").json(path))


def read_log(spark: SparkSession, path: str, more: str = "") -> DataFrame:
    """The messages of a log from its start; ``more`` names further columns and types, as in ``seq long``."""
    return spark.read.schema(", ".join(filter(None, [LOG_SCHEMA, more]))).json(path)


def with_key_position(log: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Add ``key_position``: a message's place (from 1) among those of its key as a consumer reads them.

    A key's messages share a partition, so their offsets order them. Messages without a key have no place.
    """
    keyed = keyed_scan(log.where("key is not null"), ["key"], "kafka_offset",
                       [Scan("key_position", F.lit(1).cast("long"))], rows_per_block=rows_per_block)
    return keyed.unionByName(log.where("key is null"), allowMissingColumns=True)
