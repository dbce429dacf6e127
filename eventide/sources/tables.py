"""Reading the stored tables.

Each reader selects only the columns the jobs use, so Parquet scans prune
columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TXN_COLUMNS = ["seq", "txn_id", "user_id", "category", "amount", "event_time_ms", "arrival_ms"]
TOPIC = "transactions"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def txn_events(spark: SparkSession, base: str) -> DataFrame:
    """The typed transaction table, one row per delivery (repeats included)."""
    return read_table(spark, base, "txn_events").select(*TXN_COLUMNS)


def topic_records(spark: SparkSession, base: str, topic: str = TOPIC,
                  columns: list[str] | None = None, table: str = "txn_topic") -> DataFrame:
    """Records of one topic, each (partition, offset) once, from a table that holds a feed.

    A segment that landed twice gives identical rows, so a hash ``distinct``
    over the selected columns collapses them (its partial step switches
    itself off when it removes little). Test traffic on other topics is
    skipped by a filter the scan pushes down.
    """
    cols = columns or ["record_id", "kafka_partition", "kafka_offset", "msg_key", "value", "record_ts"]
    df = read_table(spark, base, table).filter(F.col("topic") == F.lit(topic))
    return df.select(*cols).distinct()


def epoch_ms(df: DataFrame, ts_col: str):
    """Epoch milliseconds of a timestamp column of ``df`` (independent of the session time zone)."""
    from eventide.functions.timewin import epoch_millis
    return epoch_millis(ts_col, df.schema[ts_col].dataType)
