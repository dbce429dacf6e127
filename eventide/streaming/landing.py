"""Landing the topic as a typed table plus a quarantine table.

Each micro-batch is parsed once. Valid records are appended to a typed table
partitioned by arrival hour; unreadable ones go, verbatim, to a quarantine
table with the same partitioning. Before writing, the batch is anti-joined
with the (partition, offset) pairs already landed in the same arrival hours,
read with partition pruning, so a retried batch or a replay of the topic over
records already landed adds nothing. Copies of one record share their arrival
time and therefore their hour, which makes the check exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import hour_bucket
from eventide.sources.topic import TYPED
from eventide.streaming.commits import path_exists

COORDS = ["kafka_partition", "kafka_offset"]
HOUR = "arrival_hour"
TYPED_SCHEMA = ("kafka_partition int, kafka_offset long, arrival_ms long, txn_id string, user_id string, "
                "category string, amount double, event_time_ms long, arrival_hour string")
QUARANTINE_SCHEMA = "kafka_partition int, kafka_offset long, arrival_ms long, raw_value string, arrival_hour string"


class Landing:
    """``foreachBatch`` handler landing parsed topic records exactly once."""

    def __init__(self, typed_path: str, quarantine_path: str):
        self.typed_path, self.quarantine_path = typed_path, quarantine_path

    def _landed(self, spark, hours: list[str]) -> DataFrame | None:
        parts = []
        # Explicit schema: a table written from a batch without such rows has no files yet.
        schema = f"kafka_partition int, kafka_offset long, {HOUR} string"
        for path in (self.typed_path, self.quarantine_path):
            if path_exists(spark, path):
                parts.append(spark.read.schema(schema).parquet(path).filter(F.col(HOUR).isin(hours))
                             .select(*COORDS))
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.dropDuplicates(COORDS).withColumn(HOUR, hour_bucket("arrival_ms")).persist()
        try:
            hours = [r[HOUR] for r in rows.select(HOUR).distinct().collect()]
            landed = self._landed(spark, hours)
            new = rows if landed is None else rows.join(landed, COORDS, "left_anti")
            new = new.persist()
            new.filter(F.col("ok")).select(*COORDS, "arrival_ms", *TYPED, HOUR) \
                .write.mode("append").partitionBy(HOUR).parquet(self.typed_path)
            new.filter(~F.col("ok")).select(*COORDS, "arrival_ms", F.col("value").alias("raw_value"), HOUR) \
                .write.mode("append").partitionBy(HOUR).parquet(self.quarantine_path)
            new.unpersist()
        finally:
            rows.unpersist()


def read_landed(spark, typed_path: str, quarantine_path: str) -> DataFrame:
    """Both tables as one: typed rows with status 'ok', quarantined ones 'invalid'."""
    typed = spark.read.schema(TYPED_SCHEMA).parquet(typed_path).select(
        *COORDS, "arrival_ms", *TYPED, F.lit("ok").alias("status"), F.lit(None).cast("string").alias("raw_value"))
    bad = spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path).select(
        *COORDS, "arrival_ms", *[F.lit(None).cast(typed.schema[c].dataType).alias(c) for c in TYPED],
        F.lit("invalid").alias("status"), "raw_value")
    return typed.unionByName(bad)


__all__ = ["Landing", "read_landed"]
