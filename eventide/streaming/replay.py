"""Feeding stored tables to streaming queries in arrival order.

A table is cut into contiguous ranges of its order column and each range is
appended as the same number of files, one write after the other. A file stream
taking so many files per trigger then sees one range per micro-batch.
On a cluster the same queries read the Kafka topic instead
(``kafka_source``).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.blocks import plan_blocks, with_blocks


# Rows that one task writes, and later reads and parses, and that one micro-batch takes at most.
ROWS_PER_FILE = 50_000
ROWS_PER_BATCH = 200_000_000


def stage_in_order(df: DataFrame, order: str, path: str, batches: int, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Append ``df`` to ``path`` as at least ``batches`` consecutive ranges of ``order``.

    Returns the number of files in a range. All tasks write one range together, each
    its own part of it; a stream that takes so many files per trigger gets one range
    per micro-batch.
    """
    n = df.count()
    batches = max(1, batches, math.ceil(n / ROWS_PER_BATCH))
    files = max(1, math.ceil(n / batches / rows_per_file))
    layout = plan_blocks(df, order, max(1, math.ceil(n / (batches * files))))
    dealt = with_blocks(df, order, layout, "_file")
    for first in range(0, layout.blocks, files):
        part = dealt.where(F.col("_file").between(first, first + files - 1))
        (part.repartitionById(files, (F.col("_file") - first).cast("int")).drop("_file").sortWithinPartitions(order)
         .write.mode("append").parquet(path))
    return files


def file_stream(spark: SparkSession, path: str, schema, files_per_trigger: int = 1) -> DataFrame:
    """A stream over the staged files, oldest first, ``files_per_trigger`` per batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .option("latestFirst", "false").parquet(path))


def kafka_source(spark: SparkSession, servers: str, topic: str = "transactions",
                 starting: dict[int, int] | None = None) -> DataFrame:
    """The topic from its earliest offset (or from ``starting``: partition -> offset), value as text.

    Needs the Kafka connector on the classpath of the cluster.
    """
    import json
    start = "earliest" if not starting else json.dumps({topic: {str(p): int(o) for p, o in starting.items()}})
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", start).load())
    return raw.select(F.col("partition").cast("int").alias("kafka_partition"),
                      F.col("offset").alias("kafka_offset"),
                      F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("value"),
                      F.col("timestamp").alias("record_ts"))


def run_until_idle(query: StreamingQuery, idle_s: float) -> None:
    """Run a live query until no input has arrived for ``idle_s`` seconds, then stop it.

    Used where processing-time timers must fire after the input ends, which
    an ``availableNow`` trigger would not wait for.
    """
    import time
    last_input = time.time()
    seen = None
    try:
        while True:
            if query.exception() is not None:
                raise RuntimeError(str(query.exception()))
            progress = query.lastProgress
            if progress is not None and progress.get("batchId") != seen:
                seen = progress.get("batchId")
                if progress.get("numInputRows", 0) > 0:
                    last_input = time.time()
            if time.time() - last_input >= idle_s and not query.status.get("isDataAvailable", False):
                return
            time.sleep(0.25)
    finally:
        query.stop()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish all input, then stop it."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
