"""The transaction jobs as restartable streaming queries over the topic.

Each job reads topic records (a Kafka topic on a cluster, staged topic files
here), parses the messages, keeps invalid ones in a quarantine sink, and writes its results.
All sinks of a micro-batch are written under a folder named for the batch
id, overwriting on a retry, so every sink holds each row exactly once; the
checkpoint holds the source position and the job's state, so a stopped job
resumes without repeating or losing output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import text
from eventide.functions.timewin import epoch_millis
from eventide.operators.lateness import Profile
from eventide.sources.topic import TYPED, parse_records
from eventide.streaming.replay import run_to_end
from eventide.streaming.running import running_totals_stream
from eventide.streaming.windows import WindowEngine

COORDS = ["kafka_partition", "kafka_offset"]


def parsed_records(records: DataFrame) -> DataFrame:
    """Topic records, parsed, with ``arrival_ms``; records may be late by any time.

    A topic delivers each (partition, offset) once. Stored copies of a topic that
    may hold a record twice are freed of copies before they are streamed.
    """
    arrival = epoch_millis("record_ts", records.schema["record_ts"].dataType)
    return parse_records(records.withColumn("arrival_ms", arrival))


def arrival_order(records: DataFrame) -> list[str]:
    """The columns that order records by arrival.

    Stored feeds number their records over all partitions. A live topic has the broker's
    time, and in one millisecond the order of each partition.
    """
    return ["record_id"] if "record_id" in records.columns else ["arrival_ms", *COORDS]


def line_printer():
    """A function for tasks that prints the text of Arrow batches and passes none of it on."""
    def show(batches):
        for batch in batches:
            if len(batch):
                print("\n".join(batch.column(0).to_pylist()))
            yield batch.slice(0, 0)
    return show


def print_lines(lines: DataFrame) -> None:
    """Print the ``line`` column to the standard output of the tasks that hold it (an executor's log)."""
    lines.select("line").where("line is not null").mapInArrow(line_printer(), "line string") \
        .write.format("noop").mode("overwrite").save()


class FanOut:
    """``foreachBatch`` handler writing one computed batch to several sinks.

    The batch is computed once (persisted), then each sink writes it to
    ``<root>/<sink>/batch=<id>``, replacing that folder if the batch is
    retried; ``root`` must be a folder that belongs to this job. ``sinks``
    maps a sink name to ``(format, select, partition_by)``.
    """

    def __init__(self, root: str, sinks: dict[str, tuple[str, Callable[[DataFrame], DataFrame], list[str]]],
                 console: bool = False):
        self.root, self.sinks, self.console = root.rstrip("/"), sinks, console

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for name, (fmt, select, partition_by) in self.sinks.items():
                out = select(batch)
                writer = out.write.mode("overwrite").format(fmt)
                if partition_by:
                    writer = writer.partitionBy(*partition_by)
                writer.save(f"{self.root}/{name}/batch={batch_id}")
            if self.console:
                print_lines(batch)
        finally:
            batch.unpersist()


def read_sink(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Everything a FanOut sink holds, without its batch folders."""
    path = f"{root.rstrip('/')}/{name}"
    if fmt == "text":
        return spark.read.text(path).drop("batch")
    return spark.read.format(fmt).load(path).drop("batch")


def _quarantine(b: DataFrame) -> DataFrame:
    return b.filter(~F.col("ok")).select(*COORDS, "arrival_ms", F.col("value").alias("raw_value"))


class Quarantining:
    """``foreachBatch`` handler that sets unreadable records aside and hands the others to ``engine``.

    With ``console`` the text lines that the engine wrote below ``lines`` are printed, too.
    """

    def __init__(self, root: str, engine: Callable[[DataFrame, int], None], columns: list[str], lines: str,
                 console: bool = False):
        self.root, self.engine, self.columns = root.rstrip("/"), engine, columns
        self.lines, self.console = lines, console

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            _quarantine(batch).write.mode("overwrite").parquet(f"{self.root}/quarantine/batch={batch_id}")
            self.engine(batch.filter(F.col("ok")).select(*self.columns), batch_id)
            if self.console:
                written = batch.sparkSession.read.schema("value string").text(f"{self.lines}/batch={batch_id}")
                print_lines(written.withColumnRenamed("value", "line"))
        finally:
            batch.unpersist()


def start_running_totals_job(records: DataFrame, root: str, checkpoint: str, trigger: dict,
                             console: bool = False):
    """Job 3 as a stream: per valid record, the user's running count and total; invalid ones quarantined."""
    parsed = parsed_records(records)
    order = arrival_order(parsed)
    kept = list(dict.fromkeys([*COORDS, *order, "arrival_ms"]))
    valid = parsed.filter(F.col("ok")).select(*kept, "user_id", "amount")
    totals = running_totals_stream(valid, "user_id", order, "amount", kept)
    lines = totals.withColumn("line", text.running_line("user_id", "running_count", "running_total")) \
        .withColumn("bucket", text.hour_bucket("arrival_ms"))
    rejected = parsed.filter(~F.col("ok")).select(*COORDS, "arrival_ms", F.col("value").alias("raw_value"))
    sinks = {
        "rows": ("parquet", lambda b: b.where("line is not null").drop("bucket", "raw_value"), []),
        "totals": ("text", lambda b: b.where("line is not null").select("bucket", F.col("line").alias("value")),
                   ["bucket"]),
        "quarantine": ("parquet", lambda b: b.where("line is null").select(*COORDS, "arrival_ms", "raw_value"), []),
    }
    both = lines.unionByName(rejected, allowMissingColumns=True)
    return (both.writeStream.foreachBatch(FanOut(root, sinks, console)).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def window_lines(profile: Profile, panes: bool):
    """Text lines of the window engine's results, by output and hour folder.

    Window results go to the hour of their window's start, late records to
    the hour of their arrival.
    """
    def render(out: DataFrame) -> DataFrame:
        start = F.col("window_start_ms")
        end = start + F.lit(profile.window_ms)
        if panes:
            line = F.when(F.col("kind") == "pane", text.pane_line(start, end, "key", "txn_count")) \
                .otherwise(text.late_line("user_id", "key", "amount", "event_time_ms"))
            output = F.when(F.col("kind") == "pane", F.lit("ontime")).otherwise(F.lit("late"))
        else:
            line = text.summary_line(start, end, "key", "txn_count", "total")
            output = F.lit("summary")
        bucket = F.when(F.col("kind") == "pane", text.hour_bucket(start)).otherwise(text.hour_bucket("arrival_ms"))
        return out.select(output.alias("output"), bucket.alias("bucket"), line.alias("value"))
    return render


def start_window_job(records: DataFrame, root: str, checkpoint: str, trigger: dict, profile: Profile,
                     panes: bool, console: bool = False):
    """Jobs 2 and 4 as a stream: the strict-watermark window engine over valid records, invalid ones quarantined.

    Results are kept as typed rows and written as text lines into hourly
    folders (``lines/batch=<id>/output=<summary|ontime|late>/bucket=<hour>``).
    """
    parsed = parsed_records(records)
    order = arrival_order(parsed)
    engine = WindowEngine(root, profile, "category", order, panes=panes,
                          late_columns=[*COORDS, "user_id", "amount", "event_time_ms", "arrival_ms"],
                          render=window_lines(profile, panes))
    columns = list(dict.fromkeys([*COORDS, *order, "arrival_ms", *TYPED]))
    handler = Quarantining(root, engine, columns, f"{root}/lines", console)
    return (parsed.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def start_transaction_log_job(records: DataFrame, root: str, checkpoint: str, trigger: dict,
                              console: bool = False):
    """Job 1 as a stream: one log line per valid record into hourly folders, invalid ones quarantined.

    Sinks: ``log`` (plain UTF-8 lines by arrival hour), ``file`` (the same
    lines as JSON with their coordinates), ``copy`` (Parquet) and
    ``quarantine`` (raw values of unreadable records).
    """
    parsed = parsed_records(records).withColumn(
        "line", F.when(F.col("ok"), text.log_line("user_id", "category", "amount", "event_time_ms"))) \
        .withColumn("bucket", text.hour_bucket("arrival_ms"))
    sinks = {
        "log": ("text", lambda b: b.filter(F.col("ok")).select("bucket", F.col("line").alias("value")), ["bucket"]),
        "file": ("json", lambda b: b.filter(F.col("ok")).select(*COORDS, "bucket", "line"), ["bucket"]),
        "copy": ("parquet", lambda b: b.filter(F.col("ok")).select(*COORDS, "bucket", "line"), []),
        "quarantine": ("parquet", _quarantine, []),
    }
    return (parsed.writeStream.foreachBatch(FanOut(root, sinks, console)).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def start_inactivity_job(records: DataFrame, root: str, checkpoint: str, trigger: dict,
                         timeout_ms: int = 30_000, console: bool = False):
    """Job 5 as a stream: activity rows and inactivity alerts on the arrival clock; invalid records quarantined."""
    from eventide.streaming.inactivity import InactivityEngine
    parsed = parsed_records(records)
    order = arrival_order(parsed)
    engine = InactivityEngine(root, timeout_ms, order)
    columns = list(dict.fromkeys([*order, "arrival_ms", "user_id", "amount"]))
    handler = Quarantining(root, engine, columns, f"{root}/lines/monitor",
                           console)
    return (parsed.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def start_landing_job(records: DataFrame, root: str, checkpoint: str, trigger: dict):
    """Land the topic: typed table and quarantine table, each record exactly once."""
    from eventide.streaming.landing import Landing
    parsed = parsed_records(records)
    landing = Landing(f"{root}/typed", f"{root}/quarantine")
    return (parsed.writeStream.foreachBatch(landing).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def start_strict_ingest_job(records: DataFrame, root: str, checkpoint: str, trigger: dict):
    """Typed records up to the first unreadable one, where the stream fails, and fails again when restarted."""
    from eventide.streaming.strict import StrictIngest
    parsed = parsed_records(records)
    return (parsed.writeStream.foreachBatch(StrictIngest(root, (arrival_order(parsed)[0], *COORDS)))
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def start_totals_upsert_job(records: DataFrame, root: str, checkpoint: str, trigger: dict, console: bool = False):
    """Keep the per-user totals table current from each micro-batch of valid records; it has no lines to print."""
    from eventide.streaming.upsert import TotalsUpsert
    parsed = parsed_records(records)
    order = arrival_order(parsed)
    valid = parsed.filter(F.col("ok")).select(*dict.fromkeys([*order, "user_id", "amount", "arrival_ms"]))
    return (valid.writeStream.foreachBatch(TotalsUpsert(f"{root}/totals", order=order)).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def run_available(query) -> None:
    """Process everything currently available, then stop."""
    run_to_end(query)
