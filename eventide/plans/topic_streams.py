"""The five jobs as checkpointed streams over the topic, their restarts, and the fan-out.

A job run stages the topic's records as ordered files (a Kafka topic on a
cluster), runs the streaming job over them from the earliest record until all
input is processed, and returns what its sinks committed. A restart run
stages the records that arrived up to a stop time, runs the job and stops
it, then stages the rest and starts the job again from the same checkpoint;
the output of both runs together equals one uninterrupted run.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.config import fresh_dir, ship_package, stage
from eventide.functions import text
from eventide.operators import offsets
from eventide.operators.lateness import Profile
from eventide.sources.tables import TOPIC, epoch_ms, read_table, topic_records
from eventide.sources.topic import TYPED
from eventide.streaming import jobs
from eventide.streaming.replay import file_stream, stage_in_order
from eventide.streaming.windows import read_outputs

AVAILABLE_NOW = {"availableNow": True}
BATCHES_PER_RUN = 2


def _topic(spark: SparkSession, base: str) -> DataFrame:
    # freed of copies once, since a stream's files are planned and written in several passes
    return stage(topic_records(spark, base), "topic-records")


def _stop_time(topic: DataFrame) -> int:
    """Default stop: halfway through the arrival clock."""
    arrival = epoch_ms(topic, "record_ts")
    row = topic.agg(F.min(arrival).alias("lo"), F.max(arrival).alias("hi")).first()
    return (row["lo"] + row["hi"]) // 2


def run_with_restart(spark: SparkSession, base: str, start, stop_ms: int | None = None,
                     restart: bool = True) -> str:
    """Run ``start(stream, root, checkpoint, trigger, console=)`` over the topic and return its output root.

    With ``restart`` the first run sees the records up to the stop time and
    stops; the second resumes from its checkpoint over the rest. Without it
    the job runs once over the whole topic from its earliest record.
    """
    ship_package(spark)
    work = fresh_dir(spark, "restart" if restart else "job")
    topic = _topic(spark, base)
    arrival = epoch_ms(topic, "record_ts")
    if restart:
        cut = stop_ms if stop_ms is not None else _stop_time(topic)
        runs = [topic.filter(arrival <= F.lit(cut)), topic.filter(arrival > F.lit(cut))]
    else:
        runs = [topic]
    source = f"{work}/source"
    for part in runs:
        files = stage_in_order(part, "record_id", source, BATCHES_PER_RUN)
        stream = file_stream(spark, source, topic.schema, files)
        jobs.run_available(start(stream, f"{work}/out", f"{work}/checkpoint", AVAILABLE_NOW, console=True))
    return f"{work}/out"


def running_totals_restart(spark: SparkSession, base: str, stop_ms: int | None = None) -> DataFrame:
    """Job 3 stopped at a time and resumed from its checkpoint: both runs' rows."""
    root = run_with_restart(spark, base, jobs.start_running_totals_job, stop_ms)
    rows = jobs.read_sink(spark, root, "rows")
    return rows.select("kafka_partition", "kafka_offset", "user_id", "running_count", "running_total", "line")


def category_summary_restart(spark: SparkSession, base: str, stop_ms: int | None = None) -> DataFrame:
    """Job 2 stopped and resumed: every closed window exactly once."""
    def start(*stream, console):
        return jobs.start_window_job(*stream, Profile(10_000, 5_000, 0), False, console)
    return summary_rows(read_outputs(spark, run_with_restart(spark, base, start, stop_ms)))


def summary_rows(out: DataFrame) -> DataFrame:
    end = F.col("window_start_ms") + F.lit(10_000)
    return out.select("window_start_ms", end.alias("window_end_ms"), F.col("key").alias("category"),
                      "txn_count", "total",
                      text.summary_line("window_start_ms", end, "key", "txn_count", "total").alias("line"))


def audit_rows(out: DataFrame) -> DataFrame:
    end = F.col("window_start_ms") + F.lit(10_000)
    panes = out.filter(F.col("kind") == "pane").select(
        F.lit("ontime").alias("output"), "window_start_ms", F.col("key").alias("category"), "txn_count",
        F.lit(None).cast("int").alias("kafka_partition"), F.lit(None).cast("long").alias("kafka_offset"),
        text.pane_line("window_start_ms", end, "key", "txn_count").alias("line"))
    late = out.filter(F.col("kind") == "late").select(
        F.lit("late").alias("output"), F.lit(None).cast("long").alias("window_start_ms"),
        F.col("key").alias("category"), F.lit(None).cast("long").alias("txn_count"),
        "kafka_partition", "kafka_offset",
        text.late_line("user_id", "key", "amount", "event_time_ms").alias("line"))
    return panes.unionByName(late)


def late_data_audit_restart(spark: SparkSession, base: str, stop_ms: int | None = None) -> DataFrame:
    """Job 4 stopped and resumed: panes and late records without repeats or losses."""
    def start(*stream, console):
        return jobs.start_window_job(*stream, Profile(10_000, 5_000, 5_000), True, console)
    return audit_rows(read_outputs(spark, run_with_restart(spark, base, start, stop_ms)))


def transaction_log_job(spark: SparkSession, base: str) -> DataFrame:
    """Job 1 as a checkpointed stream over the topic: log lines in hourly folders, invalid records quarantined."""
    root = run_with_restart(spark, base, jobs.start_transaction_log_job, restart=False)
    return jobs.read_sink(spark, root, "copy").select("kafka_partition", "kafka_offset", "bucket", "line")


def running_totals_job(spark: SparkSession, base: str) -> DataFrame:
    """Job 3 as a checkpointed stream with per-user state."""
    root = run_with_restart(spark, base, jobs.start_running_totals_job, restart=False)
    return jobs.read_sink(spark, root, "rows").select(
        "kafka_partition", "kafka_offset", "user_id", "running_count", "running_total", "line")


def category_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Job 2 as a checkpointed stream: each closed window once."""
    def start(*stream, console):
        return jobs.start_window_job(*stream, Profile(10_000, 5_000, 0), False, console)
    return summary_rows(read_outputs(spark, run_with_restart(spark, base, start, restart=False)))


def late_data_audit_job(spark: SparkSession, base: str) -> DataFrame:
    """Job 4 as a checkpointed stream: panes to one output, too-late records to another."""
    def start(*stream, console):
        return jobs.start_window_job(*stream, Profile(10_000, 5_000, 5_000), True, console)
    return audit_rows(read_outputs(spark, run_with_restart(spark, base, start, restart=False)))


def inactivity_monitor_job(spark: SparkSession, base: str) -> DataFrame:
    """Job 5 as a checkpointed stream; deadlines still pending at the end of input fire."""
    from eventide.streaming.inactivity import InactivityEngine
    root = run_with_restart(spark, base, jobs.start_inactivity_job, restart=False)
    InactivityEngine(root).flush(spark)
    return spark.read.parquet(root + "/out").select("kind", "user_id", "at_ms", "amount", "line")


def topic_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Land the topic as a typed table and a quarantine table, idempotent under replay.

    The landing stream runs over the whole topic; then a second, fresh stream
    replays the same records into the same tables, as a consumer rewound to
    the earliest offset would. The tables still hold each record once.
    """
    from eventide.streaming.landing import read_landed
    ship_package(spark)
    work = fresh_dir(spark, "landing")
    topic = _topic(spark, base)
    files = stage_in_order(topic, "record_id", f"{work}/source", BATCHES_PER_RUN)
    for run in ("first", "replay"):
        stream = file_stream(spark, f"{work}/source", topic.schema, files)
        jobs.run_available(jobs.start_landing_job(stream, f"{work}/tables", f"{work}/checkpoint-{run}",
                                                  AVAILABLE_NOW))
    return read_landed(spark, f"{work}/tables/typed", f"{work}/tables/quarantine")


def topic_ingest_failfast_stream(spark: SparkSession, base: str, batches: int = BATCHES_PER_RUN) -> DataFrame:
    """The strict feed delivered up to its first unreadable record, where the stream fails, also after a restart.

    The stream is started twice from one checkpoint. ``record`` rows are the typed
    records delivered by both runs together, ``failure`` rows the record at which
    each run stopped.
    """
    from eventide.streaming import strict
    work = fresh_dir(spark, "strict-ingest")
    records = stage(topic_records(spark, base, table="strict_topic"), "topic-records")
    files = stage_in_order(records, "record_id", f"{work}/source", batches)
    for run in (1, 2):
        stream = file_stream(spark, f"{work}/source", records.schema, files)
        try:
            jobs.run_available(jobs.start_strict_ingest_job(stream, f"{work}/out", f"{work}/checkpoint", AVAILABLE_NOW))
        except StreamingQueryException:
            # Unreadable records are part of the result; anything else is not.
            if strict.failures(spark, f"{work}/out").filter(F.col("run") == run).isEmpty():
                raise
    typed = strict.delivered(spark, f"{work}/out").select(
        F.lit("record").alias("kind"), F.lit(None).cast("int").alias("run"), *jobs.COORDS, *TYPED,
        F.lit(None).cast("string").alias("raw_value"))
    failed = strict.failures(spark, f"{work}/out").select(F.lit("failure").alias("kind"), "run", *jobs.COORDS,
                                                          "raw_value")
    return typed.unionByName(failed, allowMissingColumns=True)


def user_totals_merge(spark: SparkSession, base: str) -> DataFrame:
    """Per-user totals table upserted from each micro-batch of the topic; its final version."""
    from eventide.streaming.upsert import TotalsUpsert
    root = run_with_restart(spark, base, jobs.start_totals_upsert_job, restart=False)
    return TotalsUpsert(f"{root}/totals").current(spark)


def running_totals_from_snapshot(spark: SparkSession, base: str, snapshot_id: int = 2) -> DataFrame:
    """Job 3 started from a savepoint: snapshot balances as initial state, topic from the snapshot's offsets.

    The stream reads each partition from the offset committed with the
    snapshot (the rest of the topic is never read) and the stateful processor
    starts every user from the saved count and unrounded total.
    """
    from eventide.streaming.running import running_totals_stream
    ship_package(spark)
    work = fresh_dir(spark, "from-snapshot")
    snaps = read_table(spark, base, "state_snapshots").filter(F.col("snapshot_id") == F.lit(snapshot_id))
    balances = snaps.select("user_id", "txn_count", "amount_total").dropDuplicates(["user_id"]) \
        .withColumn("last_order", F.lit(-1).cast("long"))
    commits = read_table(spark, base, "source_offsets").filter(
        (F.col("group_id") == F.lit("user-running-totals")) & (F.col("snapshot_id") == F.lit(snapshot_id))
        & (F.col("topic") == F.lit(TOPIC)))
    starts = offsets.latest_commits(commits, ["kafka_partition"]) \
        .select("kafka_partition", F.col("next_offset").alias("start_offset"))
    topic = _topic(spark, base)
    files = stage_in_order(offsets.offsets_at_or_after(topic, starts), "record_id", f"{work}/source", BATCHES_PER_RUN)
    valid = jobs.parsed_records(file_stream(spark, f"{work}/source", topic.schema, files)).filter(F.col("ok"))
    totals = running_totals_stream(valid.select(*jobs.COORDS, "record_id", "user_id", "amount"), "user_id",
                                   "record_id", "amount", [*jobs.COORDS, "record_id"], initial=balances)
    query = (totals.writeStream.format("parquet").option("path", f"{work}/sink")
             .option("checkpointLocation", f"{work}/checkpoint").trigger(**AVAILABLE_NOW).start())
    jobs.run_available(query)
    return spark.read.parquet(f"{work}/sink").select(
        "kafka_partition", "kafka_offset", "user_id", "running_count", "running_total")


def fan_out(spark: SparkSession, base: str) -> DataFrame:
    """Job 1's lines written to two sinks from one computation per micro-batch.

    The ``file`` sink is a folder of UTF-8 JSON lines in hourly folders, the
    ``copy`` sink a Parquet folder; both are written per batch id, so a
    retried batch replaces its own output. The run is stopped half-way and
    resumed from its checkpoint.
    """
    root = run_with_restart(spark, base, jobs.start_transaction_log_job)
    copy = jobs.read_sink(spark, root, "copy").select(
        F.lit("copy").alias("sink"), "kafka_partition", "kafka_offset", "line")
    files = jobs.read_sink(spark, root, "file", "json").select(
        F.lit("file").alias("sink"), F.col("kafka_partition").cast("int"), F.col("kafka_offset").cast("long"), "line")
    return files.unionByName(copy)


def inactivity_monitor_restart(spark: SparkSession, base: str, stop_ms: int | None = None) -> DataFrame:
    """Job 5 stopped and resumed: pending silences carry over; the end of input fires the rest."""
    from eventide.streaming.inactivity import InactivityEngine
    root = run_with_restart(spark, base, jobs.start_inactivity_job, stop_ms)
    InactivityEngine(root).flush(spark)
    return spark.read.parquet(root + "/out").select("kind", "user_id", "at_ms", "amount", "line")
