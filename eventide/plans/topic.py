"""Jobs over the raw transaction topic ``txn_topic``.

Input is the ``transactions`` topic, each (partition, offset) once; records
are parsed with the lenient message rules and invalid ones are quarantined.
Arrival order is ``record_id`` and the arrival clock is ``record_ts``.
These are the batch forms of the five streaming jobs; the streaming forms in
``eventide.streaming.jobs`` produce the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.config import fresh_dir, stage
from eventide.functions import text
from eventide.functions.jsonmsg import mended_message
from eventide.functions.money import amount_or_zero, cents
from eventide.operators import inactivity, lateness, offsets, running
from eventide.operators.blocks import Scan, keyed_scan
from eventide.operators.lateness import Profile
from eventide.operators.totals import group_totals

from eventide.sources.tables import TOPIC, epoch_ms, read_table, topic_records
from eventide.sources.topic import TYPED, parse_records, topic_transactions, valid_transactions
from eventide.streaming.commits import path_exists
from eventide.streaming.strict import UnreadableMessage, first_unreadable

COORDS = ["kafka_partition", "kafka_offset"]
# The consumer group whose commits carry the savepoints of the running totals.
TOTALS_GROUP = "user-running-totals"
# An order value for opening balances, which come before any record.
BEFORE_ALL_RECORDS = -(1 << 62)
# A commit time for offsets that no commit has passed.
NEVER = 1 << 62


def json_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Every topic record as a typed transaction, with ``ok`` false for unreadable ones."""
    t = topic_transactions(spark, base)
    return t.select(*COORDS, *TYPED, "ok")


def topic_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The landed topic: typed rows with status 'ok', raw value kept for 'invalid' ones."""
    t = topic_transactions(spark, base)
    return t.select(*COORDS, "arrival_ms", *TYPED,
                    F.when(F.col("ok"), F.lit("ok")).otherwise(F.lit("invalid")).alias("status"),
                    F.when(F.col("ok"), F.lit(None).cast("string")).otherwise(F.col("value")).alias("raw_value"))


def topic_ingest_failfast(spark: SparkSession, base: str) -> DataFrame:
    """Strict ingest: the job fails at the first unreadable record, quoting its raw value, and delivers nothing."""
    t = topic_transactions(spark, base)
    bad = first_unreadable(t)
    if bad is not None:
        raise UnreadableMessage(bad)
    return t.select(*COORDS, *TYPED)


def transaction_log_job(spark: SparkSession, base: str) -> DataFrame:
    """Job 1: one log line per valid record, with its hourly output folder."""
    t = valid_transactions(spark, base, landed=False)
    return t.select(*COORDS, text.hour_bucket("arrival_ms").alias("bucket"),
                    text.log_line("user_id", "category", "amount", "event_time_ms").alias("line"))


def ingest_rejects_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Per arrival hour: records read, valid, invalid, and valid re-sends of an earlier txnId.

    One window finds re-sends: valid records are grouped by txnId; every other
    record is its own group (keyed by its coordinates), so missing txnIds
    never form one hot group and no join back is needed.
    """
    t = topic_transactions(spark, base)
    has_txn = F.col("ok") & F.col("txn_id").isNotNull()
    group = F.when(has_txn, F.concat(F.lit("t:"), F.col("txn_id"))) \
        .otherwise(F.concat(F.lit("r:"), F.col("kafka_partition").cast("string"), F.lit(":"),
                            F.col("kafka_offset").cast("string")))
    w = Window.partitionBy("_group").orderBy("record_id")
    t = t.withColumn("_group", group).withColumn("_resent", has_txn & (F.row_number().over(w) > 1))
    hour = F.col("arrival_ms") - F.pmod(F.col("arrival_ms"), F.lit(3_600_000))
    return t.groupBy(hour.alias("hour_start_ms")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(F.col("ok"), 1).otherwise(0)).cast("long").alias("valid"),
        F.sum(F.when(F.col("ok"), 0).otherwise(1)).cast("long").alias("invalid"),
        F.sum(F.when(F.col("_resent"), 1).otherwise(0)).cast("long").alias("resent"))


def running_totals_job(spark: SparkSession, base: str) -> DataFrame:
    """Job 3: per valid record, the user's running count and total, with its line."""
    t = valid_transactions(spark, base, columns=[*COORDS, "record_id", "user_id", "amount"])
    r = running.running_totals(t, "user_id", order="record_id")
    return r.select(*COORDS, "user_id", "running_count", "running_total",
                    text.running_line("user_id", "running_count", "running_total").alias("line"))


def category_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Job 2: per category, on-time count and total per 10 s window, emitted when closed."""
    t = valid_transactions(spark, base, columns=["record_id", "category", "amount", "event_time_ms"])
    s = lateness.closed_window_summary(t, Profile(10_000, 5_000, 0), "category", order="record_id")
    return s.withColumn("line", text.summary_line("window_start_ms", "window_end_ms", "category",
                                                  "txn_count", "total"))


def late_data_audit_job(spark: SparkSession, base: str) -> DataFrame:
    """Job 4: window panes corrected by allowed-late records, and too-late records diverted."""
    t = valid_transactions(spark, base, columns=[*COORDS, "record_id", *TYPED])
    layout = lateness.table_layout(t, "record_id")
    # Classified once and written: both the panes and the late output read it.
    c = stage(lateness.classify(t, Profile(10_000, 5_000, 5_000), order="record_id", layout=layout), "classified")
    panes = lateness.window_panes(c, Profile(10_000, 5_000, 5_000), "category", False, order="record_id",
                                  table_max_event_time=layout.extra("max_event_ms"))
    pane_rows = panes.select(
        F.lit("ontime").alias("output"), "window_start_ms", "category", "txn_count",
        F.lit(None).cast("int").alias("kafka_partition"), F.lit(None).cast("long").alias("kafka_offset"),
        text.pane_line("window_start_ms", "window_end_ms", "category", "txn_count").alias("line"))
    late_rows = c.filter(F.col("lateness") == lateness.TOO_LATE).select(
        F.lit("late").alias("output"), F.lit(None).cast("long").alias("window_start_ms"), "category",
        F.lit(None).cast("long").alias("txn_count"), *COORDS,
        text.late_line("user_id", "category", "amount", "event_time_ms").alias("line"))
    return pane_rows.unionByName(late_rows)


def inactivity_monitor_job(spark: SparkSession, base: str, timeout_ms: int = 30_000) -> DataFrame:
    """Job 5: an activity row per valid record and an alert per silence longer than the timeout."""
    t = valid_transactions(spark, base, columns=["record_id", "user_id", "amount", "arrival_ms"])
    activity = t.select(F.lit("activity").alias("kind"), "user_id", F.col("arrival_ms").alias("at_ms"),
                        amount_or_zero("amount").alias("amount"))
    alerts = inactivity.inactivity_alerts(t, timeout_ms, None, "user_id", "arrival_ms", "record_id") \
        .select(F.lit("alert").alias("kind"), "user_id", F.col("alert_ms").alias("at_ms"),
                F.lit(None).cast("double").alias("amount"))
    out = activity.unionByName(alerts)
    return out.withColumn("line", F.when(F.col("kind") == "activity", text.activity_line("user_id", "amount"))
                          .otherwise(text.alert_line("user_id", timeout_ms)))


def user_totals_merge(spark: SparkSession, base: str) -> DataFrame:
    """Current per-user totals after the whole topic: count, total, last arrival."""
    t = valid_transactions(spark, base, columns=["record_id", "user_id", "amount", "arrival_ms"])
    return group_totals(t, ["user_id"], amount_or_zero("amount"), "record_id",
                        extra_aggs=[F.max("arrival_ms").alias("last_arrival_ms")]) \
        .select("user_id", "txn_count", "total", "last_arrival_ms")


def stream_replay(spark: SparkSession, base: str, topic: str = TOPIC) -> DataFrame:
    """The topic's records as a replay delivers them (batch form)."""
    r = topic_records(spark, base, topic)
    return r.select(*COORDS, "msg_key", "value", epoch_ms(r, "record_ts").alias("arrival_ms"))


STREAM_REPLAY_SQL = """
SELECT DISTINCT kafka_partition, kafka_offset, msg_key, value, epoch_us(record_ts) // 1000 AS arrival_ms
FROM txn_topic WHERE topic = 'transactions'"""

# ---------------------------------------------------------------- consumer positions


def consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    """Per consumer group and partition: latest committed position, end and records left."""
    commits = read_table(spark, base, "source_offsets")
    latest = offsets.latest_commits(commits, ["group_id", "kafka_partition"]) \
        .select("group_id", "kafka_partition", "next_offset")
    records = read_table(spark, base, "txn_topic").filter(F.col("topic") == F.lit(TOPIC)) \
        .select(*COORDS)
    ends = records.groupBy("kafka_partition").agg((F.max("kafka_offset") + 1).alias("end_offset"))
    lag = offsets.distinct_offsets_from(records, latest, "next_offset", ["group_id"])
    return latest.join(ends, "kafka_partition", "left") \
        .join(lag, ["group_id", "kafka_partition", "next_offset"], "left") \
        .select("group_id", "kafka_partition", "next_offset", "end_offset",
                F.coalesce(F.col("lag_records"), F.lit(0)).cast("long").alias("lag_records"))


CONSUMER_LAG_SQL = """
WITH l AS (
  SELECT group_id, kafka_partition, next_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, kafka_partition
                                 ORDER BY committed_at DESC, commit_id DESC) AS r FROM source_offsets) WHERE r = 1
), o AS (SELECT DISTINCT kafka_partition, kafka_offset FROM txn_topic WHERE topic = 'transactions')
SELECT l.group_id, l.kafka_partition, l.next_offset,
       (SELECT max(kafka_offset) + 1 FROM o WHERE o.kafka_partition = l.kafka_partition) AS end_offset,
       (SELECT count(*) FROM o WHERE o.kafka_partition = l.kafka_partition AND o.kafka_offset >= l.next_offset)
         AS lag_records
FROM l"""

# Default group: it stopped committing part-way through the day, so a restart has records to replay.
REPLAY_GROUP = "late-audit"


def offset_rewinds(spark: SparkSession, base: str) -> DataFrame:
    """Commits where a consumer group moved back within a partition (a rewind).

    Per (group, partition), commits in time order (ties by commit id); a
    commit whose position is below the previous one rewinds by the
    difference, and that many records are processed again.
    """
    commits = read_table(spark, base, "source_offsets")
    w = Window.partitionBy("group_id", "kafka_partition").orderBy("committed_at", "commit_id")
    c = commits.withColumn("_prev", F.lag("next_offset").over(w))
    return c.filter(F.col("next_offset") < F.col("_prev")).select(
        "group_id", "kafka_partition", epoch_ms(commits, "committed_at").alias("committed_at_ms"),
        F.col("_prev").alias("from_offset"), F.col("next_offset").alias("to_offset"),
        (F.col("_prev") - F.col("next_offset")).alias("rewound_offsets"))


OFFSET_REWINDS_SQL = """
SELECT group_id, kafka_partition, epoch_us(committed_at) // 1000 AS committed_at_ms, prv AS from_offset,
       next_offset AS to_offset, prv - next_offset AS rewound_offsets
FROM (SELECT *, lag(next_offset) OVER (PARTITION BY group_id, kafka_partition ORDER BY committed_at, commit_id) AS prv
      FROM source_offsets)
WHERE next_offset < prv"""


def replay_from_offsets(spark: SparkSession, base: str, group_id: str = REPLAY_GROUP,
                        before_ms: int | None = None) -> DataFrame:
    """Records a consumer group reprocesses when restarted from its last commit before a time.

    Without a time, the group's latest commit is the start. Partitions the
    group never committed start at their smallest offset.
    """
    commits = read_table(spark, base, "source_offsets") \
        .filter((F.col("group_id") == F.lit(group_id)) & (F.col("topic") == F.lit(TOPIC)))
    if before_ms is not None:
        commits = commits.filter(epoch_ms(commits, "committed_at") <= F.lit(before_ms))
    starts = offsets.latest_commits(commits, ["kafka_partition"]) \
        .select("kafka_partition", F.col("next_offset").alias("start_offset"))
    records = topic_records(spark, base, TOPIC, ["record_id", "kafka_partition", "kafka_offset", "value"])
    return offsets.offsets_at_or_after(records, starts).select(*COORDS, "record_id", "value")


REPLAY_FROM_OFFSETS_SQL = f"""
WITH s AS (
  SELECT kafka_partition, next_offset AS start_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY kafka_partition ORDER BY committed_at DESC, commit_id DESC) AS r
    FROM source_offsets WHERE group_id = '{REPLAY_GROUP}' AND topic = 'transactions') WHERE r = 1
), t AS (SELECT DISTINCT kafka_partition, kafka_offset, record_id, value FROM txn_topic WHERE topic = 'transactions')
SELECT t.kafka_partition, t.kafka_offset, t.record_id, t.value
FROM t LEFT JOIN s USING (kafka_partition)
WHERE s.start_offset IS NULL OR t.kafka_offset >= s.start_offset"""


def commit_delay_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Per consumer group and arrival hour, how long records waited for a commit past them, and how many still do.

    A group has processed a record once it first commits a later position. Only commits
    that reach further than all before them matter, and these cut a partition's
    offsets into ranges with one commit time each. The ranges are merged into the
    order of the offsets, so no record is compared with every commit.
    """
    commits = read_table(spark, base, "source_offsets")
    groups = [r.group_id for r in commits.select("group_id").distinct().collect()]
    by_time = Window.partitionBy("group_id", "kafka_partition").orderBy("_at", "next_offset")
    reached = F.max("next_offset").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    steps = commits.where(F.col("topic") == TOPIC).withColumn("_at", epoch_ms(commits, "committed_at")) \
        .withColumn("_from", reached).where("_from is null or next_offset > _from")
    first = F.coalesce("_from", F.lit(BEFORE_ALL_RECORDS))
    ends = steps.groupBy("group_id", "kafka_partition").agg(F.max("next_offset").alias("kafka_offset"))
    marks = steps.select("group_id", "kafka_partition", first.alias("kafka_offset"), F.col("_at").alias("_done")) \
        .unionByName(ends.withColumn("_done", F.lit(NEVER).cast("long"))).withColumn("_record", F.lit(0))

    records = topic_records(spark, base, columns=[*COORDS, "record_ts"])
    records = records.select(*COORDS, epoch_ms(records, "record_ts").alias("arrival_ms"),
                             F.explode(F.array(*map(F.lit, groups))).alias("group_id")).withColumn("_record", F.lit(1))
    scanned = keyed_scan(records.unionByName(marks, allowMissingColumns=True), ["group_id", "kafka_partition"],
                         "kafka_offset", [Scan("_commit", F.col("_done"), "max")], tiebreak=["_record"])
    delay = F.when(F.col("_commit") < NEVER, F.col("_commit") - F.col("arrival_ms"))
    hour = F.col("arrival_ms") - F.pmod("arrival_ms", F.lit(3_600_000))
    waits = scanned.where("_record = 1").select("group_id", hour.alias("hour_start_ms"), delay.alias("_delay"))
    return waits.groupBy("group_id", "hour_start_ms").agg(
        F.count("*").alias("records"), (F.count("*") - F.count("_delay")).alias("pending"),
        F.expr("percentile_disc(0.5) within group (order by _delay)").cast("long").alias("p50_ms"),
        F.expr("percentile_disc(0.99) within group (order by _delay)").cast("long").alias("p99_ms"),
        F.max("_delay").alias("max_ms"))


COMMIT_DELAY_BY_HOUR_SQL = """
WITH r AS (SELECT DISTINCT kafka_partition, kafka_offset, epoch_us(record_ts) // 1000 AS arrived
           FROM txn_topic WHERE topic = 'transactions'),
d AS (
  SELECT g.group_id, r.arrived, (
    SELECT min(epoch_us(c.committed_at) // 1000) FROM source_offsets c
    WHERE c.group_id = g.group_id AND c.topic = 'transactions' AND c.kafka_partition = r.kafka_partition
      AND c.next_offset > r.kafka_offset) - r.arrived AS delay
  FROM r, (SELECT DISTINCT group_id FROM source_offsets) g)
SELECT group_id, arrived - arrived % 3600000 AS hour_start_ms, count(*) AS records, count(*) - count(delay) AS pending,
       quantile_disc(delay, 0.5) AS p50_ms, quantile_disc(delay, 0.99) AS p99_ms, max(delay) AS max_ms
FROM d GROUP BY ALL"""


def quarantine_replay_job(spark: SparkSession, base: str) -> DataFrame:
    """The unreadable records of both feeds read again, more tolerantly; what that recovers joins the typed table.

    Known slips of producers are mended (see ``mended_message``); nothing is guessed. The
    replay runs twice, as it would on a schedule: the second time adds nothing.
    """
    feeds = [topic_records(spark, base, table=feed).withColumn("feed", F.lit(feed)) for feed in ("txn_topic", "strict_topic")]
    quarantine = stage(parse_records(feeds[0].unionByName(feeds[1])).where("not ok")
                       .select("feed", *COORDS, F.col("value").alias("raw_value")), "quarantine")
    typed = fresh_dir(spark, "recovered")
    for _run in range(2):
        lost = replay_quarantine(quarantine, typed)
    recovered = spark.read.parquet(typed).withColumn("status", F.lit("recovered"))
    return recovered.unionByName(lost.withColumn("status", F.lit("lost")), allowMissingColumns=True).select(
        "feed", *COORDS, "status", *TYPED, "raw_value")


def replay_quarantine(quarantine: DataFrame, typed: str) -> DataFrame:
    """Append the quarantined records that can be mended to the table at ``typed``, each once; returns the others."""
    spark, key = quarantine.sparkSession, ["feed", *COORDS]
    read = parse_records(quarantine.withColumn("_mended", mended_message("raw_value")), "_mended").drop("_mended")
    found = read.where("ok").drop("ok")
    if path_exists(spark, typed):
        found = found.join(spark.read.parquet(typed).select(*key), key, "left_anti")
    found.write.mode("append").parquet(typed)
    return read.where("not ok").select(*quarantine.columns)


def savepoint_reconcile(spark: SparkSession, base: str, group_id: str = TOTALS_GROUP) -> DataFrame:
    """Each savepoint of the running totals against the one before it plus the topic records between the two.

    One row per savepoint (but the first) and user: the count and total the
    savepoint should hold and does hold. ``count_gap`` is 0 when it is sound and
    negative when records were lost on the way, so that a restore from it would
    carry the loss on.
    """
    saved = read_table(spark, base, "state_snapshots").dropDuplicates(["snapshot_id", "user_id"]) \
        .select("snapshot_id", "user_id", F.col("txn_count").cast("long").alias("txn_count"), "amount_total")
    savepoints = saved.select("snapshot_id").distinct()
    commits = read_table(spark, base, "source_offsets").filter(
        (F.col("group_id") == F.lit(group_id)) & F.col("snapshot_id").isNotNull() & (F.col("topic") == F.lit(TOPIC)))
    positions = offsets.latest_commits(commits, ["snapshot_id", "kafka_partition"])
    records = valid_transactions(spark, base, columns=[*COORDS, "record_id", "user_id", "amount"], landed=False)
    between = offsets.between_savepoints(records, positions, savepoints).select(
        "snapshot_id", "user_id", "record_id", F.lit(1).cast("long").alias("_n"),
        amount_or_zero("amount").alias("_amount"))

    # A savepoint counts twice: as what it holds, and as the opening balance of the next one.
    first = F.lit(BEFORE_ALL_RECORDS).cast("long").alias("record_id")
    following = savepoints.select(F.col("snapshot_id").alias("_of"),
                                  F.lead("snapshot_id").over(Window.orderBy("snapshot_id")).alias("snapshot_id")) \
        .where("snapshot_id is not null")
    opening = saved.withColumnRenamed("snapshot_id", "_of").join(F.broadcast(following), "_of") \
        .select("snapshot_id", "user_id", first, F.col("txn_count").alias("_n"), F.col("amount_total").alias("_amount"))
    actual = saved.join(F.broadcast(following), "snapshot_id", "left_semi") \
        .select("snapshot_id", "user_id", first, F.lit(0).cast("long").alias("_n"), F.lit(0.0).alias("_amount"),
                F.col("txn_count").alias("_count"), F.col("amount_total").alias("_total"))
    parts = stage(between.unionByName(opening).unionByName(actual, allowMissingColumns=True), "savepoint-parts")
    both = group_totals(parts, ["snapshot_id", "user_id"], "_amount", "record_id", "_rows", "expected_total",
                        [F.sum("_n").alias("expected_count"), F.coalesce(F.max("_count"), F.lit(0)).alias("actual_count"),
                         cents(F.coalesce(F.max("_total"), F.lit(0.0))).alias("actual_total")])
    return both.select("snapshot_id", "user_id", "expected_count", "actual_count",
                       (F.col("actual_count") - F.col("expected_count")).alias("count_gap"),
                       "expected_total", "actual_total")


def running_totals_from_snapshot(spark: SparkSession, base: str, snapshot_id: int = 2) -> DataFrame:
    """Job 3 started from a savepoint: opening balances plus the topic from its offsets."""
    snaps = read_table(spark, base, "state_snapshots").filter(F.col("snapshot_id") == F.lit(snapshot_id))
    balances = snaps.select("user_id", "txn_count", "amount_total").dropDuplicates(["user_id"])
    commits = read_table(spark, base, "source_offsets").filter(
        (F.col("group_id") == F.lit("user-running-totals")) & (F.col("snapshot_id") == F.lit(snapshot_id))
        & (F.col("topic") == F.lit(TOPIC)))
    starts = offsets.latest_commits(commits, ["kafka_partition"]) \
        .select("kafka_partition", F.col("next_offset").alias("start_offset"))
    t = valid_transactions(spark, base, columns=[*COORDS, "record_id", "user_id", "amount"])
    t = offsets.offsets_at_or_after(t, starts)
    r = running.resumed_running_totals(t, balances, "user_id", order="record_id")
    return r.select(*COORDS, "user_id", "running_count", "running_total")


