"""Jobs over the typed transaction table ``txn_events``.

Conventions: every row counts, exact repeats and resent transactions
included; a missing amount counts as 0.0 and a missing event time as 0;
users and categories compare by exact text and NULL is a group of its own;
arrival order is ``seq``. Totals are summed in arrival order and rounded to
cents with ties towards +infinity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.config import fresh_dir, stage
from eventide.functions import text
from eventide.functions.money import amount_or_zero, cents
from eventide.functions.timewin import window_start
from eventide.operators import inactivity, lateness, running
from eventide.operators.blocks import Scan, keyed_scan
from eventide.operators.lateness import STANDARD, SCALED, Profile, event_time
from eventide.operators.totals import group_totals
from eventide.plans import sqlparts as q
from eventide.sources.messages import keyed_messages, publish_log, read_log, with_key_position
from eventide.sources.tables import epoch_ms, read_table, txn_events
from eventide.sources.topic import TYPED, parse_records

# ---------------------------------------------------------------- windows


def summarise_windows(df: DataFrame, key: str = "category", window_ms: int = 10_000) -> DataFrame:
    """Count and cent-rounded total per key and tumbling event-time window."""
    start = window_start(event_time(df), window_ms)
    rows = df.withColumn("window_start_ms", start) \
        .withColumn("window_end_ms", start + F.lit(window_ms))
    return group_totals(rows, [key, "window_start_ms", "window_end_ms"], amount_or_zero("amount"), "seq") \
        .select("window_start_ms", "window_end_ms", key, "txn_count", "total")


def window_summary(spark: SparkSession, base: str, window_ms: int = 10_000) -> DataFrame:
    """Count and total per category per 10 s window over every row."""
    return summarise_windows(txn_events(spark, base), "category", window_ms)


def window_summary_by_user(spark: SparkSession, base: str) -> DataFrame:
    """The window summary keyed by user (the hot account lands in few groups)."""
    return summarise_windows(txn_events(spark, base), "user_id", 10_000)


def window_summary_hourly(spark: SparkSession, base: str) -> DataFrame:
    """The window summary with one-hour windows."""
    return summarise_windows(txn_events(spark, base), "category", 3_600_000)


def window_summary_closed(spark: SparkSession, base: str) -> DataFrame:
    """Windows as the watermark closes them: on-time rows only, closed windows only."""
    return lateness.closed_window_summary(txn_events(spark, base), Profile(10_000, 5_000, 0))


def _summary_sql(key: str, window: int) -> str:
    t = q.et0()
    return f"""
SELECT {q.win_start(t, window)} AS window_start_ms, {q.win_start(t, window)} + {window} AS window_end_ms,
       {key}, count(*) AS txn_count, {q.cents(q.seq_sum())} AS total
FROM txn_events GROUP BY ALL"""


WINDOW_SUMMARY_SQL = _summary_sql("category", 10_000)
WINDOW_SUMMARY_BY_USER_SQL = _summary_sql("user_id", 10_000)
WINDOW_SUMMARY_HOURLY_SQL = _summary_sql("category", 3_600_000)

WINDOW_SUMMARY_CLOSED_SQL = f"""
WITH r AS (
  SELECT *, {q.et0()} AS t, {q.max_before()} AS m FROM txn_events
), c AS (
  SELECT *, {q.win_start('t', 10000)} AS ws FROM r
  WHERE {q.lateness(10000, 5000, 0)} = 'on_time'
)
SELECT ws AS window_start_ms, ws + 10000 AS window_end_ms, category,
       count(*) AS txn_count, {q.cents(q.seq_sum())} AS total
FROM c WHERE (SELECT max({q.et0()}) FROM txn_events) >= ws + 10000 + 5000
GROUP BY ALL"""

# ---------------------------------------------------------------- lateness


def _classified(spark: SparkSession, base: str, profile: Profile) -> DataFrame:
    return lateness.classify(txn_events(spark, base), profile)


def watermark_progress(spark: SparkSession, base: str, bound_ms: int = 5_000) -> DataFrame:
    """Per row, the largest earlier event time (all keys) and the watermark behind it."""
    out = lateness.with_max_before(txn_events(spark, base).select("seq", "event_time_ms"))
    return out.select("seq", "max_before_ms",
                      (F.col("max_before_ms") - F.lit(bound_ms + 1)).alias("watermark_ms"))


WATERMARK_PROGRESS_SQL = f"""
SELECT seq, {q.max_before()} AS max_before_ms, {q.max_before()} - 5001 AS watermark_ms FROM txn_events"""


def lateness_classes(spark: SparkSession, base: str, profile: Profile = STANDARD) -> DataFrame:
    """Every row classed on_time / allowed_late / too_late for its category window."""
    return _classified(spark, base, profile).select("seq", "window_start_ms", "category", "lateness")


def lateness_classes_scaled(spark: SparkSession, base: str) -> DataFrame:
    """Lateness classes with one-hour windows, 30 min bound and 30 min grace."""
    return lateness_classes(spark, base, SCALED)


def _classes_sql(p: Profile) -> str:
    return f"""
SELECT seq, {q.win_start('t', p.window_ms)} AS window_start_ms, category,
       {q.lateness(p.window_ms, p.bound_ms, p.grace_ms)} AS lateness
FROM (SELECT *, {q.et0()} AS t, {q.max_before()} AS m FROM txn_events)"""


LATENESS_CLASSES_SQL = _classes_sql(STANDARD)
LATENESS_CLASSES_SCALED_SQL = _classes_sql(SCALED)


def late_events(spark: SparkSession, base: str, profile: Profile = STANDARD) -> DataFrame:
    """The side output: rows past their window's grace period, unchanged."""
    df = txn_events(spark, base)
    return _classified(spark, base, profile).filter(F.col("lateness") == lateness.TOO_LATE) \
        .select(*df.columns)


LATE_EVENTS_SQL = f"""
SELECT seq, txn_id, user_id, category, amount, event_time_ms, arrival_ms
FROM (SELECT *, {q.et0()} AS t, {q.max_before()} AS m FROM txn_events)
WHERE {q.lateness(10000, 5000, 5000)} = 'too_late'"""


def late_audit_lines(spark: SparkSession, base: str) -> DataFrame:
    """The audit line the late-data job writes for each too-late row."""
    late = late_events(spark, base)
    return late.select("seq", text.late_line("user_id", "category", "amount", "event_time_ms").alias("line"))


LATE_AUDIT_LINES_SQL = f"""
SELECT seq, {q.log_line('LATE ')} AS line
FROM (SELECT *, {q.et0()} AS t, {q.max_before()} AS m FROM txn_events)
WHERE {q.lateness(10000, 5000, 5000)} = 'too_late'"""


def window_panes(spark: SparkSession, base: str, profile: Profile = STANDARD,
                 flush: bool = False) -> DataFrame:
    """On-time pane per closed window, then a cumulative pane per allowed-late row."""
    df = txn_events(spark, base)
    layout = lateness.table_layout(df)
    # Classified once and written: the on-time counts and the late updates both read it.
    classified = stage(lateness.classify(df.select("seq", "category", "event_time_ms"), profile, layout=layout),
                       "classified")
    return lateness.window_panes(classified, profile, "category", flush,
                                 table_max_event_time=layout.extra("max_event_ms"))


def window_panes_scaled(spark: SparkSession, base: str) -> DataFrame:
    """Window panes with one-hour windows, 30 min bound and grace."""
    return window_panes(spark, base, SCALED, False)


def _panes_sql(p: Profile) -> str:
    return f"""
WITH r AS (
  SELECT seq, category, {q.win_start('t', p.window_ms)} AS ws,
         {q.lateness(p.window_ms, p.bound_ms, p.grace_ms)} AS cls
  FROM (SELECT *, {q.et0()} AS t, {q.max_before()} AS m FROM txn_events)
), w AS (
  SELECT category, ws, count(*) FILTER (WHERE cls = 'on_time') AS n_on FROM r GROUP BY ALL
), top AS (SELECT max({q.et0()}) AS mx FROM txn_events)
SELECT ws AS window_start_ms, ws + {p.window_ms} AS window_end_ms, category, 'on_time' AS pane,
       n_on AS txn_count
FROM w, top WHERE n_on > 0 AND mx >= ws + {p.window_ms} + {p.bound_ms}
UNION ALL
SELECT r.ws, r.ws + {p.window_ms}, r.category, 'late_update',
       coalesce(w.n_on, 0) + row_number() OVER (PARTITION BY r.category, r.ws ORDER BY r.seq)
FROM r LEFT JOIN w ON r.category IS NOT DISTINCT FROM w.category AND r.ws = w.ws
WHERE r.cls = 'allowed_late'"""


WINDOW_PANES_SQL = _panes_sql(STANDARD)
WINDOW_PANES_SCALED_SQL = _panes_sql(SCALED)


def window_final_counts(spark: SparkSession, base: str) -> DataFrame:
    """Final count per category window: on-time plus allowed-late rows."""
    c = _classified(spark, base, STANDARD).filter(F.col("lateness") != lateness.TOO_LATE)
    return c.groupBy("window_start_ms", "window_end_ms", "category") \
        .agg(F.count(F.lit(1)).alias("txn_count"))


WINDOW_FINAL_COUNTS_SQL = f"""
SELECT {q.win_start('t', 10000)} AS window_start_ms, {q.win_start('t', 10000)} + 10000 AS window_end_ms,
       category, count(*) AS txn_count
FROM (SELECT *, {q.et0()} AS t, {q.max_before()} AS m FROM txn_events)
WHERE {q.lateness(10000, 5000, 5000)} <> 'too_late' GROUP BY ALL"""


def late_share_by_window(spark: SparkSession, base: str) -> DataFrame:
    """Per category window: how many rows were on time, allowed late, too late."""
    c = _classified(spark, base, STANDARD)

    def n(cls):
        return F.sum(F.when(F.col("lateness") == cls, 1).otherwise(0)).cast("long").alias(cls)
    return c.groupBy("window_start_ms", "category").agg(
        n(lateness.ON_TIME), n(lateness.ALLOWED_LATE), n(lateness.TOO_LATE))


LATE_SHARE_BY_WINDOW_SQL = f"""
SELECT ws AS window_start_ms, category,
       count(*) FILTER (WHERE cls = 'on_time') AS on_time,
       count(*) FILTER (WHERE cls = 'allowed_late') AS allowed_late,
       count(*) FILTER (WHERE cls = 'too_late') AS too_late
FROM (SELECT category, {q.win_start('t', 10000)} AS ws, {q.lateness(10000, 5000, 5000)} AS cls
      FROM (SELECT *, {q.et0()} AS t, {q.max_before()} AS m FROM txn_events))
GROUP BY ALL"""

SWEEP_BOUNDS = (0, 5_000, 10_000, 30_000, 60_000)
SWEEP_GRACES = (0, 5_000, 30_000)


def lateness_bound_sweep(spark: SparkSession, base: str, window_ms: int = 10_000,
                         bounds=SWEEP_BOUNDS, graces=SWEEP_GRACES) -> DataFrame:
    """For candidate (bound, grace) settings, how rows would be classed.

    The largest earlier event time does not depend on the setting, so it is
    computed once and every candidate is a conditional count in one pass.
    """
    df = lateness.with_max_before(txn_events(spark, base).select("seq", "event_time_ms"))
    end = window_start(event_time(df), window_ms) + F.lit(window_ms)
    m = F.col("max_before_ms")
    aggs = [F.count(F.lit(1)).alias("rows")]
    pairs = [(b, g) for b in bounds for g in graces]
    for b, g in pairs:
        on = m.isNull() | (m < end + F.lit(b))
        allowed = ~on & (m < end + F.lit(b + g))
        aggs.append(F.sum(F.when(on, 1).otherwise(0)).cast("long").alias(f"on_{b}_{g}"))
        aggs.append(F.sum(F.when(allowed, 1).otherwise(0)).cast("long").alias(f"al_{b}_{g}"))
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(b).cast("long").alias("bound_ms"), F.lit(g).cast("long").alias("grace_ms"),
                 F.col(f"on_{b}_{g}").alias("on_time"), F.col(f"al_{b}_{g}").alias("allowed_late"))
        for b, g in pairs])).alias("r")
    return wide.select("rows", rows).select(
        "r.bound_ms", "r.grace_ms", "rows", "r.on_time", "r.allowed_late",
        (F.col("rows") - F.col("r.on_time") - F.col("r.allowed_late")).alias("too_late"))


LATENESS_BOUND_SWEEP_SQL = f"""
WITH r AS (SELECT {q.et0()} AS t, {q.max_before()} AS m FROM txn_events),
p AS (SELECT b.bound_ms, g.grace_ms FROM (VALUES (0), (5000), (10000), (30000), (60000)) b(bound_ms),
                                         (VALUES (0), (5000), (30000)) g(grace_ms))
SELECT bound_ms, grace_ms, count(*) AS rows,
  count(*) FILTER (WHERE m IS NULL OR m < {q.win_start('t', 10000)} + 10000 + bound_ms) AS on_time,
  count(*) FILTER (WHERE NOT (m IS NULL OR m < {q.win_start('t', 10000)} + 10000 + bound_ms)
                   AND m < {q.win_start('t', 10000)} + 10000 + bound_ms + grace_ms) AS allowed_late,
  count(*) FILTER (WHERE m >= {q.win_start('t', 10000)} + 10000 + bound_ms + grace_ms) AS too_late
FROM r, p GROUP BY ALL"""

# ---------------------------------------------------------------- running totals


def running_totals(spark: SparkSession, base: str, key: str = "user_id") -> DataFrame:
    """Per row, the user's running count and cent-rounded running total."""
    df = txn_events(spark, base).select("seq", key, "amount")
    return running.running_totals(df, key).select("seq", key, "running_count", "running_total")


def running_totals_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Running count and total per category in arrival order."""
    return running_totals(spark, base, "category")


def _running_sql(key: str) -> str:
    return f"""
SELECT seq, {key}, count(*) OVER w AS running_count,
       {q.cents(f"list_reduce(list({q.amount0()}) OVER w, lambda a, b: a + b, 0.0::DOUBLE)")} AS running_total
FROM txn_events
WINDOW w AS (PARTITION BY {key} ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


RUNNING_TOTALS_SQL = _running_sql("user_id")
RUNNING_TOTALS_BY_CATEGORY_SQL = _running_sql("category")


def _snapshot_balances(spark: SparkSession, base: str, snapshot_id: int) -> tuple[DataFrame, int]:
    snaps = read_table(spark, base, "state_snapshots").filter(F.col("snapshot_id") == F.lit(snapshot_id))
    taken = snaps.agg(F.max(epoch_ms(snaps, "taken_at"))).first()[0]
    balances = snaps.select("user_id", "txn_count", "amount_total").dropDuplicates(["user_id"])
    return balances, taken


def running_totals_resumed(spark: SparkSession, base: str, snapshot_id: int = 2) -> DataFrame:
    """Running totals continuing from a saved snapshot's per-user balances."""
    balances, taken = _snapshot_balances(spark, base, snapshot_id)
    rows = txn_events(spark, base).filter(F.col("arrival_ms") > F.lit(taken)).select("seq", "user_id", "amount")
    return running.resumed_running_totals(rows, balances).select("seq", "user_id", "running_count", "running_total")


RUNNING_TOTALS_RESUMED_SQL = f"""
WITH b AS (SELECT DISTINCT user_id, txn_count, amount_total FROM state_snapshots WHERE snapshot_id = 2),
cut AS (SELECT max(epoch_us(taken_at) // 1000) AS c FROM state_snapshots WHERE snapshot_id = 2),
r AS (SELECT t.* FROM txn_events t, cut WHERE t.arrival_ms > cut.c)
SELECT r.seq, r.user_id, coalesce(b.txn_count, 0) + count(*) OVER w AS running_count,
       {q.cents(f"list_reduce(list({q.amount0('r.amount')}) OVER w, lambda a, x: a + x, coalesce(b.amount_total, 0.0)::DOUBLE)")} AS running_total
FROM r LEFT JOIN b ON r.user_id IS NOT DISTINCT FROM b.user_id
WINDOW w AS (PARTITION BY r.user_id ORDER BY r.seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


def state_snapshot(spark: SparkSession, base: str, cut_ms: int | None = None,
                   write_to: str | None = None) -> DataFrame:
    """Per-user state as of an arrival cut: count, unrounded sum, last seq, written as a table.

    The sum is taken in arrival order (a scan over blocks), exactly as the
    running job holds it; the last row of each user carries the state. The
    snapshot is written as a new Parquet table (by default a fresh folder in
    the shared folder) under ``cut_ms=<cut>``, so the cut travels with it,
    and the written table is returned.
    """
    from eventide.config import fresh_dir
    df = txn_events(spark, base).select("seq", "user_id", "amount", "arrival_ms")
    if cut_ms is None:
        cut_ms = df.agg(F.max("arrival_ms")).first()[0]
    df = df.filter(F.col("arrival_ms") <= F.lit(cut_ms))
    scanned = keyed_scan(df, ["user_id"], "seq",
                         [Scan("_n", F.lit(1).cast("long"), "sum"), Scan("_s", amount_or_zero("amount"), "sum")])
    snap = scanned.groupBy("user_id").agg(
        F.max("_n").alias("txn_count"),
        F.max_by("_s", "_n").alias("amount_total"),
        F.max("seq").alias("last_seq"))
    target = write_to or fresh_dir(spark, "state-snapshot")
    snap.write.mode("errorifexists").parquet(f"{target}/cut_ms={cut_ms}")
    return spark.read.parquet(target).select("user_id", "txn_count", "amount_total", "last_seq")


STATE_SNAPSHOT_SQL = f"""
SELECT user_id, count(*) AS txn_count, {q.seq_sum()} AS amount_total, max(seq) AS last_seq
FROM txn_events GROUP BY user_id"""

# ---------------------------------------------------------------- inactivity


def inactivity_alerts(spark: SparkSession, base: str, timeout_ms: int = 30_000,
                      horizon_ms: int | None = None) -> DataFrame:
    """One alert whenever a user stays silent for more than the timeout."""
    return inactivity.inactivity_alerts(txn_events(spark, base), timeout_ms, horizon_ms)


def inactivity_alerts_scaled(spark: SparkSession, base: str) -> DataFrame:
    """Alerts after 12 h of silence, with the table's last arrival as horizon."""
    df = txn_events(spark, base)
    horizon = df.agg(F.max("arrival_ms")).first()[0]
    return inactivity.inactivity_alerts(df, 43_200_000, horizon)


def _alerts_sql(timeout: int, horizon: str | None) -> str:
    last = "TRUE" if horizon is None else f"arrival_ms + {timeout} <= {horizon}"
    return f"""
SELECT user_id, arrival_ms + {timeout} AS alert_ms, arrival_ms AS last_arrival_ms
FROM (SELECT user_id, arrival_ms,
             lead(arrival_ms) OVER (PARTITION BY user_id ORDER BY arrival_ms, seq) AS nxt FROM txn_events)
WHERE (nxt IS NULL AND {last}) OR nxt - arrival_ms > {timeout}"""


INACTIVITY_ALERTS_SQL = _alerts_sql(30_000, None)
INACTIVITY_ALERTS_SCALED_SQL = _alerts_sql(43_200_000, "(SELECT max(arrival_ms) FROM txn_events)")


def activity_feed(spark: SparkSession, base: str) -> DataFrame:
    """Every transaction as an activity row plus the inactivity alerts."""
    return inactivity.activity_feed(txn_events(spark, base), 30_000)


ACTIVITY_FEED_SQL = f"""
SELECT 'activity' AS kind, user_id, arrival_ms AS at_ms, {q.amount0()} AS amount FROM txn_events
UNION ALL
SELECT 'alert', user_id, alert_ms, NULL::DOUBLE FROM ({INACTIVITY_ALERTS_SQL})"""


def activity_spans(spark: SparkSession, base: str, timeout_ms: int = 30_000) -> DataFrame:
    """Per user, spans of activity between silences longer than the timeout."""
    return inactivity.activity_spans(txn_events(spark, base), timeout_ms)


ACTIVITY_SPANS_SQL = f"""
WITH r AS (
  SELECT *, lag(arrival_ms) OVER (PARTITION BY user_id ORDER BY arrival_ms, seq) AS prv FROM txn_events
), s AS (
  SELECT *, max(CASE WHEN prv IS NULL OR arrival_ms - prv > 30000 THEN arrival_ms END)
            OVER (PARTITION BY user_id ORDER BY arrival_ms, seq ROWS UNBOUNDED PRECEDING) AS span_start_ms
  FROM r
)
SELECT user_id, span_start_ms, max(arrival_ms) AS span_end_ms, count(*) AS txn_count,
       {q.cents(q.seq_sum())} AS total
FROM s GROUP BY user_id, span_start_ms"""

# ---------------------------------------------------------------- rendering and export


def transaction_log(spark: SparkSession, base: str) -> DataFrame:
    """Every transaction as the log line of the logging job."""
    df = txn_events(spark, base)
    return df.select("seq", text.log_line("user_id", "category", "amount", "event_time_ms").alias("line"))


TRANSACTION_LOG_SQL = f"SELECT seq, {q.log_line()} AS line FROM txn_events"


def json_export(spark: SparkSession, base: str) -> DataFrame:
    """Transactions published as keyed JSON messages (key = user) to a new message log; what the log then holds."""
    return _published(spark, base).select("seq", F.col("key").alias("msg_key"), "value")


def _published(spark: SparkSession, base: str) -> DataFrame:
    log = fresh_dir(spark, "message-log")
    publish_log(keyed_messages(txn_events(spark, base), "seq"), log, "seq")
    return read_log(spark, log, "seq long")


def publish_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """The stored transactions published as keyed messages and consumed again, with each message's place in its key.

    Shows that nothing is lost or changed on the way and that every user's
    transactions arrive in their original order.
    """
    read = parse_records(with_key_position(_published(spark, base)))
    return read.select(F.col("key").alias("msg_key"), "key_position", *TYPED)


def inject_late_events(spark: SparkSession, base: str, profile: str = "standard",
                       delay_ms: int = 20_000) -> DataFrame:
    """A lateness test table: a chosen tenth of rows moved back in event time.

    The standard profile moves rows with ``seq % 10 = 0`` back by
    ``delay_ms``; the scaled profile moves ``seq % 10 = 0`` back 2 h and
    ``seq % 10 = 5`` back 1 h. Everything else is unchanged.
    """
    df = txn_events(spark, base)
    r = F.pmod(F.col("seq"), F.lit(10))
    if profile == "scaled":
        delay = F.when(r == 0, F.lit(7_200_000)).when(r == 5, F.lit(3_600_000)).otherwise(F.lit(0))
    else:
        delay = F.when(r == 0, F.lit(delay_ms)).otherwise(F.lit(0))
    return df.withColumn("event_time_ms", F.col("event_time_ms") - delay.cast("long"))


INJECT_LATE_EVENTS_SQL = """
SELECT seq, txn_id, user_id, category, amount,
       event_time_ms - CASE WHEN seq % 10 = 0 THEN 20000 ELSE 0 END AS event_time_ms, arrival_ms
FROM txn_events"""


def resent_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Transactions delivered more than once: deliveries, first and last seq, re-send delay.

    A delivery is one ``seq``; exact repeats of one delivery count once.
    The jobs count every delivery, so this is the list a consumer needs to
    deduplicate by ``txn_id``.
    """
    d = txn_events(spark, base).filter(F.col("txn_id").isNotNull()).select("txn_id", "seq", "arrival_ms").distinct()
    g = d.groupBy("txn_id").agg(F.count(F.lit(1)).alias("deliveries"), F.min("seq").alias("first_seq"),
                                F.max("seq").alias("last_seq"),
                                (F.max("arrival_ms") - F.min("arrival_ms")).alias("resend_delay_ms"))
    return g.filter(F.col("deliveries") > 1)


RESENT_TRANSACTIONS_SQL = """
SELECT txn_id, count(*) AS deliveries, min(seq) AS first_seq, max(seq) AS last_seq,
       max(arrival_ms) - min(arrival_ms) AS resend_delay_ms
FROM (SELECT DISTINCT txn_id, seq, arrival_ms FROM txn_events WHERE txn_id IS NOT NULL)
GROUP BY txn_id HAVING count(*) > 1"""


def event_delay_quantiles(spark: SparkSession, base: str, accuracy: int = 20_000) -> DataFrame:
    """Approximate arrival-delay quantiles per category (mergeable sketches)."""
    df = txn_events(spark, base).filter(F.col("event_time_ms").isNotNull())
    delay = (F.col("arrival_ms") - F.col("event_time_ms")).cast("long")
    qs = F.percentile_approx(delay, [0.5, 0.9, 0.99, 0.999], accuracy)
    out = df.groupBy("category").agg(F.count(F.lit(1)).alias("rows"), qs.alias("q"))
    return out.select("category", "rows",
                      *[F.col("q")[i].cast("long").alias(n)
                        for i, n in enumerate(["p50_ms", "p90_ms", "p99_ms", "p999_ms"])])


def window_apply(spark: SparkSession, base: str) -> DataFrame:
    """A whole-window function on every (category, 10 s window): count, total, largest transaction."""
    from eventide.config import ship_package
    from eventide.operators.window_apply import LARGEST_SCHEMA, largest_in_window
    from eventide.operators.window_apply import window_apply as apply_windows
    ship_package(spark)
    df = txn_events(spark, base).select("seq", "txn_id", "category", "amount", "event_time_ms")
    out = apply_windows(df, largest_in_window, LARGEST_SCHEMA)
    return out.withColumn("total", cents("total"))


def report_lines(spark: SparkSession, base: str) -> DataFrame:
    """All five job results over the table, rendered as their text lines.

    Rows are classed by lateness once; summaries, panes and late lines all read the classed rows.
    """
    df = txn_events(spark, base)
    layout = lateness.table_layout(df)
    latest = layout.extra("max_event_ms")
    classed = stage(lateness.classify(df, STANDARD, layout=layout), "classified")
    summary = lateness.closed_windows(classed, STANDARD, latest).select(
        F.lit("summary").alias("kind"),
        text.summary_line("window_start_ms", "window_end_ms", "category", "txn_count", "total").alias("line"))
    totals = running_totals(spark, base).select(
        F.lit("running").alias("kind"), text.running_line("user_id", "running_count", "running_total").alias("line"))
    panes = lateness.window_panes(classed, STANDARD, table_max_event_time=latest).select(
        F.lit("pane").alias("kind"),
        text.pane_line("window_start_ms", "window_end_ms", "category", "txn_count").alias("line"))
    late = classed.filter(F.col("lateness") == lateness.TOO_LATE).select(
        F.lit("late").alias("kind"), text.late_line("user_id", "category", "amount", "event_time_ms").alias("line"))
    feed = activity_feed(spark, base).select(
        "kind",
        F.when(F.col("kind") == "activity", text.activity_line("user_id", "amount"))
        .otherwise(text.alert_line("user_id", 30_000)).alias("line"))
    return summary.unionByName(totals).unionByName(panes).unionByName(late).unionByName(feed)


REPORT_LINES_SQL = f"""
SELECT 'summary' AS kind, 'window[' || window_start_ms || ' - ' || window_end_ms || '] category=' ||
       {q.txt('category')} || ' count=' || txn_count || ' total=' || {q.java_double('total')} AS line
FROM ({WINDOW_SUMMARY_CLOSED_SQL})
UNION ALL
SELECT 'running', 'user=' || {q.txt('user_id')} || ' runningCount=' || running_count ||
       ' runningTotal=' || {q.java_double('running_total')} FROM ({RUNNING_TOTALS_SQL})
UNION ALL
SELECT 'pane', 'window[' || window_start_ms || ' - ' || window_end_ms || '] category=' ||
       {q.txt('category')} || ' count=' || txn_count FROM ({WINDOW_PANES_SQL})
UNION ALL
SELECT 'late', line FROM ({LATE_AUDIT_LINES_SQL})
UNION ALL
SELECT kind, CASE WHEN kind = 'activity'
                  THEN 'activity user=' || {q.txt('user_id')} || ' amount=' || {q.java_double('amount')}
                  ELSE 'ALERT inactive user=' || {q.txt('user_id')} || ' (no transactions for 30s)' END
FROM ({ACTIVITY_FEED_SQL})"""
