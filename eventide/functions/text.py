"""Text rendering of results, with Java's conventions for nulls and numbers.

The transaction jobs build their output lines by string concatenation in Java:
a null prints as ``null`` and a double prints through ``Double.toString``
(``12.5``, ``10.0``, ``1.2345678E7``, ``NaN``). Spark's cast of a double to a
string follows the same rules, so every layout here stays a JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.money import amount_or_zero


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def text_or_null(col: Column | str) -> Column:
    """The value as Java concatenation prints it: ``null`` for NULL."""
    return F.coalesce(_c(col).cast("string"), F.lit("null"))


def java_text(col: Column | str) -> Column:
    """A double printed as ``Double.toString`` does (NULL stays NULL)."""
    return _c(col).cast("double").cast("string")


def log_line(user: Column | str, category: Column | str, amount: Column | str,
             event_time: Column | str, prefix: str = "") -> Column:
    """``user=U category=C amount=A eventTime=T``; missing numbers print 0."""
    return F.concat(
        F.lit(prefix + "user="), text_or_null(user),
        F.lit(" category="), text_or_null(category),
        F.lit(" amount="), java_text(amount_or_zero(amount)),
        F.lit(" eventTime="), F.coalesce(_c(event_time).cast("long"), F.lit(0)).cast("string"))


def late_line(user, category, amount, event_time) -> Column:
    """The audit line of a record diverted as too late."""
    return log_line(user, category, amount, event_time, prefix="LATE ")


def summary_line(start, end, category, count, total) -> Column:
    """``window[S - E] category=C count=N total=X``."""
    return F.concat(
        F.lit("window["), _c(start).cast("string"), F.lit(" - "), _c(end).cast("string"),
        F.lit("] category="), text_or_null(category),
        F.lit(" count="), _c(count).cast("string"),
        F.lit(" total="), java_text(total))


def pane_line(start, end, category, count) -> Column:
    """``window[S - E] category=C count=N``."""
    return F.concat(
        F.lit("window["), _c(start).cast("string"), F.lit(" - "), _c(end).cast("string"),
        F.lit("] category="), text_or_null(category),
        F.lit(" count="), _c(count).cast("string"))


def running_line(user, count, total) -> Column:
    """``user=U runningCount=N runningTotal=X``."""
    return F.concat(
        F.lit("user="), text_or_null(user),
        F.lit(" runningCount="), _c(count).cast("string"),
        F.lit(" runningTotal="), java_text(total))


def activity_line(user, amount) -> Column:
    """``activity user=U amount=A``."""
    return F.concat(F.lit("activity user="), text_or_null(user),
                    F.lit(" amount="), java_text(amount_or_zero(amount)))


def alert_line(user, timeout_ms: int) -> Column:
    """``ALERT inactive user=U (no transactions for Ns)``."""
    return F.concat(F.lit("ALERT inactive user="), text_or_null(user),
                    F.lit(f" (no transactions for {timeout_ms // 1000}s)"))


def hour_bucket(epoch_ms: Column | str) -> Column:
    """The UTC hour folder name ``yyyy-MM-dd--HH`` of an epoch-ms time.

    Computed from the day number and hour of day, so the result does not
    depend on the session time zone.
    """
    ms = _c(epoch_ms)
    day = F.floor(ms / F.lit(86_400_000))
    hour = F.floor(F.pmod(ms, F.lit(86_400_000)) / F.lit(3_600_000))
    return F.concat(F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd"),
                    F.lit("--"), F.lpad(hour.cast("string"), 2, "0"))
