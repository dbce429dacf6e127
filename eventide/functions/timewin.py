"""Epoch-millisecond tumbling windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def window_start(time_ms: Column | str, size_ms: int) -> Column:
    """Start of the half-open, epoch-aligned window holding ``time_ms``.

    Uses a floor modulus, so times before the epoch fall in the window below
    them, exactly as ``floor(t / size) * size`` in integer arithmetic.
    """
    t = F.col(time_ms) if isinstance(time_ms, str) else time_ms
    return t - F.pmod(t, F.lit(int(size_ms)))


def epoch_millis(column: str, data_type) -> Column:
    """Epoch milliseconds of a timestamp column, whatever the session time zone.

    Tables store broker and commit times as timestamps without time zone, in
    UTC. Casting those to a zoned timestamp would apply the session's zone, so
    they are measured from the epoch as plain date-times instead; zoned
    timestamps are already instants; numbers are taken as epoch ms.
    """
    from pyspark.sql.types import TimestampNTZType, TimestampType
    if isinstance(data_type, TimestampNTZType):
        return F.expr(f"timestampdiff(MILLISECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{column}`)")
    if isinstance(data_type, TimestampType):
        return F.unix_millis(F.col(column))
    return F.col(column).cast("long")
