"""Amount handling: defaults and rounding to cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def amount_or_zero(col: Column | str) -> Column:
    """A missing amount counts as 0.0; NaN stays NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("double"), F.lit(0.0))


def cents(col: Column | str) -> Column:
    """Round to cents with ties towards +infinity: floor(x * 100 + 0.5) / 100.

    This is the rounding the transaction jobs print, and it differs from
    ``round(x, 2)`` (half away from zero): -0.125 becomes -0.12 and 1.005,
    stored as 1.00499..., becomes 1.0. ``floor`` yields a long, so NaN maps to
    0.0 and values beyond the long range saturate, as Java's rounding does.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (F.floor(c * F.lit(100.0) + F.lit(0.5)) / F.lit(100.0)).cast("double")
