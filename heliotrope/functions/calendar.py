"""Calendar expressions on wall-clock timestamps (no time-zone shift)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fractional_hour(ts="ts") -> Column:
    """Hour plus minutes / 60; seconds are ignored."""
    t = col(ts)
    return (F.hour(t) + F.minute(t) / F.lit(60.0)).cast("double")


def date_text(ts="ts") -> Column:
    """The wall-clock date as written, whatever the session's time zone."""
    return F.substring(col(ts).cast("string"), 1, 10)


def hour_start(ts="ts") -> Column:
    """Start of the wall-clock hour, whatever the session's time zone."""
    return F.window(col(ts), "1 hour")["start"]


def time_text(ts="ts") -> Column:
    """The wall-clock time as written, without fractions of a second."""
    return F.substring(col(ts).cast("string"), 12, 8)


def calendar_columns(ts="ts") -> dict[str, Column]:
    t = col(ts)
    return {
        "year": F.year(t).cast("int"),
        "month": F.month(t).cast("int"),
        "day": F.dayofmonth(t).cast("int"),
        "day_of_year": F.dayofyear(t).cast("int"),
    }


def cyclical(x, period: float) -> tuple[Column, Column]:
    """Sine and cosine of 2*pi*x/period, so that both ends of the cycle meet."""
    angle = F.lit(2.0 * math.pi) * col(x) / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def micros_since_epoch(ts="ts") -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp."""
    return F.timestamp_diff("MICROSECOND", epoch(), col(ts))


def year_start(year: int) -> Column:
    return F.make_timestamp_ntz(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def ts_literal(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")
