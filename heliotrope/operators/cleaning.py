"""Row-wise repair rules and row filters of the cleaning jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotrope import config
from heliotrope.functions import calendar as cal


def average_probes(df: DataFrame, probes=config.PROBES, out: str = "panel_temp",
                   drop: bool = True) -> DataFrame:
    """Mean of the probes; missing when any probe is missing."""
    total = None
    for p in probes:
        total = F.col(p) if total is None else total + F.col(p)
    df = df.withColumn(out, total / F.lit(float(len(probes))))
    return df.drop(*probes) if drop else df


def replace_outliers(df: DataFrame, rules=config.OUTLIER_RULES) -> DataFrame:
    """Replace values strictly above a limit by a fixed value; null stays null.

    NaN must already be null (see ``nan_to_null``), since NaN compares above
    every number.
    """
    return df.withColumns(
        {c: F.when(F.col(c) > F.lit(limit), F.lit(value)).otherwise(F.col(c))
         for c, limit, value in rules}
    )


def clamp_below(df: DataFrame, col: str = "rainfall", floor: float = 0.0) -> DataFrame:
    """Raise values below ``floor`` to ``floor``; null stays null."""
    return df.withColumn(
        col, F.when(F.col(col) < F.lit(floor), F.lit(float(floor))).otherwise(F.col(col))
    )


def drop_incomplete(df: DataFrame, cols=config.MEASURES) -> DataFrame:
    """Keep rows where every listed column has a value."""
    return df.dropna(subset=list(cols))


def filter_hours(df: DataFrame, start: float = config.DAY_START_HOUR,
                 end: float = config.DAY_END_HOUR, ts: str = "ts") -> DataFrame:
    """Keep rows whose fractional hour lies in [start, end]."""
    return df.filter(cal.fractional_hour(ts).between(float(start), float(end)))


def exclude_years(df: DataFrame, years=config.EXCLUDED_YEARS,
                  from_year: int | None = config.EXCLUDE_FROM_YEAR, ts: str = "ts") -> DataFrame:
    """Drop the listed calendar years and every year from ``from_year`` on.

    Written as timestamp range predicates, which reach the Parquet scan.
    """
    t = F.col(ts)
    cond = F.lit(True)
    for y in years:
        cond = cond & ~((t >= cal.year_start(y)) & (t < cal.year_start(y + 1)))
    if from_year is not None:
        cond = cond & (t < cal.year_start(from_year))
    return df.filter(cond)


def calendar_slice(df: DataFrame, year: int, month: int | None = None,
                   day: int | None = None, ts: str = "ts") -> DataFrame:
    """Rows of one year, one month of it, or one day, as a half-open range."""
    if month is None:
        start = cal.year_start(year)
        end = cal.year_start(year + 1)
    elif day is None:
        start = F.make_timestamp_ntz(F.lit(year), F.lit(month), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
        end = F.timestamp_add("MONTH", F.lit(1), start)
    else:
        start = F.make_timestamp_ntz(F.lit(year), F.lit(month), F.lit(day), F.lit(0), F.lit(0), F.lit(0))
        end = F.timestamp_add("DAY", F.lit(1), start)
    return df.filter((F.col(ts) >= start) & (F.col(ts) < end))


def select_roles(df: DataFrame, keys=config.KEYS, ts: str = "ts",
                 sensors=config.SENSORS, targets=config.TARGETS) -> DataFrame:
    """Keep the series key, the time, the sensors and the targets."""
    return df.select(*keys, ts, *sensors, *targets)


CALENDAR_HELPERS = ("date", "time", "year", "month", "day", "hour_of_day", "day_of_year")


def tidy_columns(df: DataFrame, drop=CALENDAR_HELPERS, rename: dict | None = None) -> DataFrame:
    """Drop helper columns and rename others."""
    df = df.drop(*drop)
    return df.withColumnsRenamed(rename) if rename else df


def add_calendar(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add date and time text, year, month, day, fractional hour and day of year."""
    parts = cal.calendar_columns(ts)
    return df.withColumns(
        {
            "date": cal.date_text(ts),
            "time": cal.time_text(ts),
            "year": parts["year"],
            "month": parts["month"],
            "day": parts["day"],
            "hour_of_day": cal.fractional_hour(ts),
            "day_of_year": parts["day_of_year"],
        }
    )
