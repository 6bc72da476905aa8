"""From raw logger rows to repaired, gap-filled daytime readings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from heliotrope import config
from heliotrope.operators import cleaning as ops
from heliotrope.operators.dedupe import dedupe_timestamps
from heliotrope.operators.grid import align_to_grid, place_on_grid
from heliotrope.operators.interpolate import interpolate_linear

CLEAN_COLUMNS = (
    list(config.KEYS)
    + ["ts"]
    + list(config.MEASURES)
    + ["is_inserted", "date", "time", "year", "month", "day", "hour_of_day", "day_of_year"]
)


def deduped_on_grid(readings: DataFrame, keys=config.KEYS, order=None) -> DataFrame:
    """One reading per series and grid slot, with ``pos`` and ``gb``.

    Readings are spread by grid bucket before repeats are dropped, so the steps
    that follow find them in place."""
    placed = place_on_grid(readings, keys=keys).repartition(*keys, "gb")
    return dedupe_timestamps(placed, [*keys, "gb"], order=order)


def repair(deduped: DataFrame, rules=config.OUTLIER_RULES,
           rainfall_floor: float | None = None) -> DataFrame:
    """Probe mean and outlier replacement (and optionally the rainfall floor)."""
    df = ops.replace_outliers(ops.average_probes(deduped), rules)
    if rainfall_floor is not None:
        df = ops.clamp_below(df, "rainfall", rainfall_floor)
    return df


def filled_grid(deduped: DataFrame, times: DataFrame | None = None, keys=config.KEYS, limit: int = config.FILL_LIMIT,
                step_seconds: int = config.STEP_SECONDS, rules=config.OUTLIER_RULES,
                rainfall_floor: float | None = None,
                bucket_slots: int = config.ROWS_PER_BUCKET, full_grid: bool = False) -> DataFrame:
    """Deduplicated readings, repaired, on their grid, with gaps filled.

    Returns grid slots with ``pos``, ``gb``, the 10 measures and
    ``is_inserted``; nothing is dropped yet.  Unless ``full_grid``, buckets
    of the grid farther than ``limit`` slots from every reading are not
    generated: their cells could never be filled.  ``times`` are the raw
    (keys, ts) rows, used for series bounds without recomputing the dedupe.
    """
    repaired = repair(deduped, rules, rainfall_floor)
    aligned = align_to_grid(repaired, config.MEASURES, keys, "ts", step_seconds, bucket_slots,
                            reach=None if full_grid else limit, times=times)
    return interpolate_linear(aligned, config.MEASURES, keys, "pos", "gb", limit)


def finish_clean(filled: DataFrame, years=config.EXCLUDED_YEARS,
                 from_year: int | None = config.EXCLUDE_FROM_YEAR,
                 start: float = config.DAY_START_HOUR, end: float = config.DAY_END_HOUR) -> DataFrame:
    """Drop incomplete rows, add calendar columns, keep daytime and kept years.

    The filters come after filling, so excluded rows still anchor fills.
    """
    df = ops.add_calendar(ops.drop_incomplete(filled, config.MEASURES))
    df = ops.filter_hours(df, start, end)
    return ops.exclude_years(df, years, from_year)


def clean_readings(readings: DataFrame, keys=config.KEYS, limit: int = config.FILL_LIMIT,
                   years=config.EXCLUDED_YEARS, from_year: int | None = config.EXCLUDE_FROM_YEAR,
                   rainfall_floor: float | None = None, keep_grid: bool = False,
                   order=None) -> DataFrame:
    """Raw readings to cleaned daytime readings, one row per series and slot.

    ``order`` is the tie-break that picks one row per series and timestamp
    (default: latest delivery).  With ``keep_grid`` the grid position
    ``pos`` and bucket ``gb`` stay, for plans that number rows next.
    """
    deduped = deduped_on_grid(readings, keys, order)
    filled = filled_grid(deduped, readings, keys, limit, rainfall_floor=rainfall_floor)
    out = finish_clean(filled, years, from_year)
    extra = ["pos", "gb"] if keep_grid else []
    return out.select(*CLEAN_COLUMNS, *extra)
