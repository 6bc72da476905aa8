"""Column roles and the constants of the solar preset.

All operators take their column lists as parameters; the names below are
the defaults used by the solar forecasting jobs.
"""

from __future__ import annotations

# Series key and event time of the readings table.
KEYS: tuple[str, ...] = ("install_id",)
TS = "ts"

# The 8 weather sensors, in table order.
SENSORS: tuple[str, ...] = (
    "wind_speed",
    "air_temp",
    "ghi",
    "wind_direction",
    "rainfall",
    "max_wind_speed",
    "air_pressure",
    "pyranometer",
)
# Two panel temperature probes, averaged into panel_temp.
PROBES: tuple[str, ...] = ("probe_1", "probe_2")
# The two forecast targets.
TARGETS: tuple[str, ...] = ("active_power", "panel_temp")
# The 11 measures a logger row carries.
RAW_MEASURES: tuple[str, ...] = SENSORS + ("active_power",) + PROBES
# The 10 measures after the probes are averaged.
MEASURES: tuple[str, ...] = SENSORS + TARGETS

# Regular sampling step of the loggers.
STEP_SECONDS = 300

# Faulty-value replacement rules: (column, limit, replacement); a value
# strictly above the limit is replaced.
OUTLIER_RULES: tuple[tuple[str, float, float], ...] = (
    ("ghi", 1400.0, 300.0),
    ("pyranometer", 2000.0, 500.0),
)

# Interpolation reaches at most this many cells from a valid neighbour.
FILL_LIMIT = 12

# Daytime filter, fractional hours, both ends included.
DAY_START_HOUR = 4
DAY_END_HOUR = 21

# Incomplete years: listed years and every year from the cutoff on.
EXCLUDED_YEARS: tuple[int, ...] = (2016, 2020)
EXCLUDE_FROM_YEAR = 2026
# The notebook variant also drops 2025.
EXCLUDE_FROM_YEAR_NOTEBOOK = 2025

# Rolling statistics and row differences.
ROLL_WINDOWS: tuple[int, ...] = (6, 12, 24)
DIFF_LAGS: tuple[int, ...] = (5, 15, 30)
# Short names of the columns the rolling and difference features use.
FEATURE_SOURCES: tuple[tuple[str, str], ...] = (
    ("ghi", "ghi"),
    ("pyr", "pyranometer"),
    ("wtc", "air_temp"),
)
# Cyclical encodings: (prefix, column, period).
CYCLES: tuple[tuple[str, str, float], ...] = (
    ("hour", "hour_of_day", 24.0),
    ("year", "day_of_year", 365.0),
    ("wind_dir", "wind_direction", 360.0),
)

# Sensors that enter the model as they are (wind direction is encoded).
BASE_FEATURES: tuple[str, ...] = (
    "wind_speed",
    "air_temp",
    "ghi",
    "rainfall",
    "max_wind_speed",
    "air_pressure",
    "pyranometer",
)


def cyclical_columns() -> list[str]:
    return [f"{p}_{fn}" for p, _, _ in CYCLES for fn in ("sin", "cos")]


def rolling_columns(windows=ROLL_WINDOWS, sources=FEATURE_SOURCES) -> list[str]:
    return [
        f"{short}_roll_{stat}_{n}"
        for n in windows
        for short, _ in sources
        for stat in ("mean", "std")
    ]


def diff_columns(lags=DIFF_LAGS, sources=FEATURE_SOURCES) -> list[str]:
    return [f"{short}_diff_{d}" for d in lags for short, _ in sources]


# The 40 model features, in model order.
FEATURES: tuple[str, ...] = tuple(
    list(BASE_FEATURES) + cyclical_columns() + rolling_columns() + diff_columns()
)

# Look-back of a history window and the forecast horizons, in steps.
LOOKBACK = 24
HORIZONS: tuple[int, ...] = (0, 6)

# Chronological split fractions; the rest is the test split.
TRAIN_FRACTION = 0.7
VAL_FRACTION = 0.25

# Rows per bucket of the bucketed window operators.  A bucket is the unit of
# parallelism of every per-series window, so one long series spreads over
# many tasks.
ROWS_PER_BUCKET = 8192

# Metric names and timeframes of the reports.
METRIC_NAMES: tuple[tuple[str, str], ...] = (("MAE", "mae"), ("RMSE", "rmse"), ("R²", "r2"))
TIMEFRAMES: dict[int, str] = {0: "Current", 6: "30 Minutes In the Future"}

# Default residual alert thresholds per variable (kW, °C).
ALERT_THRESHOLDS: dict[str, float] = {"active_power": 25.0, "panel_temp": 8.0}
