"""Forecast sink maintenance and forecast error monitoring."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotrope import config
from heliotrope.functions.metrics import error_metrics
from heliotrope.operators.dedupe import latest_per_key
from heliotrope.operators.sequence import row_index, time_bucket

TARGET_KEY = ["install_id", "variable", "horizon_steps", "target_ts"]
INTERVAL_MICROS = 30 * 24 * 3600 * 1_000_000  # forecast bounds rest on errors of 30 days
FORECAST_COLUMNS = TARGET_KEY + ["forecast_id", "issued_at", "predicted", "model_version", "scored_at"]


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """One current prediction per installation, variable, horizon and target
    time: the latest ``scored_at``, then the greatest ``forecast_id``."""
    latest = latest_per_key(forecasts, TARGET_KEY,
                            [F.col("scored_at").desc(), F.col("forecast_id").desc()])
    return latest.withColumn("predicted", F.nanvl("predicted", F.lit(None).cast("double"))).select(
        *FORECAST_COLUMNS)


def actuals(deduped: DataFrame) -> DataFrame:
    """(install_id, ts, active_power, panel_temp) of deduplicated readings."""
    return deduped.select(
        "install_id", "ts", "active_power",
        ((F.col("probe_1") + F.col("probe_2")) / 2).alias("panel_temp"))


def forecast_pairs(latest: DataFrame, deduped: DataFrame) -> DataFrame:
    """Forecasts with their actual value, both non-null.

    The join is on (install_id, ts), the partitioning the dedupe already
    left on the readings side; the variable picks the actual column.
    """
    a = actuals(deduped).withColumnRenamed("ts", "target_ts")
    actual = (F.when(F.col("variable") == "active_power", F.col("active_power"))
              .when(F.col("variable") == "panel_temp", F.col("panel_temp")))
    return (
        latest.join(a, ["install_id", "target_ts"])
        .withColumn("actual", actual)
        .drop("active_power", "panel_temp")
        .filter(F.col("actual").isNotNull() & F.col("predicted").isNotNull())
    )


def grouped_errors(pairs: DataFrame, by, bias: bool = True) -> DataFrame:
    aggs = error_metrics("actual", "predicted")
    if not bias:
        aggs = [a for a in aggs if "bias" not in str(a)]
    return pairs.groupBy(*by).agg(*aggs)


def windowed_errors(pairs: DataFrame, duration: str = "1 hour", slide: str | None = None) -> DataFrame:
    """Error per installation, variable, horizon and time window of target_ts."""
    win = F.window("target_ts", duration, slide) if slide else F.window("target_ts", duration)
    out = pairs.groupBy("install_id", "variable", "horizon_steps", win.alias("w")).agg(
        *error_metrics("actual", "predicted"))
    return out.select(
        "install_id", "variable", "horizon_steps",
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "n", "mae", "mse", "rmse", "bias", "r2")


def residual_alerts(pairs: DataFrame, thresholds: dict | None = None) -> DataFrame:
    """Pairs whose |actual - predicted| is strictly above the variable's threshold."""
    thresholds = thresholds or config.ALERT_THRESHOLDS
    limit = None
    for var, t in thresholds.items():
        limit = (F.when(F.col("variable") == var, F.lit(float(t))) if limit is None
                 else limit.when(F.col("variable") == var, F.lit(float(t))))
    return pairs.filter(F.abs(F.col("actual") - F.col("predicted")) > limit).select(
        *TARGET_KEY, "actual", "predicted", (F.col("actual") - F.col("predicted")).alias("residual"))


def metrics_report(metrics: DataFrame) -> DataFrame:
    """Long form (variable, horizon_steps, Timeframe, Metric, Value).

    active_power rows carry no timeframe; panel_temp rows name the horizon.
    """
    tf = F.lit(None).cast("string")
    for h, name in config.TIMEFRAMES.items():
        tf = F.when((F.col("variable") == "panel_temp") & (F.col("horizon_steps") == h), F.lit(name)).otherwise(tf)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(label).alias("Metric"), F.col(col).cast("double").alias("Value"))
        for label, col in config.METRIC_NAMES]))
    return metrics.select("variable", "horizon_steps", tf.alias("Timeframe"), stacked.alias("_m")).select(
        "variable", "horizon_steps", "Timeframe", "_m.Metric", "_m.Value")


def forecast_slice(pairs: DataFrame, end: int = 288, length: int = 288) -> DataFrame:
    """Pairs at positions end-length .. end-1 of each installation, variable
    and horizon, numbered from 0 in target_ts order."""
    keys = ["install_id", "variable", "horizon_steps"]
    p = pairs.select(*keys, "target_ts", "actual", "predicted").withColumn(
        "_b", F.floor(F.timestamp_diff("DAY", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                                       F.col("target_ts")) / 30))
    ranked = row_index(p, keys, "target_ts", "_b", "position").drop("_b")
    return ranked.filter((F.col("position") >= end - length) & (F.col("position") < end)).select(
        *keys, F.col("position").cast("int").alias("position"), "target_ts", "actual", "predicted")


def _bounds(rows: pa.Table) -> pa.Table:
    """Bounds of the forecasts asked for in one span of a series, from its errors."""
    def micros(table: pa.Table, column: str) -> np.ndarray:
        return table[column].cast(pa.int64()).fill_null(0).to_numpy()

    asked, errors = rows.filter(rows["_error"].is_null()), rows.filter(rows["_error"].is_valid()).sort_by("target_ts")
    at, off, error_hour = micros(errors, "target_ts"), errors["_error"].to_numpy(), errors["_hour"].to_numpy()
    issued, hour, count = micros(asked, "issued_at"), asked["_hour"].to_numpy(), np.zeros(len(asked), np.int64)
    past = np.zeros((2, len(asked)))
    for h in np.unique(error_hour):
        mine, ask = error_hour == h, np.flatnonzero(hour == h)
        first, end = np.searchsorted(at[mine], issued[ask] - INTERVAL_MICROS), np.searchsorted(at[mine], issued[ask], "right")
        count[ask] = end - first
        known = off[mine]
        for i, lo, hi in zip(ask, first, end):
            if hi > lo:
                # Whole numbers, as 0.1 * n may come out just above the right rank.
                ranks = [(share * (hi - lo) + 9) // 10 - 1 for share in (1, 9)]
                past[:, i] = np.partition(known[lo:hi], ranks)[ranks]
    lower, upper = (pa.array(asked["predicted"].to_numpy() + p, mask=count == 0) for p in past)
    return asked.drop(["_hour", "_span", "_error"]).append_column("n_errors", pa.array(count)).append_column(
        "lower", lower).append_column("upper", upper)


def forecast_intervals(latest: DataFrame, pairs: DataFrame) -> DataFrame:
    """A lower and an upper bound for every forecast, from errors known when it was issued.

    Those are errors of the same installation, variable, horizon and hour of day whose target time lies in the 30 days
    up to ``issued_at``.  The bounds add the least errors that 10% and 90% of them don't exceed; without errors they
    are null.  Series are cut into spans of 30 days, and each error also counts in the next span, so no task holds a
    whole series."""
    keys = ["install_id", "variable", "horizon_steps"]
    hour = F.coalesce(F.hour("target_ts"), F.lit(-1)).alias("_hour")
    asked = latest.filter("predicted is not null").select(
        *keys, "target_ts", "issued_at", "predicted", hour, time_bucket("issued_at", INTERVAL_MICROS).alias("_span"), F.lit(None).cast("double").alias("_error"))
    span = time_bucket("target_ts", INTERVAL_MICROS)
    errors = pairs.select(
        *keys, "target_ts", hour, F.explode(F.array(span, span + 1)).alias("_span"), (F.col("actual") - F.col("predicted")).alias("_error"))
    types = ", ".join(f"{c} {asked.schema[c].dataType.simpleString()}" for c in (*keys, "target_ts", "issued_at", "predicted"))
    return asked.unionByName(errors, allowMissingColumns=True).groupBy(*keys, "_span").applyInArrow(
        _bounds, f"{types}, n_errors long, lower double, upper double")
