"""Data-quality reports over raw readings and their grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliotrope import config
from heliotrope.operators.sequence import time_bucket


def previous_in_series(df: DataFrame, keys, order: str, bucket: str, out: str = "_prev") -> DataFrame:
    """Add the previous value of ``order`` in its series (null for the first).

    Neighbours are found inside ``(keys, bucket)`` partitions; the first row
    of a bucket takes the last value of the previous non-empty bucket from a
    per-bucket summary.  ``bucket`` must grow with ``order``.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys, bucket).orderBy(order)
    local = df.withColumn("_lprev", F.lag(order).over(w))
    last = df.groupBy(*keys, bucket).agg(F.max(order).alias("_last"))
    incoming = last.withColumn(
        "_in", F.lag("_last").over(Window.partitionBy(*keys).orderBy(bucket))).drop("_last")
    return (
        local.join(incoming, [*keys, bucket])
        .withColumn(out, F.coalesce("_lprev", "_in"))
        .drop("_lprev", "_in")
    )


def off_clock(ts: str = "ts"):
    """True for a timestamp off the 5-minute marks of the clock."""
    t = F.col(ts)
    return (F.second(t) != 0) | (F.minute(t) % 5 != 0) | (
        F.timestamp_diff("MICROSECOND", F.date_trunc("second", t), t) != 0)


def readings_quality(readings: DataFrame, keys=config.KEYS, ts: str = "ts",
                     lateness_seconds: int = 3600) -> DataFrame:
    """Per-series counts of the faults the cleaning jobs repair."""
    keys = list(keys)
    measures = list(config.RAW_MEASURES)

    def real(c):
        return F.nanvl(F.col(c), F.lit(None).cast("double"))

    per_row = readings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(off_clock(ts)).alias("n_off_grid"),
        F.count_if(F.col("received_at") > F.timestamp_add("SECOND", F.lit(lateness_seconds), F.col(ts)))
        .alias("n_late"),
        F.count_if(real("ghi") > 1400).alias("n_ghi_outliers"),
        F.count_if(real("pyranometer") > 2000).alias("n_pyr_outliers"),
        F.count_if(real("rainfall") < 0).alias("n_negative_rain"),
        F.count_if(real("active_power").isNull()).alias("n_null_power"),
    )
    repeats = (
        readings.groupBy(*readings.columns).count()
        .groupBy(*keys).agg(F.sum(F.col("count") - 1).alias("n_repeats"))
    )
    conflicting = (
        readings.select(*keys, ts, *measures).distinct()
        .groupBy(*keys, ts).count().filter(F.col("count") >= 2)
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("n_conflicting_ts"))
    )
    return (
        per_row.join(repeats, keys, "left").join(conflicting, keys, "left")
        .select(
            *keys, "n_rows",
            F.coalesce("n_repeats", F.lit(0)).cast("long").alias("n_repeats"),
            F.coalesce("n_conflicting_ts", F.lit(0)).cast("long").alias("n_conflicting_ts"),
            *[F.col(c).cast("long").alias(c) for c in (
                "n_off_grid", "n_late", "n_ghi_outliers", "n_pyr_outliers",
                "n_negative_rain", "n_null_power")],
        )
    )


def lateness_quantiles(readings: DataFrame, keys=config.KEYS, ts: str = "ts",
                       probs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Arrival delay (received_at - ts, seconds) quantiles per series.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error 1 / accuracy), so a huge series needs no sort of its own.
    """
    late = F.timestamp_diff("MICROSECOND", F.col(ts), F.col("received_at")) / F.lit(1e6)
    q = F.percentile_approx(late, list(probs), accuracy)
    out = readings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"), F.max(late).alias("max_s"))
    names = [f"p{int(round(p * 100))}_s" for p in probs]
    return out.select(*keys, "n", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)],
                      F.col("max_s").cast("double").alias("max_s"))


def gap_runs(positions: DataFrame, bounds: DataFrame, keys, start_pos: str = "start_pos",
             bucket_slots: int = config.ROWS_PER_BUCKET) -> DataFrame:
    """Runs of consecutive grid slots without a reading.

    ``positions``: (keys, pos) of slots with a reading.  ``bounds``: (keys,
    first_ts, n_slots, start_pos): runs are looked for in slots
    ``start_pos .. n_slots - 1``.  Returns (keys, run_start, run_length).
    """
    keys = list(keys)
    inside = positions.join(bounds.select(*keys, start_pos), keys).filter(
        F.col("pos") >= F.col(start_pos)).select(*keys, "pos")
    edges = bounds.select(*keys, F.explode(F.array(
        F.col(start_pos) - 1, F.col("n_slots"))).alias("pos"))
    allp = inside.unionByName(edges).withColumn("_b", F.floor(F.col("pos") / F.lit(bucket_slots)))
    with_prev = previous_in_series(allp, keys, "pos", "_b")
    return (
        with_prev.filter(F.col("pos") - F.col("_prev") > 1)
        .select(*keys, (F.col("_prev") + 1).alias("run_start"),
                (F.col("pos") - F.col("_prev") - 1).alias("run_length"))
    )


__all__ = ["previous_in_series", "readings_quality", "lateness_quantiles", "gap_runs", "time_bucket"]
