"""Regular time grids: bounds, slot generation, alignment, gaps, positions.

Grid positions are arithmetic (``pos = (ts - first) / step``), so the grid
is split into buckets of ``bucket_slots`` consecutive positions and every
per-series step runs on ``(keys, gb)`` partitions of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliotrope import config
from heliotrope.operators.sequence import row_index, time_bucket


def series_bounds(df: DataFrame, keys=config.KEYS, ts: str = "ts") -> DataFrame:
    """First and last time and row count of each series."""
    return df.groupBy(*keys).agg(
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def _step_micros(step_seconds: int) -> int:
    return int(step_seconds) * 1_000_000


def grid_slots(bounds: DataFrame, keys=config.KEYS, ts: str = "ts",
               step_seconds: int = config.STEP_SECONDS,
               bucket_slots: int = config.ROWS_PER_BUCKET,
               only_buckets: DataFrame | None = None) -> DataFrame:
    """Every slot ``first_ts + pos * step`` up to ``last_ts`` of each series.

    Slots are generated bucket by bucket: first one row per bucket, spread
    over the cluster, then the slots inside each bucket.  A stray timestamp
    far from the rest therefore never builds one huge array in one task.
    ``only_buckets`` (keys, gb) restricts generation to those buckets.
    """
    step = _step_micros(step_seconds)
    g = F.lit(bucket_slots).cast("long")
    n_slots = F.floor(
        F.timestamp_diff("MICROSECOND", F.col("first_ts"), F.col("last_ts")) / F.lit(step)
    ) + 1
    buckets = (
        bounds.select(*keys, "first_ts", n_slots.cast("long").alias("_n"))
        .withColumn("gb", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / g))))
    )
    if only_buckets is not None:
        buckets = buckets.join(only_buckets, [*keys, "gb"], "left_semi")
    buckets = buckets.repartition(*keys, "gb")
    start = F.col("gb") * g
    stop = F.least(start + g - 1, F.col("_n") - 1)
    return (
        buckets.withColumn("pos", F.explode(F.sequence(start, stop)))
        .withColumn(ts, F.timestamp_add("MICROSECOND", F.col("pos") * F.lit(step), F.col("first_ts")))
        .select(*keys, ts, "pos", "gb")
    )


def time_grid(df: DataFrame, keys=config.KEYS, ts: str = "ts",
              step_seconds: int = config.STEP_SECONDS,
              bucket_slots: int = config.ROWS_PER_BUCKET) -> DataFrame:
    """The grid of each series from its first to its last timestamp."""
    return grid_slots(series_bounds(df, keys, ts), keys, ts, step_seconds, bucket_slots)


def place_on_grid(df: DataFrame, times: DataFrame | None = None, keys=config.KEYS, ts: str = "ts",
                  step_seconds: int = config.STEP_SECONDS,
                  bucket_slots: int = config.ROWS_PER_BUCKET) -> DataFrame:
    """Rows on their series' grid with position ``pos`` and bucket ``gb``; rows off the grid are dropped.

    A grid starts at the first of ``times``, (keys, ts) rows that default to ``df``."""
    keys = list(keys)
    step = _step_micros(step_seconds)
    bounds = series_bounds((df if times is None else times).select(*keys, ts), keys, ts).select(*keys, "first_ts")
    return (
        df.join(bounds, keys)
        .withColumn("_off", F.timestamp_diff("MICROSECOND", F.col("first_ts"), F.col(ts)))
        .filter(F.col("_off") % F.lit(step) == 0)
        .withColumn("pos", (F.col("_off") / F.lit(step)).cast("long"))
        .withColumn("gb", F.floor(F.col("pos") / F.lit(bucket_slots)))
        .drop("first_ts", "_off")
    )


def align_to_grid(df: DataFrame, measures, keys=config.KEYS, ts: str = "ts",
                  step_seconds: int = config.STEP_SECONDS,
                  bucket_slots: int = config.ROWS_PER_BUCKET,
                  reach: int | None = None, times: DataFrame | None = None) -> DataFrame:
    """Put readings on their series' grid.

    Returns one row per grid slot with ``pos``, ``gb`` (grid bucket), the
    measures, and ``is_inserted`` for slots without a reading.  Readings off
    the grid are dropped.  Two readings for one slot fail the job instead of
    multiplying rows; dedupe first.

    Readings and slots meet in one shuffle on ``(keys, gb)``: the union is
    sorted by position and each slot keeps its reading when there is one.
    Rows that ``place_on_grid`` has placed keep their ``pos`` and ``gb``, and
    aren't shuffled again if they lie together by these already.

    With ``reach``, only buckets holding a slot at most ``reach`` positions
    from a reading are generated.  That is exact for consumers that fill at
    most ``reach`` cells from a reading and drop what stays empty, and keeps
    the grid proportional to the readings when a series has long outages.

    ``times`` may give the (keys, ts) pairs of the raw rows ``df`` was
    deduplicated from: the same timestamps, read by a cheap scan, so that
    series bounds and occupied buckets need not recompute the dedupe.
    """
    keys = list(keys)
    times = (df if times is None else times).select(*keys, ts)
    bounds = series_bounds(times, keys, ts)

    placed = df if {"pos", "gb"} <= set(df.columns) else place_on_grid(df, times, keys, ts, step_seconds, bucket_slots)
    readings = placed.withColumn("_kind", F.lit(0)).select(*keys, ts, "pos", "gb", *measures, "_kind")
    near = None
    if reach is not None:
        g = F.lit(bucket_slots)
        near = place_on_grid(times, None, keys, ts, step_seconds, bucket_slots).select(
            *keys,
            F.explode(F.array_distinct(F.array(
                F.floor((F.col("pos") - F.lit(reach)) / g),
                F.col("gb"),
                F.floor((F.col("pos") + F.lit(reach)) / g),
            ))).alias("gb"),
        ).distinct()
    slots = grid_slots(bounds, keys, ts, step_seconds, bucket_slots, near).withColumn("_kind", F.lit(1))
    both = readings.unionByName(slots, allowMissingColumns=True)
    w = Window.partitionBy(*keys, "gb").orderBy("pos", "_kind")
    prev_pos = F.lag("pos").over(w)
    prev_kind = F.lag("_kind").over(w)
    both = both.withColumns({"_prev_pos": prev_pos, "_prev_kind": prev_kind})
    duplicate = (F.col("_kind") == 0) & (F.col("_prev_kind") == 0) & (F.col("_prev_pos") == F.col("pos"))
    first_of_slot = F.col("_prev_pos").isNull() | (F.col("_prev_pos") != F.col("pos"))
    return (
        both.withColumn(
            "_check",
            F.when(duplicate, F.raise_error(F.lit("two readings for one series and timestamp; dedupe first"))),
        )
        .filter(F.col("_check").isNull())
        .filter(first_of_slot)
        .withColumn("is_inserted", F.col("_kind") == 1)
        .select(*keys, ts, "pos", "gb", *measures, "is_inserted")
    )


def find_gaps(df: DataFrame, keys=config.KEYS, ts: str = "ts",
              step_seconds: int = config.STEP_SECONDS) -> DataFrame:
    """Gaps between neighbouring timestamps more than one step apart.

    Neighbours are found inside 30-day time buckets; the first timestamp of
    a bucket takes the last one of the previous non-empty bucket from a
    small per-bucket summary, so no task holds a whole series.
    """
    keys = list(keys)
    step = int(step_seconds)
    d = df.select(*keys, ts).distinct().withColumn("_tb", time_bucket(ts))
    w = Window.partitionBy(*keys, "_tb").orderBy(ts)
    local = d.withColumn("_prev", F.lag(ts).over(w))
    last_in_bucket = d.groupBy(*keys, "_tb").agg(F.max(ts).alias("_last"))
    ws = Window.partitionBy(*keys).orderBy("_tb")
    incoming = last_in_bucket.withColumn("_in", F.lag("_last").over(ws)).drop("_last")
    micros = F.timestamp_diff("MICROSECOND", F.col("gap_start"), F.col("gap_end"))
    exact = micros % F.lit(step * 1_000_000) == 0
    return (
        local.join(incoming, [*keys, "_tb"])
        .withColumn("gap_start", F.coalesce("_prev", "_in"))
        .withColumnRenamed(ts, "gap_end")
        .filter(F.col("gap_start").isNotNull())
        .filter(micros > F.lit(step * 1_000_000))
        .withColumn(
            "missing_steps",
            (F.floor(micros / F.lit(step * 1_000_000)) - F.when(exact, 1).otherwise(0)).cast("long"),
        )
        .select(*keys, "gap_start", "gap_end", "missing_steps")
    )


def sort_by_time(df: DataFrame, keys=config.KEYS, ts: str = "ts", out: str = "pos") -> DataFrame:
    """Number each series' rows from 0 in time order (``ts`` unique per series)."""
    return row_index(df.withColumn("_tb", time_bucket(ts)), keys, ts, "_tb", out).drop("_tb")
