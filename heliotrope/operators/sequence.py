"""Row positions and bucketed windows for long series.

A window partitioned by the series key alone runs a whole series in one
task.  These helpers split each series into buckets of consecutive rows and
give every bucket copies of the neighbouring rows it needs (a halo), so
row-based windows over ``(keys, bucket)`` partitions give the same result as
over the whole series, with bounded work per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliotrope import config
from heliotrope.functions.calendar import micros_since_epoch

# Width of the time buckets used to number rows: 30 days.
TIME_BUCKET_MICROS = 30 * 24 * 3600 * 1_000_000


def time_bucket(ts: str = "ts", width_micros: int = TIME_BUCKET_MICROS) -> Column:
    """A coarse bucket number that grows with time."""
    return F.floor(micros_since_epoch(ts) / F.lit(width_micros))


def row_index(df: DataFrame, keys, order: str, bucket: str, out: str = "row_idx") -> DataFrame:
    """Add the 0-based position of each row within its series, by ``order``.

    ``bucket`` must be a column that never decreases with ``order`` within a
    series.  Rows are numbered inside each (keys, bucket) partition, and
    bucket offsets come from a prefix sum of bucket sizes, so no task holds
    a whole series.  ``order`` must be unique within a series.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys, bucket).orderBy(order)
    local = df.withColumn("_local", F.row_number().over(w) - 1)
    sizes = df.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("_n"))
    ws = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(ws), F.lit(0))).drop("_n")
    return (
        local.join(offsets, [*keys, bucket])
        .withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_offset", "_local")
    )


def with_halo(df: DataFrame, index: str, before: int, after: int = 0,
              rows_per_bucket: int = config.ROWS_PER_BUCKET) -> DataFrame:
    """Assign rows to buckets of ``rows_per_bucket`` consecutive positions.

    Adds ``_rb`` (the bucket a copy belongs to) and ``_own`` (true for the
    row's own bucket).  The last ``before`` rows of a bucket are copied into
    the next bucket and the first ``after`` rows into the previous one, so a
    window over ``(keys, _rb)`` ordered by ``index`` sees ``before`` rows
    back and ``after`` rows ahead.  Keep only ``_own`` rows afterwards.
    """
    if before + after > rows_per_bucket:
        raise ValueError("rows_per_bucket must cover the halo")
    r = F.lit(rows_per_bucket)
    own = F.floor(F.col(index) / r)
    local = F.col(index) - own * r
    targets = (
        F.when(local >= F.lit(rows_per_bucket - before), F.array(own, own + 1))
        .when((local < F.lit(after)) & (own > 0), F.array(own, own - 1))
        .otherwise(F.array(own))
    )
    return (
        df.withColumn("_own_rb", own)
        .withColumn("_rb", F.explode(targets))
        .withColumn("_own", F.col("_rb") == F.col("_own_rb"))
        .drop("_own_rb")
    )


def halo_window(keys, index: str) -> Window:
    return Window.partitionBy(*keys, "_rb").orderBy(index)


def own_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col("_own")).drop("_own", "_rb")
