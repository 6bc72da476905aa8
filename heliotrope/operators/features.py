"""Model features: cyclical encodings, rolling statistics, row differences.

Rolling and difference features count rows, not time, so they reach across
nights and removed years.  They run on bucketed windows with a halo of
preceding rows (see ``heliotrope.operators.sequence``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotrope import config
from heliotrope.functions.calendar import cyclical
from heliotrope.operators.sequence import halo_window, own_rows, row_index, time_bucket, with_halo


def cyclical_encode(df: DataFrame, cycles=config.CYCLES) -> DataFrame:
    """Add ``<prefix>_sin`` and ``<prefix>_cos`` for each (prefix, column, period)."""
    exprs = {}
    for prefix, c, period in cycles:
        s, co = cyclical(c, period)
        exprs[f"{prefix}_sin"] = s
        exprs[f"{prefix}_cos"] = co
    return df.withColumns(exprs)


def _ensure_index(df: DataFrame, keys, ts: str, index: str | None, bucket: str | None):
    if index is not None:
        return df, index, False
    if bucket is None:
        df = df.withColumn("_tb", time_bucket(ts))
        bucket = "_tb"
    return row_index(df, keys, ts, bucket, "_row"), "_row", True


def row_features(df: DataFrame, keys=config.KEYS, ts: str = "ts",
                 windows=config.ROLL_WINDOWS, lags=config.DIFF_LAGS,
                 sources=config.FEATURE_SOURCES, index: str | None = None,
                 bucket: str | None = None,
                 rows_per_bucket: int = config.ROWS_PER_BUCKET) -> DataFrame:
    """Trailing mean and sample deviation over ``windows`` rows and
    differences over ``lags`` rows, per series in time order.

    ``s_roll_mean_n`` / ``s_roll_std_n`` cover the current row and up to
    n-1 rows before it (the deviation of a single row is null);
    ``s_diff_d`` is the value minus the value d rows earlier.
    ``index`` names a contiguous 0-based row position per series; without
    it one is computed, from ``bucket`` if given (a column that grows with
    time).
    """
    keys = list(keys)
    work, idx, made = _ensure_index(df, keys, ts, index, bucket)
    reach = max([n - 1 for n in windows] + list(lags) + [0])
    h = with_halo(work, idx, before=reach, rows_per_bucket=rows_per_bucket)
    w = halo_window(keys, idx)
    exprs = {}
    for n in windows:
        frame = w.rowsBetween(-(n - 1), 0)
        for short, c in sources:
            exprs[f"{short}_roll_mean_{n}"] = F.avg(c).over(frame)
            exprs[f"{short}_roll_std_{n}"] = F.stddev_samp(c).over(frame)
    for d in lags:
        for short, c in sources:
            exprs[f"{short}_diff_{d}"] = F.col(c) - F.lag(c, d).over(w)
    out = own_rows(h.withColumns(exprs))
    if made:
        out = out.drop(idx, "_tb")
    return out


def rolling_stats(df: DataFrame, keys=config.KEYS, ts: str = "ts",
                  windows=config.ROLL_WINDOWS, sources=config.FEATURE_SOURCES,
                  index: str | None = None, bucket: str | None = None) -> DataFrame:
    """Trailing rolling mean and sample standard deviation (rows, not time)."""
    return row_features(df, keys, ts, windows=windows, lags=(), sources=sources,
                        index=index, bucket=bucket)


def lag_diff(df: DataFrame, keys=config.KEYS, ts: str = "ts", lags=config.DIFF_LAGS,
             sources=config.FEATURE_SOURCES, index: str | None = None,
             bucket: str | None = None) -> DataFrame:
    """Value minus the value ``d`` rows earlier, not divided by time."""
    return row_features(df, keys, ts, windows=(), lags=lags, sources=sources,
                        index=index, bucket=bucket)


def drop_warmup(df: DataFrame, features=config.FEATURES, keep_inserted: bool = False) -> DataFrame:
    """Drop rows with any null feature and, unless ``keep_inserted``, every
    row the grid inserted."""
    df = df.dropna(subset=list(features))
    return df if keep_inserted else df.filter(~F.col("is_inserted"))


def assemble_features(df: DataFrame, features=config.FEATURES, out: str = "features") -> DataFrame:
    """Pack the feature columns, in order, into one array column."""
    return df.withColumn(out, F.array(*[F.col(c).cast("double") for c in features]))
