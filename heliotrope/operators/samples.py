"""History windows, horizon labels and chronological splits.

A sample is keyed by its label row ``i``: it holds the feature arrays of
rows ``i-lookback .. i-1`` and is kept only when row ``i-lookback`` lies
exactly ``lookback`` steps before row ``i`` (so no window crosses a gap or
a night).  A horizon ``h`` label is row ``i+h``'s target, kept only when
that row lies exactly ``h`` steps after row ``i``.  All lags and leads are
taken before any condition filters rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotrope import config
from heliotrope.operators.sequence import halo_window, own_rows, row_index, with_halo

SPLITS = ("train", "val", "test")


def _steps_after(ts: str, steps: int, step_seconds: int):
    return F.timestamp_add("SECOND", F.lit(steps * step_seconds), F.col(ts))


def window_columns(df: DataFrame, keys=config.KEYS, ts: str = "ts", index: str = "row_idx",
                   lookback: int = config.LOOKBACK, horizons=(0,), target: str | None = None,
                   history: str | None = "features", persistence: bool = False,
                   step_seconds: int = config.STEP_SECONDS,
                   rows_per_bucket: int = config.ROWS_PER_BUCKET) -> DataFrame:
    """Add ``_valid`` (a full, gap-free history), ``history`` (arrays of the
    previous ``lookback`` rows, oldest first) and ``label_h`` per horizon.

    ``index`` must be a contiguous 0-based row position per series.
    With ``persistence`` the target of row ``i-1`` is added as ``last_value``.
    """
    keys = list(keys)
    ahead = max([h for h in horizons if h > 0] + [0])
    h = with_halo(df, index, before=lookback, after=ahead, rows_per_bucket=rows_per_bucket)
    w = halo_window(keys, index)
    cols = {
        "_valid": F.lag(ts, lookback).over(w) == _steps_after(ts, -lookback, step_seconds),
    }
    if history is not None:
        cols["history"] = F.collect_list(history).over(w.rowsBetween(-lookback, -1))
    if target is not None:
        for hz in horizons:
            if hz == 0:
                cols["label_0"] = F.col(target)
            else:
                ok = F.lead(ts, hz).over(w) == _steps_after(ts, hz, step_seconds)
                cols[f"label_{hz}"] = F.when(ok, F.lead(target, hz).over(w))
        if persistence:
            cols["last_value"] = F.lag(target, 1).over(w)
    return own_rows(h.withColumns(cols))


def complete_histories(df: DataFrame, keys=config.KEYS, ts: str = "ts", index: str = "row_idx",
                       lookback: int = config.LOOKBACK, values: str = "features",
                       step_seconds: int = config.STEP_SECONDS,
                       rows_per_bucket: int = config.ROWS_PER_BUCKET) -> DataFrame:
    """Rows that end ``lookback`` rows in a regular run, with ``history``, the arrays of those rows, oldest first.

    Unlike a sample, a history needs no later row, so the newest readings have one too."""
    w = halo_window(list(keys), index)
    h = with_halo(df, index, before=lookback - 1, rows_per_bucket=rows_per_bucket).withColumns({
        "_valid": F.lag(ts, lookback - 1).over(w) == _steps_after(ts, 1 - lookback, step_seconds),
        "history": F.collect_list(values).over(w.rowsBetween(1 - lookback, 0))})
    return own_rows(h).filter("_valid").drop("_valid")


def keep_samples(df: DataFrame, horizons=(0,)) -> DataFrame:
    """Keep rows with a full history and every horizon label present."""
    cond = F.col("_valid")
    for hz in horizons:
        if hz > 0:
            cond = cond & F.col(f"label_{hz}").isNotNull()
    return df.filter(F.coalesce(cond, F.lit(False))).drop("_valid")


def chronological_split(samples: DataFrame, keys=config.KEYS, ts: str = "ts",
                        train: float = config.TRAIN_FRACTION,
                        val: float = config.VAL_FRACTION) -> DataFrame:
    """Assign each series' samples to train, val and test in time order.

    With m samples, the first floor(m*train) are train and the next
    floor(m*val) val (products in double precision); the rest are test.
    Positions come from ``row_index`` (bucketed), counts from an aggregate.
    """
    keys = list(keys)
    s = samples.select(*keys, ts).withColumn("_b", F.floor(
        F.timestamp_diff("DAY", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(ts)) / 30))
    ranked = row_index(s, keys, ts, "_b", "_k").drop("_b")
    counts = samples.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m"))
    n_train = F.floor(F.col("_m").cast("double") * F.lit(float(train)))
    n_val = F.floor(F.col("_m").cast("double") * F.lit(float(val)))
    return ranked.join(counts, keys).select(
        *keys, ts,
        F.when(F.col("_k") < n_train, "train").when(F.col("_k") < n_train + n_val, "val")
        .otherwise("test").alias("split"),
    )


def split_bounds(splits: DataFrame, keys=config.KEYS, ts: str = "ts") -> DataFrame:
    """Per series, the last train and last val timestamps of a split table."""
    return splits.groupBy(*keys).agg(
        F.max(F.when(F.col("split") == "train", F.col(ts))).alias("_train_end"),
        F.max(F.when(F.col("split") == "val", F.col(ts))).alias("_val_end"),
    )


def apply_split_bounds(df: DataFrame, bounds: DataFrame, keys=config.KEYS, ts: str = "ts") -> DataFrame:
    """Label rows train / val / test from per-series boundary timestamps.

    The bounds table has one row per series; joining it costs a small
    shuffle (or a broadcast chosen at run time), never a shuffle of the
    wide sample rows by position.
    """
    t = F.col(ts)
    return df.join(bounds, list(keys), "left").withColumn(
        "split",
        F.when(F.col("_train_end").isNotNull() & (t <= F.col("_train_end")), "train")
        .when(F.col("_val_end").isNotNull() & (t <= F.col("_val_end")), "val")
        .otherwise("test"),
    ).drop("_train_end", "_val_end")
