"""From feature rows to scaled, split training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotrope import config
from heliotrope.operators import runs
from heliotrope.operators import samples as so
from heliotrope.operators.scaling import scale_expr, scaled_feature_array
from heliotrope.session import bounded_broadcast

MODEL_COLUMNS = list(config.FEATURES) + list(config.TARGETS)


def sample_splits(features: DataFrame, keys=config.KEYS, horizons=(0,),
                  lookback: int = config.LOOKBACK) -> DataFrame:
    """(keys, ts, split) of every sample, from a narrow projection.

    ``features`` must carry a contiguous ``row_idx`` per series.
    """
    narrow = features.select(*keys, "ts", "row_idx", F.lit(0.0).alias("_t"))
    marked = so.window_columns(narrow, keys, index="row_idx", lookback=lookback,
                               horizons=horizons, target="_t", history=None)
    kept = so.keep_samples(marked, horizons)
    return so.chronological_split(kept, keys)


def cut_histories(features: DataFrame, target: str, keys=config.KEYS, lookback: int = config.LOOKBACK) -> DataFrame:
    """(keys, ts, history, label_0) of every sample in physical units, whatever its split."""
    rows = features.select(*keys, "ts", "row_idx", F.array(*config.FEATURES).alias("features"), F.col(target).alias("_target"))
    cut = so.window_columns(rows, list(keys), lookback=lookback, target="_target")
    return so.keep_samples(cut).select(*keys, "ts", "history", "label_0").dropna(subset=["label_0"])


def cut_samples(features: DataFrame, stats: dict, target: str, horizons=(0,),
                keys=config.KEYS, lookback: int = config.LOOKBACK,
                scale: bool = True, names=config.FEATURES,
                rows_per_bucket: int = config.ROWS_PER_BUCKET) -> DataFrame:
    """Samples with history, labels and split.

    Features and the target are scaled with ``stats`` ({column: (min, max)})
    before the windows are cut, so each history element is scaled once.
    ``names`` gives the order of the features.
    The split comes from ``sample_splits`` as per-series time bounds.
    """
    keys = list(keys)
    if scale:
        feats = scaled_feature_array(stats, names)
        tgt = scale_expr(target, *stats[target]).alias("_target")
    else:
        feats = F.array(*[F.col(c) for c in names]).alias("features")
        tgt = F.col(target).alias("_target")
    rows = features.select(*keys, "ts", "row_idx", feats, tgt)
    cut = so.window_columns(rows, keys, index="row_idx", lookback=lookback, horizons=horizons,
                            target="_target", history="features", rows_per_bucket=rows_per_bucket)
    kept = so.keep_samples(cut, horizons)
    # One row per series: broadcast after a size check, so the wide sample
    # rows are never shuffled by series.
    bounds = bounded_broadcast(so.split_bounds(sample_splits(features, keys, horizons, lookback), keys))
    labels = [f"label_{h}" for h in horizons]
    return so.apply_split_bounds(kept, bounds, keys).select(
        *keys, "ts", "history", labels[0], "split", *labels[1:])


def cut_runs(features: DataFrame, stats: dict, target: str, horizons=(0,), keys=config.KEYS,
             lookback: int = config.LOOKBACK, scale: bool = True, names=config.FEATURES) -> DataFrame:
    """The samples of ``cut_samples`` as runs, which hold each feature row once."""
    keys = list(keys)
    columns = [scale_expr(c, *stats[c]).alias(c) if scale else F.col(c) for c in names]
    label = scale_expr(target, *stats[target]) if scale else F.col(target)
    cut = runs.cut_runs(features.select(*keys, "ts", "row_idx", *columns, label.alias("_target")), names, keys, lookback, horizons)
    bounds = bounded_broadcast(so.split_bounds(sample_splits(features, keys, horizons, lookback), keys))

    def with_split(s):
        return s.withField("split", F.when(s["ts"] <= F.col("_train_end"), "train").when(s["ts"] <= F.col("_val_end"), "val").otherwise("test"))

    return cut.join(bounds, keys, "left").withColumn("samples", F.transform("samples", with_split)).select(*keys, "rows", "samples")
