"""Jobs from cleaned readings to features, scaled samples and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliotrope import config
from heliotrope.functions.metrics import error_metrics
from heliotrope.operators import features as fo
from heliotrope.operators import runs
from heliotrope.operators import samples as so
from heliotrope.operators import scaling
from heliotrope.plans import features as fplan
from heliotrope.plans import samples as splan
from heliotrope.plans.cleaning import clean_readings as clean_plan
from heliotrope.session import run_dir, write_samples, write_table
from heliotrope.sources.tables import read_readings

KEY = list(config.KEYS)
MODEL_COLUMNS = list(config.FEATURES) + list(config.TARGETS)


def clean_grid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned readings with their grid position and bucket."""
    return clean_plan(read_readings(spark, data_dir), keep_grid=True)


def feature_rows(spark: SparkSession, data_dir: str, keep_inserted: bool = True) -> DataFrame:
    """Feature rows with ``row_idx`` (not written)."""
    return fplan.build_features(clean_grid_rows(spark, data_dir), keep_inserted=keep_inserted,
                                keep_index=True)


def feature_table(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Feature rows with inserted rows kept, written once and read back; the
    input of scaling, sample cutting and training."""
    return written_features(clean_grid_rows(spark, data_dir), folder or run_dir(spark, "features"))


def written_features(clean: DataFrame, folder: str) -> DataFrame:
    """Feature rows of cleaned readings, inserted ones included, written to ``folder`` and read back.

    Numbering reads the cleaned rows twice, so these are written first."""
    clean = write_table(clean, f"{folder}-clean")
    return write_table(fplan.build_features(clean, keep_inserted=True, keep_index=True), folder)


def build_features(spark: SparkSession, data_dir: str, keep_inserted: bool = False) -> DataFrame:
    """The 40 model features per installation, without grid-inserted rows.

    Writes the feature table and returns it.
    """
    feats = fplan.build_features(clean_grid_rows(spark, data_dir), keep_inserted=keep_inserted)
    written = write_table(feats, run_dir(spark, "build_features"))
    return written.select(*fplan.FEATURE_TABLE_COLUMNS)


def cyclical_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sine and cosine of hour of day, day of year and wind direction."""
    df = fo.cyclical_encode(clean_grid_rows(spark, data_dir))
    return df.select(*KEY, "ts", *config.cyclical_columns())


def _row_feature_rows(spark, data_dir):
    clean = clean_grid_rows(spark, data_dir)
    return fplan.with_all_features(clean)


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing mean and sample deviation of GHI, pyranometer and air
    temperature over 6, 12 and 24 rows, inserted rows included."""
    return _row_feature_rows(spark, data_dir).select(*KEY, "ts", *config.rolling_columns())


def lag_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences over 5, 15 and 30 rows of GHI, pyranometer and air temperature."""
    return _row_feature_rows(spark, data_dir).select(*KEY, "ts", *config.diff_columns())


def drop_warmup(spark: SparkSession, data_dir: str, keep_inserted: bool = False) -> DataFrame:
    """Rows kept for samples: full look-back and, by default, not inserted."""
    df = fo.drop_warmup(_row_feature_rows(spark, data_dir), config.FEATURES, keep_inserted)
    return df.select(*KEY, "ts", "is_inserted")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 40 features of each row packed in order into one array."""
    df = fo.assemble_features(feature_rows(spark, data_dir))
    return df.select(*KEY, "ts", "features", "active_power", "panel_temp")


def minmax_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min and max of each feature and target over all installations."""
    return scaling.minmax_fit(feature_rows(spark, data_dir), MODEL_COLUMNS)


def minmax_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features and targets scaled to the unit range with fitted statistics."""
    feats = feature_table(spark, data_dir)
    stats = scaling.collect_stats(scaling.minmax_fit(feats, MODEL_COLUMNS))
    return feats.select(
        *KEY, "ts", scaling.scaled_feature_array(stats),
        *[scaling.scale_expr(c, *stats[c]).alias(c) for c in config.TARGETS])


def _samples(spark, data_dir, target, horizons, name, feats=None, long=False):
    """Written samples, the scalers and the feature rows, which are worked out unless given as ``feats``.

    The samples are kept as runs unless they are asked for in their ``long`` form, each with its history."""
    folder = run_dir(spark, name)
    feats = feats or feature_table(spark, data_dir, f"{folder}/features")
    stats_df = write_table(scaling.minmax_fit(feats, MODEL_COLUMNS), f"{folder}/scaler_stats")
    stats = scaling.collect_stats(stats_df)
    cut = splan.cut_samples if long else splan.cut_runs
    samples = cut(feats, stats, target, horizons)
    return write_samples(samples, f"{folder}/samples"), stats, feats


def power_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled 24-step history windows with the current active power label and
    a chronological split.  Writes scaler statistics and samples."""
    return _samples(spark, data_dir, "active_power", (0,), "power_samples", long=True)[0]


def temperature_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled 24-step history windows with panel temperature now and 30
    minutes ahead, and a chronological split."""
    return _samples(spark, data_dir, "panel_temp", (0, 6), "temperature_samples", long=True)[0]


def lookback_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unscaled 24-row histories with the active power label, where the
    window spans exactly two hours."""
    feats = feature_table(spark, data_dir)
    rows = feats.select(*KEY, "ts", "row_idx", F.array(*config.FEATURES).alias("features"),
                        F.col("active_power").alias("_target"))
    cut = so.keep_samples(so.window_columns(rows, KEY, target="_target"))
    return cut.select(*KEY, "ts", "history", F.col("label_0").alias("label"))


def horizon_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel temperature now and 6 rows on, null unless exactly 30 minutes on."""
    rows = feature_rows(spark, data_dir).select(*KEY, "ts", "row_idx", "panel_temp")
    out = so.window_columns(rows, KEY, lookback=0, horizons=(0, 6), target="panel_temp", history=None)
    return out.select(*KEY, "ts", "label_0", "label_6")


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, val and test per installation in time order over the samples."""
    return splan.sample_splits(feature_table(spark, data_dir))


def minmax_inverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature labels returned to degrees with the panel_temp scaler."""
    samples, stats, _ = _samples(spark, data_dir, "panel_temp", (0, 6), "minmax_inverse")
    lo, hi = stats["panel_temp"]
    return runs.sample_rows(samples).select(*KEY, "ts", *[scaling.unscale_expr(c, lo, hi).alias(c)
                                                          for c in ("label_0", "label_6")])


def train_only_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaler statistics fitted only on rows up to each installation's last
    training label, so the test range does not leak into training."""
    feats = feature_table(spark, data_dir)
    bounds = so.split_bounds(splan.sample_splits(feats), KEY)
    train_rows = feats.join(bounds, KEY).filter(F.col("ts") <= F.col("_train_end"))
    return scaling.minmax_fit(train_rows, MODEL_COLUMNS)


def persistence_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of a last-value forecast on the test split, in physical units:
    the yardstick a learned forecaster must beat."""
    feats = feature_table(spark, data_dir)
    out = []
    for target, horizons in (("active_power", (0,)), ("panel_temp", (0, 6))):
        rows = feats.select(*KEY, "ts", "row_idx", F.col(target).alias("_target"))
        cut = so.keep_samples(so.window_columns(rows, KEY, horizons=horizons, target="_target",
                                                history=None, persistence=True), horizons)
        bounds = so.split_bounds(splan.sample_splits(feats, KEY, horizons), KEY)
        test = so.apply_split_bounds(cut, bounds, KEY).filter(F.col("split") == "test")
        for h in horizons:
            m = test.select(F.col(f"label_{h}").alias("actual"), F.col("last_value").alias("predicted"))
            out.append(m.agg(*error_metrics()).select(
                F.lit(target).alias("target"), F.lit(h).cast("int").alias("horizon_steps"),
                "n", "mae", "rmse", "r2"))
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result
