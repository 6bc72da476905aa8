"""Forecaster jobs: fit, evaluate, save, load, score and backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliotrope import config
from heliotrope.functions.metrics import error_metrics
from heliotrope.jobs import features as fjobs
from heliotrope.jobs.logger_files import store_folder
from heliotrope.operators import forecasting as fo
from heliotrope.operators import monitoring as mo
from heliotrope.operators import scaling
from heliotrope.operators.runs import of_splits
from heliotrope.operators.training import early_stop
from heliotrope.plans import samples as splan
from heliotrope.session import run_dir, write_table
from heliotrope.sources.store import table_exists

KEY = list(config.KEYS)
FIRST_ITERATIONS = 25
PATIENCE = 7
POWER = ("active_power", ("label_0",))
TEMPERATURE = ("panel_temp", ("label_0", "label_6"))


def _unscaled(fc, col):
    lo, hi = fc.stats[fc.target]
    return scaling.unscale_expr(col, lo, hi)


def _metric_rows(scored: DataFrame, fc, label: str) -> DataFrame:
    pairs = scored.select(_unscaled(fc, label).alias("actual"),
                          _unscaled(fc, f"prediction_{label}").alias("predicted"))
    m = pairs.agg(*error_metrics())
    stacked = F.explode(F.array(*[F.struct(F.lit(name).alias("Metric"), F.col(c).alias("Value"))
                                  for name, c in config.METRIC_NAMES]))
    return m.select(stacked.alias("_m")).select("_m.Metric", F.col("_m.Value").cast("double").alias("Value"))


def _write_csv(df: DataFrame, path: str) -> None:
    df.coalesce(1).write.mode("overwrite").option("header", True).option("encoding", "UTF-8").csv(path)


def _slice(scored: DataFrame, fc, label: str, seed: int = 0, length: int = 288) -> DataFrame:
    """The first ``length`` test predictions, in time order, of one installation
    drawn with ``seed``."""
    pairs = scored.select(*KEY, "ts", _unscaled(fc, label).alias("actual"),
                          _unscaled(fc, f"prediction_{label}").alias("predicted"))
    pairs = pairs.withColumn("variable", F.lit(fc.target)).withColumn(
        "horizon_steps", F.lit(int(label.split("_")[1]))).withColumnRenamed("ts", "target_ts")
    # Installations with too few predictions are drawn only if none has enough.
    one = pairs.groupBy(*KEY).count().orderBy(F.col("count") < length, F.xxhash64(*KEY, F.lit(seed)), *KEY).limit(1).select(*KEY)
    return mo.forecast_slice(pairs.join(one, KEY), end=length, length=length)


def train_and_report(spark: SparkSession, data_dir: str, target: str, labels, folder: str,
                     kind: str = "linear", feats: DataFrame | None = None) -> tuple[DataFrame, fo.Forecaster, DataFrame]:
    """Samples, fit on train, score test, metrics in physical units; saves
    the model with its scalers and feature order, the metrics CSV and the
    forecast-versus-actual slice (plus the training log for boosted trees)."""
    horizons = tuple(int(label.split("_")[1]) for label in labels)
    samples, stats, _ = fjobs._samples(spark, data_dir, target, horizons, folder.rsplit("/", 1)[-1], feats)
    fc = fo.fit_forecaster(samples, target, labels, kind, stats)
    fo.save_forecaster(spark, fc, f"{folder}/model")
    test = of_splits(samples, "test")
    scored = write_table(fc.transform(test), f"{folder}/test_predictions")
    reports = []
    for label in labels:
        m = _metric_rows(scored, fc, label)
        if len(labels) > 1:
            m = m.withColumn("Timeframe", F.lit(config.TIMEFRAMES[int(label.split("_")[1])]))
        reports.append(m)
        _write_csv(_slice(scored, fc, label), f"{folder}/slice_{label}")
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    if len(labels) > 1:
        report = report.select("Timeframe", "Metric", "Value")
    report = write_table(report, f"{folder}/metrics_table")
    _write_csv(report, f"{folder}/metrics_csv")
    if kind == "boosted":
        hist = fo.iteration_history(fc.models[labels[0]], samples, labels[0])
        _write_csv(spark.createDataFrame(hist, fo.HISTORY_SCHEMA), f"{folder}/training_log")
    return report, fc, samples


def power_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a power forecaster, score the test split and report MAE, RMSE
    and R² in kW.  Saves the model, its scalers and the reports."""
    folder = run_dir(spark, "power_forecast")
    return train_and_report(spark, data_dir, *POWER, folder)[0]


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a two-output panel temperature forecaster and report MAE, RMSE
    and R² for now and 30 minutes ahead, in °C."""
    folder = run_dir(spark, "temperature_forecast")
    return train_and_report(spark, data_dir, *TEMPERATURE, folder)[0]


def fit_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on train rows per target and horizon; report sample counts and
    the scaled train and val MSE of the fitted model."""
    out = feats = None
    for target, labels, name in (POWER + ("power_samples",), TEMPERATURE + ("temperature_samples",)):
        horizons = tuple(int(label.split("_")[1]) for label in labels)
        samples, stats, feats = fjobs._samples(spark, data_dir, target, horizons, name, feats)
        fc = fo.fit_forecaster(samples, target, labels, "linear", stats)
        scored = fc.transform(of_splits(samples, "train", "val"))
        parts = []
        for label in labels:
            e = F.col(label) - F.col(f"prediction_{label}")
            parts.append(F.struct(
                F.lit(target).alias("target"), F.lit(int(label.split("_")[1])).cast("int").alias("horizon_steps"),
                *[F.count_if((F.col("split") == split) & F.col(label).isNotNull()).alias(f"n_{split}") for split in ("train", "val")],
                *[F.avg(F.when(F.col("split") == split, e * e)).alias(f"{split}_mse") for split in ("train", "val")]))
        part = scored.agg(F.array(*parts).alias("parts")).select(F.inline("parts"))
        out = part if out is None else out.unionByName(part)
    return out


def _boosted_power(spark, data_dir, name, patience: int = PATIENCE):
    """Samples, a boosted power forecaster, its history and where early stopping
    ends it.  The forecaster grows until the stopping rule fires, or has
    ``MAX_ITERATIONS``; with the same seed, a longer fit repeats a shorter one."""
    samples, stats, _ = fjobs._samples(spark, data_dir, "active_power", (0,), name, long=True)
    iterations = FIRST_ITERATIONS
    while True:
        fc = fo.fit_forecaster(samples, "active_power", ["label_0"], "boosted", stats, max_iter=iterations)
        hist = spark.createDataFrame(fo.iteration_history(fc.models["label_0"], samples, "label_0"), fo.HISTORY_SCHEMA)
        stop = early_stop(hist.withColumn("run_id", F.lit(0)), patience, carry=()).first()
        if stop["stop_epoch"] < iterations - 1 or iterations >= fo.MAX_ITERATIONS:
            return samples, fc, hist.filter(F.col("epoch") <= stop["stop_epoch"]), stop
        iterations = min(2 * iterations, fo.MAX_ITERATIONS)


def loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and validation MSE and MAE after each boosting iteration of
    a power forecaster until early stopping ends it, in scaled units."""
    return _boosted_power(spark, data_dir, "loss_history")[2]


def fit_with_early_stopping(spark: SparkSession, data_dir: str, patience: int = PATIENCE) -> DataFrame:
    """Boosted power forecaster stopped after ``patience`` iterations without
    a lower validation loss; the kept model ends at the best iteration.
    Writes the training log and saves the kept model."""
    folder = run_dir(spark, "fit_with_early_stopping")
    samples, fc, hist, stop = _boosted_power(spark, data_dir, "early_stopping_samples", patience)
    _write_csv(hist.orderBy("epoch"), f"{folder}/training_log")
    best = stop["best_epoch"]
    kept = fo.first_iterations(fc, best + 1)
    fo.save_forecaster(spark, kept, f"{folder}/model")
    test = kept.transform(of_splits(samples, "test"))
    e = F.col("label_0") - F.col("prediction_label_0")
    test_mse = test.agg(F.avg(e * e)).first()[0]
    return spark.createDataFrame(
        [(int(best), int(stop["stop_epoch"]), float(stop["best_val_loss"]),
          None if test_mse is None else float(test_mse))],
        "best_epoch int, stop_epoch int, best_val_loss double, test_mse double")


def predict_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test sample of the power samples scored once by a fitted
    forecaster: label and prediction in scaled units."""
    samples, stats, _ = fjobs._samples(spark, data_dir, "active_power", (0,), "predict_batch")
    fc = fo.fit_forecaster(samples, "active_power", ["label_0"], "linear", stats)
    scored = fc.transform(of_splits(samples, "test"))
    return scored.select(*KEY, "ts", F.lit(0).cast("int").alias("horizon_steps"),
                         F.col("label_0").alias("label"), F.col("prediction_label_0").alias("prediction"))


def save_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a power forecaster in a new session; both score
    the test split and must agree on every row."""
    folder = run_dir(spark, "save_forecaster")
    samples, stats, _ = fjobs._samples(spark, data_dir, "active_power", (0,), "save_forecaster_samples")
    fc = fo.fit_forecaster(samples, "active_power", ["label_0"], "linear", stats)
    test = of_splits(samples, "test")
    before = write_table(fc.transform(test).select(*KEY, "ts", F.col("prediction_label_0").alias(
        "prediction_before")), f"{folder}/before")
    fo.save_forecaster(spark, fc, f"{folder}/model")
    other = spark.newSession()
    loaded = fo.load_forecaster(other, f"{folder}/model")
    after = loaded.transform(of_splits(other.read.parquet(samples.inputFiles()[0].rsplit("/", 1)[0]), "test"))
    after = after.select(*KEY, "ts", F.col("prediction_label_0").alias("prediction_after"))
    return before.join(after, [*KEY, "ts"])


def saved_forecaster(spark, data_dir, target=POWER, model_path=None, features=lambda: None):
    """The stored forecaster of a target, fitted once if absent, then to the rows of ``features()`` if it gives any."""
    path = model_path or store_folder(spark, data_dir, f"{target[0]}_forecaster")
    if not table_exists(spark, f"{path}/model/settings/_SUCCESS"):
        train_and_report(spark, data_dir, *target, path, feats=features())
    return fo.load_forecaster(spark, f"{path}/model")


def _all_windows(spark, data_dir, fc):
    """Every window built from readings as for training, scaled with the
    forecaster's saved statistics (no refit of the scalers)."""
    feats = fjobs.feature_table(spark, data_dir)
    horizons = tuple(int(label.split("_")[1]) for label in fc.labels)
    return splan.cut_runs(feats, fc.stats, fc.target, horizons, names=fc.features)


def score_saved_forecaster(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Load a saved power forecaster with its scalers and score every window
    of the readings; predictions and actuals in kW."""
    fc = saved_forecaster(spark, data_dir, model_path=model_path)
    scored = fc.transform(_all_windows(spark, data_dir, fc))
    return scored.select(*KEY, "ts", _unscaled(fc, "label_0").alias("actual"),
                         _unscaled(fc, "prediction_label_0").alias("predicted"))


def forecast_rows(scored: DataFrame, fc, model_version: str, keep=(), lead: int = 1) -> DataFrame:
    """One forecast row per scored window and label: installation, variable,
    horizon, issue time (``lead`` steps before the window's ``ts``: 1 for that
    of a label row), target time and the prediction in physical units."""
    step = config.STEP_SECONDS
    rows = []
    for label in fc.labels:
        h = int(label.split("_")[1])
        issued = F.timestamp_add("SECOND", F.lit(-lead * step), F.col("ts"))
        rows.append(scored.select(
            *KEY, *keep, F.lit(fc.target).alias("variable"), F.lit(h).cast("int").alias("horizon_steps"),
            issued.alias("issued_at"),
            F.timestamp_add("SECOND", F.lit((h + 1) * step), issued).alias("target_ts"),
            _unscaled(fc, f"prediction_{label}").alias("predicted"),
            F.lit(model_version).alias("model_version")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def backfill_forecasts(spark: SparkSession, data_dir: str, model_version: str = "backfill-1",
                       model_path: str | None = None) -> DataFrame:
    """Score all past windows with a saved forecaster and write the
    predictions into a forecast table, which has a partition for each model
    version.  A rerun with the same version replaces that partition as a
    whole; other versions are untouched."""
    fc = saved_forecaster(spark, data_dir, model_path=model_path)
    batch = forecast_rows(fc.transform(_all_windows(spark, data_dir, fc)), fc, model_version)
    table = store_folder(spark, data_dir, "forecasts_by_version")
    batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("model_version").parquet(table)
    return spark.read.schema(batch.schema).parquet(table).filter(F.col("model_version") == model_version)
