"""Samples take little room, and jobs on both targets work out the feature rows once."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from heliotrope import config
from heliotrope.jobs import forecasting
from heliotrope.session import write_samples, write_table


def made_up_windows(spark, n, steps):
    """Made-up samples: windows over rows of random features, each one row on from the last."""
    rows = np.random.default_rng(3).random((n + steps, len(config.FEATURES)))
    labels = rows[steps - 1:steps - 1 + n, 0] + rows[:n, 1]  # of the last and the first row of a window
    data = [(i, rows[i:i + steps].tolist(), float(y), float(-y), ("train", "train", "val", "test")[i * 4 // n]) for i, y in enumerate(labels)]
    return spark.createDataFrame(data, "i int, history array<array<double>>, label_0 double, label_6 double, split string").coalesce(1)


def test_overlapping_windows_take_little_room(spark, tmp_path):
    windows = made_up_windows(spark, 2000, 24)
    back = write_samples(windows, str(tmp_path / "samples"))
    write_table(windows, str(tmp_path / "plain"))
    size = {name: sum(f.stat().st_size for f in (tmp_path / name).glob("*.parquet")) for name in ("samples", "plain")}
    rows = 2024 * len(config.FEATURES) * 8  # bytes of the random rows themselves, which can't get smaller
    assert size["samples"] < 1.25 * rows < size["plain"]
    assert back.exceptAll(windows).count() == 0 and back.count() == 2000


@pytest.mark.parametrize("job", [forecasting.fit_forecaster])
def test_feature_rows_serve_both_targets(spark, monkeypatch, job):
    samples, given = made_up_windows(spark, 400, 2).persist(), []

    def cut(spark, data_dir, target, horizons, name, feats=None):
        given.append(feats)
        return samples, {target: (0.0, 1.0)}, "the feature rows"

    monkeypatch.setattr(forecasting.fjobs, "_samples", cut)
    out = job(spark, "unused")
    assert given == [None, "the feature rows"]
    assert {(r.target, r.horizon_steps) for r in out.select("target", "horizon_steps").distinct().collect()} == {
        ("active_power", 0), ("panel_temp", 0), ("panel_temp", 6)}
    if "n_train" in out.columns:
        assert out.filter((F.col("n_train") == 200) & (F.col("n_val") == 100) & (F.col("val_mse") < 0.05)).count() == 3
