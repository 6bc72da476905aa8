"""Samples kept as runs are those of the long form, and give the same sums and predictions."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from heliotrope import config
from heliotrope.operators import runs
from heliotrope.plans import samples as splan
from heliotrope.session import write_samples

KEY = list(config.KEYS)


@pytest.fixture(scope="module")
def features(spark):
    """Made-up feature rows of two series, with gaps, so that samples come in several unbroken sequences."""
    r = np.random.default_rng(5)
    start, data = datetime.datetime(2021, 3, 1), []
    for series, slots in ((1, [*range(150), *range(160, 300), *range(303, 320), *range(400, 431)]), (2, range(90))):
        for i, slot in enumerate(slots):
            data.append((series, start + slot * datetime.timedelta(minutes=5), i, *r.random(len(config.FEATURES) + 2).tolist()))
    columns = "".join(f", {c} double" for c in [*config.FEATURES, *config.TARGETS])
    return spark.createDataFrame(data, f"install_id long, ts timestamp_ntz, row_idx long{columns}").persist()


STATS = {c: (0.1, 0.9) for c in [*config.FEATURES, *config.TARGETS]} | {"rainfall": (0.5, 0.5)}


def test_runs_are_scaled_like_rows(features):
    order = list(config.FEATURES)[::-1]
    raw = runs.scaled_runs(splan.cut_runs(features, {}, "panel_temp", (0, 6), scale=False), STATS, "panel_temp", ["label_0", "label_6"], order)
    right = splan.cut_runs(features, STATS, "panel_temp", (0, 6), names=order)
    a, b = (runs.with_histories(x).orderBy(*KEY, "ts").toPandas() for x in (raw, right))
    assert np.allclose([np.concatenate(h) for h in a.history], [np.concatenate(h) for h in b.history])
    assert np.allclose(a[["label_0", "label_6"]], b[["label_0", "label_6"]])


def test_samples_take_no_more_room_than_their_rows(features, tmp_path):
    write_samples(splan.cut_runs(features, STATS, "active_power").coalesce(1), str(tmp_path / "runs"))
    size = sum(f.stat().st_size for f in (tmp_path / "runs").glob("*.parquet"))
    assert size < 1.2 * features.count() * len(config.FEATURES) * 8
