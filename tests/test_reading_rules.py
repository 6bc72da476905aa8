"""Single steps of the cleaning and feature jobs against plain pandas, on small
tables that the tests build."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from heliotrope import config
from heliotrope.jobs import features, readings
from heliotrope.sources.tables import READINGS_SCHEMA

DAY = dt.datetime(2019, 7, 1)


def _write(spark, folder, rows):
    """Readings with the given columns; measures that a row leaves out are 1."""
    full = []
    for row in rows:
        base = {c: 1.0 for c in config.RAW_MEASURES} | {
            "install_id": 1, "site_id": 1, "received_at": row["ts"] + dt.timedelta(minutes=1), "source_file": "a"} | row
        full.append(tuple(base.get(f.name) for f in READINGS_SCHEMA.fields))
    spark.createDataFrame(full, READINGS_SCHEMA).write.parquet(f"{folder}/readings.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def single_rows(spark, tmp_path_factory):
    return _write(spark, tmp_path_factory.mktemp("rows"), [
        {"ts": dt.datetime(2016, 12, 31, 21, 5, 59), "ghi": 1400.0, "pyranometer": 2000.0, "rainfall": -0.1},
        {"ts": dt.datetime(2019, 1, 1, 4, 0), "ghi": 1400.5, "pyranometer": 2000.5, "rainfall": None, "probe_1": 20.0, "probe_2": 31.0},
        {"ts": dt.datetime(2020, 3, 1), "ghi": None, "rainfall": 0.0, "probe_1": None},
        {"ts": dt.datetime(2025, 2, 3), "ghi": float("nan"), "rainfall": 2.5, "probe_2": float("nan")},
        {"ts": dt.datetime(2026, 1, 1)},
    ])


@pytest.mark.parametrize("job,want", [
    ("replace_outliers", [(1400.0, 2000.0), (300.0, 500.0), (None, 1.0), (None, 1.0), (1.0, 1.0)]),
    ("clamp_below", [(0.0,), (None,), (0.0,), (2.5,), (1.0,)]),
    ("fractional_hour", [(21 + 5 / 60,), (4.0,), (0.0,), (0.0,), (0.0,)]),
    ("calendar_parts", [(2016, 12, 31, 366), (2019, 1, 1, 1), (2020, 3, 1, 61), (2025, 2, 3, 34), (2026, 1, 1, 1)]),
    ("format_date_time", [("2016-12-31", "21:05:59"), ("2019-01-01", "04:00:00"), ("2020-03-01", "00:00:00"),
                          ("2025-02-03", "00:00:00"), ("2026-01-01", "00:00:00")]),
])
def test_row_rules(spark, single_rows, job, want):
    rows = getattr(readings, job)(spark, single_rows).orderBy("ts").collect()
    assert [tuple(r)[2:] for r in rows] == want


def test_probe_mean_and_roles(spark, single_rows):
    for job in (readings.average_probes, readings.select_roles):
        out = job(spark, single_rows).orderBy("ts")
        assert out.columns == ["install_id", "ts", *config.SENSORS, *config.TARGETS]
        assert [r["panel_temp"] for r in out.collect()] == [1.0, 25.5, None, None, 1.0]


def test_incomplete_years_go(spark, single_rows):
    assert sorted(r["ts"].year for r in readings.exclude_years(spark, single_rows).collect()) == [2019, 2025]


@pytest.fixture(scope="module")
def three_days(spark, tmp_path_factory):
    """Two installations over three whole days; the second lacks 13:00 to 13:55 of the
    first day and 30 slots from 10:00 of the second."""
    rng = np.random.default_rng(5)
    rows = []
    for install in (1, 2):
        for i in range(3 * 288):
            if install == 2 and (156 <= i < 168 or 408 <= i < 438):
                continue
            rows.append({"install_id": install, "ts": DAY + i * dt.timedelta(minutes=5),
                         **{c: float(rng.integers(0, 360)) for c in config.RAW_MEASURES}})
    return _write(spark, tmp_path_factory.mktemp("days"), rows)


@pytest.fixture(scope="module")
def cleaned(spark, three_days):
    return readings.clean_readings(spark, three_days).toPandas().sort_values(["install_id", "ts"], ignore_index=True)


def _same(got, want):
    got = got.toPandas().sort_values(["install_id", "ts"], ignore_index=True)[list(want.columns)]
    pd.testing.assert_frame_equal(got, want, check_dtype=False, atol=1e-6)


SOURCES = {"ghi": "ghi", "pyr": "pyranometer", "wtc": "air_temp"}


def test_rolling_statistics_and_differences(spark, three_days, cleaned):
    rolling, diffs = cleaned[["install_id", "ts"]].copy(), cleaned[["install_id", "ts"]].copy()
    for short, column in SOURCES.items():
        series = cleaned.groupby("install_id")[column]
        for n in (6, 12, 24):
            window = series.rolling(n, min_periods=1)
            rolling[f"{short}_roll_mean_{n}"] = window.mean().to_numpy()
            rolling[f"{short}_roll_std_{n}"] = window.std().to_numpy()
        for d in (5, 15, 30):
            diffs[f"{short}_diff_{d}"] = series.diff(d)
    _same(features.rolling_stats(spark, three_days), rolling)
    _same(features.lag_diff(spark, three_days), diffs)


def test_cyclical_encoding(spark, three_days, cleaned):
    want = cleaned[["install_id", "ts"]].copy()
    for name, x in (("hour", (cleaned.ts.dt.hour + cleaned.ts.dt.minute / 60) / 24),
                    ("year", cleaned.ts.dt.dayofyear / 365), ("wind_dir", cleaned.wind_direction / 360)):
        want[f"{name}_sin"], want[f"{name}_cos"] = np.sin(2 * np.pi * x), np.cos(2 * np.pi * x)
    _same(features.cyclical_encode(spark, three_days), want)


def test_labels_half_an_hour_ahead(spark, three_days, cleaned):
    want = cleaned[["install_id", "ts"]].copy()
    want["label_0"] = cleaned.panel_temp
    ahead = cleaned.groupby("install_id")[["ts", "panel_temp"]].shift(-6)
    want["label_6"] = ahead.panel_temp.where(ahead.ts - cleaned.ts == pd.Timedelta(minutes=30))
    got = features.horizon_labels(spark, three_days).toPandas()
    # The first 30 rows of each installation lack their look-back and are absent.
    both = got.merge(want, on=["install_id", "ts"], suffixes=("", "_want"))
    assert len(both) == len(got) == len(want) - 2 * 30
    for label in ("label_0", "label_6"):
        np.testing.assert_allclose(both[label], both[f"{label}_want"])


def test_windows_never_cross_a_night(spark, three_days):
    """205 daytime rows a day, 24 of them history, and 30 rows of warm-up at the start."""
    counts = features.lookback_windows(spark, three_days).groupBy("install_id").count().collect()
    assert dict(map(tuple, counts))[1] == 3 * (205 - 24) - 30


def test_calendar_slices_and_profiles(spark, three_days, cleaned):
    one_day = readings.calendar_slice(spark, three_days, 2019, 7, 2)
    assert one_day.count() == (cleaned.ts.dt.day == 2).sum() > 0
    assert readings.calendar_slice(spark, three_days, 2019, 8).count() == 0
    assert readings.daily_profiles(spark, three_days).count() == len(cleaned) * len(config.MEASURES)
    assert [r[0] for r in readings.distinct_years(spark, three_days).collect()] == [2019]


def test_gap_reports(spark, three_days):
    gaps = {r["install_id"]: r for r in readings.gap_report_by_install_month(spark, three_days).collect()}
    fields = ("slots", "present", "gaps_short", "gaps_medium", "gaps_long")
    assert [gaps[1][f] for f in fields] == [864, 864, 0, 0, 0]
    assert [gaps[2][f] for f in fields] == [864, 822, 1, 0, 1]
    fills = readings.fill_report(spark, three_days).filter("install_id = 2").collect()
    assert {tuple(r)[2:] for r in fills} == {(864, 42, 36, 6)} and len(fills) == len(config.MEASURES)
