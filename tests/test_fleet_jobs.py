"""Fleet reports against their reference SQL."""

import pytest

from heliotrope.jobs import fleet
from heliotrope.operators import monitoring as mo


def test_moments_of_sites_meet_in_utc(spark, tmp_path):
    """Made-up forecasts at two sites for one moment: 09:30 at an offset of 570 minutes is 10:00 at 600."""
    spark.sql("""select * from values (1L, 1L, 'active_power', 0, timestamp_ntz'2020-05-01 09:25:00', timestamp_ntz'2020-05-01 09:30:00', 2.0D, 'a',
                 timestamp_ntz'2020-05-01 09:26:00'), (2L, 2L, 'active_power', 0, timestamp_ntz'2020-05-01 09:55:00', timestamp_ntz'2020-05-01 10:00:00',
                 -0.5D, 'a', timestamp_ntz'2020-05-01 09:56:00') as t(forecast_id, install_id, variable, horizon_steps, issued_at, target_ts, predicted,
                 model_version, scored_at)""").write.parquet(str(tmp_path / "forecasts.parquet"))
    spark.sql("""select * from values (1L, 7L, 'x', 't', 'fixed', 4.0D), (2L, 8L, 'y', 't', 'fixed', 5000.0D)
                 as t(install_id, site_id, install_code, technology, mount, capacity_kw)""").write.parquet(str(tmp_path / "installations.parquet"))
    spark.sql("select * from values (7L, 570), (8L, 600) as t(site_id, utc_offset_min)").write.parquet(str(tmp_path / "sites.parquet"))
    row, = fleet.fleet_power_forecast(spark, str(tmp_path)).collect()
    assert (str(row.target_utc), row.n_installations, row.capacity_kw, row.predicted_kw) == ("2020-05-01 00:00:00", 2, 9.0, 1.5)


def test_bounds_come_from_errors_known_at_issue(spark):
    """Made-up errors at 10:00 of earlier days: -3, -1, 0, 2 and 5; others are too old, too new or of another hour."""
    past = [("2020-05-02 10:00", -1), ("2020-05-03 10:05", 5), ("2020-05-04 10:00", -3), ("2020-05-05 10:00", 0), ("2020-05-31 10:55", 2),
            ("2020-05-01 08:59", 50), ("2020-05-01 10:00", 60), ("2020-06-01 10:00", 70), ("2020-05-09 11:00", 80)]
    pairs = spark.createDataFrame([(1, "panel_temp", 0, t, 7.0 + e, 7.0) for t, e in past],
                                  "install_id long, variable string, horizon_steps int, target_ts string, actual double, predicted double")
    latest = spark.createDataFrame([(1, "panel_temp", 0, "2020-06-01 10:00", "2020-05-31 10:55", 20.0), (1, "panel_temp", 0, "2020-05-31 12:00", "2020-05-31 11:00", 9.0)],
                                   "install_id long, variable string, horizon_steps int, target_ts string, issued_at string, predicted double")
    latest = latest.withColumns({c: latest[c].cast("timestamp_ntz") for c in ("target_ts", "issued_at")})
    out = mo.forecast_intervals(latest, pairs.withColumn("target_ts", pairs.target_ts.cast("timestamp_ntz"))).orderBy("target_ts").collect()
    assert [tuple(r[-3:]) for r in out] == [(0, None, None), (5, 17.0, 25.0)]
