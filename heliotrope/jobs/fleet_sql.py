"""Reference SQL (DuckDB) of the fleet reports."""

from __future__ import annotations

from heliotrope.jobs.monitoring_sql import LATEST_FORECAST_PER_TARGET_SQL, RESIDUAL_ALERTS_SQL
from heliotrope.jobs.readings_sql import DROP_INCOMPLETE_SQL

_DAYTIME = f"""d AS (SELECT * FROM ({DROP_INCOMPLETE_SQL})
  WHERE hour(ts) * 3600 + minute(ts) * 60 + second(ts) BETWEEN 4 * 3600 AND 21 * 3600),
i AS (SELECT * REPLACE (CASE WHEN capacity_kw > 1000 THEN capacity_kw / 1000 ELSE capacity_kw END AS capacity_kw) FROM installations)"""

PANEL_DEGRADATION_SQL = f"""
WITH {_DAYTIME},
m AS (SELECT install_id, year(ts) AS year, month(ts) AS month, sum(active_power) / 12 AS energy_kwh,
             sum(ghi) / 12000 AS insolation_kwh_m2 FROM d GROUP BY ALL),
p AS (SELECT m.*, energy_kwh / nullif(capacity_kw * insolation_kwh_m2, 0) AS performance_ratio FROM m JOIN i USING (install_id))
SELECT p.*, p.performance_ratio / nullif(q.performance_ratio, 0) - 1 AS change_on_year
FROM p LEFT JOIN p q ON q.install_id = p.install_id AND q.month = p.month AND q.year = p.year - 1
"""

TECHNOLOGY_COMPARISON_SQL = f"""
WITH {_DAYTIME}
SELECT technology, mount, count(DISTINCT install_id) AS n_installations, sum(active_power) / 12 AS energy_kwh,
       sum(capacity_kw * ghi) / 12000 AS expected_kwh, sum(active_power) / nullif(sum(capacity_kw * ghi) / 1000, 0) AS performance_ratio
FROM d JOIN i USING (install_id) GROUP BY ALL
"""

FLEET_POWER_FORECAST_SQL = f"""
WITH {_DAYTIME}, f AS ({LATEST_FORECAST_PER_TARGET_SQL})
SELECT target_ts - to_minutes(utc_offset_min) AS target_utc, count(*) AS n_installations,
       sum(capacity_kw) AS capacity_kw, sum(predicted) AS predicted_kw
FROM f JOIN i USING (install_id) JOIN sites USING (site_id)
WHERE variable = 'active_power' AND horizon_steps = 0 AND predicted IS NOT NULL AND NOT isnan(predicted) GROUP BY ALL
"""

ENERGY_DASHBOARD_SQL = f"""
WITH {_DAYTIME}, a AS ({RESIDUAL_ALERTS_SQL}),
f AS (SELECT * FROM ({LATEST_FORECAST_PER_TARGET_SQL}) WHERE variable = 'active_power' AND horizon_steps = 0 AND predicted IS NOT NULL),
r AS (
  SELECT d.install_id, CAST(ts AS DATE) AS day, d.install_id AS reading, active_power, predicted, 0 AS alert
  FROM d LEFT JOIN f ON f.install_id = d.install_id AND f.target_ts = d.ts
  UNION ALL SELECT install_id, CAST(target_ts AS DATE), NULL, NULL, NULL, 1 FROM a),
l AS (
  SELECT 'installation' AS level, install_id AS id, * FROM r UNION ALL SELECT 'fleet', 0, * FROM r
  UNION ALL SELECT 'site', site_id, r.* FROM r JOIN i USING (install_id))
SELECT level, id, day, count(DISTINCT reading) AS n_installations, coalesce(sum(active_power), 0) / 12 AS energy_kwh,
       coalesce(sum(active_power) FILTER (WHERE predicted IS NOT NULL), 0) / 12 AS compared_kwh,
       coalesce(sum(predicted), 0) / 12 AS forecast_kwh, sum(alert) AS n_alerts
FROM l GROUP BY level, id, day
"""

FORECAST_DRIFT_REPORT_SQL = f"""
WITH {_DAYTIME}, f AS ({LATEST_FORECAST_PER_TARGET_SQL}),
r AS (SELECT f.*, CASE variable WHEN 'active_power' THEN active_power WHEN 'panel_temp' THEN panel_temp END - predicted AS residual
      FROM f JOIN d ON d.install_id = f.install_id AND d.ts = f.target_ts AND NOT d.is_inserted)
SELECT install_id, variable, horizon_steps, model_version, year(target_ts) AS year, month(target_ts) AS month, count(*) AS n,
       avg(residual) AS mean_residual, stddev_samp(residual) AS residual_std
FROM r WHERE residual IS NOT NULL AND NOT isnan(residual) GROUP BY ALL
"""
