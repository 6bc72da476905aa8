"""Reference SQL (DuckDB dialect) for the forecast monitoring jobs."""

from __future__ import annotations

_LATEST = """
latest AS (
  SELECT install_id, variable, horizon_steps, target_ts, forecast_id, issued_at,
         CASE WHEN isnan(predicted) THEN NULL ELSE predicted END AS predicted, model_version, scored_at
  FROM forecasts
  QUALIFY row_number() OVER (PARTITION BY install_id, variable, horizon_steps, target_ts
                             ORDER BY scored_at DESC, forecast_id DESC) = 1
)"""

_PAIRS = _LATEST + """,
dd AS (
  SELECT install_id, ts,
         CASE WHEN isnan(active_power) THEN NULL ELSE active_power END AS active_power,
         (CASE WHEN isnan(probe_1) THEN NULL ELSE probe_1 END
          + CASE WHEN isnan(probe_2) THEN NULL ELSE probe_2 END) / 2 AS panel_temp
  FROM readings
  QUALIFY row_number() OVER (PARTITION BY install_id, ts ORDER BY received_at DESC, source_file DESC,
      wind_speed DESC, air_temp DESC, ghi DESC, wind_direction DESC, rainfall DESC, max_wind_speed DESC,
      air_pressure DESC, pyranometer DESC, active_power DESC, probe_1 DESC, probe_2 DESC) = 1
),
pairs AS (
  SELECT l.*, CASE WHEN l.variable = 'active_power' THEN d.active_power
                   WHEN l.variable = 'panel_temp' THEN d.panel_temp END AS actual
  FROM latest l JOIN dd d ON l.install_id = d.install_id AND l.target_ts = d.ts
),
ok AS (SELECT * FROM pairs WHERE actual IS NOT NULL AND predicted IS NOT NULL)"""

_ERR = """count(*) AS n, avg(abs(actual - predicted)) AS mae,
       avg((actual - predicted) * (actual - predicted)) AS mse,
       sqrt(avg((actual - predicted) * (actual - predicted))) AS rmse"""
_BIAS = "avg(predicted - actual) AS bias"
_R2 = """CASE WHEN count(*) < 2 THEN NULL
            WHEN var_pop(actual) * count(*) = 0 THEN
              CASE WHEN sum((actual - predicted) * (actual - predicted)) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((actual - predicted) * (actual - predicted)) / (var_pop(actual) * count(*)) END AS r2"""

LATEST_FORECAST_PER_TARGET_SQL = f"WITH {_LATEST} SELECT * FROM latest"

MONITOR_ERROR_SQL = f"""
WITH {_PAIRS}
SELECT install_id, variable, horizon_steps, date_trunc('hour', target_ts) AS window_start,
       date_trunc('hour', target_ts) + INTERVAL 1 HOUR AS window_end, {_ERR}, {_BIAS}, {_R2}
FROM ok GROUP BY install_id, variable, horizon_steps, date_trunc('hour', target_ts)
"""

MONITOR_ERROR_SLIDING_SQL = f"""
WITH {_PAIRS},
win AS (
  SELECT *, time_bucket(INTERVAL 15 MINUTE, target_ts) - to_minutes(15 * k) AS window_start
  FROM ok, range(0, 4) t(k)
)
SELECT install_id, variable, horizon_steps, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       {_ERR}, {_BIAS}, {_R2}
FROM win GROUP BY install_id, variable, horizon_steps, window_start
"""

RESIDUAL_ALERTS_SQL = f"""
WITH {_PAIRS}
SELECT install_id, variable, horizon_steps, target_ts, actual, predicted, actual - predicted AS residual
FROM ok
WHERE abs(actual - predicted) > CASE variable WHEN 'active_power' THEN 25.0 WHEN 'panel_temp' THEN 8.0 END
"""

FORECAST_INTERVALS_SQL = f"""
WITH {_PAIRS},
e AS (SELECT install_id, variable, horizon_steps, target_ts AS at, hour(target_ts) AS h, actual - predicted AS error FROM ok),
p AS (
  SELECT l.forecast_id, count(*) AS n, list_sort(list(error)) AS errors
  FROM latest l JOIN e ON e.install_id = l.install_id AND e.variable = l.variable AND e.horizon_steps = l.horizon_steps
    AND e.h = hour(l.target_ts) AND e.at BETWEEN l.issued_at - INTERVAL 30 DAY AND l.issued_at
  GROUP BY l.forecast_id)
SELECT install_id, variable, horizon_steps, target_ts, issued_at, predicted, coalesce(n, 0) AS n_errors,
       predicted + list_filter(errors, lambda x: 10 * len(list_filter(errors, lambda y: y <= x)) >= n)[1] AS lower,
       predicted + list_filter(errors, lambda x: 10 * len(list_filter(errors, lambda y: y <= x)) >= 9 * n)[1] AS upper
FROM latest LEFT JOIN p USING (forecast_id) WHERE predicted IS NOT NULL
"""

FORECAST_METRICS_BY_VERSION_SQL = f"""
WITH {_PAIRS}
SELECT model_version, variable, horizon_steps, {_ERR}, {_R2}
FROM ok GROUP BY model_version, variable, horizon_steps
"""

REGRESSION_METRICS_SQL = f"""
WITH {_PAIRS}
SELECT variable, horizon_steps, {_ERR}, {_R2}
FROM ok GROUP BY variable, horizon_steps
"""

FORECAST_SLICE_SQL = f"""
WITH {_PAIRS},
ranked AS (
  SELECT install_id, variable, horizon_steps, target_ts, actual, predicted,
         CAST(row_number() OVER (PARTITION BY install_id, variable, horizon_steps ORDER BY target_ts) - 1 AS INT)
           AS position
  FROM ok)
SELECT install_id, variable, horizon_steps, position, target_ts, actual, predicted
FROM ranked WHERE position >= 0 AND position < 288
"""
