"""Reference SQL (DuckDB dialect) for the readings jobs.

Each constant states, over views named after the raw tables, what the job
of the same name returns.  The tests run both and compare them.
"""

from __future__ import annotations

from heliotrope import config

_RAW = list(config.RAW_MEASURES)
_MEAS = list(config.MEASURES)
_STEP_US = config.STEP_SECONDS * 1_000_000
_LIMIT = config.FILL_LIMIT


def _nn(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


# Latest delivery per installation and timestamp, NaN as NULL.
_DEDUPED = f"""
deduped AS (
  SELECT install_id, ts, {", ".join(_nn(c) for c in _RAW)}, received_at
  FROM readings
  QUALIFY row_number() OVER (PARTITION BY install_id, ts
                             ORDER BY received_at DESC, source_file DESC,
                                      {", ".join(f"{c} DESC" for c in _RAW)}) = 1
)"""

_BOUNDS = """
bounds AS (
  SELECT install_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_rows
  FROM readings GROUP BY install_id
)"""

_GRID = f"""
grid AS (
  SELECT install_id, pos, first_ts + to_microseconds(pos * {_STEP_US}) AS ts
  FROM (SELECT install_id, first_ts,
               unnest(range(0, (epoch_us(last_ts) - epoch_us(first_ts)) // {_STEP_US} + 1)) AS pos
        FROM bounds)
)"""

_ALIGNED = f"""
aligned AS (
  SELECT g.install_id, g.ts, g.pos, {", ".join(f"d.{c}" for c in _RAW)},
         d.install_id IS NULL AS is_inserted
  FROM grid g LEFT JOIN deduped d ON g.install_id = d.install_id AND g.ts = d.ts
)"""

_REPAIRED = """
repaired AS (
  SELECT install_id, ts, pos, wind_speed, air_temp,
         CASE WHEN ghi > 1400 THEN 300 ELSE ghi END AS ghi,
         wind_direction, rainfall, max_wind_speed, air_pressure,
         CASE WHEN pyranometer > 2000 THEN 500 ELSE pyranometer END AS pyranometer,
         active_power, (probe_1 + probe_2) / 2 AS panel_temp, is_inserted
  FROM aligned
)"""


def _anchor_cols(c: str) -> str:
    return (
        f"last_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER up AS pp_{c}, "
        f"last_value({c} IGNORE NULLS) OVER up AS pv_{c}, "
        f"first_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER down AS np_{c}, "
        f"first_value({c} IGNORE NULLS) OVER down AS nv_{c}"
    )


def _fill(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NOT NULL THEN {c} "
        f"WHEN pp_{c} IS NOT NULL AND np_{c} IS NOT NULL AND (pos - pp_{c} <= {_LIMIT} OR np_{c} - pos <= {_LIMIT}) "
        f"THEN pv_{c} + (nv_{c} - pv_{c}) * (pos - pp_{c}) / (np_{c} - pp_{c}) "
        f"WHEN pp_{c} IS NOT NULL AND np_{c} IS NULL AND pos - pp_{c} <= {_LIMIT} THEN pv_{c} "
        f"WHEN pp_{c} IS NULL AND np_{c} IS NOT NULL AND np_{c} - pos <= {_LIMIT} THEN nv_{c} END AS {c}"
    )


_FILLED = f"""
anchors AS (
  SELECT *, {", ".join(_anchor_cols(c) for c in _MEAS)}
  FROM repaired
  WINDOW up AS (PARTITION BY install_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         down AS (PARTITION BY install_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
filled AS (
  SELECT install_id, ts, pos, {", ".join(_fill(c) for c in _MEAS)}, is_inserted FROM anchors
)"""

_HOUR = "(hour(ts) + minute(ts) / 60.0)"

_CLEAN = f"""
clean AS (
  SELECT install_id, ts, {", ".join(_MEAS)}, is_inserted,
         strftime(ts, '%Y-%m-%d') AS date, strftime(ts, '%H:%M:%S') AS time,
         CAST(year(ts) AS INT) AS year, CAST(month(ts) AS INT) AS month,
         CAST(day(ts) AS INT) AS day, {_HOUR} AS hour_of_day,
         CAST(dayofyear(ts) AS INT) AS day_of_year
  FROM filled
  WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _MEAS)}
    AND {_HOUR} BETWEEN 4 AND 21
    AND year(ts) NOT IN (2016, 2020) AND year(ts) < 2026
)"""

DEDUPE_TIMESTAMPS_SQL = f"WITH {_DEDUPED} SELECT * FROM deduped"

TIME_BOUNDS_SQL = f"WITH {_BOUNDS} SELECT install_id, first_ts, last_ts, n_rows FROM bounds"

TIME_GRID_SQL = f"WITH {_BOUNDS}, {_GRID} SELECT install_id, ts, pos FROM grid"

ALIGN_TO_GRID_SQL = (
    f"WITH {_DEDUPED}, {_BOUNDS}, {_GRID}, {_ALIGNED} "
    f"SELECT install_id, ts, pos, {', '.join(_RAW)}, is_inserted FROM aligned"
)

INTERPOLATE_LINEAR_SQL = (
    f"WITH {_DEDUPED}, {_BOUNDS}, {_GRID}, {_ALIGNED}, {_REPAIRED}, {_FILLED} "
    f"SELECT install_id, ts, {', '.join(_MEAS)}, is_inserted FROM filled"
)

DROP_INCOMPLETE_SQL = (
    f"WITH {_DEDUPED}, {_BOUNDS}, {_GRID}, {_ALIGNED}, {_REPAIRED}, {_FILLED} "
    f"SELECT install_id, ts, {', '.join(_MEAS)}, is_inserted FROM filled "
    f"WHERE {' AND '.join(f'{c} IS NOT NULL' for c in _MEAS)}"
)

CLEAN_READINGS_SQL = (
    f"WITH {_DEDUPED}, {_BOUNDS}, {_GRID}, {_ALIGNED}, {_REPAIRED}, {_FILLED}, {_CLEAN} "
    "SELECT * FROM clean"
)

MONTHLY_SENSOR_SUMMARY_SQL = (
    f"WITH {_DEDUPED}, {_BOUNDS}, {_GRID}, {_ALIGNED}, {_REPAIRED}, {_FILLED}, {_CLEAN} "
    "SELECT install_id, year, month, monthname(make_date(year, month, 1)) AS month_name, "
    f"{', '.join(f'avg({c}) AS {c}' for c in _MEAS)} "
    "FROM clean GROUP BY install_id, year, month"
)

FIND_GAPS_SQL = """
WITH d AS (SELECT DISTINCT install_id, ts FROM readings),
p AS (SELECT install_id, lag(ts) OVER (PARTITION BY install_id ORDER BY ts) AS gap_start,
             ts AS gap_end FROM d)
SELECT install_id, gap_start, gap_end,
       CAST(CASE WHEN (epoch_us(gap_end) - epoch_us(gap_start)) % 300000000 = 0
                 THEN (epoch_us(gap_end) - epoch_us(gap_start)) // 300000000 - 1
                 ELSE (epoch_us(gap_end) - epoch_us(gap_start)) // 300000000 END AS BIGINT)
         AS missing_steps
FROM p
WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 300000000
"""

SORT_BY_TIME_SQL = f"""
WITH {_DEDUPED}
SELECT install_id, ts, row_number() OVER (PARTITION BY install_id ORDER BY ts) - 1 AS pos
FROM deduped
"""

READINGS_QUALITY_REPORT_SQL = """
WITH r AS (SELECT * FROM readings),
base AS (
  SELECT install_id, count(*) AS n_rows,
    count(*) FILTER (WHERE second(ts) <> 0 OR minute(ts) % 5 <> 0 OR microsecond(ts) % 1000000 <> 0) AS n_off_grid,
    count(*) FILTER (WHERE received_at > ts + INTERVAL 1 HOUR) AS n_late,
    count(*) FILTER (WHERE NOT isnan(ghi) AND ghi > 1400) AS n_ghi_outliers,
    count(*) FILTER (WHERE NOT isnan(pyranometer) AND pyranometer > 2000) AS n_pyr_outliers,
    count(*) FILTER (WHERE NOT isnan(rainfall) AND rainfall < 0) AS n_negative_rain,
    count(*) FILTER (WHERE active_power IS NULL OR isnan(active_power)) AS n_null_power
  FROM r GROUP BY install_id),
rep AS (
  SELECT install_id, sum(c - 1) AS n_repeats FROM (
    SELECT install_id, count(*) AS c FROM r
    GROUP BY install_id, site_id, ts, wind_speed, air_temp, ghi, wind_direction, rainfall,
             max_wind_speed, air_pressure, pyranometer, active_power, probe_1, probe_2,
             hail_accumulation, inverter_state, received_at, source_file) GROUP BY install_id),
con AS (
  SELECT install_id, count(*) AS n_conflicting_ts FROM (
    SELECT install_id, ts FROM (
      SELECT DISTINCT install_id, ts, wind_speed, air_temp, ghi, wind_direction, rainfall,
             max_wind_speed, air_pressure, pyranometer, active_power, probe_1, probe_2 FROM r)
    GROUP BY install_id, ts HAVING count(*) >= 2) GROUP BY install_id)
SELECT b.install_id, b.n_rows, CAST(coalesce(rep.n_repeats, 0) AS BIGINT) AS n_repeats,
       CAST(coalesce(con.n_conflicting_ts, 0) AS BIGINT) AS n_conflicting_ts,
       n_off_grid, n_late, n_ghi_outliers, n_pyr_outliers, n_negative_rain, n_null_power
FROM base b LEFT JOIN rep USING (install_id) LEFT JOIN con USING (install_id)
"""
