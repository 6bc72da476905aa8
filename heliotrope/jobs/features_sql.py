"""Reference SQL (DuckDB dialect) for the feature and sample jobs."""

from __future__ import annotations

from heliotrope import config
from heliotrope.jobs.readings_sql import CLEAN_READINGS_SQL

_F = list(config.FEATURES)


def _rolling() -> str:
    parts = []
    for n in config.ROLL_WINDOWS:
        for short, c in config.FEATURE_SOURCES:
            frame = f"(PARTITION BY install_id ORDER BY ts ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
            parts.append(f"avg({c}) OVER {frame} AS {short}_roll_mean_{n}")
            parts.append(f"stddev_samp({c}) OVER {frame} AS {short}_roll_std_{n}")
    for d in config.DIFF_LAGS:
        for short, c in config.FEATURE_SOURCES:
            parts.append(f"{c} - lag({c}, {d}) OVER (PARTITION BY install_id ORDER BY ts) AS {short}_diff_{d}")
    return ", ".join(parts)


_ALL_FEATURES = f"""
allf AS (
  SELECT *,
    sin(2 * pi() * hour_of_day / 24) AS hour_sin, cos(2 * pi() * hour_of_day / 24) AS hour_cos,
    sin(2 * pi() * day_of_year / 365) AS year_sin, cos(2 * pi() * day_of_year / 365) AS year_cos,
    sin(2 * pi() * wind_direction / 360) AS wind_dir_sin, cos(2 * pi() * wind_direction / 360) AS wind_dir_cos,
    {_rolling()}
  FROM ({CLEAN_READINGS_SQL})
),
feats AS (
  SELECT install_id, ts, {", ".join(_F)}, wind_direction, active_power, panel_temp, is_inserted
  FROM allf WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _F)}
)"""

BUILD_FEATURES_SQL = (
    f"WITH {_ALL_FEATURES} SELECT * EXCLUDE (is_inserted) FROM feats WHERE NOT is_inserted"
)

DROP_WARMUP_SQL = f"WITH {_ALL_FEATURES} SELECT install_id, ts, is_inserted FROM feats WHERE NOT is_inserted"

MINMAX_FIT_SQL = f"""
WITH {_ALL_FEATURES}
SELECT c AS "column", min(v) AS min_value, max(v) AS max_value
FROM (UNPIVOT feats ON {", ".join(_F + list(config.TARGETS))} INTO NAME c VALUE v)
GROUP BY c
"""


def _scaled(c: str) -> str:
    return (f"CASE WHEN max({c}) OVER () = min({c}) OVER () THEN 0.0 "
            f"ELSE ({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) END")


def _samples_sql(target: str, horizon6: bool) -> str:
    lead = ""
    cond = ""
    extra = ""
    if horizon6:
        lead = (", CASE WHEN lead(ts, 6) OVER w = ts + INTERVAL 30 MINUTE "
                "THEN lead(st, 6) OVER w END AS label_6")
        cond = " AND label_6 IS NOT NULL"
        extra = ", label_6"
    return f"""
WITH {_ALL_FEATURES},
scaled AS (
  SELECT install_id, ts, [{", ".join(_scaled(c) for c in _F)}] AS fv, {_scaled(target)} AS st
  FROM feats
),
cut AS (
  SELECT install_id, ts,
         list(fv) OVER (PARTITION BY install_id ORDER BY ts ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS history,
         st AS label_0,
         lag(ts, 24) OVER w = ts - INTERVAL 2 HOUR AS ok
         {lead}
  FROM scaled WINDOW w AS (PARTITION BY install_id ORDER BY ts)
),
kept AS (SELECT * FROM cut WHERE ok{cond}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY install_id ORDER BY ts) - 1 AS k,
         count(*) OVER (PARTITION BY install_id) AS m FROM kept
)
SELECT install_id, ts, history, label_0,
       CASE WHEN k < floor(m * 0.7::DOUBLE) THEN 'train'
            WHEN k < floor(m * 0.7::DOUBLE) + floor(m * 0.25::DOUBLE) THEN 'val'
            ELSE 'test' END AS split{extra}
FROM ranked
"""


POWER_SAMPLES_SQL = _samples_sql("active_power", False)
TEMPERATURE_SAMPLES_SQL = _samples_sql("panel_temp", True)

# The feature table with the 40 features packed, in model order, into one list.
PACKED_FEATURES_SQL = (
    "SELECT install_id, ts, list_value(" + ", ".join(config.FEATURES) + ") AS features, "
    f"wind_direction, active_power, panel_temp FROM ({BUILD_FEATURES_SQL}) AS built"
)
