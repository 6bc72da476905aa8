"""Readings jobs against their reference SQL on the sample tables."""

import pytest

from heliotrope.jobs import readings as jobs
from heliotrope.jobs import readings_sql as sql
from tests.frames import assert_same, duck

CASES = [
    ("dedupe_timestamps", sql.DEDUPE_TIMESTAMPS_SQL, ["install_id", "ts"]),
    ("time_bounds", sql.TIME_BOUNDS_SQL, ["install_id"]),
    ("find_gaps", sql.FIND_GAPS_SQL, ["install_id", "gap_start"]),
    ("sort_by_time", sql.SORT_BY_TIME_SQL, ["install_id", "ts"]),
    ("readings_quality_report", sql.READINGS_QUALITY_REPORT_SQL, ["install_id"]),
    ("clean_readings", sql.CLEAN_READINGS_SQL, ["install_id", "ts"]),
    ("monthly_sensor_summary", sql.MONTHLY_SENSOR_SUMMARY_SQL, ["install_id", "year", "month"]),
    ("drop_incomplete", sql.DROP_INCOMPLETE_SQL, ["install_id", "ts"]),
]


@pytest.mark.parametrize("name,query,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference(spark, request, folder, name, query, key):
    path = request.getfixturevalue(folder)
    got = getattr(jobs, name)(spark, path)
    assert_same(got, duck(path).sql(query), key=key)


@pytest.mark.parametrize("name,query", [
    ("time_grid", sql.TIME_GRID_SQL),
    ("align_to_grid", sql.ALIGN_TO_GRID_SQL),
    ("interpolate_linear", sql.INTERPOLATE_LINEAR_SQL),
])
def test_full_grid_jobs(spark, sf0001, name, query):
    got = getattr(jobs, name)(spark, sf0001)
    assert_same(got, duck(sf0001).sql(query), key=["install_id", "ts"])
