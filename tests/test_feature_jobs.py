"""Feature and sample jobs against their reference SQL."""

import pytest

from heliotrope.jobs import features as jobs
from heliotrope.jobs import features_sql as sql
from tests.frames import assert_same, duck

CASES = [
    ("build_features", sql.BUILD_FEATURES_SQL, ["install_id", "ts"]),
    ("drop_warmup", sql.DROP_WARMUP_SQL, ["install_id", "ts"]),
    ("minmax_fit", sql.MINMAX_FIT_SQL, ["column"]),
    ("power_samples", sql.POWER_SAMPLES_SQL, ["install_id", "ts"]),
    ("temperature_samples", sql.TEMPERATURE_SAMPLES_SQL, ["install_id", "ts"]),
]


@pytest.mark.parametrize("name,query,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference(spark, sf001, name, query, key):
    got = getattr(jobs, name)(spark, sf001)
    assert_same(got, duck(sf001).sql(query), key=key)


def test_odd_samples(spark, odd):
    got = jobs.temperature_samples(spark, odd)
    assert_same(got, duck(odd).sql(sql.TEMPERATURE_SAMPLES_SQL), key=["install_id", "ts"])
