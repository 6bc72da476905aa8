"""The live gate against a row-by-row version of its rule, over random small
deliveries cut into micro-batches in different ways."""

import datetime as dt
import random

import pytest

from heliotrope.functions.calendar import hour_start
from heliotrope.streaming.ingest import STATUS, gate_batch

START = dt.datetime(2021, 5, 1)
SCHEMA = "install_id bigint, ts timestamp_ntz, received_at timestamp_ntz, source_file string, ghi double"


def _deliveries(seed, n=160):
    """Made-up rows in order of arrival: long jumps, late rows, repeats and shared arrival times."""
    rng = random.Random(seed)
    rows, now = [], START
    for i in range(n):
        now += dt.timedelta(minutes=rng.choice([0, 0, 5, 5, 5, 200]))
        ts = now - dt.timedelta(minutes=5 * rng.choice([0, 0, 1, 2, 24, 25, 40]))
        rows.append((rng.choice([1, 1, 1, 2]), ts, now, f"file-{i:04d}", float(i)))
    return rows


def _row_by_row(rows, lateness=dt.timedelta(hours=2)):
    out, seen = {}, set()
    for install, ts, at, file, _ in rows:
        earlier = [t for i, t, a, _, _ in rows if i == install and a < at]
        if earlier and ts < max(earlier) - lateness:
            out[file] = "late"
        else:
            out[file] = "duplicate" if (install, ts) in seen else "kept"
            seen.add((install, ts))
    return out


def _run(spark, rows, cuts, folder):
    got = {}
    edges = [0, *cuts, len(rows)]
    for batch_id, (lo, hi) in enumerate(zip(edges, edges[1:])):
        batch = spark.createDataFrame(rows[lo:hi], SCHEMA)
        gated = gate_batch(batch, batch_id, folder)
        tags = {r["source_file"]: r[STATUS] for r in gated.filter(f"{STATUS} != 'carried'").collect()}
        gated.unpersist()
        # A stop after a batch's work makes the stream run it again.
        again = gate_batch(batch, batch_id, folder)
        assert tags == {r["source_file"]: r[STATUS] for r in again.filter(f"{STATUS} != 'carried'").collect()}
        again.unpersist()
        got |= tags
    return got


@pytest.mark.parametrize("seed,cuts", [(1, []), (1, [40, 41, 90]), (2, [1, 80, 80]), (3, [75, 120])])
def test_gate_equals_row_by_row_rule(spark, tmp_path, seed, cuts):
    rows = _deliveries(seed)
    want = _row_by_row(rows)
    assert set(want.values()) == {"kept", "late", "duplicate"}
    assert _run(spark, rows, cuts, str(tmp_path / "gate")) == want


def test_rows_that_arrive_out_of_order_are_never_kept_twice(spark, tmp_path):
    rows = _deliveries(4)
    shuffled = rows[60:] + rows[:60]
    got = _run(spark, shuffled, [50, 100, 130], str(tmp_path / "gate"))
    kept = [(r[0], r[1]) for r in rows if got[r[3]] == "kept"]
    assert len(kept) == len(set(kept)) > 0


def test_equal_rows_are_kept_once_and_an_empty_batch_changes_nothing(spark, tmp_path):
    row = (1, START, START, "a", None)
    folder = str(tmp_path / "gate")
    for batch_id, (rows, want) in enumerate([([row] * 5, ["duplicate"] * 4 + ["kept"]), ([], []), ([row], ["duplicate"])]):
        gated = gate_batch(spark.createDataFrame(rows, SCHEMA), batch_id, folder)
        assert sorted(r[STATUS] for r in gated.filter(f"{STATUS} != 'carried'").collect()) == want
        gated.unpersist()


def test_hours_ignore_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("select timestamp_ntz'2020-03-08 02:30:00' as ts").select(hour_start().cast("string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row[0] == "2020-03-08 02:00:00"
