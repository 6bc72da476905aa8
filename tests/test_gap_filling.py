"""Gap filling and repeats: results over many small buckets, and how often readings are shuffled."""

import random
import re
from datetime import datetime, timedelta

from heliotrope import config
from heliotrope.operators.interpolate import interpolate_linear
from heliotrope.plans.cleaning import clean_readings
from heliotrope.sources.tables import READINGS_SCHEMA


def _filled(cells, i, limit):
    before = [k for k in range(i, -1, -1) if cells[k] is not None][:1]
    after = [k for k in range(i, len(cells)) if cells[k] is not None][:1]
    near = [k for k in before + after if abs(k - i) <= limit]
    if cells[i] is not None or not near:
        return cells[i]
    if before and after:
        p, n = before[0], after[0]
        return cells[p] + (cells[n] - cells[p]) * (i - p) / (n - p)
    return cells[near[0]]


def test_gaps_are_filled_across_buckets(spark):
    draw = random.Random(5)
    series = {k: [[draw.uniform(-5, 5) if draw.random() < share else None for _ in range(90)] for share in (0.05, 0.4, 0)] for k in (1, 2)}
    rows = [(k, i, i // 7, *[cells[i] for cells in columns]) for k, columns in series.items() for i in range(90)]
    df = spark.createDataFrame(rows, "k long, pos long, gb long, a double, b double, c double")
    got = {(r.k, r.pos): (r.a, r.b, r.c) for r in interpolate_linear(df, ["a", "b", "c"], ["k"], limit=3).collect()}
    assert got == {(k, i): tuple(_filled(cells, i, 3) for cells in columns) for k, columns in series.items() for i in range(90)}


def test_readings_are_shuffled_once(spark, tmp_path):
    start = datetime(2019, 5, 1, 6)
    rows = [dict(install_id=k, site_id=1, ts=start + timedelta(minutes=5 * i), received_at=start + timedelta(days=1, minutes=copy), source_file="a",
                 **{c: float(i + copy) for c in config.RAW_MEASURES}) for k in (1, 2) for i in range(100) if i % 9 for copy in (0, 1)]
    spark.createDataFrame(rows, READINGS_SCHEMA).write.parquet(f"{tmp_path}/readings")
    clean = clean_readings(spark.read.parquet(f"{tmp_path}/readings"))
    got = clean.collect()
    assert len(got) == 2 * 98 and all(r.ghi == (r.ts - start).seconds / 300 + 1 for r in got)
    # Repeats are dropped where the readings lie by grid bucket, so none are moved by time first.
    plan = clean._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    moves = re.findall(r"[+:]- Exchange hashpartitioning\((install_id[^)]*)\)", plan)
    assert moves and not [by for by in moves if "ts#" in by]
