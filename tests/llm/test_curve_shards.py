import itertools
import random

import pytest
from pyspark.sql import functions as F

from heliotrope.llm.curve_shards import cells_of, curve_index, shard_rows, write_shards


@pytest.mark.parametrize("columns,bits", [(1, 4), (2, 4), (3, 2), (4, 2)])
def test_curve_visits_every_cell_once_by_single_steps(spark, columns, bits):
    points = list(itertools.product(range(1 << bits), repeat=columns))
    cells = spark.createDataFrame(points, ", ".join(f"c{i} int" for i in range(columns)))
    rows = cells.select("*", curve_index([F.col(c) for c in cells.columns], bits).alias("at")).collect()
    path = [tuple(r)[:-1] for r in sorted(rows, key=lambda r: r["at"])]
    assert sorted(r["at"] for r in rows) == list(range(len(points)))
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(path, path[1:]))


def test_cells_hold_equal_shares_and_keep_the_order(spark):
    rows = spark.range(1024).select(F.col("id").alias("n"), F.format_string("site/%05d", "id").alias("s"))
    cells = cells_of(rows, ["n", "s"], 3)
    found = rows.select("n", cells[0].alias("a"), cells[1].alias("b")).orderBy("n").collect()
    assert [r.a for r in found] == sorted(r.a for r in found) and {r.a for r in found} == set(range(8))
    assert all(abs(sum(r.b == c for r in found) - 128) < 5 for c in range(8)) and [r.b for r in found] == sorted(r.b for r in found)


def made_up(seed=3):
    """Made-up rows: one hot source, ties, repeated rows, nulls and clashing column names."""
    r = random.Random(seed)
    rows = [(i, r.choice(["hot", "hot", "a", "é", None]), r.choice([0, 5, r.randrange(10_000), None]), "x", 9, 1) for i in range(997)]
    return rows + rows[:40]


SCHEMA = "doc_id long, source string, size long, curve string, shard int, place int"


def test_shards_hold_equal_numbers_of_rows(spark):
    rows = made_up()
    dealt = shard_rows(spark.createDataFrame(rows, SCHEMA), ["source", "size"], 8)
    assert sorted(dealt.columns) == sorted(["doc_id", "source", "size", "curve", "place", "shard", "slot"])
    out = dealt.collect()
    assert sorted((r.doc_id, str(r.source), r.size or 0) for r in out) == sorted((d, str(s), n or 0) for d, s, n, *_ in rows)
    slots = [sorted(r.slot for r in out if r.shard == s) for s in range(8)]
    assert all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    again = shard_rows(spark.createDataFrame(rows, SCHEMA).repartition(5), ["source", "size"], 8).collect()
    assert sorted(map(str, again)) == sorted(map(str, out))


def test_shards_of_equal_weight(spark):
    rows = made_up()
    out = shard_rows(spark.createDataFrame(rows, SCHEMA), ["source", "size"], 8, weight="size").collect()
    sums = [sum(r.size or 0 for r in out if r.shard == s) for s in range(8)]
    assert len(out) == len(rows) and max(abs(s - sum(sums) / 8) for s in sums) <= 10_000


def test_files_are_pruned_by_either_column(spark, tmp_path):
    rows = spark.range(64 * 64).select((F.col("id") % 64).alias("a"), F.floor(F.col("id") / 64).alias("b"))
    write_shards(rows, str(tmp_path / "shards"), ["a", "b"], 16)
    boxes = spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").agg(*[f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in "ab"])
    for c in "ab":
        hit = boxes.filter((F.col(f"min_{c}") <= 5) & (F.col(f"max_{c}") >= 5)).count()
        assert hit <= 6  # of 16; sorted by the other column alone, all would have to be read


def test_empty_table_and_one_row(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert shard_rows(empty, ["source", "size"], 8).count() == 0
    one = shard_rows(spark.createDataFrame([(1, None, None, None, None, None)], SCHEMA), ["source", "size"], 8).first()
    assert one.slot == 0 and 0 <= one.shard < 8
