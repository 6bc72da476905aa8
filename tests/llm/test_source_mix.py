import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from heliotrope.llm import source_mix as sm


def plain_targets(sizes):
    """Share by weight; cap; share the excess again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, left = dict.fromkeys(names, 0.0), float(sum(sizes.values()))
    free = set(names)
    while left > 1e-9 and free:
        share = left / sum(weight[s] for s in free)
        over = {s for s in free if target[s] + share * weight[s] >= 3 * sizes[s]}
        for s in free:
            target[s] += share * weight[s]
        left = sum(target[s] - 3 * sizes[s] for s in over)
        for s in over:
            target[s] = 3.0 * sizes[s]
        free -= over
    return target


def made_up(seed):
    r = random.Random(seed)
    rows = [(i, "w " * r.randrange(0, 60), r.choice(["a", "b", "é", None, "hot", "hot", "hot", "tiny" if i < 20 else "hot"]), 0)
            for i in range(1500)]
    return rows + [(5000, None, "a", 0), (5001, "", "none", 0)] + rows[:30]


@pytest.mark.parametrize("seed", [1, 2])
def test_mix_meets_targets(spark, seed):
    rows = made_up(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, words int")
    planned = sm.plan_mix(docs, shard_words=3000).select(
        "doc_id", "source", "_size", "_source_size", "_target", F.size("_shards").alias("n")).collect()
    assert len(planned) == len(rows)
    sizes = Counter()
    for _, text, source, _ in rows:
        sizes[source] += len(re.findall(r"\S+", text or ""))
    targets, taken = plain_targets(sizes), Counter()
    for r in planned:
        assert r._source_size == sizes[r.source] and math.isclose(r._target, targets[r.source], abs_tol=1e-6)
        assert 0 <= r.n <= 3
        taken[r.source] += r.n * r._size
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 60, (source, taken[source], target)

    mixed = sm.mix_sources(docs, shard_words=3000)
    assert mixed.columns == docs.columns
    out = Counter(r.doc_id for r in mixed.collect())
    expected = Counter()
    for r in planned:
        expected[r.doc_id] += r.n
    assert out == +expected


def test_tree_keeps_exact_quotas(spark):
    quotas = [0, 7, 500, 33, 1200]
    shards = sm.split_quotas(spark.createDataFrame([(quotas,)], "quotas array<long>"), 4).collect()
    assert sorted(r.shard for r in shards) == list(range(16))
    assert [sum(x) for x in zip(*[r.quotas for r in shards])] == quotas
    sizes = [sum(r.quotas) for r in shards]
    assert max(sizes) - min(sizes) <= 2 and min(min(r.quotas) for r in shards) >= 0


def test_hypergeometric_distribution(spark):
    total, marked, drawn, n = 50, 20, 15, 20_000
    draws = spark.range(n).select(sm.hypergeometric(F.lit(marked), F.lit(total), F.lit(drawn), (F.col("id") + 0.5) / n).alias("x"))
    seen = {r.x: r["count"] / n for r in draws.groupBy("x").count().collect()}
    for x in range(16):
        right = math.comb(marked, x) * math.comb(total - marked, drawn - x) / math.comb(total, drawn)
        assert abs(seen.get(x, 0) - right) < 2e-4


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert sm.mix_sources(docs).count() == 0
