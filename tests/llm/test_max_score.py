import random

import numpy as np

from pyspark.sql import functions as F

from heliotrope.llm import max_score


def brute_force(queries, candidates, k):
    out = []
    for q, a in queries:
        scores = sorted((-sum(x * y for x, y in zip(a, b)), c) for c, b in candidates if c != q)[:k]
        out += [(q, i + 1, c, -s) for i, (s, c) in enumerate(scores)]
    return sorted(out)


def test_equals_brute_force(spark):
    r = random.Random(7)
    rows = [(i, [int(r.gauss(0, 40) * (1 + 5 * (d % 7 == 0))) for d in range(24)]) for i in range(600)]
    rows += [(600 + i, list(rows[i][1])) for i in range(60)] + [(700, []), (701, [3] * 5), (702, [0] * 24), (703, [10**7] * 24)]
    frame = spark.createDataFrame([(*x, 0) for x in rows], "id long, vector array<long>, score int")
    queries = [x for x in rows if x[0] % 50 == 0]
    for k in (1, 5):
        out = max_score.search_vectors(frame.filter("id % 50 = 0"), frame, k)
        assert sorted(tuple(x) for x in out.collect()) == brute_force(queries, rows, k)


def test_components_and_odd_rows(spark):
    rows = [(0, [0.5, -0.001]), (1, [1.0, 1.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (None, [1.0, 1.0])]
    frame = spark.createDataFrame(rows, "id long, v array<float>").select("id", max_score.whole_components(F.col("v")).alias("vector"))
    assert frame.filter("id = 0").first().vector == [128, -1]
    assert [tuple(x) for x in max_score.search_vectors(frame, frame).orderBy("query_id").collect()] == [
        (0, 1, 1, 128 * 256 - 256), (1, 1, 0, 128 * 256 - 256)]
    empty = frame.filter("false")
    assert max_score.search_vectors(empty, frame).count() == max_score.search_vectors(frame, empty).count() == 0


def test_pruned_search_in_a_shard():
    r = np.random.default_rng(1)
    for kind in (np.int64, np.float64):
        vectors = np.round(r.normal(0, 30, (6000, 20)) * (1 + 9 * (np.arange(20) % 5 == 0))).astype(kind)
        vectors[3000:3200] = vectors[:200]
        ids = r.permutation(6000).astype(np.int64)
        for i in range(0, 6000, 300):
            scores = vectors @ vectors[i]
            right = [j for j in np.lexsort((ids, -scores)) if j != i][:5]
            got, best = max_score.best_in_shard(vectors[i], ids[i], ids, vectors.T.copy(), vectors.min(0), vectors.max(0), 5)
            assert got.tolist() == ids[right].tolist() and best.tolist() == scores[right].tolist()


def test_queries_reach_the_shards_in_turns_of_bounded_size(spark, monkeypatch):
    for parts, size in ((1, 0), (7, 100), (40, 50 * max_score.TURN_BYTES), (300, 7 * max_score.TURN_BYTES)):
        turns = max_score.turns(parts, size)
        assert [i for turn in turns for i in turn] == list(range(parts))
        assert max(map(len, turns)) <= max(1, parts * max_score.TURN_BYTES / max(size, 1))
    monkeypatch.setattr(max_score, "QUERY_VECTORS", 16)
    monkeypatch.setattr(max_score, "TURN_BYTES", 2000)
    rows = [(i, [i % 7, -i % 11, i % 5]) for i in range(300)]
    frame = spark.createDataFrame(rows, "id long, vector array<long>")
    out = max_score.search_vectors(frame.filter("id % 3 = 0"), frame, 4)
    assert sorted(tuple(x) for x in out.collect()) == brute_force([x for x in rows if x[0] % 3 == 0], rows, 4)
