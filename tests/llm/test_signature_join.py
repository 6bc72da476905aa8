import random
import re

import numpy as np
import pyarrow as pa
import pytest

from heliotrope.llm import signature_join
from heliotrope.llm.signature_join import jaccard_components, keep_one_per_component


def words_of(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def shingles(text, size):
    words = words_of(text)
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1)))


def brute_force(rows, size, percent):
    """All pairs compared; components by repeated relabelling."""
    sets = [shingles(text, size) for _, text in rows]
    ids = list(range(len(rows)))

    def root(i):
        while ids[i] != i:
            i = ids[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                ids[root(i)] = root(j)
    low = {}
    for i, (doc, _) in enumerate(rows):
        low[root(i)] = min(doc, low.get(root(i), doc))
    return sorted((doc, len(sets[i]), low[root(i)]) for i, (doc, _) in enumerate(rows))


def made_up_rows(seed):
    """Made-up texts: copies, chains of small edits, shared passages, odd rows."""
    r = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    rows, doc = [], 0
    shared = " ".join(r.choices(vocabulary, k=60))
    for _ in range(60):
        words = r.choices(vocabulary, k=r.choice([1, 2, 3, 4, 5, 8, 12, 20, 40, 90, 300]))
        for _ in range(r.choice([1, 1, 2, 3, 12])):
            rows.append((doc, " ".join(words)))
            doc += r.randrange(1, 4)
            if r.random() < 0.8:
                words = list(words)
                for _ in range(r.randrange(1 + len(words) // 40 + (r.random() < 0.3))):
                    words[r.randrange(len(words))] = r.choice(vocabulary)
    rows += [(doc + i, shared + " " + " ".join(r.choices(vocabulary, k=r.choice([0, 2, 5, 30])))) for i in range(25)]
    doc += 50
    rows += [(doc, None), (doc + 1, ""), (doc + 2, " \n\t"), (doc + 3, "A b C"), (doc + 4, "a B c"),
             (doc + 5, "É x y"), (doc + 6, "é x y"), (doc + 7, "a b")]
    return rows


@pytest.mark.parametrize("seed,size,percent", [(1, 3, 90), (2, 5, 80), (3, 1, 90)])
def test_components_equal_brute_force(spark, seed, size, percent):
    rows = made_up_rows(seed)
    docs = spark.createDataFrame([(d, t, "x", 7) for d, t in rows], "doc_id long, text string, set_id string, n int")
    out = jaccard_components(docs, words=size, percent=percent)
    assert sorted(tuple(r) for r in out.select("doc_id", "n_shingles", "component_id").collect()) == brute_force(
        rows, size, percent)


def test_one_row_of_each_component_stays(spark):
    rows = [(1, "a b c d e f g"), (2, "a b c d e f g"), (2, "a b c d e f g"), (3, "other words"), (4, None), (4, None)]
    docs = spark.createDataFrame([(d, t, i) for i, (d, t) in enumerate(rows)], "doc_id long, text string, extra int")
    kept = keep_one_per_component(docs, words=5, percent=80)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect() if r.text) == [(1, "a b c d e f g"), (3, "other words")]
    assert kept.filter("text is null").count() == 2


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_components(docs).count() == 0


def test_short_pair_alone_with_one_common_key(spark):
    words = [f"w66x{i}" for i in range(5)]  # the hashes of the shorter text leave most ranges empty
    rows = [(1, " ".join(words[:4])), (2, " ".join(words))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = jaccard_components(docs, words=1, percent=80).collect()
    assert sorted(map(tuple, out)) == brute_force(rows, 1, 80) == [(1, 4, 1), (2, 5, 1)]


def test_only_sets_that_may_link_move_with_their_shingles():
    r = np.random.default_rng(5)
    pool = r.integers(0, 2 ** 63, 5000).astype(np.uint64)

    def node(number, sets):
        members = [{"set_id": 10 * number + i, "component": 10 * number + i, "shingles": s.tobytes()} for i, s in enumerate(sets)]
        return pa.RecordBatch.from_pylist([{"node": number, "members": members}])

    # Of 1000 shingles, the second node's sets share 900 (81.8% of the union), 840 (72.4%) and none with the first's.
    alike = [np.concatenate([pool[:n], pool[2000 + n:3000]]) for n in (900, 840, 0)]
    one, two = (next(signature_join._sketch([node(k, sets)])) for k, sets in ((1, [pool[:1000]]), (2, alike)))
    odd = [pa.array(batch.select(["ids", "components", "sizes", "odd"]).to_pylist(), pa.struct(
        [("ids", pa.list_(pa.int64())), ("components", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("odd", pa.binary())]))
        for batch in (one, two)]
    pairs = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([2]), *odd], names=["node", "o_node", "odd", "o_odd"])
    found = next(signature_join._near_sets(80)([pairs])).to_pylist()
    assert found == [{"node": 1, "o_node": 2, "use": [10], "o_use": [20], "moved": 8000}]


@pytest.mark.parametrize("sizes", [(1, 1), (5, 4), (16, 17), (300, 250), (1000, 1100)])
def test_odd_bits_never_exceed_the_difference(sizes):
    r = np.random.default_rng(sum(sizes))
    for common in range(0, min(sizes) + 1, 1 + min(sizes) // 7):
        pool = r.integers(0, 2 ** 63, sum(sizes)).astype(np.uint64)
        a, b = pool[:sizes[0]], pool[sizes[0] - common:sizes[0] - common + sizes[1]]
        bits = [signature_join.odd_bits(s) for s in (a, b)]
        words = min(map(len, bits))
        differ = np.bitwise_count(signature_join._folded(bits[0], words) ^ signature_join._folded(bits[1], words)).sum()
        assert differ <= sum(sizes) - 2 * common
