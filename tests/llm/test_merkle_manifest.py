import hashlib
import random

import pytest
from pyspark.sql import functions as F

from heliotrope.llm.merkle_manifest import fold, manifest, row_digest


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves, fanout):
    """Root and, for every leaf, the texts beside its path."""
    proofs = [[] for _ in leaves]
    nodes, owners = list(leaves), [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        up, up_owners = [], []
        for i in range(0, len(nodes), fanout):
            run = nodes[i:i + fanout]
            for k in range(len(run)):
                for leaf in owners[i + k]:
                    proofs[leaf].append(("".join(run[:k]), "".join(run[k + 1:])))
            up.append(h("".join(run)))
            up_owners.append(sum(owners[i:i + fanout], []))
        nodes, owners = up, up_owners
    return nodes[0], proofs


@pytest.mark.parametrize("fanout,part_levels", [(2, 2), (3, 1), (2, 12)])
def test_equals_plain_trees(spark, fanout, part_levels):
    r = random.Random(5)
    rows = [(i, r.choice(["en", "en", "en", None, "é", "z" if i < 9 else "en"]), h(str(i)), "x", "y") for i in range(150)]
    rows += [(500, "alone", h("500"), "x", "y"), (None, "en", h("none"), "x", "y"), *rows[:5]]
    r.shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, tree string, root string")
    out = manifest(table, "leaf", ["doc_id"], "lang", fanout, part_levels)
    found = out.withColumn("folded", fold(F.col("leaf"), F.col("proof"))).collect()

    groups = {}
    for doc, lang, leaf, *_ in rows:
        groups.setdefault(lang, []).append((doc is not None, doc or 0, leaf))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {lang: plain_tree([leaf for *_, leaf in sorted(groups[lang])], fanout) for lang in names}
    root, upper = plain_tree([trees[lang][0] for lang in names], fanout)
    expected = sorted((leaf, trees[lang][0], root, *sum(map(list, proof + upper[i]), []))
                      for i, lang in enumerate(names) for (*_, leaf), proof in zip(sorted(groups[lang]), trees[lang][1]))
    assert sorted((f.leaf, f.subroot, f.root, *sum(map(list, f.proof), [])) for f in found) == expected
    assert all(f.folded == f.root and f.tree == "x" for f in found)


def test_changed_leaf_does_not_verify(spark):
    table = spark.createDataFrame([(i, "en", h(str(i))) for i in range(9)], "doc_id long, lang string, leaf string")
    out = manifest(table, "leaf", ["doc_id"], "lang").withColumn("other", fold(F.lit(h("other")), F.col("proof")))
    assert out.filter("other = root").count() == 0


def test_row_digest(spark):
    row = spark.createDataFrame([(12, None, "é", "")], "a long, b string, c string, d string")
    assert row.select(row_digest(*[F.col(c) for c in "abcd"])).first()[0] == h("2:12-2:é0:")


def test_empty_table(spark):
    assert manifest(spark.createDataFrame([], "doc_id long, lang string, leaf string"), "leaf", ["doc_id"], "lang").count() == 0
