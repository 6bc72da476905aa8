import random
import re
from collections import Counter

import numpy as np

from heliotrope.llm import text_arrays as ta
from heliotrope.llm.quality_ratio import count_rules, rate_quality


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    hit = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i:i + 3])] > 1}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit)]


def test_counts_equal_plain_ones():
    import pyarrow as pa

    r = random.Random(2)
    texts = ["".join(r.choices(["a", "b", "é", "𝒳", " ", "\n", "\t", "#", "|", "\r", " a b", "\n\n"], k=r.randrange(60))) for _ in range(2000)]
    texts += ["", "\n", "a", "a\na", "a\na\n", " \n \n", "a b c a b c"]
    done = 0
    for lo, hi, data, offsets in ta.slices(pa.array(texts)):
        assert count_rules(data, offsets)[0].tolist() == [plain(t) for t in texts[lo:hi]]
        done += hi - lo
    assert done == len(texts)


def test_ratio_tells_held_out_documents(spark):
    r = random.Random(3)
    good, bad = [f"fine{i}" for i in range(300)], [f"junk{i}" for i in range(300)]
    rows, labels = [], []
    for i in range(400):
        own, other = (good, bad) if i % 4 else (bad, good)
        rows.append((i, " ".join(r.choices(own, k=70) + r.choices(other, k=10)), "x"))
        if i < 200:
            labels.append((i, int(i % 4 > 0), i))
    rows += [(1000, None, "x"), (1001, "", "x"), (None, "few words", "x"), (1002, "same three words " * 40, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    labels = spark.createDataFrame(labels + [(None, 1, 0), (5000, None, 0)], "doc_id long, quality int, score int")
    out = rate_quality(docs, labels).collect()
    assert len(out) == len(rows)
    verdict = {x.doc_id: x.kept for x in out}
    assert np.mean([verdict[i] == (i % 4 > 0) for i in range(200, 400)]) > 0.97
    assert not any(verdict[i] for i in (None, 1000, 1001, 1002))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert rate_quality(docs, labels).count() == 0
    assert rate_quality(spark.createDataFrame([(1, "word " + " ".join(map(str, range(60))))], docs.schema), labels).first().kept
