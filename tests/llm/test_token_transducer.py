import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from heliotrope.llm import token_transducer as tt

ODD = ["", "a", "it's 'tis don't we'll you're they've I'm he'd 'l 'v 're 'r", "''s '", "x'lx 're's", "é1½²٣ 漢字 😀👍🏽 ΑΣ İI",
       "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>", "a\x00b", "á ́ éa", "aaaaaaaaaaaaaaaaaaaaa", "x" * 5000, "\r\n\t'll", "'r 'v 'l 'r"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_counts_equal_library(path):
    library = Tokenizer.from_file(path)
    r = random.Random(1)
    bits = ["'", "s", "t", "re", "ll", "v", "e", " ", " ", "\n", "1", "!", "é", "漢", "The", "tion", "d", "😀", "ing", "an", "ß", "ción", "-", "<|"]
    texts = ODD + ["".join(r.choices(bits, k=r.randrange(1, 40))) for _ in range(4000)]
    texts += [" ".join("".join(r.choices("etaoinshrdlucmfw", k=r.randrange(1, 14))) for _ in range(200)) for _ in range(50)]
    counted = tt.counter(open(path, encoding="utf-8").read()).counts(texts)
    for text, n, right in zip(texts, counted, library.encode_batch(texts, add_special_tokens=False)):
        assert n == len(right.ids), (text[:80], right.tokens[:40])


def test_chunks_do_not_change_words():
    r = random.Random(2)
    points = tt.code_points("".join(r.choices(["'", "r", "e", "l", "v", "s", "a", " ", "1", "!"], k=5000)) + " ")
    whole = tt.word_spans(points, len(points))
    for chunk in (1, 2, 7, 256):
        assert all(np.array_equal(a, b) for a, b in zip(whole, tt.word_spans(points, chunk)))


def test_rows(spark, path):
    docs = spark.createDataFrame([(1, "Hello é", 0), (1, "Hello é", 0), (None, None, 0), (2, "", 0)], "doc_id long, text string, n_tokens int")
    rows = sorted(tuple(r) for r in tt.count_tokens(docs, path).fillna(-1).collect())
    assert rows == [(-1, 0, 0), (1, 8, 2), (1, 8, 2), (2, 0, 0)]
    assert tt.count_tokens(docs.limit(0), path).count() == 0
