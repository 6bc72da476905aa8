import os
import random

import numpy as np
import pytest
import regex
import tiktoken

from heliotrope.llm import word_bpe

ODD = ["", None, " ", "  ", "\n", "a", " a", "  a", "a  ", "\n\na", "it's 'tis 'S don't we'll you're they've I'm he'd", "''s", "x'lx 'l 're's",
       " x  y", "é1½²٣ 漢字 😀👍🏽", "<|endoftext|>", "a\x00b", "\r\n\t'll", "'", "'r", " 's", "\n's", "!!'s"]


def random_texts(n):
    r = random.Random(3)
    bits = ["'", "s", "t", "re", "ll", "l", " ", "  ", "\n", "\t", " ", "1", "٣", "!", "é", "漢", "The", "tion", "'ve", "d", "😀", "́"]
    return ["".join(r.choices(bits, k=r.randrange(1, 40))) for _ in range(n)]


def test_words_equal_pattern():
    pattern = regex.compile(word_bpe.SPLIT_PATTERN)
    for text in [t for t in ODD if t] + random_texts(5000):
        assert word_bpe.split_words(text) == pattern.findall(text), repr(text)


@pytest.mark.parametrize("block_chars", [50, 1 << 20])
def test_round_trip_and_library(spark, block_chars):
    ranks = word_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=word_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ODD + random_texts(300) + ["word " * 20_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(0, "", "x"), (None, "no id", "x")], "doc_id long, text string, block string")
    rows = word_bpe.decode_ids(word_bpe.encode_texts(docs, ranks, block_chars=block_chars), ranks).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        text = "no id" if r.doc_id is None else texts[r.doc_id] or ""
        assert np.frombuffer(bytes(r.token_ids), "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(r.decoded).decode() == text


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert word_bpe.encode_texts(docs, {bytes([i]): i for i in range(256)}).count() == 0
