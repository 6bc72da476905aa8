import base64
import hashlib
import random

import corpus_pipeline


def test_readable_drops_unknown_languages_and_needs_no_labels(spark):
    r = random.Random(2)
    # Made-up languages; no document of the third has a label.
    sounds = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ver", "ö"], None: ["eau", "ou", "tion", "é"]}
    rows = [(i, " ".join("".join(r.choices(sounds[lang], k=3)) for _ in range(20)), lang)
            for i in range(600) for lang in [r.choice(list(sounds))]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.readable(spark, docs, "")
    assert kept.filter("lang is not null").count() >= 0.98 * docs.filter("lang is not null").count()
    assert kept.filter("lang is null").count() < 0.1 * docs.filter("lang is null").count()
    unlabelled = docs.selectExpr("doc_id", "text", "cast(null as string) as lang")
    assert corpus_pipeline.readable(spark, unlabelled, "").count() == 600


def test_encoded_ids_decode_to_the_text(spark, tmp_path, monkeypatch):
    lines = [base64.b64encode(bytes([i])) + b" %d\n" % i for i in range(256)]
    (tmp_path / "byte_bpe_50k.tiktoken").write_bytes(b"".join(lines))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    docs = spark.createDataFrame([(1, "añb c"), (2, "")], "doc_id long, text string")
    out = {r.doc_id: r for r in corpus_pipeline.encoded(spark, docs, "").collect()}
    assert out[1].n_tokens == 6
    assert {i: r.decoded_sha256 for i, r in out.items()} == {
        i: hashlib.sha256(text.encode()).hexdigest() for i, text in ((1, "añb c"), (2, ""))}
