import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from heliotrope.llm import string_kernel as sk


def made_up(n, seed=1):
    r = random.Random(seed)
    sounds = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ver", "ö"], "cc": ["eau", "ou", "tion", "é"]}
    return [(i, " ".join("".join(r.choices(sounds[lang], k=3)) for _ in range(r.randrange(3, 30))), lang)
            for i in range(n) for lang in [r.choice(list(sounds))]]


def test_held_out_accuracy_and_odd_rows(spark):
    rows = made_up(600) + [(900, None, "aa"), (901, "", "aa"), (902, "12 !?", "bb"), (None, "kato mi", None)]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, lang string, score double")
    model = sk.learn_languages(docs.filter(~sk.held_out(F.col("doc_id"))), train_texts=300, landmarks=60)
    out = {r.doc_id: r for r in sk.identify_languages(docs, model).collect()}
    assert len(out) == len(rows)
    truth = {i: lang for i, _, lang in rows[:600]}
    assert np.mean([out[i].lang_pred == lang for i, lang in truth.items()]) > 0.98
    assert all(0 <= r.score <= 1 for r in out.values())
    assert [out[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    kept = sk.keep_readable(docs, model)
    assert kept.columns == docs.columns and kept.count() == 601


def test_presence_of_a_text_ignores_its_neighbours(monkeypatch):
    texts = [t for _, t, _ in made_up(300, 4)] + ["", "a", "é" * 5000, None]
    together = np.concatenate(list(sk.presence(pa.array(texts))))
    alone = np.concatenate([block for t in texts for block in sk.presence(pa.array([t], pa.string()))])
    assert (together == alone).all()
    long = pa.array([" ".join(texts[:300])])
    whole = next(sk.presence(long))
    monkeypatch.setattr(sk, "SLICE_BYTES", 1000)
    assert (next(sk.presence(long)) == whole).all()


def test_no_labels(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = sk.learn_languages(empty)
    assert model is None and sk.identify_languages(empty, None).count() == 0
    one = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    assert sk.identify_languages(one, None).first()[1:] == ("und", 0.0)


def test_keeps_only_learned_languages(spark):
    docs = spark.createDataFrame(made_up(1500, 3), "doc_id long, text string, lang string")
    known, held_out = docs.filter("lang != 'cc'"), sk.held_out(F.col("text"))
    model = sk.learn_languages(known.filter(~held_out), train_texts=300, landmarks=60)
    kept = sk.keep_readable(docs, model, sk.least_scores(known.filter(held_out), model))
    share = {r.lang: r.n / r.of for r in docs.groupBy("lang").agg(F.count("*").alias("of")).join(
        kept.groupBy("lang").agg(F.count("*").alias("n")), "lang", "left").fillna(0).collect()}
    assert share["aa"] > 0.98 and share["bb"] > 0.98 and share["cc"] < 0.1
    # Made-up noise with a single letter.
    noise = spark.createDataFrame([(1, "%% 12 #3 a 99 !! 4" * 3)], "doc_id long, text string")
    assert sk.keep_readable(noise, model, sk.least_scores(known.filter(held_out), model)).count() == 0


def test_copies_of_a_text_do_not_crowd_out_a_language(spark):
    pick = F.xxhash64("text", F.lit("aa"))
    texts = spark.range(50_000).select(F.concat(F.lit("kato miru "), F.col("id")).alias("text")).withColumn("pick", pick)
    copied = texts.filter(F.pmod("pick", F.lit(1 << 30)) < (1 << 30) // 200).orderBy("pick").first().text  # drawn, and first
    rows = [(copied, "aa")] * 3000 + [(f"schung {i}", "bb") for i in range(30)]
    model = sk.learn_languages(spark.createDataFrame(rows, "text string, lang string"), train_texts=60)
    assert model.languages == ["aa", "bb"]


def test_without_a_model_all_texts_with_letters_stay(spark):
    docs = spark.createDataFrame([(1, "text"), (2, "12 !?"), (3, None), (4, "é")], "doc_id long, text string")
    assert sorted(r.doc_id for r in sk.keep_readable(docs, None).collect()) == [1, 4]
