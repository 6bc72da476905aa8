"""From raw documents to token ids: keep readable texts, drop near copies,
remove secrets, mix the sources to their weights, encode.

Every stage takes (spark, docs, data_dir) and returns a table; all but the last
return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliotrope.llm import secret_ledger, signature_join, source_mix, string_kernel, word_bpe
from heliotrope.llm.jobs import tokenizer_file
from heliotrope.session import run_dir, write_table


def readable(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with text in one of the languages of the labelled ones; without labels, all with letters."""
    labelled, held_out = docs.filter("lang is not null"), string_kernel.held_out(F.col("text"))
    model = string_kernel.learn_languages(labelled.filter(~held_out))
    return string_kernel.keep_readable(docs, model, string_kernel.least_scores(labelled.filter(held_out), model))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its 5-word shingles."""
    return signature_join.keep_one_per_component(docs, words=5, percent=80)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    scanned = secret_ledger.scan_secrets(docs)
    clean = secret_ledger.redact(F.col("text"), F.col("secret_spans"))
    length = F.when(F.size("secret_spans") > 0, F.length(clean)).otherwise(F.col("n_chars"))
    return scanned.withColumns({"text": clean, "n_chars": length.cast(docs.schema["n_chars"].dataType)}).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, shuffled in shards."""
    return source_mix.mix_sources(docs)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian 32-bit numbers, and a hash of the text they decode to."""
    ranks = word_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    return word_bpe.decode_ids(word_bpe.encode_texts(docs, ranks), ranks).withColumns({
        "n_tokens": F.floor(F.length("token_ids") / 4), "decoded_sha256": F.sha2("decoded", 256)}).drop("decoded")


STAGES = [
    ("language ID", readable),
    ("n-gram Jaccard join", without_near_copies),
    ("secret scans", without_secrets),
    ("mixing sources to target weights", mixed),
    ("byte-level BPE encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read again."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, data_dir), f"{folder}/stage-{number}")
    return docs
