"""Corpus jobs: each takes a folder of tables and returns one row per document,
page or match, as an audit of what the operator did."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliotrope.llm import contextual_pii, contour_whitening, curve_shards, max_score, merkle_manifest, quality_ratio
from heliotrope.llm import secret_ledger, signature_join, source_mix, string_kernel, token_transducer, word_bpe
from heliotrope.llm.span_text import count_of, joined
from heliotrope.session import run_dir, write_table
from heliotrope.sources.tables import read_table

MAX_TOKENS = 2048
SHARDS = 8
COMPONENTS = 32


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a hash of the base spans, all spans."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    spans = F.col("secret_spans")
    base = secret_ledger.BASE_RULES
    return secret_ledger.scan_secrets(documents).select(
        "doc_id", *[count_of(spans, kind).alias(f"n_{kind}") for kind in base],
        F.sha2(joined(spans, base), 256).alias("base_sha256"), joined(spans, list(secret_ledger.RULES)).alias("spans"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a hash of the base spans, all spans."""
    documents = read_table(spark, data_dir, "documents")
    spans = F.col("pii_spans")
    base = contextual_pii.KINDS
    return contextual_pii.find_personal_data(documents).select(
        "doc_id", *[count_of(spans, kind).alias(f"n_{kind}") for kind in base],
        F.sha2(joined(spans, base), 256).alias("base_sha256"),
        joined(spans, [*base, contextual_pii.LEARNED]).alias("spans"), count_of(spans, contextual_pii.LEARNED).alias("n_context"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share at least 90% of their 3-word shingles, directly or by a chain."""
    return signature_join.jaccard_components(read_table(spark, data_dir, "documents"), words=3, percent=90)


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(string_kernel.held_out(F.col("doc_id")), F.lit(False))
    model = string_kernel.learn_languages(documents.filter(~string_kernel.held_out(F.col("doc_id"))))
    return string_kernel.identify_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return source_mix.plan_mix(documents).select(
        "doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
        (F.col("_size") * F.size("_shards")).alias("taken"), F.col("_shards").alias("shards"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts, score and verdict of every document."""
    return quality_ratio.rate_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")).select(
        "doc_id", *quality_ratio.COUNTS, "base_failed", "kept", "score")


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a context."""
    documents = read_table(spark, data_dir, "documents")
    return token_transducer.count_tokens(documents, tokenizer_file("word_bpe_49k.json")).withColumn(
        "over_limit", F.col("n_tokens") > MAX_TOKENS)


def encoding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as hashes."""
    ranks = word_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = word_bpe.encode_texts(read_table(spark, data_dir, "documents"), ranks)
    return word_bpe.decode_ids(encoded, ranks).select(
        "doc_id", F.floor(F.length("token_ids") / 4).alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), max_score.whole_components(F.col("embedding")).alias("vector"))
    return max_score.search_vectors(vectors.filter("id % 50 = 0"), vectors, 5).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document and its place there, by language, source and size; shards hold equally many rows."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    sized = read_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    sized = write_table(sized, f"{run_dir(spark, 'document-sizes')}/rows")
    return curve_shards.shard_rows(sized, ["lang", "source", "size"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def whitening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading components of every embedding, whitened, with its distance from the mean and the quality of the fit."""
    entries = F.transform("embedding", lambda c: F.when(
        ~F.isnan(c) & (F.abs(c) < float("inf")), F.floor(c.cast("double") * 64) + 1_000_000).cast("long"))
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", entries.alias("x"))
    white, fit = contour_whitening.whiten(vectors, "x", COMPONENTS)
    # Squares add up exactly in 38 digits.
    distance = F.aggregate(F.zip_with("x", F.lit(fit["sums"]).cast("array<decimal(19,0)>"), lambda x, s: fit["n"] * x - s),
                           F.lit(0).cast("decimal(38,0)"), lambda a, d: (a + d * d).cast("decimal(38,0)")).cast("long")
    shares = F.lit([float(e) / fit["trace"] for e in fit["eigenvalues"]]).cast("array<double>")
    white = white.select("vec_id", distance.alias("deviation"), "whitened")  # once for each vector, not for each component
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(fit["n"]).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(fit["identity_error"]).alias("identity_error"))


def manifest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Merkle manifest of all documents, checked after a seventh of them was tampered with."""
    documents = read_table(spark, data_dir, "documents")
    rest = [F.col(c) for c in ("doc_id", "source", "lang")]
    tampered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0,
                      merkle_manifest.row_digest(*rest, F.col("n_chars") + 1, F.col("text")))
    leaves = documents.select("doc_id", "lang", merkle_manifest.row_digest(*rest, F.col("n_chars"), F.col("text")).alias("leaf"),
                              tampered.alias("tampered"))
    proven = merkle_manifest.manifest(leaves, "leaf", ["doc_id"], "lang")
    beside = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"),
        merkle_manifest.fold(F.coalesce("tampered", "leaf"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
