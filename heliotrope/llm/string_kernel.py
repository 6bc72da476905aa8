"""Language identification with a string kernel.

The kernel of two texts is the number of byte n-grams (n from 1 to 4, any
case) present in both, over the geometric mean of the numbers in each.
N-grams are hashed to ``BINS`` values.  Landmark texts give a Nyström
approximation of the kernel's feature space, in which one ridge regression for
each language separates it from the rest.  A text's kernel values against all
landmarks are linear in its presence vector, so landmarks and regressions fold
into one matrix of ``BINS`` x languages, and whole blocks of texts are scored
by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliotrope.llm.text_arrays import SLICE_BYTES, slices

BINS = 1 << 15
ORDERS = 4
BLOCK_TEXTS = 128
TRAIN_TEXTS = 4000
LANDMARKS = 400
RIDGE = 1e-3
LOSE = 0.002
FEW_TEXTS = 50
UNDETERMINED = "und"
_STEP = np.uint32(0x01000193)
_SPREAD = np.uint32(0x9E3779B1)


def presence(texts: pa.Array) -> Iterator[np.ndarray]:
    """Blocks of rows of 0 and 1: which hashed n-grams each whole text has."""
    texts = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    for lo, hi, data, offsets in slices(texts):
        for a in range(0, hi - lo, BLOCK_TEXTS):
            cuts = offsets[a:min(a + BLOCK_TEXTS, hi - lo) + 1]
            values, cuts = data[cuts[0]:cuts[-1]], cuts - cuts[0]
            n = len(cuts) - 1
            seen = np.zeros(n * BINS + 1, bool)  # the last place takes n-grams that span two texts
            row = np.repeat(np.arange(n, dtype=np.int64) * BINS, np.diff(cuts)) if n > 1 else np.zeros(1, np.int64)
            for start in range(0, len(values), SLICE_BYTES):  # only a long text, alone in its block, takes several turns
                part = values[start:start + SLICE_BYTES + ORDERS - 1].astype(np.uint32)
                gram = np.zeros(len(part), np.uint32)
                for order in range(1, min(ORDERS, len(part)) + 1):
                    m = len(part) - order + 1
                    gram = gram[:m] * _STEP + part[order - 1:] + np.uint32(1)
                    at = (row[:m] if n > 1 else row) + (gram * _SPREAD >> np.uint32(17)).astype(np.int64)
                    if n > 1:
                        across = (cuts[1:, None] - np.arange(1, order)).ravel()
                        at[across[(across >= 0) & (across < m)]] = n * BINS
                    seen[at] = True
            yield seen[:-1].reshape(n, BINS)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # BINS x languages

    def scores(self, block: np.ndarray) -> np.ndarray:
        size = np.sqrt(np.maximum(block.sum(1), 1))
        return block.astype(np.float32) @ self.weights / size[:, None].astype(np.float32)


def _unit_rows(packed: np.ndarray) -> np.ndarray:
    """Presence vectors from their bits, scaled to length 1."""
    rows = np.unpackbits(packed, axis=1).astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(1), 1))[:, None]


def fit_kernel(packed: np.ndarray, labels: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """One-versus-rest kernel ridge regression over Nyström features.

    ``packed`` has the presence bits of a text in each row.  Landmarks are the
    first rows, in turns over the languages, so that a rare one has its share."""
    languages = sorted(set(labels))
    kind = np.array([languages.index(x) for x in labels])
    turn = np.zeros(len(kind), np.int64)
    for k in range(len(languages)):
        turn[kind == k] = np.arange((kind == k).sum())
    chosen = _unit_rows(packed[np.argsort(turn, kind="stable")[:landmarks]])
    value, vector = np.linalg.eigh((chosen @ chosen.T).astype(np.float64))
    good = value > 1e-6 * value.max()
    root = vector[:, good] / np.sqrt(value[good])
    kernel = [_unit_rows(packed[i:i + BLOCK_TEXTS]) @ chosen.T for i in range(0, len(packed), BLOCK_TEXTS)]
    z = np.concatenate(kernel).astype(np.float64) @ root
    share = np.bincount(kind) / len(kind)
    balance = 1 / share[kind]  # each language weighs the same
    target = (kind[:, None] == np.arange(len(languages))).astype(np.float64)
    left = z.T @ (z * balance[:, None]) + ridge * len(z) * np.eye(z.shape[1])
    ridge_fit = np.linalg.solve(left, z.T @ (target * balance[:, None]))
    return LanguageModel(languages, chosen.T @ (root @ ridge_fit).astype(np.float32))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for block in presence(batch["text"]):
            n = len(block)
            yield pa.RecordBatch.from_arrays(
                [batch["pick"].slice(done, n), batch["lang"].slice(done, n),
                 pa.array([row.tobytes() for row in np.packbits(block, axis=1)], pa.binary())],
                names=["pick", "lang", "grams"])
            done += n


def learn_languages(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text",
                    train_texts: int = TRAIN_TEXTS, **fit) -> LanguageModel | None:
    """Fit on about ``train_texts`` labelled texts, drawn evenly over languages.

    Which texts are drawn depends only on their content, and copies count once.  The driver gets
    their n-gram presence (4 KB each), never texts.  None without any text.
    """
    rows = labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).withColumn("pick", F.xxhash64("text", "lang"))
    counts = {r["lang"]: r["count"] for r in rows.select("lang", "pick").distinct().groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.lit(0.0)
    for lang, count in counts.items():
        share = F.when(F.col("lang") == lang, min(1.0, train_texts / len(counts) / count)).otherwise(share)
    drawn = rows.filter(F.pmod("pick", F.lit(1 << 30)) < share * (1 << 30))
    sample = drawn.mapInArrow(_packed, "pick long, lang string, grams binary").dropDuplicates(["pick", "lang"]).orderBy(
        "pick", "lang").limit(2 * train_texts).collect()
    if not sample:
        return None
    grams = np.frombuffer(b"".join(r.grams for r in sample), np.uint8).reshape(len(sample), BINS // 8)
    return fit_kernel(grams, [r.lang for r in sample], **fit)


def _has_letters(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts.fill_null(""), r"\p{L}")


def _predict(model: LanguageModel | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].fill_null("")
            readable = _has_letters(texts).to_numpy(zero_copy_only=False)
            best, score = np.zeros(len(texts), int), np.zeros(len(texts))
            if model:
                scores = np.concatenate([model.scores(block) for block in presence(texts)] or [np.zeros((0, 1))])
                best = scores.argmax(1) if len(scores) else best
                score = np.clip(scores.max(1, initial=0), 0, 1)
            lang = [model.languages[k] if model and ok else UNDETERMINED for k, ok in zip(best, readable)]
            rest = [batch.column(i) for i, name in enumerate(batch.schema.names) if name != "text"]
            names = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays(
                [*rest, pa.array(lang, pa.string()), pa.array(np.where(readable, score, 0.0), pa.float64())],
                names=[*names, "lang_pred", "score"])
    return run


def identify_languages(texts: DataFrame, model: LanguageModel | None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """(``id_col``, lang_pred, score) for every row; only the text is looked at.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text without a model.
    """
    kind = dict(texts.dtypes)[id_col]
    return texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _predict(model), f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def held_out(key: Column) -> Column:
    """True for the fifth of the keys, such as ids or texts, that is never learned from, null for a null key."""
    return F.crc32(key.cast("string")) % 5 == 0


def least_scores(labelled: DataFrame, model: LanguageModel | None, lose: float = LOSE, text_col: str = "text") -> dict[str, float]:
    """For each language found in ``labelled``, the score that all but a share ``lose`` of its texts reach.

    The texts must not be among those that ``model`` learned from, whose scores are higher.
    Fewer than ``FEW_TEXTS`` say little about the others, so half of their lowest score is enough.
    """
    if model is None:
        return {}
    found = identify_languages(labelled.select(F.lit(0).alias("id"), F.col(text_col).alias("text")), model, "id")
    rows = found.filter(F.col("lang_pred") != UNDETERMINED).groupBy("lang_pred").agg(
        F.count("*").alias("n"), F.min("score").alias("low"), F.percentile_approx("score", lose, 10_000).alias("least")).collect()
    return {r["lang_pred"]: r["least"] if r["n"] >= FEW_TEXTS else r["low"] / 2 for r in rows}


def keep_readable(texts: DataFrame, model: LanguageModel | None, least: dict[str, float] | None = None,
                  text_col: str = "text") -> DataFrame:
    """Rows of ``texts`` in a language the model knows, by the ``least`` score of each; columns stay.

    A language without a least score takes every text with letters, as does a missing model.
    """
    schema = texts.schema

    def run(batches):
        for batch in batches:
            text = batch.column(batch.schema.get_field_index(text_col))
            if model is None:
                yield batch.filter(_has_letters(text))
                continue
            only = pa.RecordBatch.from_arrays([text], names=["text"])
            for said in _predict(model)([only]):
                need = pa.array([(least or {}).get(lang, 0.0) for lang in said["lang_pred"].to_pylist()], pa.float64())
                yield batch.filter(pc.and_(pc.not_equal(said["lang_pred"], UNDETERMINED),
                                           pc.greater_equal(said["score"], need)))

    return texts.mapInArrow(run, schema)
