"""Quality rules for documents: plain counts, and a likelihood ratio of n-grams.

Words and word pairs are hashed to ``BINS`` values.  One multinomial is
counted over documents labelled as good, another over the whole corpus.  The
mean log ratio of a document's n-grams tells whether it reads more like the
good ones.  Half of the labelled documents are kept out of these counts.  The
threshold is the one that best tells good from bad among them while it keeps
nearly all good ones, so every document gets the same, repeatable verdict.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotrope.llm import text_arrays as ta
from heliotrope.session import run_dir, write_table

BINS = 1 << 16
LABELLED = 20_000
KEEP_GOOD = 0.999
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _grams(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash bin and text number of every word and word pair."""
    pairs, at = ta.window_hashes(words, text, 2)
    return (np.concatenate([words, pairs]) >> np.uint64(48)).astype(np.int64), np.concatenate([text, text[at]])


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    good, corpus = np.zeros(BINS, np.int64), np.zeros(BINS, np.int64)
    for batch in batches:
        trusted = np.array([x == 1 for x in batch["teaches"].to_pylist()], bool)
        for lo, hi, data, offsets in ta.slices(batch["text"]):
            starts, ends, text = ta.word_spans(data, offsets)
            grams, text = _grams(ta.word_hashes(data, starts, ends), text)
            corpus += np.bincount(grams, minlength=BINS)
            good += np.bincount(grams[trusted[lo:hi][text]], minlength=BINS)
    some = np.flatnonzero(corpus)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(good[some]), pa.array(corpus[some])], names=["bin", "good", "corpus"])


def _repeated(values: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values stand more than once in their text, and which are not the first."""
    key = ta.mix(values + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    again, more = np.zeros(len(key), bool), np.zeros(len(key), bool)
    again[order[1:]] = same
    more[order[1:]] = same
    more[order[:-1]] |= same
    return more, again


def count_rules(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``COUNTS`` of every text (a row each), its word hashes and their texts."""
    n = len(offsets) - 1
    starts, ends, text = ta.word_spans(data, offsets)
    words = ta.word_hashes(data, starts, ends)

    def per_text(flags: np.ndarray) -> np.ndarray:  # sum of flags by byte
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[offsets[1:]] - total[offsets[:-1]]

    blank = per_text(ta.SPACE[data])
    chars = per_text((data & 0xC0) != 0x80) - blank
    symbols = per_text(_SYMBOL[data])

    lines = np.union1d(np.flatnonzero(data == 10) + 1, offsets[:-1])
    lines = lines[lines < len(data)]
    line_of = np.searchsorted(lines, starts, "right") - 1
    first = np.flatnonzero(np.r_[True, line_of[1:] != line_of[:-1]]) if len(starts) else np.zeros(0, int)
    full = line_of[first]
    stop = np.append(lines[1:], len(data))[full]
    stop = stop - (data[stop - 1] == 10)
    _, again = _repeated(ta.word_hashes(data, lines[full], stop), text[first])
    dup_lines = np.bincount(text[first][again], minlength=n)

    windows, at = ta.window_hashes(words, text, 3)
    more, _ = _repeated(windows, text[at])
    covered = np.zeros(len(words) + 2, bool)
    for k in range(3):
        covered[at[more] + k] = True
    repeat_words = np.bincount(text[covered[:len(words)]], minlength=n)
    return np.stack([np.bincount(text, minlength=n), chars, symbols, dup_lines, repeat_words], 1), words, text


def _score(ratio: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, scores = [np.zeros((0, len(COUNTS)), np.int64)], [np.zeros(0)]
            for lo, hi, data, offsets in ta.slices(batch["text"]):
                rules, words, text = count_rules(data, offsets)
                grams, text = _grams(words, text)
                total = np.bincount(text, ratio[grams], hi - lo)
                scores.append(total / np.maximum(np.bincount(text, minlength=hi - lo), 1))
                counts.append(rules)
            columns = np.concatenate(counts).T
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["quality"], *[pa.array(c, pa.int64()) for c in columns], pa.array(np.concatenate(scores))],
                names=["id", "quality", *COUNTS, "score"])
    return run


def log_ratio(good: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Log of the two multinomials' ratio by bin.  The good counts are smoothed
    with the corpus, so a bin that no good document has isn't ruled out."""
    if not good.sum():
        return np.zeros(len(corpus))
    share = (corpus + 0.5) / (corpus + 0.5).sum()
    weight = len(corpus)
    return np.log((good + weight * share) / (good.sum() + weight)) - np.log(share)


def choose_threshold(scores: np.ndarray, good: np.ndarray, keep_good: float = KEEP_GOOD) -> float:
    """The score that best divides good from bad, of those that keep ``keep_good`` of the good."""
    if good.all() or not good.any():
        return -np.inf
    values = np.sort(scores[good])
    most = values[int((1 - keep_good) * len(values))]
    tries = np.append(np.unique(scores[scores <= most]), most)
    bad = np.sort(scores[~good])
    balance = np.searchsorted(bad, tries) / len(bad) - np.searchsorted(values, tries) / len(values)
    best = tries[balance.argmax()]
    below = scores[scores < best]
    return float((best + below.max()) / 2) if len(below) else float(best)


def rate_quality(texts: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 labelled: int = LABELLED) -> DataFrame:
    """Counts, ``score``, ``base_failed`` and ``kept`` for every row of ``texts``.

    ``labels`` has ``id_col`` and ``quality`` (1 good, 0 bad).  At most
    ``labelled`` of its ids are used, chosen by their hash; corpus counts cover
    all texts.  A null text has no words and fails.  Without labels of both
    kinds the ratio rejects nothing.
    """
    folder = run_dir(texts.sparkSession, "quality")
    chosen = labels.filter(F.col(id_col).isNotNull() & F.col("quality").isNotNull()).groupBy(
        F.col(id_col).cast("long").alias("id")).agg(F.min("quality").cast("int").alias("quality"))
    chosen = write_table(chosen.orderBy(F.xxhash64("id"), "id").limit(labelled), f"{folder}/labelled")
    rows = texts.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen), "id", "left")  # at most ``labelled`` ids
    teaches = F.when(F.xxhash64("id") % 2 == 0, F.col("quality"))
    bins = rows.select(teaches.alias("teaches"), "text").mapInArrow(_count_grams, "bin long, good long, corpus long").groupBy("bin").agg(
        F.sum("good").alias("good"), F.sum("corpus").alias("corpus")).toPandas()
    good, corpus = np.zeros(BINS), np.zeros(BINS)
    good[bins["bin"]], corpus[bins["bin"]] = bins["good"], bins["corpus"]
    calibrates = F.when(F.xxhash64("id") % 2 != 0, F.col("quality"))
    scored = write_table(rows.select("id", calibrates.alias("quality"), "text").mapInArrow(
        _score(log_ratio(good, corpus)), f"id long, quality int, {', '.join(f'{c} long' for c in COUNTS)}, score double"),
        f"{folder}/scored")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    known = scored.filter(F.col("quality").isNotNull() & ~failed).dropDuplicates(["id"]).select("score", "quality").toPandas()
    threshold = choose_threshold(known["score"].to_numpy(), known["quality"].to_numpy() == 1) if len(known) else -np.inf
    return scored.select(F.col("id").alias(id_col), *COUNTS, "score", failed.alias("base_failed"),
                         (~failed & (F.col("score") >= F.lit(threshold))).alias("kept"))
