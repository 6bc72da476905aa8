"""Personal data in texts: known formats, and identifiers learned from context.

Emails, IP addresses, card and phone numbers are found by their format.  They
are the seeds of a bootstrap: the labels that stand before them ("contact:",
"member id =") and the words around them ("write to _", "_ is my number")
become lexical patterns.  Patterns and the identifiers they stand with form a
graph, scored in turns: a pattern is as good as the mean of its instances, an
instance as good as its evidence.  An identifier learned with high confidence
is a seed in the next turn, so it can bring in new patterns.  Identifiers of no
known format that stand with a pattern of high confidence are reported too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotrope.session import run_dir, write_table

KINDS = ["email", "ip", "card", "phone"]
LEARNED = "context"
TURNS = 3
MIN_SEEDS = 3
MIN_CONFIDENCE = 0.8
SPANS = "array<struct<start:long,kind:string,end:long>>"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBERED = re.compile(r"(?<![0-9A-Za-z_-])[A-Za-z_-]*+[0-9][0-9A-Za-z_-]{4,}+")
_LABEL = re.compile(r"(?:[^\W\d_]+[ .]{1,2}){0,2}[^\W\d_]+\.? ?[:=#] ?[\"']?\Z")
_WORD = r"[^\W\d_]+(?:['’][^\W\d_]+)?"
_WORDS_BEFORE = re.compile(rf"(?:{_WORD},? ){{1,3}}[\"'(<]?\Z")
_WORDS_AFTER = re.compile(rf"[\"')>]?(?:,? {_WORD}){{1,3}}")
_LABEL_CHARS = 64
_PLACE = "_"  # where the identifier stands in a pattern of words; labels have none


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and not _LOCAL_END.match(text, start - 1):
            start -= 1
        m = _DOMAIN.match(text, at) if start < at else None
        if m:
            yield start, m.end()
        done = m.end() if m else at + 1
        at = text.find("@", done)


def find_formats(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of what has a known format, in code points."""
    found = [(a, "email", b) for a, b in _emails(text)]
    found += [(m.start(), "ip", m.end()) for m in _IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = re.sub("[ -]", "", m[0])
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), "card", m.end()))
    found += [(m.start(), "phone", m.end()) for m in _PHONE.finditer(text)
              if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def labels_before(text: str, start: int) -> list[str]:
    """The label right before ``start`` by its last one, two and three words, in lower case."""
    m = _LABEL.search(text[max(0, start - _LABEL_CHARS):start].rpartition("\n")[2])
    if not m:
        return []
    label = m[0].rstrip("\"' ")
    words = label[:-1].lower().split()
    return [" ".join(words[i:]) + label[-1] for i in range(len(words))]


def words_around(text: str, start: int, end: int) -> list[str]:
    """Two and three words before an identifier, as many after it, and one on each side, in lower case."""
    before = _WORDS_BEFORE.search(text[max(0, start - _LABEL_CHARS):start])
    after = _WORDS_AFTER.match(text[end:end + _LABEL_CHARS])
    left = re.findall(_WORD, before[0].lower()) if before else []
    right = re.findall(_WORD, after[0].lower()) if after else []
    found = [[*left[-n:], _PLACE] for n in (2, 3) if len(left) >= n]
    found += [[_PLACE, *right[:n]] for n in (2, 3) if len(right) >= n]
    if left and right:
        found.append([left[-1], _PLACE, right[0]])
    return [" ".join(words) for words in found]


def _mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))
    labelled = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("seed", pa.bool_()),
                                   ("pattern", pa.string()), ("instance", pa.string())]))
    for batch in batches:
        formats, mentions = [], []
        for text in batch["text"]:
            text = text.as_py() or ""
            found = find_formats(text)
            formats.append([{"start": a, "kind": k, "end": b} for a, k, b in found])
            taken = sorted((a, b) for a, _, b in found)
            near = [(a, b, True) for a, b in taken]
            i = 0
            for m in _NUMBERED.finditer(text):
                while i < len(taken) and taken[i][1] <= m.start():
                    i += 1
                if i == len(taken) or taken[i][0] >= m.end():
                    near.append((m.start(), m.end(), False))
            mentions.append([{"start": a, "end": b, "seed": seed, "pattern": label, "instance": text[a:b].lower()}
                             for a, b, seed in near for label in labels_before(text, a) + words_around(text, a, b)])
        yield pa.RecordBatch.from_arrays([batch["row"], batch["id"], pa.array(formats, spans), pa.array(mentions, labelled)],
                                         names=["row", "id", "spans", "mentions"])


def score_patterns(mentions: DataFrame, folder: str, turns: int = TURNS, min_seeds: int = MIN_SEEDS,
                   min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(pattern, confidence) of the patterns to trust.

    ``mentions`` has pattern, instance and seed (true for a known format).
    An instance is sure if it has a known format, or stands with a pattern of
    whose instances a share of ``min_confidence`` was sure already.  Words around
    an identifier say less than a label, so for them only sure instances count.
    """
    edges = write_table(mentions.groupBy("pattern", "instance").agg(F.max("seed").alias("seed")), f"{folder}/edges")
    given = edges.groupBy("instance").agg(F.max("seed").alias("given"))
    scores = given.select("instance", F.col("given").cast("double").alias("score"), F.col("given").alias("sure"))
    of_words = F.contains("pattern", F.lit(_PLACE))
    for turn in range(turns):
        patterns = edges.join(scores, "instance").groupBy("pattern").agg(
            F.avg("score").alias("score"), F.avg(F.col("sure").cast("double")).alias("share"),
            F.count_if("sure").alias("seeds")).filter(F.col("seeds") >= min_seeds)
        patterns = write_table(patterns.select(
            "pattern", "share", F.when(of_words, F.col("share")).otherwise(F.col("score")).alias("confidence")),
            f"{folder}/patterns-{turn}")
        # Several patterns of one instance support each other, none alone exceeds its own confidence.
        learned = edges.join(patterns.filter(~of_words | (F.col("share") >= min_confidence)), "pattern").groupBy("instance").agg(
            (1 - F.exp(F.sum(F.log(F.greatest(1 - F.col("confidence"), F.lit(1e-9)))))).alias("support"),
            F.max(F.col("share") >= min_confidence).alias("learned"))
        scores = given.join(learned, "instance", "left").select(
            "instance", F.greatest(F.col("given").cast("double"), F.coalesce("support", F.lit(0.0))).alias("score"),
            (F.col("given") | F.coalesce("learned", F.lit(False))).alias("sure"))
    return patterns.filter(F.col("confidence") >= min_confidence).select("pattern", "confidence")


def find_personal_data(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text", **scoring) -> DataFrame:
    """(``id_col``, pii_spans) for every row of ``texts``: start, kind and end.

    Spans of known formats always stay; those learned from context have the
    kind ``context`` and never overlap them.  A null text has no spans;
    repeated rows each get their own.  Other columns are ignored.
    """
    folder = run_dir(texts.sparkSession, "personal-data")
    rows = texts.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
                        F.col(text_col).alias("text"))
    found = write_table(rows.mapInArrow(
        _mentions, f"row long, id long, spans {SPANS}, mentions array<struct<start:long,end:long,seed:boolean,"
        "pattern:string,instance:string>>"), f"{folder}/mentions")
    mentions = found.select("row", F.inline("mentions"))
    trusted = score_patterns(mentions, folder, **scoring)
    learned = mentions.filter("not seed").join(trusted, "pattern").groupBy("row").agg(
        F.collect_set(F.struct("start", F.lit(LEARNED).alias("kind"), "end")).alias("learned"))
    return found.select("row", "id", "spans").join(learned, "row", "left").select(
        F.col("id").alias(id_col),
        F.array_sort(F.concat("spans", F.coalesce("learned", F.array().cast(SPANS)))).alias("pii_spans"))
