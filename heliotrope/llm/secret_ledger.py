"""Secret scans over every version of every text, with a ledger of scanned blobs.

A text is a blob named by its SHA-256, whatever path or version it stands
under.  The ledger, a Parquet table, has a row for each scan of a blob: the
rule versions applied and the spans found.  A later scan reads only blobs and
rule versions that the ledger lacks, and findings are joined back to every
row that holds the blob.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from heliotrope.session import run_dir
from heliotrope.sources.store import table_exists

# From the BEGIN line to its END line.  If that is missing, over the lines of base64 that follow: long runs
# whatever stands between them, shorter ones if they are a whole line, whose break may be written as \n.
_KEY_BLOCK = r"""-----BEGIN\x20((?:[A-Z]+\x20)*)PRIVATE\x20KEY-----(?:
    (?:[^-]++|-(?!----(?:BEGIN|END)\x20))*+-----END\x20\1PRIVATE\x20KEY-----
    |(?:(?:\s|\\[nr])*(?:Proc-Type|DEK-Info):(?:(?!\\[nr])[^\n])*+)*+
     (?:(?:\\[nr]|[^A-Za-z0-9+/]){0,16}+[A-Za-z0-9+/]{40,}+={0,2}
       |(?:\r?\n|(?:\\r)?\\n)[\x20\t>]*+[A-Za-z0-9+/]++={0,2}+(?=[\x20\t\r]*+(?:\n|\Z)|\\[nr]|["']))*+)"""

# Rule: version, pattern, group that holds the secret, its least length.
RULES = {
    "assign": (1, r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (1, r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (1, r"[0-9a-f]{24,}", 0, 24),
    "key_block": (2, f"(?x:{_KEY_BLOCK})", 0, 1),
    "web_token": (1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 1),
}
ANY_CASE = {"assign"}
BASE_RULES = ["assign", "access", "hex"]
SPANS = "array<struct<start:long,kind:string,end:long>>"
LEDGER = f"blob binary, rules array<string>, spans {SPANS}"


def compiled(rules: dict) -> dict[str, tuple[re.Pattern, int, int]]:
    """Patterns by ``rule@version``."""
    return {f"{name}@{version}": (re.compile(pattern, re.A | (re.I if name in ANY_CASE else 0)), group, least)
            for name, (version, pattern, group, least) in rules.items()}


def find_secrets(text: str, patterns: dict[str, tuple[re.Pattern, int, int]]) -> list[dict]:
    """Spans in code points, end exclusive; a match that is too short is passed over."""
    return [{"start": m.start(), "kind": rule.partition("@")[0], "end": m.end()}
            for rule, (pattern, group, least) in patterns.items()
            for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]


def _scan(rules: dict):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = compiled(rules)
        kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))
        for batch in batches:
            done, found = [], []
            for text, seen in zip(batch["text"], batch["seen"].to_pylist()):
                missing = {k: v for k, v in patterns.items() if k not in (seen or ())}
                done.append(list(missing))
                found.append(find_secrets(text.as_py(), missing))
            yield pa.RecordBatch.from_arrays(
                [batch["blob"], pa.array(done, pa.list_(pa.string())), pa.array(found, kind)],
                names=["blob", "rules", "spans"])
    return run


def _blob(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def update_ledger(texts: DataFrame, ledger: str, text_col: str = "text", rules: dict = RULES) -> DataFrame:
    """Scan the blobs of ``texts`` for the rule versions that ``ledger`` lacks.

    Appends to the table at the path ``ledger`` and returns all of it.  A run
    that is repeated after a failure finds what was committed and scans the
    rest.  A null text is the empty blob.
    """
    spark = texts.sparkSession
    blobs = texts.select(F.coalesce(F.col(text_col), F.lit("")).alias("text")).select(
        _blob(F.col("text")).alias("blob"), "text").dropDuplicates(["blob"])
    wanted = F.array(*[F.lit(rule) for rule in compiled(rules)])
    if table_exists(spark, ledger):
        seen = spark.read.schema(LEDGER).parquet(ledger).groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_set("rules"))).alias("seen"))
        blobs = blobs.join(seen, "blob", "left").filter(
            F.col("seen").isNull() | (F.size(F.array_except(wanted, "seen")) > 0))
    else:
        blobs = blobs.withColumn("seen", F.lit(None).cast("array<string>"))
    blobs.mapInArrow(_scan(rules), LEDGER).write.mode("append").parquet(ledger)
    return spark.read.schema(LEDGER).parquet(ledger)


def scan_secrets(texts: DataFrame, ledger: str | None = None, text_col: str = "text", rules: dict = RULES) -> DataFrame:
    """``texts`` with a column ``secret_spans``: start, kind and end of every secret.

    Every row gets the findings of its text by the current rule versions, in
    order of start, whether this run or an earlier one scanned it.  Repeated
    rows stay; a column of that name is replaced.  Without a ``ledger`` a new
    one is used.
    """
    ledger = ledger or run_dir(texts.sparkSession, "secret-ledger")
    current = F.array(*[F.lit(rule) for rule in compiled(rules)])
    # A scan applies one version of a rule, so its row tells the version behind each span.
    applied = F.transform(F.array_intersect("rules", current), lambda rule: F.substring_index(rule, "@", 1))
    known = update_ledger(texts, ledger, text_col, rules).select(
        "blob", F.filter("spans", lambda s: F.array_contains(applied, s["kind"])).alias("spans"))
    found = known.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("spans"))).alias("secret_spans"))
    found = found.filter(F.size("secret_spans") > 0).select(
        F.col("blob").alias("_blob"),
        F.array_sort("secret_spans").alias("secret_spans"))
    names = [c for c in texts.columns if c != "secret_spans"]
    whole = texts.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), _blob(F.col(text_col)).alias("_blob"))
    return whole.join(found, "_blob", "left").select(
        *[F.col("row")[c].alias(c) for c in names], F.coalesce("secret_spans", F.array().cast(SPANS)).alias("secret_spans"))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mark``; overlapping spans become one.  A null text stays null."""
    return F.when(F.size(spans) > 0, _without_spans(text, spans, F.lit(mark))).otherwise(text)


@F.pandas_udf(StringType())
def _without_spans(texts: pd.Series, spans: pd.Series, marks: pd.Series) -> pd.Series:
    """Pieces between the spans are cut out once and joined once, so time grows with the text, not with text times spans."""
    out = []
    for text, found, mark in zip(texts, spans, marks):
        if text is None or len(found) == 0:
            out.append(text)
            continue
        pieces, at = [], 0
        for span in sorted(found, key=lambda s: s["start"]):
            if span["start"] >= at:
                pieces += [text[at:span["start"]], mark]
            at = max(at, span["end"])
        out.append("".join([*pieces, text[at:]]))
    return pd.Series(out, dtype=object)
