import hashlib
import random
import re
import string

from pyspark.sql import functions as F

from heliotrope.llm.secret_ledger import RULES, compiled, find_secrets, redact, scan_secrets, update_ledger

# The keys, passwords and tokens below are made up for the tests.
HEX = "0123456789abcdef01234567"
TEXTS = [
    f'password = "{HEX}" and Token: abcdef', "secret: token: abcdefg", "AKIA" + "A1" * 8 + " AKIASHORT", None, "",
    "é𝒳 API_KEY=xyzxyz é", "ſecret=abcdef Key", "x" * 300_000 + " passwd=longenough", f"password = \"{HEX}\" and Token: abcdef",
]


def plain(text):
    """Matches one after another, those that are too short passed over."""
    found = []
    for kind, pattern, group, least, flags in (
            ("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, re.I | re.A),
            ("access", "AKIA[A-Z0-9]+", 0, 20, 0), ("hex", "[0-9a-f]+", 0, 24, 0)):
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text or "", flags) if len(m[group]) >= least]
    return sorted(found)


def spans(rows):
    return {r.doc_id: [tuple(s) for s in r.secret_spans] for r in rows}


def test_spans_and_ledger(spark, tmp_path):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, blob string")
    ledger = str(tmp_path / "ledger")
    out = scan_secrets(docs, ledger)
    assert out.columns == ["doc_id", "text", "blob", "secret_spans"]
    first = out.collect()
    assert spans(first) == {i: plain(t) for i, t in enumerate(TEXTS)}
    scanned = spark.read.parquet(ledger)
    assert scanned.count() == len({t or "" for t in TEXTS})

    # Nothing is scanned twice; a new text is scanned alone, a new rule version on all.
    more = docs.union(spark.createDataFrame([(99, "token=123456", "x")], docs.schema))
    assert spans(scan_secrets(more, ledger).collect())[99] == [(0, "assign", 12)]
    new = scanned.count() + 1
    assert spark.read.parquet(ledger).count() == new
    rules = {**RULES, "access": (2, "AKIA[A-Z]+", 0, 5)}
    update_ledger(more, ledger, rules=rules)
    later = spark.read.parquet(ledger)
    assert later.count() == 2 * new
    assert later.filter(F.array_contains("rules", "access@2")).select(F.max(F.size("rules"))).first()[0] == 1


def test_findings_of_an_old_rule_version_are_gone(spark, tmp_path):
    docs = spark.createDataFrame([(1, "AKIA" + "A1" * 8 + " token=abcdef")], "doc_id long, text string")
    ledger = str(tmp_path / "ledger")
    assert spans(scan_secrets(docs, ledger).collect()) == {1: [(0, "access", 20), (21, "assign", 33)]}
    narrow = {**RULES, "access": (2, "AKIA[A-Z]+", 0, 20)}
    assert spans(scan_secrets(docs, ledger, rules=narrow).collect()) == {1: [(21, "assign", 33)]}
    assert spans(scan_secrets(docs, ledger).collect()) == {1: [(0, "access", 20), (21, "assign", 33)]}


def test_redact(spark):
    docs = spark.createDataFrame([(1, "é token=abcdef! é"), (2, "clean"), (3, None), (4, f"token={HEX}")], "doc_id long, text string")
    out = scan_secrets(docs).withColumn("text", redact(F.col("text"), F.col("secret_spans")))
    assert {r.doc_id: r.text for r in out.collect()} == {1: "é [secret]! é", 2: "clean", 3: None, 4: "[secret]"}


def test_redact_leaves_no_key_body(spark):
    r = random.Random(7)
    # Made-up key bodies: random base64, never a real key.
    body = ["".join(r.choices(string.ascii_letters + string.digits + "+/", k=k)) for k in (64, 64, 64, 21)]
    lines = "\n".join(body) + "=="
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    header = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n"
    cases = {
        f"a\n{begin}\n{lines}\n{end}\nb": "a\n[secret]\nb",
        f"a {begin}\n{header}{lines}\n{end} b {begin}\n{lines}\n{end}": "a [secret] b [secret]",
        f"{begin}\n{lines}\n\nPlain words follow.": "[secret]\n\nPlain words follow.",
        f"{begin}\n{header}{lines}\nPlain words.": "[secret]\nPlain words.",
        f"{begin}\r\n" + lines.replace("\n", "\r\n") + "\r\nPlain words.": "[secret]\r\nPlain words.",
        f'k = "{begin}\\n' + lines.replace("\n", "\\n") + '" # b': 'k = "[secret]" # b',
        f"{begin}\n{lines}\nPlain words. {begin}\n{lines}\n{end} b": "[secret]\nPlain words. [secret] b",
        f"{begin}\n{lines}\n-----END PRIVATE KEY----- b": "[secret]\n-----END PRIVATE KEY----- b",
        f"The line {begin} opens a key.": "The line [secret] opens a key.",
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    out = scan_secrets(docs).withColumn("text", redact(F.col("text"), F.col("secret_spans")))
    assert {r.doc_id: r.text for r in out.collect()} == dict(enumerate(cases.values()))


def test_many_open_key_blocks_take_linear_time():
    text = "-----BEGIN PRIVATE KEY-----\n- a - " * 50_000
    assert len(find_secrets(text, compiled(RULES))) == 50_000


def test_empty_table(spark):
    assert scan_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_blob_name_is_sha256(spark, tmp_path):
    docs = spark.createDataFrame([(1, "añb")], "doc_id long, text string")
    blob = update_ledger(docs, str(tmp_path / "l")).first().blob
    assert bytes(blob) == hashlib.sha256("añb".encode()).digest()


def test_text_with_many_secrets_takes_linear_time(spark):
    text = "token=abcdef " * 64_000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    out = scan_secrets(docs).select(redact(F.col("text"), F.col("secret_spans")).alias("text")).first()
    assert out.text == "[secret] " * 64_000


def test_scan_after_a_failed_first_write(spark, tmp_path):
    (tmp_path / "ledger").mkdir()
    docs = spark.createDataFrame([(1, "token=abcdef", "kept")], "doc_id long, text string, _blob string")
    row, = scan_secrets(docs, str(tmp_path / "ledger")).collect()
    assert row._blob == "kept" and [tuple(s) for s in row.secret_spans] == [(0, "assign", 12)]
