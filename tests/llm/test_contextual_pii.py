import random
import re

from heliotrope.llm.contextual_pii import find_formats, find_personal_data


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain(text):
    found = [(m.start(), "email", m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), "ip", m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), "card", m.end()))
    found += [(m.start(), "phone", m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(found)


def test_formats_equal_plain_patterns():
    r = random.Random(5)
    parts = ["a", "b.c", "@", ".", "-", " ", "+", "1", "23", "255", "256", "4539 1488 0343 6467", "+1 (443) 555-5793", "é", "@x.org", "0", "("]
    for _ in range(3000):
        text = "".join(r.choices(parts, k=r.randrange(1, 25)))
        assert sorted(find_formats(text)) == plain(text), text


def test_learns_identifiers_from_labels(spark):
    # Made-up people: some have a known format after the label, one an unknown one.
    rows = [(i, f"text member: user{i}@mail.example and more") for i in range(9)]
    rows += [(20, "text member: ZX-99120-7 and more"), (21, "order: ZX-1234-1 item: 555123"), (22, None), (23, ""), (20, "member: a1b2c3")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, row int")
    out = [(r.doc_id, [tuple(s) for s in r.pii_spans]) for r in find_personal_data(docs).collect()]
    assert len(out) == len(rows)
    assert ((20, [(13, "context", 23)]) in out) and ((20, [(8, "context", 14)]) in out)
    assert (21, []) in out and (22, []) in out and (23, []) in out
    assert (3, [(13, "email", 31)]) in out


def test_learns_from_words_around_and_from_what_it_learned(spark):
    # Made-up people and badges.  Known formats teach "write to _"; the badges found there teach "wears badge _".
    texts = [f"Please write to user{i}@mail.example" for i in range(16)]
    texts += [f"Please write to QX-{i}0045" for i in range(4)] + [f"He wears badge QX-{i}0045" for i in range(4)]
    texts += ["She wears badge KV-77120", "user3@mail.example is my address", "Lot KV-99999 is my favourite"]
    # Words that stand with identifiers and as often with other numbers teach nothing.
    texts += [f"Results for the user{i}@mail.example" for i in range(5)] + [f"Results for the run-{i}2345" for i in range(5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {texts[r.doc_id][s.start:s.end] for r in find_personal_data(docs).collect() for s in r.pii_spans if s.kind == "context"}
    assert found == {f"QX-{i}0045" for i in range(4)} | {"KV-77120"}


def test_long_runs_and_empty_table(spark):
    assert find_formats("1" * 200_000 + "a" * 200_000 + "@") == []
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
