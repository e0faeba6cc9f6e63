"""Personal data: the fixed patterns against a plain search, and steady decisions on further spans."""

import random
import re

import pytest

from trendlab.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def fixed_spans(text):
    found = [(m.start(), i, k, m.end()) for i, (k, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text or "") if valid(k, m[0])]
    return [(k, start, end) for start, _, k, end in sorted(found)]


def test_fixed_patterns_match_a_plain_search(spark):
    # Made-up addresses and numbers, cut up and joined at random.
    pick = random.Random(1)
    parts = ["a.b@c.d", "@", ".", "x_y@host", "1.2.3.4", "256.1.1.1", "9.9.9.9.9", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (437) 555-5424", "+", "12345", "é", " ", "😀", "-", "a@b.c-d.e", "0"]
    texts = ["".join(pick.choices(parts, k=pick.randint(1, 12))) for _ in range(1500)] + ["", None, "1" * 30_000, "a." * 20_000 + "@b.c"]
    rows = [(i, t, "s") for i, t in enumerate(texts)] + [(0, texts[0], "s")]
    got = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert [(s.kind, s.start, s.end) for s in r.spans if s.fixed] == fixed_spans(texts[r.doc_id]), texts[r.doc_id]


@pytest.mark.parametrize("others", ["only plain words", "mail a.b@example.com now", "file 0123456789abcdefg12345 and more"])
def test_a_credential_is_judged_alike_in_any_corpus(spark, others):
    text = 'see token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"'  # made up
    for size in (1, 10, 100, 10_000):
        docs = spark.range(size).selectExpr("id as doc_id", f"if(id = 0, '{text}', '{others}') as text")
        found = personal_data.find_personal_data(docs).where("exists(spans, s -> not s.fixed)").collect()
        assert [(r.doc_id, r.spans[0].kind, text[r.spans[0].start : r.spans[0].end]) for r in found] == [(0, "secret", text[13:53])]


def test_empty_table(spark):
    assert personal_data.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
