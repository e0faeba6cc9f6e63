"""Ranked search, spelling variants and toxicity against brute force or held-out labels."""

import collections
import math
import random
import re

import numpy as np
import pytest
from corpus import SCHEMA, texts

from trendlab.llm import ranked_search, spelling, toxicity

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked_by_brute_force(docs, items, k):
    held = [(i, collections.Counter(terms(t))) for i, t in docs if terms(t)]
    all_terms, holding = sum(c.total() for _, c in held), collections.Counter()
    for _, c in held:
        holding.update(c.keys())
    found = []
    for item, text in set(items):
        query = set(terms(text))
        weight = {t: math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holding[t] + 1))) for t in query}
        scores = []
        for i, c in held:
            norm = 50 + 50 * c.total() * len(held) // all_terms
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * norm)) for t in query if c[t])
            scores += [(-score, i is not None, i)] if score > 0 else []
        found += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize(("k", "query_bytes"), [(1, 10**7), (5, 200), (50, 10**7)])
def test_search_matches_brute_force(spark, monkeypatch, k, query_bytes):
    monkeypatch.setattr(ranked_search, "FIRST_DEPTH", 2)
    docs = [(r[0], r[1]) for r in texts()]
    pick = random.Random(k)
    items = [(i, " ".join(pick.choices((docs[pick.randrange(20)][1] or "x").split() or ["x"], k=pick.randint(1, 12)))) for i in range(12)]
    items += [(20, None), (21, ""), (22, "?!"), (23, "unknownterm"), (24, "SAME same"), (24, "SAME same"), (None, "x ab")]
    got = ranked_search.best_documents(
        spark.createDataFrame(texts(), SCHEMA).repartition(3), spark.createDataFrame(items, "item_id long, text string"), k=k, query_bytes=query_bytes
    )
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == ranked_by_brute_force(docs, [x for x in items if x[1] is not None], k)


def test_search_stops_before_the_end_of_long_lists():
    import pyarrow as pa

    n = 20_000
    docs = pa.table({"length": [10] * 50 + [1000] * (n - 50), "terms": [[0, 1]] * n, "times": [[1, 1]] * n})
    docs = docs.set_column(1, "terms", docs["terms"].cast(pa.list_(pa.int32()))).set_column(2, "times", docs["times"].cast(pa.list_(pa.int32())))
    lists = ranked_search.ImpactLists(docs, np.array([500, 700]), n, 1000 * n)
    found, scores = lists.best(np.array([0, 1]), 20)
    assert set(found) == set(range(50)) and len(set(scores)) == 1


def test_search_of_empty_tables(spark):
    docs, items = spark.createDataFrame(texts(), SCHEMA), spark.createDataFrame([(1, "ab")], "item_id long, text string")
    assert ranked_search.best_documents(docs.limit(0), items).collect() == []
    assert ranked_search.best_documents(docs, items.limit(0)).collect() == []


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_match_brute_force(spark):
    pick = random.Random(7)
    counts = {}
    stems = ["".join(pick.choices("abcéñ", k=n)) for n in (4, 5, 5, 6, 7, 12, 39, 40, 41, 42, 90)] + ["a" * n for n in range(38, 46)]
    for stem in stems:
        words = [stem]
        for _ in range(12):
            word, at = pick.choice(words), pick.randrange(len(stem))
            words.append(word[:at] + pick.choice(["", "a", "b", "zz"]) + word[at + pick.randint(0, 1) :])
        counts |= {w: pick.choice([1, 2, 3, 3, 4, 6, 7, 12, 25, 60]) for w in words}
    rows = [(w, 0) for w, n in counts.items() for _ in range(n)] + [(None, 1)] * 5
    pick.shuffle(rows)
    kept = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    near = {w: [v for v in kept if one_edit(w, v)] for w in kept}
    best = {w: min(near[w], key=lambda v: (-kept[v], v), default=None) for w in kept}
    form = {w: v if v and kept[v] >= 2 * kept[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    got = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n int")).collect()
    assert len(got) == len(kept) > 100
    assert {r.word: tuple(r)[1:] for r in got} == {w: (form[w], root(w), n, len(near[w]), kept.get(form[w])) for w, n in kept.items()}
    assert any(root(w) != form[w] for w in kept if form[w])


def test_words_and_variants_of_odd_texts(spark):
    docs = spark.createDataFrame([("Élan ÀB x1y É×÷ß",), (None,), ("",), ("12 ?",)], "text string")
    assert [r[0] for r in docs.select(spelling.words_of("text")).collect()] == [["Élan", "Àb", "x", "y", "É×÷ß"], [], [], []]
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).collect() == []


def test_toxic_texts_are_told_apart(spark):
    # Made-up insults in made-up prose.
    pick = random.Random(5)
    word = lambda: "".join(pick.choices(["ta", "ri", "mo", "lek", "su", "en"], k=pick.randint(1, 4)))
    insults = ["grumfaced", "snotwagon", "bogbrain", "plonkerish"]
    rows = []
    for i in range(1500):
        text, toxic = [word() for _ in range(pick.randint(30, 200))], i % 5 == 0
        for _ in range(max(3, len(text) // 25) if toxic else 0):
            text.insert(pick.randrange(len(text)), pick.choice(insults))
        rows.append((i, " ".join(text), int(toxic), "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, label string")
    odd = spark.createDataFrame([(2000, None, None, ""), (2001, "", None, ""), (2002, "12 ?", None, ""), (None, "ta " * 100_000, 1, "")], docs.schema)
    model = toxicity.fit(docs.union(odd), docs.where("doc_id % 4 > 0").select("doc_id", "toxic"))
    got = docs.union(odd).select("doc_id", "toxic", toxicity.toxicity_of("text", model).alias("score")).collect()
    new = [r for r in got if r.doc_id is not None and r.doc_id < 2000 and r.doc_id % 4 == 0]
    assert np.mean([r.score >= 0.5 for r in new if r.toxic]) >= 0.9
    assert np.mean([r.score < 0.5 for r in new if not r.toxic]) >= 0.9
    assert all(0 <= r.score < 0.5 for r in got if r.doc_id is None or r.doc_id >= 2000)
    nothing = toxicity.fit(docs, docs.where("toxic = 0"))
    assert docs.select(toxicity.toxicity_of("text", nothing)).distinct().collect() == [(0.0,)]
    assert toxicity.fit(docs.limit(0), docs.limit(0)).weights == ()
