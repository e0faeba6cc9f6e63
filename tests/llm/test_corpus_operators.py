import random

import numpy as np
import pytest
from corpus import SCHEMA, texts

from trendlab.llm import decontamination, language, mixing, neighbours, personal_data, warc


def test_language_is_learnt_and_undetermined_without_letters(spark):
    pick = random.Random(2)
    parts = {"aa": ["sha", "the", "ing"], "bb": ["ung", "öße", "sch"]}  # two made-up languages
    word = lambda lang: "".join(pick.choices(parts[lang], k=2))
    rows = [(i, " ".join(word(lang) for _ in range(30)), lang) for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !?", "bb"), (902, "", None)], "doc_id long, text string, lang string")
    model = language.fit(docs.where(~language.held_out()))
    got = docs.select("doc_id", "lang", language.held_out().alias("new"), language.language_of("text", model).alias("f")).collect()
    assert all(r.f.lang == r.lang and 0.5 < r.f.score <= 1 for r in got if r.doc_id < 900)
    assert any(r.new for r in got)
    assert {r.f.lang for r in got if r.doc_id >= 900} == {"und"}
    assert language.fit(docs.limit(0)).languages == ()


def test_edited_benchmark_items_are_found(spark):
    pick = random.Random(3)
    words = ["".join(pick.choices("abcdefg", k=5)) for _ in range(500)]
    items = [(i, " ".join(pick.choices(words, k=pick.randint(15, 50)))) for i in range(40)]
    rows = []
    for n in range(400):
        item, text = items[n % 40]
        passage = text.split()
        for _ in range(len(passage) // 10):
            passage[pick.randrange(len(passage))] = pick.choice(words)
        rows.append((n, item, " ".join([*pick.choices(words, k=40), *passage, *pick.choices(words, k=40)])))
    clean = [(1000 + n, -1, " ".join(pick.choices(words, k=200))) for n in range(50)]
    docs = spark.createDataFrame([*rows, *clean, (2000, -1, None), (2001, -1, "")], "doc_id long, item long, text string")
    benchmark = spark.createDataFrame([*items, items[0], (None, "x"), (99, None), (98, "")], "item_id long, text string")
    whole = decontamination.find_benchmark_items(docs, benchmark).collect()
    got = {(r.doc_id, r.item_id) for r in whole}
    assert len(got) == len(whole)
    assert np.mean([(n, item) in got for n, item, _ in rows]) >= 0.9
    assert all(doc_id < 1000 for doc_id, _ in got)
    # Several blocks of items find the same as one.
    assert sorted(decontamination.find_benchmark_items(docs, benchmark, item_bytes=2000).collect()) == sorted(whole)
    left = decontamination.drop_benchmark_documents(docs, benchmark, item_bytes=2000)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {r.doc_id for r in docs.collect()} - {doc_id for doc_id, _ in got}


def test_benchmark_items_in_odd_tables(spark):
    item = "what is the name of the longest river"
    docs = spark.createDataFrame([(1, item, 7), (1, item, 7), (None, f"x {item}", 7), (2, None, 7)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(5, item), (5, "another text")], "item_id long, text string")
    found = decontamination.find_benchmark_items(docs, benchmark)
    assert sorted(map(tuple, found.collect()), key=str) == [(1, 5, 0, 0), (1, 5, 0, 0), (None, 5, 1, 0)]
    assert [r.doc_id for r in decontamination.drop_benchmark_documents(docs, benchmark).collect()] == [2]
    for a, b in ((docs.limit(0), benchmark), (docs, benchmark.limit(0))):
        none = decontamination.find_benchmark_items(a, b)
        assert none.collect() == [] and none.columns == found.columns
        assert decontamination.drop_benchmark_documents(a, b).count() == a.count()


def test_short_benchmark_items_are_always_found(spark):
    pick = random.Random(6)
    words = ["".join(pick.choices("abcdefg", k=6)) for _ in range(2000)]
    items = [(n, pick.sample(words, n)) for n in range(1, 24)]
    rows = []
    for n, item in items * 20:
        passage = list(item)
        for _ in range(n // 5):
            at = pick.randrange(len(passage))
            passage[at : at + pick.randint(0, 1)] = pick.choice([[], ["new"]])
        rows.append((len(rows), n, " ".join([*pick.choices(words, k=30), *passage, *pick.choices(words, k=30)])))
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items], "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, item long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_items(docs, benchmark).collect()}
    assert [item for doc_id, item, _ in rows if (doc_id, item) not in got] == []


def test_mixing_reaches_the_target_shares(spark):
    rows = [(i, "word " * 5, "big" if i % 10 else "small", "r", i) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row string, copy long")
    rates = mixing.source_rates(docs, weights={"big": 1, "small": 1})
    mixed = mixing.mix_sources(docs, rates)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["big"] == pytest.approx(10_000, rel=0.05) and counts["small"] == pytest.approx(10_000, rel=0.05)
    assert mixed.where("copy = 1 and source = 'small'").count() == pytest.approx(2_000 * (1 - np.exp(-5)), rel=0.02)
    assert sorted(mixed.collect()) == sorted(mixing.mix_sources(docs.repartition(7), rates).collect())
    odd = spark.createDataFrame(texts(), SCHEMA)
    assert mixing.mix_sources(odd, mixing.source_rates(odd)).columns == [*odd.columns, "copy"]
    assert mixing.mix_sources(odd.limit(0), mixing.source_rates(odd.limit(0))).collect() == []


def test_neighbours_match_brute_force(spark):
    random_ = np.random.default_rng(4)
    vectors = random_.standard_normal((600, 16))
    vectors[100:140] = vectors[50]  # many equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(650, None), (700, [0.0] * 16), (750, [float("nan")] * 16), (800, [None] * 16), (850, []), (None, rows[0][1])]
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), block_rows=100)
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in got.collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert len(found) == 12 * 5
    for q in range(0, 600, 50):
        scores = unit @ unit[q]
        order = [i for i in np.lexsort((np.arange(600), -scores.round(12))) if i != q][:5]
        assert [found[q, k + 1][0] for k in range(5)] == order
        assert [found[q, k + 1][1] for k in range(5)] == pytest.approx(scores[order])


def test_repeated_rows_push_out_no_neighbours(spark):
    vectors = np.random.default_rng(5).standard_normal((300, 8))
    rows = [(i, (v * scale).tolist()) for i, v in enumerate(vectors) for scale in (1, 1, 2, 4)]
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = {(q, n): i for q in range(0, 300, 50) for n, i in enumerate(np.argsort(-(unit @ unit[q]))[1:6], 1)}
    assert {(r.query_id, r.rank): r.vec_id for r in got} == expected


def test_blocks_stay_small_if_many_vectors_are_equal(spark):
    line = spark.range(6000).selectExpr("id as vec_id", "if(id % 3 = 0, 3000L, id) as key", "array(double(if(id % 3 = 0, 1, id))) as vector")
    cut, blocks = neighbours.cut_blocks(line, 200)
    sizes = {r.block: r["count"] for r in cut.groupBy("block").count().collect()}
    assert sum(sizes.values()) == 6000 and set(sizes) <= set(range(blocks))
    assert max(sizes.values()) <= 400 and blocks <= 60


def test_personal_data_spans(spark):
    # Addresses, numbers and credentials are made up.
    text = "é mail jo.x@a.example.com, ip 10.0.0.256 or 10.0.0.1; card 4111 1111 1111 1111 call +1 (437) 555-5424."
    secret = 'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"'
    rows = [(1, text), (2, None), (3, ""), (4, "a@b.c_x@d.e"), *[(10 + i, f"{secret} {text}") for i in range(30)]]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(k, text[a:b]) for k, a, b in got[1]] == [
        ("email", "jo.x@a.example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (437) 555-5424"),
    ]
    assert got[2] == got[3] == []
    assert got[4] == [("email", 0, 5), ("email", 5, 11)]
    assert ("secret", 9, 49) in got[10]


def test_archives_survive_damage(spark, scratch):
    html = "<p>" + "long page " * 200
    pages = [(1, "http://a/1", html), (2, "http://a/2", html), (3, None, None), (4, "http://a/\r\nx", "short é"), (5, "u", "short é"), (None, "u", "")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), f"{scratch}/a")
    records = {r.record_id: r for r in warc.read_archives(spark, f"{scratch}/a").collect()}
    assert {k[9:]: (r.record_type, r.refers_to) for k, r in records.items()} == {
        "1": ("revisit", "urn:page:2"), **{k: ("response", None) for k in ("2", "3", "4", "5", "null")},
    }
    assert records["urn:page:2"].payload.decode() == html and records["urn:page:1"].payload_length == len(html)
    ordered = sorted(records.values(), key=lambda r: r.start)
    with open(ordered[0].file.removeprefix("file:"), "rb") as archive:
        data = bytearray(archive.read())
    data[ordered[2].start + 30] ^= 0xFF  # damage made for the test
    parsed = list(warc.parse_archive(bytes(data)))
    gaps = [(start, stop) for start, stop, problem, _, _ in parsed if problem]
    assert len([p for p in parsed if not p[2]]) == 5
    assert len(gaps) == 1 and gaps[0][0] == ordered[2].start and gaps[0][1] <= ordered[3].start


def test_unpacked_archives_go_on_at_the_next_version_line():
    record = lambda n, body: b"WARC/1.0\r\nWARC-Record-ID: <urn:%d>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (n, len(body), body)
    data = record(1, b"one") + record(2, b"two").replace(b"Length: 3", b"Length: x") + record(3, b"three")
    parsed = list(warc.parse_archive(data))
    assert [p[3].get("warc-record-id") for p in parsed] == ["<urn:1>", None, "<urn:3>"]
    assert data[parsed[1][0] : parsed[1][1]].startswith(b"WARC/1.0\r\nWARC-Record-ID: <urn:2>")
