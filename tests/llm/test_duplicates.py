import random
import re

import numpy as np
import pytest
from corpus import SCHEMA, WORDS, texts

from trendlab.llm import lines, near_duplicates, passages, suffixes


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(texts(), SCHEMA).repartition(3)


def distinct_texts():
    """Rows equal in id and text are one document; a row without id comes first."""
    return sorted({(-1 if r[0] is None else r[0], r[1] or "") for r in texts()})


def test_passages_match_brute_force(docs):
    seen, expected = set(), {}
    for doc_id, text in distinct_texts():
        words = WORDS.findall(text)
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            run = tuple(words[i : i + 20])
            if run in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(run)
        expected[doc_id] = (" ".join(w for w, g in zip(words, gone) if not g), len(words), sum(gone))
    got = passages.remove_repeated_passages(docs).collect()
    assert len(got) == len(texts())
    assert {(-1 if r.doc_id is None else r.doc_id): (r.text, r.n_words, r.n_removed) for r in got} == expected


@pytest.mark.parametrize("period", passages.COVERS)
def test_covers_hold_every_difference(period):
    cover = passages.COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def strings_removed_by_brute_force(rows, length):
    """What remains of each text, its bytes, how many were removed and in how many runs."""
    counts = {}
    for _, data in rows:
        for i in range(len(data) - length + 1):
            counts[data[i : i + length]] = counts.get(data[i : i + length], 0) + 1
    expected = {}
    for doc_id, data in rows:
        gone = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                gone[i : i + length] = True
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[doc_id] = (kept, len(data), int(gone.sum()), runs)
    return expected


@pytest.mark.parametrize("merged_suffixes", [50_000, 2, 0])
def test_strings_match_brute_force(docs, merged_suffixes):
    """Whether suffixes are merged or their strings counted, the result is the same."""
    expected = strings_removed_by_brute_force([(i, t.encode()) for i, t in distinct_texts()], 60)
    got = suffixes.remove_repeated_strings(docs, length=60, merged_suffixes=merged_suffixes).collect()
    assert {(-1 if r.doc_id is None else r.doc_id): (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got} == expected


def test_only_ends_of_repeated_strings_are_compared(spark):
    """Copies are settled by counting, wherever they lie; one row stands for all equal surroundings."""
    pick = random.Random(5)
    letters = lambda n: "".join(pick.choices("abcdefgh", k=n))
    copied, quoted = letters(900), letters(150)
    rows = [(i, copied) for i in range(12)] + [(i, letters(80) + quoted + letters(80)) for i in range(12, 24)] + [(i, letters(400)) for i in range(24, 30)]
    # The same row once more is no other document.
    docs = spark.createDataFrame([*rows, rows[-1], rows[12]], "doc_id long, text string")
    expected = strings_removed_by_brute_force([(i, t.encode()) for i, t in rows], 60)
    for parts in (1, 7):
        dealt = docs.repartition(parts)
        texts = dealt.selectExpr("doc_id id", "hash(text) version", "text")
        judged = suffixes._judged_anchors(texts, 60).collect()
        of_copies = [r for r in judged if r.id < 12]
        assert all(r.whole for r in of_copies)
        assert sum(r.chosen for r in of_copies) == len({r.place for r in of_copies}) == len(of_copies) // 12
        for merged_suffixes in (50_000, 3):
            got = suffixes.remove_repeated_strings(dealt, length=60, merged_suffixes=merged_suffixes).collect()
            assert len(got) == 32
            assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got} == expected


def test_merged_runs_are_sorted_with_shared_lengths():
    runs = [[b"aab", b"aac", b"b"], [b"aab", b"ab"], [], [b"a", b"bb", b"c"]]
    decoded = []
    for run in runs:
        size, packed = suffixes.front_coded([(s, 1, 1) for s in run])
        decoded.append(suffixes._decoded(packed, size))
    merged = list(suffixes.merge_runs(decoded))
    assert [m[0] for m in merged] == sorted(sum(runs, []))
    assert [m[3] for m in merged[1:]] == [suffixes.shared_prefix(a[0], b[0]) for a, b in zip(merged, merged[1:])]


@pytest.mark.parametrize(("words", "similarity"), [(3, (90, 100)), (5, (80, 100)), (1, (60, 100))])
def test_near_duplicates_match_brute_force(docs, words, similarity):
    sets = {}
    for doc_id, text in distinct_texts():
        found = WORDS.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text))
        runs = {tuple(found[i : i + words]) for i in range(len(found) - words + 1)}
        sets[doc_id] = runs or ({tuple(found)} if found else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and sets[a] and sets[b] and similarity[1] * shared >= similarity[0] * len(sets[a] | sets[b]):
                old, new = group[b], group[a]
                group = {i: new if g == old else g for i, g in group.items()}
    members = lambda i: [j for j in group if group[j] == group[i] and j >= 0]
    parts = 2 if words == 1 else near_duplicates.PART_SETS
    got = near_duplicates.near_duplicate_groups(docs, words=words, similarity=similarity, part_sets=parts).collect()
    for r in got:
        doc_id = -1 if r.doc_id is None else r.doc_id
        assert (r.n_shingles, r.component_id) == (len(sets[doc_id]), min(members(doc_id), default=None))


def test_any_two_sets_of_a_large_key_meet_in_a_small_cell(spark):
    rows = [(key, i, members) for key, members in ((1, 300), (2, 20), (3, 2)) for i in range(members)]
    cells = {}
    for r in near_duplicates.in_cells(spark.createDataFrame(rows, "key long, set_id long, members long"), 20).collect():
        cells.setdefault((r.key, r.cell), []).append(r.set_id)
    met = {(key, a, b) for (key, _), ids in cells.items() for a in ids for b in ids if a < b}
    assert met == {(key, a, b) for key, a, members in rows for b in range(a + 1, members)}
    assert max(map(len, cells.values())) <= 80


def test_near_duplicates_under_a_key_cut_into_parts(spark):
    # Any two texts of a family share nine tenths; all families share a few very frequent words.
    pick = random.Random(8)
    rows, family = [], {}
    for n in range(60):
        own = [f"w{n}x{i}" for i in range(40)]
        for m in range(3):
            family[len(rows)] = 3 * n
            rows.append((len(rows), " ".join([*own, "the", "of", "and", f"v{pick.random()}"])))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for part_sets in (2, 4000):
        got = near_duplicates.near_duplicate_groups(docs, words=1, similarity=(90, 100), part_sets=part_sets).collect()
        assert {r.doc_id: r.component_id for r in got} == family


def test_repeated_lines_keep_their_first_occurrence(spark):
    block = "\n".join(f"line number {i} of the block" for i in range(60))
    rows = [(3, f"new start\n{block}\nnew end"), (1, block), (2, block), (4, "one line"), (5, "one line"), (6, None), (7, ""), (None, "a\nb")]
    docs = spark.createDataFrame([(i, t, 9) for i, t in rows], "doc_id long, text string, removed_chunks int")
    got = {r.doc_id: r for r in lines.remove_repeated_lines(docs).collect()}
    assert got[1].text == block and got[1].removed_chunks == 0
    assert got[2].text == ""
    assert got[3].text == "new start\nnew end" and got[3].removed_chunks == 1
    assert (got[4].text, got[5].text, got[6].text, got[7].text, got[None].text) == ("one line", "one line", None, "", "a\nb")


def test_short_passages_are_cut_whole_in_any_surroundings(spark):
    passage = lambda n: "\n".join(f"passage {n} line {i}" + "\n" * (i % 3 == 1) for i in range(n))
    own = lambda doc, part: f"document {doc} own line {part}"
    rows = [(n, f"{own(n, 0)}\n{passage(n)}\n{own(n, 1)}") for n in range(2, 9)]
    later = [(100 * k + n, [own(100 * k + n, i) for i in range(3)]) for k in range(1, 6) for n in range(2, 9)]
    rows += [(i, f"{a}\n{passage(i % 100)}\n{b}\n{passage(10 - i % 100)}\n{c}") for i, (a, b, c) in later]
    got = {r.doc_id: r for r in lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i].text == text and got[i].removed_chunks == 0 for i, text in rows[:7])
    assert all(got[i].text.split() == " ".join(kept).split() and got[i].removed_chunks == 2 for i, kept in later)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for found in (
        passages.remove_repeated_passages(docs), suffixes.remove_repeated_strings(docs),
        near_duplicates.near_duplicate_groups(docs), lines.remove_repeated_lines(docs),
    ):
        assert found.collect() == []


def test_a_passage_that_very_many_documents_share(spark):
    pick = random.Random(9)
    words = lambda n: " ".join("".join(pick.choices("abcdefgh", k=7)) for _ in range(n))
    shared = words(40)
    rows = [(i, f"{words(15)}\n{shared}\n{words(15)}") for i in range(300)] + [(300, shared)] * 5
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = passages.remove_repeated_passages(docs).collect()
    assert {(r.doc_id, r.n_words, r.n_removed) for r in got} == {(i, 70, 40 if i else 0) for i in range(300)} | {(300, 40, 40)}
    expected = strings_removed_by_brute_force([(i, t.encode()) for i, t in sorted(set(rows))], 100)
    for merged_suffixes in (50_000, 50):
        got = suffixes.remove_repeated_strings(docs, length=100, merged_suffixes=merged_suffixes).collect()
        assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got} == expected
    assert all(n_removed >= len(shared) for _, _, n_removed, _ in expected.values())
