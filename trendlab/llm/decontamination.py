"""Benchmark items that stand in documents, even with a few words changed.

Comparing every place of every text with every item by edit distance is too
costly. A random walk (the CGK embedding) turns the words from a place onwards
into a string in which a few edits change only a few positions: at each step it
notes the present word, and a random bit of that word says whether to move on.
Two walks with the same random bits agree at most positions if the words are
nearly the same, so a few sampled positions serve as a key. This is repeated
with other random bits and samples until similar passages meet with the wanted
recall; whatever meets is then compared by exact edit distance over the words.

Short items have too few places for such walks. They are cut into one part more
than they may have edits, so that one part at least stands unchanged in any
similar passage, and are found by the words of that part without exception.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlab.llm.hashing import hash_spans, mix, slices, text_bytes, word_spans
from trendlab.storage import new_run_dir, write_parquet

MATCHES = "array<struct<item_id:bigint,start_word:int,edits:int>>"
MATCH = pa.struct([("item_id", pa.int64()), ("start_word", pa.int32()), ("edits", pa.int32())])
# Steps of a walk, and how many of them are sampled, one from each equal part.
STEPS, SAMPLED = 12, 4
# Items with fewer words than two walks are searched by parts.
SHORT = 2 * STEPS
FILTER_BITS = 20


@dataclass(frozen=True)
class Benchmark:
    """Items as word hashes, the keys of long items' windows per repetition, and of short items' parts per length."""

    ids: np.ndarray
    words: list[np.ndarray]
    allowed: np.ndarray
    tables: list[tuple]
    parts: list[tuple]


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with a 0 after each text, and each text's first place (with a closing entry)."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    hashes = hash_spans(data, starts, ends)
    hashes[hashes == 0] = 1
    places = np.arange(len(hashes)) + np.repeat(np.arange(len(first) - 1), np.diff(first))
    out = np.zeros(len(hashes) + len(first) - 1, dtype=np.uint64)
    out[places] = hashes
    return out, first + np.arange(len(first))


def _samples(repetition: int) -> np.ndarray:
    part = STEPS // SAMPLED
    return np.arange(SAMPLED) * part + np.random.default_rng([7, repetition]).integers(0, part, SAMPLED)


def _slot(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _walk(words: np.ndarray, at: np.ndarray, repetition: int, filters: list[np.ndarray] | None) -> list[np.ndarray]:
    """Keys after each sampled step, for the starts that remain: those whose key so far occurs in ``filters``.

    Returns the last keys and their starts, or without filters the keys after every sample. The 0 that
    ends a text has no bit set, so a walk stays there.
    """
    bits = mix(words ^ np.uint64(repetition + 1)) * (words != 0)
    starts, place, key, stages, step = at, at.copy(), np.zeros(len(at), dtype=np.uint64), [], 0
    for number, sample in enumerate(_samples(repetition)):
        while step < sample:
            place += (bits[place] >> np.uint64(step) & np.uint64(1)).astype(np.int64)
            step += 1
        key = mix(key * np.uint64(3) + words[place])
        if filters is None:
            stages.append(key)
            continue
        kept = np.flatnonzero(filters[number][_slot(key)])
        starts, place, key = starts[kept], place[kept], key[kept]
    return stages if filters is None else [key, starts]


def _run_keys(words: np.ndarray, width: int) -> np.ndarray:
    """Key of every ``width`` successive words."""
    count = max(len(words) - width + 1, 0)
    keys = np.zeros(count, dtype=np.uint64)
    for i in range(width):
        keys = mix(keys * np.uint64(3) + words[i : i + count])
    return keys


def _part_tables(words: np.ndarray, first: np.ndarray, lengths: np.ndarray, allowed: np.ndarray) -> list[tuple]:
    """For each length of part: which keys may occur, the sorted keys, and the item and offset of each."""
    by_width: dict[int, list[tuple[int, int]]] = {}
    for item in np.flatnonzero(lengths < SHORT).tolist():
        cuts = np.linspace(0, lengths[item], min(allowed[item] + 1, lengths[item]) + 1).astype(int).tolist()
        for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
            by_width.setdefault(end - begin, []).append((item, begin))
    tables = []
    for width, found in sorted(by_width.items()):
        number, offset = np.array(found).T
        keys = _run_keys(words, width)[first[number] + offset]
        seen = np.zeros(1 << FILTER_BITS, dtype=bool)
        seen[_slot(keys)] = True
        order = np.argsort(keys, kind="stable")
        tables.append((width, np.packbits(seen), keys[order], number[order], offset[order]))
    return tables


def _meetings(words: np.ndarray, benchmark: Benchmark) -> Iterator[tuple]:
    """Keys, items and offsets of a table, with the keys of the texts that may occur in it and their places."""
    for width, seen, keys, number, offset in benchmark.parts:
        key = _run_keys(words, width)
        starts = np.flatnonzero(np.unpackbits(seen).view(bool)[_slot(key)])
        yield keys, number, offset, key[starts], starts
    for repetition, (filters, keys, number, offset) in enumerate(benchmark.tables):
        seen = [np.unpackbits(f).view(bool) for f in filters]
        yield keys, number, offset, *_walk(words, np.flatnonzero(words), repetition, seen)


def repetitions(recall: float, similarity: float, windows: int = 3) -> int:
    """Repetitions after which an item with that share of its words intact is met with probability ``recall``.

    Each changed word is taken to disturb two positions of a walk, and an item
    to have at least ``windows`` windows.
    """
    intact = max(1 - 2 * (1 - similarity), 0.1) ** SAMPLED
    return max(1, ceil(log(1 - recall) / log(1 - intact) / windows))


def _index(part: pa.Table, similarity: float, recall: float) -> Benchmark | None:
    """Prepare some items for the search; None if none of them has words."""
    words, first = _word_hashes(part["text"].combine_chunks())
    own = [words[a : b - 1] for a, b in zip(first[:-1], first[1:], strict=True)]
    usable = [i for i, w in enumerate(own) if len(w)]
    if not usable:
        return None
    begins, lengths = first[np.array(usable)], np.array([len(own[i]) for i in usable])
    allowed = (lengths * (1 - similarity) + 1e-9).astype(int)
    # Windows over the whole of each long item, one every half walk.
    windows = [(n, o) for n in np.flatnonzero(lengths >= SHORT) for o in range(0, lengths[n] - STEPS + 1, STEPS // 2)]
    number, offset = np.array(windows, dtype=np.int64).reshape(-1, 2).T
    at, tables = begins[number] + offset, []
    for repetition in range(repetitions(recall, similarity) if windows else 0):
        stages, filters = _walk(words, at, repetition, None), []
        for keys in stages:
            seen = np.zeros(1 << FILTER_BITS, dtype=bool)
            seen[_slot(keys)] = True
            filters.append(np.packbits(seen))
        order = np.argsort(stages[-1], kind="stable")
        tables.append((filters, stages[-1][order], number[order], offset[order]))
    ids = part["id"].to_numpy()[usable]
    return Benchmark(ids, [own[i] for i in usable], allowed, tables, _part_tables(words, begins, lengths, allowed))


def _blocks(items: DataFrame, item_id: str, text: str, similarity: float, recall: float, item_bytes: int) -> Iterator[Benchmark]:
    """All items, in blocks of about ``item_bytes`` of text, each fetched when the one before has been dealt with."""
    rows = items.select(F.col(item_id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null and text is not null")
    blocks = max(1, ceil((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / item_bytes))
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).distinct().toArrow().combine_chunks()
        found = _index(part, similarity, recall) if len(part) else None
        if found:
            yield found


def edit_distance_within(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Fewest word edits between the item and any part of the passage, and where the best part ends."""
    row, places = np.zeros(len(passage) + 1, dtype=np.int64), np.arange(len(passage) + 1)
    for word in item:
        best = row + 1
        best[1:] = np.minimum(best[1:], row[:-1] + (passage != word))
        row = np.minimum.accumulate(best - places) + places
    return int(row.min()), int(row.argmin())


def _matches(column: pa.Array, benchmark: Benchmark) -> pa.Array:
    """The best place of every item in each text."""
    found: list[list[dict]] = []
    for part in slices(pa.RecordBatch.from_arrays([column], ["text"])):
        words, first = _word_hashes(part["text"])
        best: list[dict[int, tuple[int, int]]] = [{} for _ in range(len(part))]
        tried = set()
        for keys, number, offset, key, starts in _meetings(words, benchmark):
            low, high = np.searchsorted(keys, key), np.searchsorted(keys, key, side="right")
            for i in np.flatnonzero(high > low):
                text = int(np.searchsorted(first, starts[i], side="right")) - 1
                for k in range(low[i], high[i]):
                    item, begin = int(number[k]), int(starts[i] - offset[k])
                    # Neighbouring starts are covered by one comparison.
                    slack = max(int(benchmark.allowed[item]), 1)
                    known = best[text].get(item)
                    if (text, item, begin // slack) in tried or known and known[0] == 0:
                        continue
                    tried.add((text, item, begin // slack))
                    begin = max(begin // slack * slack - slack, first[text])
                    end = min(begin + len(benchmark.words[item]) + 4 * slack, first[text + 1] - 1)
                    # Every item word that is missing from the passage costs an edit.
                    if (~np.isin(benchmark.words[item], words[begin:end])).sum() > benchmark.allowed[item]:
                        continue
                    edits, stop = edit_distance_within(benchmark.words[item], words[begin:end])
                    if edits <= benchmark.allowed[item]:
                        start = max(int(begin - first[text]) + stop - len(benchmark.words[item]), 0)
                        best[text][item] = min(best[text].get(item, (edits, start)), (edits, start))
        found += [[{"item_id": int(benchmark.ids[k]), "start_word": s, "edits": e} for k, (e, s) in sorted(b.items())] for b in best]
    return pa.array(found, pa.list_(MATCH))


def _matches_of(text: str, benchmark: Benchmark) -> Column:
    return F.arrow_udf(lambda column: _matches(column, benchmark), MATCHES)(text)


def find_benchmark_items(
    docs: DataFrame, items: DataFrame, *, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text",
    similarity: float = 0.8, recall: float = 0.9, item_bytes: int = 4_000_000,
) -> DataFrame:
    """Every item that stands in a document: ``doc_id``, ``item_id``, ``start_word`` (about) and ``edits``.

    An item is found where at most a fifth of its words (by default) are
    changed, added or left out. Its best place in the document is named; of
    equally good ones, one of them. ``recall`` holds for items of ``SHORT``
    words or more; shorter ones are always found.

    Whole texts are searched, once for every block of about ``item_bytes`` of
    items, so what is sent to the tasks is bounded however large the benchmark
    is. Items without id, text or words are passed over, those equal in id and
    text count once. A null or empty text holds no items; every row of
    ``docs`` is searched by itself, one without id as well.
    """
    run, found = new_run_dir(docs.sparkSession, "benchmark-items"), []
    for number, block in enumerate(_blocks(items, item_id, text, similarity, recall, item_bytes)):
        matches = docs.select(F.col(doc_id), _matches_of(text, block).alias("matches"))
        matches = matches.select(doc_id, F.explode_outer("matches").alias("match")).where("match is not null")
        found.append(write_parquet(matches.select(doc_id, "match.*"), f"{run}/{number}"))
    if not found:
        return docs.limit(0).select(doc_id, F.lit(0).cast("long").alias("item_id"), F.lit(0).alias("start_word"), F.lit(0).alias("edits"))
    return reduce(DataFrame.union, found)


def drop_benchmark_documents(
    docs: DataFrame, items: DataFrame, *, item_id: str = "item_id", text: str = "text",
    similarity: float = 0.8, recall: float = 0.9, item_bytes: int = 4_000_000,
) -> DataFrame:
    """The rows of ``docs`` in whose text no item stands, as ``find_benchmark_items`` finds them.

    What one block of items has left is stored before the next one is searched.
    """
    run = new_run_dir(docs.sparkSession, "without-benchmark-items")
    for number, block in enumerate(_blocks(items, item_id, text, similarity, recall, item_bytes)):
        docs = write_parquet(docs, f"{run}/{number}") if number else docs
        docs = docs.where(F.coalesce(F.size(_matches_of(text, block)), F.lit(0)) <= 0)
    return docs
