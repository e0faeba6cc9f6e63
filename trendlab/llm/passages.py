"""Removal of word passages that also stand earlier in the corpus.

Every run of ``window`` words that repeats an earlier run is found without
hashing a run at each word: only words at the positions of a difference cover
are anchors. Whatever the places of two equal runs, some shift below the
cover's period puts both on cover positions, so they share an aligned anchor.
Around the anchors that occur more than once the match is then extended: the
full runs there are compared, and all but the first of equal ones are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlab.llm.hashing import SLICE_BYTES, hash_spans, mix, rolling, slices, text_bytes, word_spans

# Difference covers by period: any two residues differ by the difference of two members.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
NO_ID = -(2**63)
# A hash that stands this often in one slice of text is frequent.
FREQUENT = 4
WITNESS = -(2**31)


def cover_for(window: int) -> tuple[int, tuple[int, ...]]:
    """The longest period that leaves at least a third of the window to the anchor."""
    period = max(p for p in COVERS if p == 1 or 3 * (p - 1) <= 2 * window)
    return period, COVERS[period]


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, word starts and ends, each text's first word, and the text number of every word."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    return data, starts, ends, first, np.repeat(np.arange(len(first) - 1), np.diff(first))


def spread_repeats(h: np.ndarray, place: np.ndarray, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Rows to count by ``h``, of which frequent ones need no counting and get a key of their own.

    What a slice holds several times is known to repeat. Its rows are spread
    over all tasks, marked by a negative place, and one witness goes to the
    others' key instead, so a passage that very many documents share puts a row
    per slice in a task, not one per document.
    """
    values, inverse, counts = np.unique(h, return_inverse=True, return_counts=True)
    frequent = counts >= FREQUENT
    known, ids = frequent[inverse], rows["id"].to_numpy().view(np.uint64)
    keys = np.where(known, mix(h ^ mix(ids + place.astype(np.uint64))), h)
    found = pa.RecordBatch.from_arrays(
        [pa.array(keys.view(np.int64)), pa.array(np.where(known, -1 - place, place), pa.int32()), *rows.columns], ["h", "place", "id", "version"]
    )
    witnesses = values[frequent].view(np.int64)
    columns = [pa.array(witnesses), *(pa.array(np.full(len(witnesses), x), kind) for x, kind in ((WITNESS, pa.int32()), (NO_ID, pa.int64()), (0, pa.int32())))]
    return pa.concat_batches([found, pa.RecordBatch.from_arrays(columns, ["h", "place", "id", "version"]).cast(found.schema)])


def repeated_places(rows: DataFrame) -> DataFrame:
    """The rows of ``spread_repeats`` whose hash occurs more than once, with their places as they were."""
    counted = rows.withColumn("times", F.count(F.lit(1)).over(Window.partitionBy("h"))).where(f"(times > 1 or place < 0) and place > {WITNESS}")
    return counted.withColumn("place", F.when(F.col("place") < 0, -1 - F.col("place")).otherwise(F.col("place")))


def _later_ones(h: np.ndarray, place: np.ndarray, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Rows of which all but the first of each ``h`` count; where a slice holds many, only its first is left to compare.

    The others get keys of their own and a negative place.
    """
    ids, versions = rows["id"].to_numpy(), rows["version"].to_numpy()
    order = np.lexsort((place, versions, ids, h))
    new = np.concatenate([[True], h[order][1:] != h[order][:-1]]) if len(h) else np.zeros(0, dtype=bool)
    group = np.cumsum(new) - 1
    first = order[new][group]
    known = np.zeros(len(h), dtype=bool)
    # Rows equal to the first are the same document once more, and not later.
    known[order] = (np.bincount(group)[group] >= FREQUENT if len(h) else new) & (
        (ids[order] != ids[first]) | (versions[order] != versions[first]) | (place[order] != place[first])
    )
    keys = np.where(known, mix(h ^ mix(ids.view(np.uint64) + place.astype(np.uint64))), h)
    return pa.RecordBatch.from_arrays(
        [pa.array(keys.view(np.int64)), pa.array(np.where(known, -1 - place, place), pa.int32()), *rows.columns], ["h", "place", "id", "version"]
    )


def _anchors(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Hashes of the runs that start at cover positions, for texts that hold a whole window."""
    period, cover = cover_for(window)
    width = window - period + 1
    for batch in batches:
        for part in slices(batch):
            data, starts, ends, first, owner = _words(part["text"])
            hashes = rolling(hash_spans(data, starts, ends), width)
            at = np.arange(len(hashes))
            place = at - first[owner[: len(at)]]
            fits = (at + width <= first[1:][owner[: len(at)]]) & (np.diff(first)[owner[: len(at)]] >= window)
            chosen = np.flatnonzero(fits & np.isin(place % period, cover))
            rows = part.select(["id", "version"]).take(pa.array(owner[chosen]))
            yield spread_repeats(hashes[chosen], place[chosen], rows)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each text, as it is shuffled whole."""
    for batch in batches:
        size = pa.array(np.diff(text_bytes(batch["text"])[1]), pa.int32())
        packed = [pa.compress(x.as_buffer(), "zstd", asbytes=True) if x.is_valid else None for x in batch["text"].cast(pa.binary())]
        yield pa.RecordBatch.from_arrays([batch["id"], batch["version"], size, pa.array(packed, pa.binary())], ["id", "version", "size", "packed"])


def _unpacked(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Bring the texts back, in slices of bounded size."""
    sizes = np.cumsum(batch["size"].to_numpy())
    start = 0
    while start < len(batch):
        stop = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + SLICE_BYTES)))
        part = batch.slice(start, stop - start)
        texts = [
            pa.decompress(x.as_buffer(), n, "zstd", asbytes=True) if x.is_valid else None
            for x, n in zip(part["packed"], part["size"].to_pylist(), strict=True)
        ]
        yield part.append_column("text", pa.array(texts, pa.binary()))
        start = stop


def _covered(lists: pa.Array, first: np.ndarray, before: int, after: int) -> np.ndarray:
    """Mark, for every listed word place of each text, the words from ``before`` places earlier to ``after`` later."""
    owner = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy())
    at = first[owner] + lists.flatten().to_numpy()
    change = np.zeros(first[-1] + 1, dtype=np.int64)
    np.add.at(change, np.maximum(at - before, first[owner]), 1)
    np.add.at(change, np.minimum(at + after + 1, first[owner + 1]), -1)
    return np.cumsum(change[:-1]) > 0


def _runs_near_anchors(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Hashes of all full windows that contain a repeated anchor."""
    period, _ = cover_for(window)
    for batch in batches:
        for part in _unpacked(batch.filter(batch["places"].is_valid())):
            data, starts, ends, first, owner = _words(part["text"])
            hashes = rolling(hash_spans(data, starts, ends, seed=1), window)
            near = _covered(part["places"], first, before=period - 1, after=0)[: len(hashes)]
            at = np.flatnonzero(near & (np.arange(len(hashes)) + window <= first[1:][owner[: len(hashes)]]))
            rows = part.select(["id", "version"]).take(pa.array(owner[at]))
            yield _later_ones(hashes[at], at - first[owner[at]], rows)


def _remaining(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Each text's words outside the removed windows, joined by single spaces."""
    for batch in batches:
        for part in _unpacked(batch):
            data, starts, ends, first, _ = _words(part["text"])
            kept = ~_covered(part["places"], first, before=0, after=window - 1)
            texts = []
            for a, b in zip(first[:-1], first[1:], strict=True):
                at = a + np.flatnonzero(kept[a:b])
                texts.append(b" ".join([data[s:e].tobytes() for s, e in zip(starts[at], ends[at], strict=True)]))
            left = np.add.reduceat(np.append(kept, False), first[:-1]) * (np.diff(first) > 0) if len(part) else np.zeros(0)
            words = np.diff(first)
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array(texts, pa.binary()).cast(pa.string()), pa.array(words, pa.int64()), pa.array(words - left, pa.int64())],
                ["id", "text", "n_words", "n_removed"],
            )


def remove_repeated_passages(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", window: int = 20) -> DataFrame:
    """Remove every word covered by a run of ``window`` words that also starts earlier.

    Earlier means in a document of smaller id, or further up in the same one;
    runs are judged on the input. Returns for each row ``doc_id``, ``text``
    (the remaining words joined by single spaces), ``n_words`` and
    ``n_removed``. Ids are whole numbers. Rows without id come before all
    others; rows of one id are ordered by a hash of their texts, and rows
    equal in both count as one document. A null or empty text has no words.
    """
    texts = docs.select(
        F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("id"), F.hash(text).alias("version"), F.col(text).alias("text")
    )
    # In this order, what a row shares with the one before lies together and compresses well.
    run = "h long, place int, id long, version int"
    places = F.collect_list("place").alias("places")
    anchors = texts.mapInArrow(partial(_anchors, window=window), run)
    repeated = repeated_places(anchors).groupBy("id", "version").agg(places)
    # Both joins below are outer joins on the same keys, so they read one shuffle of the compressed texts.
    packed = texts.mapInArrow(_pack, "id long, version int, size int, packed binary")
    runs = packed.join(repeated, ["id", "version"], "left").mapInArrow(partial(_runs_near_anchors, window=window), run)
    order = Window.partitionBy("h").orderBy("id", "version", "place")
    later = runs.withColumn("rank", F.rank().over(order)).where("rank > 1 or place < 0")
    later = later.withColumn("place", F.when(F.col("place") < 0, -1 - F.col("place")).otherwise(F.col("place")))
    later = later.groupBy("id", "version").agg(places)
    return (
        packed.join(later, ["id", "version"], "left")
        .mapInArrow(partial(_remaining, window=window), "id long, text string, n_words long, n_removed long")
        .select(F.nullif("id", F.lit(NO_ID)).alias(doc_id), F.col("text").alias(text), "n_words", "n_removed")
    )
