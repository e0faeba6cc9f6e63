"""Removal of long byte strings that occur more than once, by merging sorted suffixes.

Sorting every suffix of a corpus would move it hundreds of times over. Here
only chosen suffixes are sorted: each possible start of a repeated string
belongs to the anchor with the smallest hash in the window behind it, which
depends on the bytes alone, so equal strings have their anchor at the same
place. Anchors whose first bytes occur once are dropped, and those whose whole
surroundings occur again are settled by counting. What is left are the ends of
repeated passages and what they must be compared with: one suffix for each
different surroundings of the same anchor. These are sorted in each task and
exchanged front-coded (the length shared with the one before, and the rest); a
loser tree merges these runs and never compares a prefix again that it knows to
be shared.

A merge takes all suffixes behind one anchor. Where these are too many for one
task, as with a passage that very many documents quote, each string of theirs
becomes a row, and Spark counts the rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlab.llm.hashing import hash_spans, mix, slices, text_bytes
from trendlab.llm.passages import FREQUENT, NO_ID, _pack, _unpacked
from trendlab.storage import new_run_dir, write_parquet

# Text scanned for anchors at once: its arrays, eight times as large, stay in the processor's cache.
SCAN_BYTES = 1 << 18
RUN_SUFFIXES = 100_000
SUFFIXES_PER_GROUP = 50_000
# Suffixes whose strings are written out together; each has up to half the length of a string.
SPREAD_SUFFIXES = 2_000
# What a slice of text tells of an anchor: its first bytes repeat, its surroundings do, and another row stands for it.
REPEATED, SURROUNDINGS_REPEATED, REPRESENTED = 1, 2, 3
OWNER = ["id", "version", "place"]


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors with the first and last start they serve, and the text of each.

    A start is any place with ``length`` bytes of its text ahead. Its anchor is
    the smallest hash of eight bytes among the next ``length // 2``.
    """
    width, ends = length // 2, np.repeat(offsets[1:], np.diff(offsets))
    starts = np.flatnonzero(np.arange(len(data)) + length <= ends)
    if len(starts) == 0:
        return (np.zeros(0, dtype=np.int64),) * 4
    eight = np.ndarray((len(data) - 7,), dtype="<u8", buffer=np.ascontiguousarray(data), strides=(1,))
    # Hash above, place below: the minimum is the first place of the smallest hash.
    least, size = mix(eight) & np.uint64(0xFFFFFFFF00000000) | np.arange(len(eight), dtype=np.uint64), 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    anchor = (np.minimum(least[starts], least[starts + width - size]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    last = starts[np.append(new[1:], len(starts)) - 1]
    return anchor[new], starts[new], last, np.searchsorted(offsets[1:], starts[new], side="right")


def _known_repeats(h: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What one slice of text tells of its anchors, and which of them need not meet the others of their key.

    Of anchors that are frequent in the slice only the first is counted with
    those of other slices, so a passage that very many documents share puts a
    few rows per slice in a task, not one per document.
    """
    known, apart, left = np.zeros(len(h), dtype=np.int8), np.zeros(len(h), dtype=bool), np.arange(len(h))
    for values, first_knows, others_know in ((around, SURROUNDINGS_REPEATED, REPRESENTED), (h, REPEATED, REPEATED)):
        _, first, inverse, counts = np.unique(values[left], return_index=True, return_inverse=True, return_counts=True)
        frequent, other = counts[inverse] >= FREQUENT, first[inverse] != np.arange(len(left))
        known[left[frequent & ~other]] = np.maximum(known[left[frequent & ~other]], first_knows)
        known[left[frequent & other]] = np.maximum(known[left[frequent & other]], others_know)
        apart[left[frequent & other]] = True
        left = left[known[left] != REPRESENTED]
    return known, apart


def _anchor_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Each anchor with two hashes: of the bytes behind it that all its strings contain, and of all bytes of its strings."""
    for batch in batches:
        for part in slices(batch, limit=SCAN_BYTES):
            keys = np.rec.fromarrays([part["id"].to_numpy(), part["version"].to_numpy()])
            part = part.take(pa.array(np.sort(np.unique(keys, return_index=True)[1])))
            data, offsets = text_bytes(part["text"])
            at, first, last, owner = anchors(data, offsets, length)
            shared = at + length - length // 2 + 1
            h = hash_spans(data, at, shared)
            around = mix(h ^ mix(hash_spans(data, first, at) ^ mix(hash_spans(data, shared, last + length, seed=1))))
            known, apart = _known_repeats(h, around)
            rows, place = part.select(["id", "version"]).take(pa.array(owner)), at - offsets[owner]
            salt = np.where(apart, mix(rows["id"].to_numpy().view(np.uint64) + place.astype(np.uint64)) >> np.uint64(33) | np.uint64(1), np.uint64(0))
            columns = [pa.array(h.view(np.int64)), pa.array(around.view(np.int64)), pa.array(known), pa.array(salt.astype(np.int32))]
            columns += [pa.array(x, pa.int32()) for x in (place, at - first, last + length - at)]
            yield pa.RecordBatch.from_arrays([*columns, *rows.columns], ["h", "around", "known", "salt", "place", "before", "ahead", "id", "version"])


def _suffixes(part: pa.RecordBatch) -> Iterator[tuple[int, bool, tuple[bytes, int, int, int, int, int]]]:
    """For each listed anchor: its group, whether that is crowded, and its suffix, bytes ahead, count, text and place.

    The suffix holds the bytes from the anchor to the end of its last string,
    then the bytes before it back to its first start.
    """
    data, offsets = text_bytes(part["text"])
    raw, lists = data.tobytes(), part["places"]
    owner = np.repeat(np.arange(len(part)), lists.value_lengths().fill_null(0).to_numpy())
    listed = [lists.flatten().field(name).to_pylist() for name in ("group", "crowded", "place", "before", "ahead", "times")]
    ids = (part[name].to_numpy()[owner].tolist() for name in ("id", "version"))
    for base, doc, version, group, crowded, place, before, ahead, times in zip(offsets[owner].tolist(), *ids, *listed, strict=True):
        a = base + place
        yield group, crowded, (raw[a : a + ahead] + raw[a - before : a][::-1], ahead, times, doc, version, place)


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes need no comparison."""
    n = min(len(a), len(b))
    if a[known:n] == b[known:n]:
        return n
    differ = int.from_bytes(a[known:n], "big") ^ int.from_bytes(b[known:n], "big")
    return n - (differ.bit_length() + 7) // 8


def front_coded(suffixes: list[tuple[bytes, int, int]]) -> tuple[int, bytes]:
    """A sorted run: for each suffix the length shared with the last, its size, its bytes ahead, its count, the rest.

    Returned compressed, with the size before.
    """
    out, last = [], b""
    for suffix, ahead, count in suffixes:
        shared = shared_prefix(last, suffix)
        out.append(np.array([shared, len(suffix), ahead, min(count, 2)], dtype="<u2").tobytes())
        out.append(suffix[shared:])
        last = suffix
    run = b"".join(out)
    return len(run), pa.compress(run, "zstd", asbytes=True)


def _decoded(run: bytes, size: int) -> Iterator[tuple[bytes, int, int, int]]:
    """Suffix, bytes ahead, count, and length shared with the one before."""
    data, at, last = pa.decompress(run, size, "zstd", asbytes=True), 0, b""
    while at < len(data):
        shared, length, ahead, count = np.frombuffer(data, dtype="<u2", count=4, offset=at).tolist()
        last = last[:shared] + data[at + 8 : at + 8 + length - shared]
        at += 8 + length - shared
        yield last, ahead, count, shared


def merge_runs(runs: list[Iterator[tuple[bytes, int, int, int]]]) -> Iterator[tuple[bytes, int, int, int]]:
    """Merge sorted runs with a loser tree; each result names the length it shares with the one before.

    Every waiting suffix knows how much it shares with the last result. Of two,
    the one that shares more comes first; only if both share the same length
    are bytes compared, and only behind that length.
    """
    size = 1 << max(len(runs) - 1, 0).bit_length()
    heads: list[tuple | None] = [next(run, None) for run in runs] + [None] * (size - len(runs))
    known = [0] * size

    def wins(a: int, b: int) -> bool:
        """Whether run a's head comes before b's; the loser then knows what it shares with the winner."""
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return y is None
        if known[a] != known[b]:
            return known[a] > known[b]
        shared = shared_prefix(x[0], y[0], known[a])
        first = x[0][shared : shared + 1] <= y[0][shared : shared + 1]
        known[b if first else a] = shared
        return first

    losers = [0] * size
    level = list(range(size))
    node = size
    while len(level) > 1:
        winners = []
        node -= len(level) // 2
        for i in range(0, len(level), 2):
            a, b = level[i], level[i + 1]
            if not wins(a, b):
                a, b = b, a
            losers[node + i // 2] = b
            winners.append(a)
        level = winners
    best = level[0]
    while heads[best] is not None:
        suffix, ahead, count, _ = heads[best]
        yield suffix, ahead, count, known[best]
        heads[best] = next(runs[best], None)
        known[best] = heads[best][3] if heads[best] else 0
        node = (best + size) // 2
        while node:
            if wins(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def _strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """A row for each string behind a crowded anchor: hashes of its halves, its start before the anchor, its count and anchor."""
    held: list[tuple[bytes, int, int, int, int, int]] = []

    def flush() -> pa.RecordBatch:
        suffixes, ahead, *others = zip(*held, strict=True)
        texts = [s[n:][::-1] + s[:n] for s, n in zip(suffixes, ahead, strict=True)]
        ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        strings = np.array([len(t) - length + 1 for t in texts], dtype=np.int64)
        suffix = np.repeat(np.arange(len(texts)), strings)
        number = np.arange(len(suffix)) - np.repeat(np.cumsum(strings) - strings, strings)
        start = np.repeat(ends - strings - length + 1, strings) + number
        before = np.repeat([len(s) - n for s, n in zip(suffixes, ahead, strict=True)], strings) - number
        data, half = np.frombuffer(b"".join(texts), dtype=np.uint8), length // 2
        halves = hash_spans(data, start, start + half), hash_spans(data, start + half, start + length)
        held.clear()
        columns = [*(pa.array(h.view(np.int64)) for h in halves), pa.array(before, pa.int32())]
        columns += [pa.array(np.array(x)[suffix], kind) for x, kind in zip(others, (pa.int32(), pa.int64(), pa.int32(), pa.int32()), strict=True)]
        return pa.RecordBatch.from_arrays(columns, ["left", "right", "before", "times", *OWNER])

    for batch in batches:
        for part in _unpacked(batch.filter(batch["places"].is_valid())):
            for _, crowded, suffix in _suffixes(part):
                if crowded:
                    held.append(suffix)
                    if len(held) == SPREAD_SUFFIXES:
                        yield flush()
    if held:
        yield flush()


def _sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of a task, group by group, and front-code them; those at crowded anchors are left out."""
    held: dict[int, list[tuple[bytes, int, int, int, int, int]]] = defaultdict(list)
    count = 0

    def flush() -> pa.RecordBatch:
        groups, runs = sorted(held), [sorted(held[g]) for g in sorted(held)]
        coded = [front_coded([s[:3] for s in run]) for run in runs]
        columns = [pa.array(groups, pa.int32()), pa.array([n for n, _ in coded], pa.int32()), pa.array([packed for _, packed in coded], pa.binary())]
        for i, kind in ((3, pa.int64()), (4, pa.int32()), (5, pa.int32())):
            columns.append(pa.array([[s[i] for s in run] for run in runs], pa.list_(kind)))
        held.clear()
        return pa.RecordBatch.from_arrays(columns, ["group", "size", "run", *OWNER])

    for batch in batches:
        for part in _unpacked(batch.filter(batch["places"].is_valid())):
            for group, crowded, suffix in _suffixes(part):
                if not crowded:
                    held[group].append(suffix)
                    count += 1
            if count >= RUN_SUFFIXES:
                yield flush()
                count = 0
    yield flush()


def _repeated_reach(group: list[tuple[bytes, int, int, tuple, int]], length: int) -> Iterator[tuple]:
    """Of sorted suffixes that share their first bytes: how far before the anchor repeated strings start, at most and at least.

    No suffix shares more with another than with a neighbour, so only strings
    that end within that length can be repeated. Suffixes that are known to
    occur more than once are compared with, but not returned.
    """
    reach: list[list[int]] = [[] for _ in group]
    by_distance = defaultdict(list)
    shared = [0, *(entry[4] for entry in group[1:]), 0]
    for i, (suffix, ahead, *_) in enumerate(group):
        for before in range(length - min(ahead, max(shared[i], shared[i + 1])), len(suffix) - ahead + 1):
            by_distance[before].append(i)
    for before, members in by_distance.items():
        seen: dict[tuple[bytes, bytes], int] = {}
        for i in members:
            suffix, ahead = group[i][:2]
            other = seen.setdefault((suffix[: length - before], suffix[ahead : ahead + before]), i)
            if other != i:
                reach[i].append(before)
                reach[other].append(before)
    for (_, _, count, owner, _), found in zip(group, reach, strict=True):
        if found and count == 1:
            yield *owner, max(found), min(found)


def _merged(table: pa.Table, length: int) -> pa.Table:
    """Merge the runs of one group of suffixes and find those that hold repeated strings."""
    runs = []
    for run, size, *owners in zip(table["run"], table["size"].to_pylist(), *(table[name].to_pylist() for name in OWNER), strict=True):
        owned = zip(_decoded(run.as_buffer(), size), zip(*owners, strict=True), strict=True)
        runs.append((suffix, ahead, (count, owner), shared) for (suffix, ahead, count, shared), owner in owned)
    found, group, least = [], [], length - length // 2 + 1
    for suffix, ahead, (count, owner), shared in merge_runs(runs):
        if group and shared < least:
            found += _repeated_reach(group, length)
            group = []
        group.append((suffix, ahead, count, owner, shared))
    found += _repeated_reach(group, length)
    columns = zip(*found, strict=True) if found else [()] * 5
    kinds = (pa.int64(), *[pa.int32()] * 4)
    return pa.Table.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], [*OWNER, "farthest", "nearest"])


def _remaining(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in _unpacked(batch):
            data, offsets = text_bytes(part["text"])
            spans = part["spans"]
            base = np.repeat(offsets[:-1], spans.value_lengths().fill_null(0).to_numpy())
            start, stop = (base + spans.flatten().field(name).to_numpy() for name in ("start", "stop"))
            change = np.zeros(len(data) + 1, dtype=np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, stop, -1)
            gone = np.cumsum(change)[:-1] > 0
            opens = gone & ~np.concatenate([[False], gone[:-1]])[: len(gone)]
            opens[offsets[:-1][np.diff(offsets) > 0]] = gone[offsets[:-1][np.diff(offsets) > 0]]
            total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
            kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            columns = [part["id"], pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (np.diff(offsets), total(gone), total(opens)))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "kept", "n_bytes", "n_removed", "n_spans"])


def _judged_anchors(texts: DataFrame, length: int) -> DataFrame:
    """Anchors whose first bytes occur more than once: whether all their surroundings do, and one row chosen for equal ones."""
    kind = "h long, around long, known byte, salt int, place int, before int, ahead int, id long, version int"
    found = texts.mapInArrow(partial(_anchor_rows, length=length), kind)
    times = F.count(F.lit(1)).over(Window.partitionBy("h", "salt"))
    repeated = found.withColumn("times", times).where("times > 1 or known > 0").withColumn("owner", F.xxhash64(*OWNER))
    represented = F.col("known") == REPRESENTED
    equal = repeated.withColumn("salt", F.when(represented, F.col("salt")).otherwise(0))
    same = Window.partitionBy("around", "salt")
    # A row that occurs twice is one document, so owners are compared, not counted.
    return equal.select(
        "h", *OWNER, "before", "ahead",
        (~represented & (F.row_number().over(same.orderBy("owner")) == 1)).alias("chosen"),
        ((F.col("known") >= SURROUNDINGS_REPEATED) | (F.min("owner").over(same) != F.max("owner").over(same))).alias("whole"),
    )


def _counted_strings(texts: DataFrame, folder: str, length: int) -> DataFrame:
    """What ``_merged`` finds, for the suffixes at crowded anchors."""
    kind = "left long, right long, before int, times int, id long, version int, place int"
    strings = write_parquet(texts.mapInArrow(partial(_strings, length=length), kind), folder)
    repeated = strings.groupBy("left", "right").agg(F.sum("times").alias("times")).where("times > 1").select("left", "right")
    return strings.join(repeated, ["left", "right"]).groupBy(*OWNER).agg(F.max("before").alias("farthest"), F.min("before").alias("nearest"))


def remove_repeated_strings(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", length: int = 400, merged_suffixes: int = SUFFIXES_PER_GROUP
) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that occurs anywhere else as well.

    All occurrences go, the first included; they may overlap and lie in the
    same text, and are judged on the input. Returns for each row ``doc_id``,
    ``kept`` (the remaining UTF-8 bytes, which may cut a character),
    ``n_bytes``, ``n_removed`` and ``n_spans``, the number of removed runs.
    Ids are whole numbers. Rows equal in id and text count as one document and
    do not repeat each other. A null or empty text has no bytes.

    An anchor with more than ``merged_suffixes`` different suffixes is not
    merged in one task; its strings are counted as rows.
    """
    spark, run = docs.sparkSession, new_run_dir(docs.sparkSession, "repeated-strings")
    texts = docs.select(
        F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("id"), F.hash(text).alias("version"), F.col(text).alias("text")
    )
    judged = write_parquet(_judged_anchors(texts, length), f"{run}/anchors")
    chosen = judged.where("chosen")
    # Only surroundings that occur once are still open, and only if the same anchor has others.
    rivals = chosen.groupBy("h").agg(F.count(F.lit(1)).alias("rivals"), F.bool_or(~F.col("whole")).alias("open")).where("rivals > 1 and open")
    suffixes, most = rivals.agg(F.sum("rivals"), F.max("rivals")).first()
    groups = max(spark.sparkContext.defaultParallelism, -(-(suffixes or 0) // SUFFIXES_PER_GROUP))
    place = F.struct(
        F.pmod("h", F.lit(groups)).cast("int").alias("group"), (F.col("rivals") > merged_suffixes).alias("crowded"),
        "place", "before", "ahead", F.when(F.col("whole"), 2).otherwise(1).alias("times"),
    )
    compared = chosen.join(rivals, "h").groupBy("id", "version").agg(F.collect_list(place).alias("places"))
    # Both joins with the texts are outer joins on the same keys, so they read one shuffle of the compressed texts.
    packed = texts.mapInArrow(_pack, "id long, version int, size int, packed binary")
    once = packed.join(compared, ["id", "version"], "left").dropDuplicates(["id", "version"])
    runs = once.mapInArrow(_sorted_runs, "group int, size int, run binary, id array<long>, version array<int>, place array<int>")
    reach = runs.groupBy("group").applyInArrow(
        lambda table: _merged(table, length), "id long, version int, place int, farthest int, nearest int"
    )
    if (most or 0) > merged_suffixes:
        reach = reach.unionByName(_counted_strings(once, f"{run}/strings", length))
    whole = judged.where("whole").select(*OWNER, F.col("before").alias("farthest"), (length - F.col("ahead")).alias("nearest"))
    span = F.struct((F.col("place") - F.col("farthest")).alias("start"), (F.col("place") - F.col("nearest") + length).alias("stop"))
    spans = whole.unionByName(reach).groupBy("id", "version").agg(F.collect_list(span).alias("spans"))
    kept = packed.join(spans, ["id", "version"], "left").mapInArrow(
        partial(_remaining, length=length), "id long, kept binary, n_bytes long, n_removed long, n_spans long"
    )
    return kept.select(F.nullif("id", F.lit(NO_ID)).alias(doc_id), "kept", "n_bytes", "n_removed", "n_spans")
