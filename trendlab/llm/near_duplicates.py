"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Shingles are ordered by hash. In two sets of similarity ``t`` at most
``size * (1 - t) / t`` shingles differ, so when the order is cut into more
ranges than that, at least one range holds the same shingles in both. Each set
is indexed by these ranges: a key stands for a combination of several
shingles, so a shingle that very many documents share brings none of them
together by itself. A few ranges to spare make up for empty ones; a set with
more empty ranges than that is also indexed by the single shingles of its
prefix. Sets that meet under a key are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlab.llm.components import connected_components
from trendlab.llm.hashing import SLICE_BYTES, hash_spans, mix, rolling, slices, text_bytes, word_spans
from trendlab.llm.passages import NO_ID, _pack, _unpacked
from trendlab.storage import new_run_dir, write_parquet

# Sizes in one class share the number of ranges.
CLASS_GROWTH = 1.3
# Ranges to spare for empty ones, as a share of the ranges needed.
SPARE_RANGES = 0.15
# Words of 64 bits in a set's parity sketch.
SKETCH_WORDS = 32
# Sets under one key that a task compares with as many others of it.
PART_SETS = 4000


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, and where each text's begin (with a closing entry)."""
    data, offsets = text_bytes(texts)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    starts, ends, first = word_spans(data, offsets)
    hashes, count = hash_spans(data, starts, ends), np.diff(first)
    runs = rolling(hashes, words)
    owner = np.repeat(np.arange(len(count)), count)
    whole = np.arange(len(runs)) + words <= first[1:][owner[: len(runs)]]
    found, text = [runs[whole]], [owner[: len(runs)][whole]]
    # A text with fewer words is one shingle.
    for n in range(1, words):
        short = np.flatnonzero(count == n)
        found.append(mix(sum((hashes[first[short] + i] * np.uint64(2 * i + 3) for i in range(n)), np.uint64(n))))
        text.append(short)
    values, text = np.concatenate(found), np.concatenate(text)
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[new], np.searchsorted(text[new], np.arange(len(count) + 1))


def _segment_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash for the set of values from each start to the next."""
    return mix(np.add.reduceat(mix(values + np.uint64(1)), starts)) if len(starts) else np.zeros(0, np.uint64)


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Each document's set: its identity and size."""
    for batch in batches:
        for part in slices(batch):
            values, first = shingle_sets(part["text"], words)
            size = np.diff(first)
            ids = np.zeros(len(part), dtype=np.uint64)
            ids[size > 0] = _segment_hashes(values, first[:-1][size > 0])
            yield pa.RecordBatch.from_arrays([part["id"], part["version"], pa.array(ids.view(np.int64)), pa.array(size, pa.int64())], ["id", "version", "set_id", "size"])


def size_classes(largest: int) -> np.ndarray:
    """Smallest size of every class."""
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append(max(bounds[-1] + 1, int(bounds[-1] * CLASS_GROWTH)))
    return np.array(bounds)


def _index_keys(batches: Iterator[pa.RecordBatch], words: int, same: int, of: int) -> Iterator[pa.RecordBatch]:
    """Keys of every set, for its own size class and for those in which a smaller partner may lie.

    Sets that the task has met before are left out.
    """
    met: set[int] = set()
    for batch in batches:
        for part in slices(batch):
            values, first = shingle_sets(part["text"], words)
            size = np.diff(first)
            filled = np.flatnonzero(size)
            ids = np.zeros(len(part), dtype=np.uint64)
            ids[filled] = _segment_hashes(values, first[filled])
            filled = np.array([i for i in filled if not (int(ids[i]) in met or met.add(int(ids[i])))], dtype=np.int64)
            bounds = size_classes(int(size.max(initial=1)))
            own = np.searchsorted(bounds, size, side="right") - 1
            least = np.searchsorted(bounds, -(-size * same // of), side="right") - 1
            found = []
            for shift in range(int((own - least).max(initial=0)) + 1):
                texts = filled[own[filled] - least[filled] >= shift]
                kind = own[texts] - shift
                differ = (bounds[kind + 1] - 1) * (of - same) // same
                spare = np.where(differ > 0, 1 + (differ * SPARE_RANGES).astype(np.int64), 0)
                ranges = differ + 1 + spare
                at = np.repeat(first[texts] - np.cumsum(size[texts]) + size[texts], size[texts]) + np.arange(size[texts].sum())
                row = np.repeat(np.arange(len(texts)), size[texts])
                place = (values[at] >> np.uint64(32)) * ranges[row].astype(np.uint64) >> np.uint64(32)
                new = np.ones(len(at), dtype=bool)
                new[1:] = (place[1:] != place[:-1]) | (row[1:] != row[:-1])
                starts = np.flatnonzero(new)
                salt = kind[row[starts]].astype(np.uint64) << np.uint64(40) | place[starts]
                found.append((mix(_segment_hashes(values[at], starts) + salt), texts[row[starts]]))
                gaps = ranges - np.bincount(row[starts], minlength=len(texts))
                prefix = np.flatnonzero((gaps > spare)[row] & (at - first[texts][row] <= differ[row]))
                found.append((mix(values[at][prefix] ^ (kind[row[prefix]].astype(np.uint64) + np.uint64(1))), texts[row[prefix]]))
            keys, text = (np.concatenate(x) for x in zip(*found, strict=True))
            columns = [pa.array(x.view(np.int64)) for x in (keys, ids[text])]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(size[text], pa.int32())], ["key", "set_id", "size"])


def _similar(batches: Iterator[pa.RecordBatch], words: int, same: int, of: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose sets are similar enough."""
    for batch in batches:
        size = np.cumsum(batch["size_a"].to_numpy().astype(np.int64) + batch["size_b"].to_numpy())
        start = 0
        while start < len(batch):
            stop = max(start + 1, int(np.searchsorted(size, (size[start - 1] if start else 0) + SLICE_BYTES)))
            part, start = batch.slice(start, stop - start), stop
            values, pair, total = [], [], 0
            for x in "ab":
                texts = [pa.decompress(t.as_buffer(), n, "zstd", asbytes=True) for t, n in zip(part[f"text_{x}"], part[f"size_{x}"].to_pylist(), strict=True)]
                found, first = shingle_sets(pa.array(texts, pa.binary()), words)
                values.append(found)
                pair.append(np.repeat(np.arange(len(part)), np.diff(first)))
                total = total + np.diff(first)
            values, pair = np.concatenate(values), np.concatenate(pair)
            order = np.lexsort((values, pair))
            values, pair = values[order], pair[order]
            twice = (values[1:] == values[:-1]) & (pair[1:] == pair[:-1])
            shared = np.bincount(pair[1:][twice], minlength=len(part))
            yield part.select(["a", "b"]).filter(pa.array(of * shared >= same * (total - shared)))


def _sketches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """For each set a row of bits, each telling whether an odd number of its shingles falls there.

    The bits that differ between two sketches are never more than the shingles that differ between the sets.
    """
    for batch in batches:
        for part in _unpacked(batch):
            values, first = shingle_sets(part["text"], words)
            bits = np.bincount(
                np.repeat(np.arange(len(part)), np.diff(first)) * 64 * SKETCH_WORDS + (values % np.uint64(64 * SKETCH_WORDS)).astype(np.int64),
                minlength=len(part) * 64 * SKETCH_WORDS,
            )
            packed = np.packbits((bits & 1).astype(bool)).reshape(len(part), -1)
            yield pa.RecordBatch.from_arrays([part["set_id"], pa.array([x.tobytes() for x in packed], pa.binary())], ["set_id", "sketch"])


def _possible_pairs(batches: Iterator[pa.RecordBatch], same: int, of: int, spanning: bool) -> Iterator[pa.RecordBatch]:
    """Pairs in one cell, in different groups so far, that their sketches do not rule out. Rows come sorted by cell.

    With ``spanning``, only as many pairs as it takes to join the groups.
    """
    found: set[tuple[int, int]] = set()
    joined: dict[int, int] = {}

    def group_of(root: int) -> int:
        while (above := joined.get(root, root)) != root:
            joined[root] = joined.get(above, above)
            root = above
        return root

    def compare(group: pa.Table) -> None:
        ids, roots, size = (group[c].to_numpy() for c in ("set_id", "root", "size"))
        if (roots == roots[0]).all():
            return
        bits = np.frombuffer(b"".join(group["sketch"].to_pylist()), dtype=np.uint64).reshape(-1, SKETCH_WORDS)
        for i in range(len(ids) - 1):
            others = i + 1 + np.flatnonzero(roots[i + 1 :] != roots[i])
            differ = np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1, dtype=np.int64)
            near = others[differ * (of + same) <= (size[others].astype(np.int64) + size[i]) * (of - same)]
            for other, root in zip(ids[near].tolist(), roots[near].tolist(), strict=True):
                if spanning:
                    a, b = group_of(int(roots[i])), group_of(root)
                    if a == b:
                        continue
                    joined[a] = b
                found.add((min(other, int(ids[i])), max(other, int(ids[i]))))

    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        cells = table["cell"].to_numpy()
        borders = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]])) if len(cells) else []
        for start, stop in zip(borders[:-1], borders[1:], strict=True):
            compare(table.slice(start, stop - start))
        # The last cell may go on in the next batch.
        held = table.slice(borders[-1]) if len(cells) else None
    if held is not None:
        compare(held)
    a, b = zip(*found, strict=True) if found else ((), ())
    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def in_cells(placed: DataFrame, part_sets: int) -> DataFrame:
    """Lay the sets of each key out in cells of bounded size, so that any two of them meet in one.

    ``placed`` has a column ``members``, the number of sets under the key. A key
    of up to twice ``part_sets`` sets is one cell. A larger one is cut into parts
    by hash, and every two of its parts share a cell.
    """
    parts = F.ceil(F.col("members") / part_sets)
    own = F.pmod(F.xxhash64("set_id"), F.col("parts"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda p: p != F.col("part"))
    cells = F.when(F.col("parts") <= 2, F.array(F.lit(0).cast("long"))).otherwise(others)
    cut = placed.withColumn("parts", parts).withColumn("part", F.when(F.col("parts") > 2, own).otherwise(0))
    cell = F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other"))
    return cut.withColumn("other", F.explode(cells)).withColumn("cell", cell).drop("members", "parts", "part", "other")


def near_duplicate_groups(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", words: int = 5, similarity: tuple[int, int] = (80, 100),
    part_sets: int = PART_SETS,
) -> DataFrame:
    """Groups of documents connected by a shingle similarity of at least ``similarity``.

    Returns for each row ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest id that can be reached over links. Words are separated by ASCII
    white space, with A-Z in lower case; a document with fewer than ``words``
    words is one shingle. Documents without words are linked with nothing.
    Ids are whole numbers; rows without id take part in links but give a group
    no name, so a group of such rows alone has a null ``component_id``.

    Documents with equal sets are one node. Under each key all sets are first
    compared with one of them, so a large group costs a comparison per member,
    not one per pair. Those that no chain of links has joined yet are held
    against each other by short sketches; a key with very many of them is cut
    into parts of about ``part_sets``, and every two parts are a task's work. Of
    the pairs that the sketches cannot rule out, first only those are compared
    in full that could join two groups, then all that are still apart.
    """
    same, of = similarity
    run = new_run_dir(docs.sparkSession, "near-duplicates")
    texts = docs.select(
        F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("id"), F.hash(text).alias("version"), F.col(text).alias("text")
    )
    sets = texts.mapInArrow(partial(_sets, words=words), "id long, version int, set_id long, size long")
    sets = write_parquet(sets, f"{run}/sets")
    keys = texts.mapInArrow(partial(_index_keys, words=words, same=same, of=of), "key long, set_id long, size int")
    under_key = Window.partitionBy("key")
    shared = keys.withColumn("first", F.min("set_id").over(under_key)).withColumn("last", F.max("set_id").over(under_key))
    shared = write_parquet(shared.where("first <> last").drop("last"), f"{run}/keys").distinct()

    # One text for every set that shares a key.
    chosen = sets.groupBy("set_id").agg(F.min(F.struct("id", "version")).alias("pick"))
    chosen = shared.select("set_id").distinct().join(chosen, "set_id").select("set_id", "pick.id", "pick.version")
    packed = texts.where("text is not null").mapInArrow(_pack, "id long, version int, size int, packed binary")
    held = packed.join(chosen, ["id", "version"]).select("set_id", "size", "packed")
    held = write_parquet(held.dropDuplicates(["set_id"]), f"{run}/texts")

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        a, b = (held.toDF(x, f"size_{x}", f"text_{x}") for x in "ab")
        rows = pairs.join(a, "a").join(b, "b").select("a", "b", "size_a", "text_a", "size_b", "text_b")
        return write_parquet(rows.mapInArrow(partial(_similar, words=words, same=same, of=of), "a long, b long"), f"{run}/{name}")

    pairs = write_parquet(shared.where("set_id <> first").select(F.col("first").alias("a"), F.col("set_id").alias("b")).distinct(), f"{run}/pairs")
    links = linked(pairs, "links")
    roots = connected_components(links)

    # What is left: sets under one key that are in different groups so far.
    tested = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    for name, spanning in (("joining", True), ("apart", False)):
        placed = shared.join(roots, shared["set_id"] == roots["node"], "left").select(
            "key", "set_id", "size", F.coalesce("root", "set_id").alias("root")
        )
        groups = placed.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most"), F.count(F.lit(1)).alias("members"))
        placed = write_parquet(placed.join(groups.where("least <> most").select("key", "members"), "key"), f"{run}/{name}")
        sketches = held.join(placed.select("set_id").distinct(), "set_id").mapInArrow(partial(_sketches, words=words), "set_id long, sketch binary")
        left = in_cells(placed.join(sketches, "set_id"), part_sets).select("cell", "set_id", "size", "root", "sketch")
        left = left.repartition("cell").sortWithinPartitions("cell")
        left = left.mapInArrow(partial(_possible_pairs, same=same, of=of, spanning=spanning), "a long, b long")
        left = write_parquet(left.distinct().join(tested, ["a", "b"], "left_anti"), f"{run}/{name}-pairs")
        tested, links = tested.union(left), links.union(linked(left, f"{name}-links"))
        roots = connected_components(links)

    placed = sets.join(roots, sets["set_id"] == roots["node"], "left").select(
        "id", "size", F.when(F.col("size") > 0, F.coalesce("root", "set_id")).alias("root")
    )
    placed = placed.withColumn("id", F.nullif("id", F.lit(NO_ID)))
    names = placed.where("root is not null").groupBy("root").agg(F.min("id").alias("name"))
    return placed.join(names, "root", "left").select(
        F.col("id").alias(doc_id), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("name")).otherwise(F.col("id")).alias("component_id"),
    )
