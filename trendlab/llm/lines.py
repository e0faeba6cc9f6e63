"""Removal of line passages that repeat across a corpus.

Any repeated passage of several lines consists of repeated pairs of successive
lines, whatever stands around it. So every pair is hashed, those that occur more
than once are compared byte by byte, and all but the first of equal ones are
removed; together they cover a passage from its first line to its last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlab.llm.hashing import WHITE_SPACE, hash_spans, slices, text_bytes
from trendlab.storage import new_run_dir, write_parquet


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every line with its line break, and each text's first line (with a closing entry)."""
    ends = np.union1d(np.flatnonzero(data == 10) + 1, offsets[1:])
    ends = ends[ends > 0]
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)[: len(ends)]
    return starts, ends, np.searchsorted(starts, offsets)


def pair_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every two successive lines, and the text they belong to.

    Blank lines do not count as lines; those between the two belong to the pair.
    """
    starts, ends, first = _lines(data, offsets)
    ink = np.concatenate([[0], np.cumsum(~WHITE_SPACE[data])])
    filled = np.flatnonzero(ink[ends] > ink[starts])
    owner = np.searchsorted(first[1:], filled, side="right")
    pair = np.flatnonzero(owner[1:] == owner[:-1])
    return starts[filled[pair]], ends[filled[pair + 1]], owner[pair]


def _pair_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and hash of every pair of lines."""
    for batch in batches:
        for part in slices(batch):
            data, offsets = text_bytes(part["text"])
            starts, ends, owner = pair_spans(data, offsets)
            number = np.arange(len(owner)) - np.searchsorted(owner, owner)
            # The last line of a text may lack its line break: leave the closing break out of the hash.
            bare = ends - (data[ends - 1] == 10) if len(ends) else ends
            hashes = hash_spans(data, starts, bare).view(np.int64)
            keys = part["key"].take(pa.array(owner))
            yield pa.RecordBatch.from_arrays([keys, pa.array(number, pa.int32()), pa.array(hashes)], ["key", "n", "h"])


def _pair_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the pairs that ``hits`` names by number."""
    for batch in batches:
        for part in slices(batch):
            data, offsets = text_bytes(part["text"])
            starts, ends, owner = pair_spans(data, offsets)
            hits = part["hits"].flatten()
            text = np.repeat(np.arange(len(part)), part["hits"].value_lengths().to_numpy())
            pair = np.searchsorted(owner, text) + hits.field("n").to_numpy()
            found = [data[s:e].tobytes().removesuffix(b"\n") for s, e in zip(starts[pair], ends[pair], strict=True)]
            columns = [part["key"].take(pa.array(text)), *hits.flatten(), pa.array(found, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "n", "h", "is_first", "bytes"])


def _without(column: pa.Array, removed: pa.Array) -> pa.Array:
    """Each text without the pairs whose numbers are given; a text that loses none stays as it is."""
    data, offsets = text_bytes(column)
    starts, ends, owner = pair_spans(data, offsets)
    first = np.searchsorted(owner, np.arange(len(column)))
    found = []
    for i, numbers in enumerate(removed.to_pylist()):
        if not numbers:
            found.append(column[i].as_py())
            continue
        kept = np.ones(offsets[i + 1] - offsets[i], dtype=bool)
        for pair in first[i] + np.array(numbers):
            kept[starts[pair] - offsets[i] : ends[pair] - offsets[i]] = False
        found.append(data[offsets[i] : offsets[i + 1]][kept].tobytes().decode("utf-8", "replace"))
    return pa.array(found, pa.string())


def remove_repeated_lines(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", removed: str = "removed_chunks"
) -> DataFrame:
    """Remove every passage of two or more lines that also stands earlier.

    Earlier means in a document of smaller id (null before all), or further up
    in the same one; passages are judged on the input. Blank lines do not count
    as lines. Returns the input's rows and columns with the shortened ``text``,
    and ``removed``, the number of passages taken out (a column of that name in
    the input is replaced). A null text stays null, a text that was all
    repeated becomes empty. Rows equal in id and text count as one document
    and are all shortened alike.
    """
    run = new_run_dir(docs.sparkSession, "repeated-lines")
    columns = [c for c in docs.columns if c != removed]
    key = F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("version")).alias("key")
    kind = f"struct<id:{docs.schema[doc_id].dataType.simpleString()},version:bigint>"
    texts = docs.select(key, F.col(text).alias("text"))
    pairs = write_parquet(texts.mapInArrow(_pair_rows, f"key {kind}, n int, h bigint").distinct(), f"{run}/pairs")
    firsts = (
        pairs.groupBy("h")
        .agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("key", "n")).alias("first"))
        .where("times > 1")
        .select("h", "first")
    )
    hit = F.struct("n", "h", (F.struct("key", "n") == F.col("first")).alias("is_first"))
    repeated = pairs.join(firsts, "h").groupBy("key").agg(F.collect_list(hit).alias("hits"))
    found = write_parquet(
        texts.join(repeated, "key").mapInArrow(_pair_bytes, f"key {kind}, n int, h bigint, is_first boolean, bytes binary"),
        f"{run}/bytes",
    )
    originals = found.where("is_first").select("h", F.col("bytes").alias("original")).dropDuplicates(["h"])
    confirmed = (
        found.where("not is_first")
        .join(originals, "h")
        .where(F.col("bytes") == F.col("original"))
        .groupBy("key")
        .agg(F.collect_set("n").alias("removed"))
    )
    rows = docs.select(key, F.col(text).alias("text"), F.struct(*[c for c in columns if c != text]).alias("row"))
    # Marked so that a filter on the result does not make Spark cut every text a second time.
    shortened = F.arrow_udf(_without, "string").asNondeterministic()("text", "removed")
    # A pair that touches one before it continues the same passage.
    touching = F.flatten(F.array(F.transform("removed", lambda n: n + 1), F.transform("removed", lambda n: n + 2)))
    passages = F.size(F.array_except("removed", touching))
    return rows.join(confirmed, "key", "left").select(
        *[shortened.alias(c) if c == text else F.col("row")[c].alias(c) for c in columns],
        F.greatest(passages, F.lit(0)).alias(removed),
    )
