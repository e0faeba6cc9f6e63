"""Language identification with a string kernel.

Two pieces of text are as similar as the sets of byte n-grams they contain
(blended spectrum: n from 1 to 4, each set normalised by its size). A ridge
regression per language is fitted in the space spanned by a few landmark texts
(the Nystroem approximation). Because the kernel is a sum of products of
presence vectors, the landmarks and their weights fold into one weight per
n-gram and language, so scoring a batch is one matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlab.llm.hashing import slices, text_bytes

UNDETERMINED = "und"
PIECE_BYTES = 4096
PIECES_AT_ONCE = 64
# Hashed n-gram positions per n: single bytes need no hashing.
DIMENSIONS = {1: 256, 2: 8192, 3: 8192, 4: 8192}
STARTS = dict(zip(DIMENSIONS, np.cumsum([0, *DIMENSIONS.values()])[:-1].tolist(), strict=True))
WIDTH = sum(DIMENSIONS.values())


@dataclass(frozen=True)
class LanguageModel:
    """Languages in column order, and per n-gram position one weight for each language."""

    languages: tuple[str, ...]
    weights: np.ndarray


def _pieces(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut every text into pieces of equal length, at most ``PIECE_BYTES``; returns start, end and text number."""
    lengths = np.diff(offsets)
    count = -(-lengths // PIECE_BYTES)
    owner = np.repeat(np.arange(len(lengths)), count)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    starts = offsets[owner] + number * lengths[owner] // count[owner]
    ends = offsets[owner] + (number + 1) * lengths[owner] // count[owner]
    return starts, ends, owner


def presence(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row per piece: for each n-gram position whether it occurs, divided by the root of that n's set size."""
    out = np.zeros((len(starts), WIDTH), dtype=np.float32)
    lengths = ends - starts
    row = np.repeat(np.arange(len(starts)), lengths)
    at = np.arange(len(row)) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    code = np.zeros(len(at), dtype=np.uint32)
    for n, size in DIMENSIONS.items():
        inside = at + n <= ends[row]
        row, at, code = row[inside], at[inside], code[inside]
        code = code << np.uint32(8) | data[at + n - 1]
        place = code if n == 1 else code * np.uint32(2654435769) >> np.uint32(33 - size.bit_length())
        block = out[:, STARTS[n] : STARTS[n] + size]
        block[row, place] = 1
        block /= np.sqrt(np.maximum(block.sum(axis=1, keepdims=True), 1))
    return out


def _sample_features(column: pa.Array) -> list[bytes]:
    """Presence bits of one piece of each text, the piece chosen by the text's length."""
    data, offsets = text_bytes(pc.utf8_lower(column))
    starts, ends, owner = _pieces(offsets)
    found = []
    for i in range(len(column)):
        own = np.flatnonzero(owner == i)
        if len(own) == 0:
            found.append(b"")
            continue
        pick = own[int(offsets[i + 1] - offsets[i]) % len(own)]
        found.append(np.packbits(presence(data, starts[pick : pick + 1], ends[pick : pick + 1])[0] > 0).tobytes())
    return found


def _kernel_rows(bits: np.ndarray) -> np.ndarray:
    rows = bits.astype(np.float32)
    for n, size in DIMENSIONS.items():
        block = rows[:, STARTS[n] : STARTS[n] + size]
        block /= np.sqrt(np.maximum(block.sum(axis=1, keepdims=True), 1))
    return rows


def fit(
    labelled: DataFrame,
    *,
    id_col: str = "doc_id",
    text: str = "text",
    label: str = "lang",
    texts_per_language: int = 250,
    landmarks_per_language: int = 60,
    max_languages: int = 100,
    ridge: float = 1e-2,
) -> LanguageModel:
    """Fit on a bounded sample of labelled texts.

    At most ``texts_per_language`` texts of each of the ``max_languages`` most
    frequent labels are used, spread over the table by a hash of the id; the
    driver receives about 3 KB for each. Rows without label, id or text are
    passed over. Without any usable row the model knows no language.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text).alias("text"), F.col(label).alias("label"))
    rows = rows.where(F.col("label").isNotNull() & F.col("id").isNotNull())
    frequent = rows.groupBy("label").count().orderBy(F.desc("count"), "label").limit(max_languages)
    names = sorted(r["label"] for r in frequent.collect())
    slot = F.pmod(F.xxhash64("id"), F.lit(texts_per_language))
    chosen = (
        rows.where(F.col("label").isin(names))
        .groupBy("label", slot.alias("slot"))
        .agg(F.min(F.struct(F.xxhash64("id", F.lit(1)).alias("h"), "id")).alias("pick"))
        .select("pick.id", "label")
    )
    features = F.arrow_udf(lambda column: pa.array(_sample_features(column), pa.binary()), "binary")
    # At most texts_per_language * max_languages short rows are broadcast.
    sample = (
        rows.join(F.broadcast(chosen), ["id", "label"], "left_semi")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
        .select("label", F.xxhash64("id").alias("h"), features("text").alias("bits"))
        .where(F.length("bits") > 0)
        .collect()
    )
    if not sample:
        return LanguageModel((), np.zeros((WIDTH, 0), dtype=np.float32))
    sample.sort(key=lambda r: (r["label"], r["h"]))
    labels = np.array([r["label"] for r in sample])
    names = sorted(set(labels.tolist()))
    rows = _kernel_rows(np.stack([np.unpackbits(np.frombuffer(r["bits"], np.uint8), count=WIDTH) for r in sample]))
    marks = rows[np.concatenate([np.flatnonzero(labels == name)[:landmarks_per_language] for name in names])]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    kept = values > 1e-6 * values[-1]
    root = vectors[:, kept] / np.sqrt(values[kept])
    mapped = (rows @ marks.T) @ root
    each = np.array([(labels == name).sum() for name in names])
    balance = (len(labels) / len(names) / each)[np.searchsorted(names, labels)]
    targets = np.where(labels[:, None] == np.array(names)[None, :], 1.0, -1.0)
    gram = (mapped * balance[:, None]).T @ mapped + ridge * len(labels) / mapped.shape[1] * np.eye(mapped.shape[1])
    solution = np.linalg.solve(gram, (mapped * balance[:, None]).T @ targets)
    return LanguageModel(tuple(names), (marks.T @ (root @ solution)).astype(np.float32))


def _score(column: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Best language number and score of every text: the mean over its pieces, weighted by their length."""
    best, score = np.zeros(len(column), dtype=np.int64), np.zeros(len(column))
    data, offsets = text_bytes(pc.utf8_lower(column))
    starts, ends, owner = _pieces(offsets)
    total = np.zeros((len(column), len(model.languages)))
    for i in range(0, len(starts), PIECES_AT_ONCE):
        s, e, o = (x[i : i + PIECES_AT_ONCE] for x in (starts, ends, owner))
        np.add.at(total, o, (presence(data, s, e) @ model.weights) * (e - s)[:, None])
    length = np.maximum(np.diff(offsets), 1)
    if len(column):
        best = total.argmax(axis=1)
        score = np.clip((total.max(axis=1) / length + 1) / 2, 0, 1)
    return best, score


def language_of(text: Column | str, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for each whole text.

    A text that is null or holds no letter, and any text when the model knows
    no language, is ``und`` with score 0. Of equal scores the language first
    in alphabetical order is returned.
    """
    text = F.col(text) if isinstance(text, str) else text
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return nothing
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    def identify(column: pa.Array) -> pa.Array:
        parts = [_score(part["text"], model) for part in slices(pa.RecordBatch.from_arrays([column], ["text"]))]
        best, score = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.zeros(0, np.int64), np.zeros(0))
        names = pa.array(model.languages).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(score)], fields=list(kind))

    # Marked so that a filter on the result does not make Spark score every text a second time.
    found = F.arrow_udf(identify, "lang string, score double").asNondeterministic()(text)
    return F.when(text.rlike(r"\p{L}"), found).otherwise(nothing)


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of the documents, chosen by the id's checksum, that no model is fitted on."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))
