"""Toxic texts by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text.
Each short window of a text is compressed with both; where the toxic one saves
bytes, the window holds what is typical of toxic texts. How much each
difference in length tells is calibrated on labelled texts that the
dictionaries have not seen, and so is the threshold.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlab.storage import new_run_dir, write_parquet

WORD = re.compile(r"[^\W\d_]+")
WINDOW_WORDS = 4
# Known to both dictionaries and set before each window: zstandard stores very short inputs uncompressed.
LEAD = b"0123456789abcdefghijklmnopqrstuvwxyz+0123456789"
ORDINARY_BYTES = 8_000
MOST_SEGMENTS = 200
# Differences in length, in bytes, that are told apart; larger ones count as these.
LEAST, MOST = -15, 24


@dataclass(frozen=True)
class ToxicityModel:
    """Contents of both dictionaries, the weight of each difference in length, and the calibrated threshold."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...] = ()
    threshold: float = 0.0
    scale: float = 1.0


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=18, hash_log=14, chain_log=14, search_log=5, min_match=4, strategy=zstandard.STRATEGY_GREEDY,
        write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    return zstandard.ZstdCompressor(
        compression_params=settings, dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    )


def _differences(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """For each text, how many of its windows the toxic dictionary shortens by how many bytes more than the ordinary one."""
    ordinary, toxic = _compressor(model.ordinary).compress, _compressor(model.toxic).compress
    counts = np.zeros((len(texts), MOST - LEAST + 1), dtype=np.int64)
    for row, text in zip(counts, texts, strict=True):
        words = WORD.findall((text.as_py() or "").lower())
        windows = [LEAD + f" {' '.join(words[i : i + WINDOW_WORDS])} ".encode() for i in range(0, len(words), WINDOW_WORDS)]
        saved = np.array([len(ordinary(w)) - len(toxic(w)) for w in windows], dtype=np.int64)
        row += np.bincount(np.clip(saved, LEAST, MOST) - LEAST, minlength=len(row))
    return counts


def _typical_segments(sample: DataFrame) -> list[str]:
    """Beginnings of words, and whole words, that toxic texts hold far more often than ordinary ones.

    Ordered by how much a dictionary gains by them; none begins another.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)))
    begins = lambda w: F.transform(F.sequence(F.lit(4), F.least(F.length(w), F.lit(12))), lambda n: F.concat(F.lit(" "), F.left(w, n)))
    segments = F.transform(
        F.filter(words, lambda w: F.length(w) <= 40),
        lambda w: F.concat(F.when(F.length(w) >= 4, begins(w)).otherwise(F.array()), F.array(F.concat(F.lit(" "), w, F.lit(" ")))),
    )
    toxic, n = sample.agg(F.sum("label"), F.count(F.lit(1))).first()
    if not toxic or toxic == n:
        return []
    held = sample.select("label", F.explode(F.array_distinct(F.flatten(segments))).alias("segment"))
    counted = held.groupBy("segment").agg(F.sum("label").alias("a"), F.count(F.lit(1)).alias("both")).where("a >= 3")
    share = F.col("both") / n
    spread = F.sqrt(share * (1 - share) * (1 / toxic + 1 / (n - toxic))) + 1e-9
    contrast = (F.col("a") / toxic - (F.col("both") - F.col("a")) / (n - toxic)) / spread
    found = counted.select("segment", contrast.alias("contrast")).orderBy(F.desc("contrast"), "segment").limit(20 * MOST_SEGMENTS).collect()
    least = 0.3 * found[0].contrast if found else 0
    gain = lambda r: (-round(r.contrast) * min(len(r.segment) - 2, 5), -len(r.segment), r.segment)
    chosen: list[str] = []
    for r in sorted((r for r in found if r.contrast >= least), key=gain):
        bare = r.segment.strip()
        if len(chosen) < MOST_SEGMENTS and not any(bare.startswith(c.strip()) or c.strip().startswith(bare) for c in chosen):
            chosen.append(r.segment)
    return chosen


def fit(
    docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", texts_per_class: int = 6_000
) -> ToxicityModel:
    """Train both dictionaries and the threshold on a bounded sample of labelled texts.

    At most ``texts_per_class`` texts of each label (1 toxic, 0 ordinary) are
    used, spread over the table by a hash of the id; texts that occur twice
    count once. Two thirds of them train the dictionaries, the others calibrate. Rows
    without id, text or label are passed over. If one of the labels is
    missing, the model finds nothing toxic.
    """
    marked = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).where("id is not null and label in (0, 1)")
    slot = F.pmod(F.xxhash64("id"), F.lit(texts_per_class))
    chosen = marked.groupBy("label", slot).agg(F.min(F.struct(F.xxhash64("id", F.lit(1)), "id")).alias("pick")).select("pick.id", "label")
    # At most two short rows per slot are broadcast.
    sample = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("text is not null").join(F.broadcast(chosen), "id")
    sample = sample.groupBy(F.xxhash64("text").alias("h")).agg(F.min("text").alias("text"), F.max("label").alias("label"))
    sample = write_parquet(sample, new_run_dir(docs.sparkSession, "toxicity"))
    learning, calibrating = sample.where("pmod(h, 3) > 0"), sample.where("pmod(h, 3) = 0")

    segments = "".join(_typical_segments(learning)).encode()
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))
    piece = F.array_join(F.slice(words, 1 + F.pmod(F.col("h"), F.greatest(F.size(words) - 20, F.lit(1))).cast("int"), 20), " ")
    pieces = learning.where("label = 0").orderBy("h").limit(400).select(F.left(piece, F.lit(400)).alias("piece")).collect()
    ordinary = f" {' '.join(r.piece for r in pieces)} ".encode()
    filler, ordinary = ordinary[: len(segments)], ordinary[len(segments) : len(segments) + ORDINARY_BYTES]
    model = ToxicityModel(ordinary + filler + LEAD, ordinary + segments + LEAD)
    if not segments:
        return model

    counts = F.arrow_udf(lambda column: pa.array(list(_differences(column, model)), pa.list_(pa.int64())), "array<long>")
    judged = calibrating.select("label", counts("text").alias("counts")).toArrow()
    toxic = judged["label"].to_numpy() == 1
    if toxic.all() or not toxic.any():
        return model
    counted = np.array(judged["counts"].to_pylist())
    shares = [(counted[rows].sum(axis=0) + 1) / (counted[rows].sum() + counted.shape[1]) for rows in (toxic, ~toxic)]
    weights = np.log(shares[0] / shares[1])
    evidence = counted @ weights
    # The threshold that does best on both labels, each counting the same, whatever their shares.
    borders = np.unique(np.maximum(evidence, 0))
    borders = np.append((borders[1:] + borders[:-1]) / 2, borders[-1] + 1)
    right = [(evidence[toxic] >= b).mean() + (evidence[~toxic] < b).mean() for b in borders]
    return ToxicityModel(
        model.ordinary, model.toxic, tuple(weights.tolist()), float(borders[int(np.argmax(right))]), float(max(evidence.std(), 1e-3))
    )


def toxicity_of(text: Column | str, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of each whole text; 0.5 is the calibrated threshold and higher means more likely toxic.

    A text that is null or holds no letter is not toxic, and nothing is if the model knows no toxic text.
    """
    if not model.weights:
        return F.lit(0.0)

    def score(column: pa.Array) -> pa.Array:
        evidence = _differences(column, model) @ np.array(model.weights)
        return pa.array(1 / (1 + np.exp(np.clip((model.threshold - evidence) / model.scale, -500, 500))))

    return F.arrow_udf(score, "double").asNondeterministic()(F.col(text) if isinstance(text, str) else text)
