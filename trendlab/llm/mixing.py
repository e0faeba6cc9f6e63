"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate that brings its share of the text to
the target. Every document draws its number of copies from the Poisson
distribution with that mean, by inverting the distribution at a uniform value
hashed from the document, so a repeated run makes the same copies. The copies
are then dealt out and ordered by a hash, which shuffles the whole corpus.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One row of rates per source is broadcast up to this many sources, and joined by a shuffle beyond.
BROADCAST_SOURCES = 100_000


def text_size(text: str = "text") -> Column:
    """Bytes of text, at least 1, so that a source of empty texts still has a size."""
    return F.greatest(F.lit(1), F.coalesce(F.octet_length(text), F.lit(0))).cast("double")


def source_rates(
    docs: DataFrame,
    *,
    source: str = "source",
    size: Column | None = None,
    weights: Mapping[str, float] | None = None,
    exponent: float = 0.5,
) -> DataFrame:
    """Mean repetitions per source: ``source``, ``rate``.

    The target shares are ``weights`` (a source not named there gets 0), or
    else each source's present share raised to ``exponent``: 1 keeps the mix,
    0 makes all sources equal. The mixed corpus keeps the total size of the
    input. Rows without a source form a source of their own.
    """
    size = text_size() if size is None else size
    sizes = docs.select(F.col(source).alias("source"), size.alias("size")).groupBy("source").agg(F.sum("size").alias("size"))
    if weights is None:
        weight = F.pow(F.col("size"), F.lit(float(exponent)))
    else:
        pairs = [x for name, value in weights.items() for x in (F.lit(name), F.lit(float(value)))]
        weight = F.coalesce(F.try_element_at(F.create_map(*pairs), F.col("source")), F.lit(0.0)) if pairs else F.lit(0.0)
    weighed = sizes.withColumn("weight", weight)
    # One row: the sums over all sources.
    total = weighed.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rate = F.coalesce(F.try_divide(F.col("weight") * F.col("all_size"), F.col("all_weight") * F.col("size")), F.lit(0.0))
    return weighed.join(F.broadcast(total)).select("source", rate.alias("rate"))


def _steps(rates: pa.Array) -> pa.Array:
    """Cumulative Poisson probabilities P(X <= 0), P(X <= 1), ... of each rate, until they reach 1."""
    found = []
    for rate in rates.to_numpy(zero_copy_only=False):
        if rate <= 0:
            found.append([1.0])
            continue
        k = np.arange(int(rate + 12 * np.sqrt(rate) + 30))
        logs = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, len(k))))])
        cumulative = np.cumsum(np.exp(k * np.log(rate) - rate - logs))
        found.append(cumulative[: int(np.searchsorted(cumulative, 1 - 1e-15)) + 1])
    return pa.array(found, pa.list_(pa.float64()))


def mix_sources(
    docs: DataFrame, rates: DataFrame, *, doc_id: str = "doc_id", text: str = "text", source: str = "source",
    copy: str = "copy", seed: int = 0,
) -> DataFrame:
    """Replicate documents at their source's rate and shuffle them globally.

    Returns the input's columns and ``copy``, the copy's number from 1 (a
    column of that name in the input is replaced). Null ids and texts are
    drawn for like any other; rows equal in id and text draw the same count.
    """
    steps = rates.select(F.col("source").alias("_source"), F.arrow_udf(_steps, "array<double>")("rate").alias("_steps"))
    if rates.count() <= BROADCAST_SOURCES:
        steps = F.broadcast(steps)
    columns = [c for c in docs.columns if c != copy]
    # The top 53 bits of a hash as a number from 0 to 1.
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("row")[doc_id], F.col("row")[text]), 11) * F.lit(2.0**-53)
    copies = (
        docs.select(F.struct(*docs.columns).alias("row"))
        .join(steps, F.col("row")[source].eqNullSafe(F.col("_source")))
        .withColumn("_u", uniform)
        .withColumn("_n", F.size(F.filter("_steps", lambda p: p <= F.col("_u"))))
        .where("_n > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_copy"))
        .withColumn("_place", F.xxhash64(F.lit(seed + 1), F.col("row")[doc_id], F.col("row")[text], "_copy"))
    )
    return (
        copies.repartition("_place")
        .sortWithinPartitions("_place")
        .select(*[F.col("row")[c].alias(c) for c in columns], F.col("_copy").alias(copy))
    )
