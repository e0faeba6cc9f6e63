"""Nearest neighbours by cosine along shifted Hilbert curves.

Vectors are projected to a few dimensions and laid in order along several
Hilbert curves, each shifted by another offset. Spark partitions every order
by ranges of the key, and each query is compared with the vectors in the
windows around it. That gives every query a first list of near vectors. The
first order is then also cut into blocks of consecutive keys, each with a
centre and a radius; a query goes on to compare itself with every block that
could still hold a nearer vector. On clustered vectors few blocks remain; on
vectors without structure most do, and the search is as costly as it is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlab.storage import new_run_dir, write_parquet

AXES, BITS = 8, 7
FOUND = "query_id long, vec_id long, score double"
#: Scores closer than this are computed again in a fixed order of summation before they are compared.
SLACK = 1e-9


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of each row of whole coordinates below ``2 ** bits`` (Skilling's transform)."""
    x = cells.T.astype(np.int64).copy()
    n = len(x)
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        low = q - 1
        for i in range(n):
            high = (x[i] & q) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        flip ^= np.where(x[-1] & q, q - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> b & 1)
    return key


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision, one per row."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    # Scaled first, so that neither very large nor very small components leave the range of a double.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _keys(batches: Iterator[pa.RecordBatch], orders: int, seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        unit = _matrix(batch["vector"])
        for order in range(orders):
            random = np.random.default_rng([seed, order])
            seen = unit @ random.standard_normal((unit.shape[1], AXES)) / 3 + random.uniform(-0.25, 0.25, AXES)
            cells = np.clip((seen + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)
            columns = [pa.array(np.full(len(batch), order, np.int32)), pa.array(hilbert_keys(cells))]
            yield pa.RecordBatch.from_arrays([*columns, batch["vec_id"], batch["vector"]], ["order", "key", "vec_id", "vector"])


def _best(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int, least: np.ndarray) -> Iterator[tuple]:
    """The ``k`` nearest ids of each query with a score of at least ``least``, equal scores by smaller id."""
    by_id = np.argsort(ids, kind="stable")
    opens = np.flatnonzero(np.append(True, np.diff(ids[by_id]) != 0)) if len(ids) else by_id
    for at in range(0, len(queries), 256):
        scores = queries[at : at + 256] @ rows.T
        scores[query_ids[at : at + 256, None] == ids[None, :]] = -np.inf
        # An id with several vectors counts once, by the nearest.
        each = scores if len(opens) == len(ids) else np.maximum.reduceat(scores[:, by_id], opens, axis=1)
        cut = -np.partition(-each, k - 1, axis=1)[:, k - 1] if each.shape[1] > k else np.full(len(scores), -np.inf)
        cut = np.maximum(np.maximum(cut, least[at : at + 256]) - SLACK, -2)
        for i, found in enumerate(scores >= cut[:, None]):
            near = np.flatnonzero(found)
            exact = (rows[near] * queries[at + i]).sum(axis=1)
            first = np.lexsort((ids[near], -exact))
            _, once = np.unique(ids[near][first], return_index=True)
            first = first[np.sort(once)[:k]]
            yield from zip([query_ids[at + i]] * len(first), ids[near][first], exact[first], strict=True)


def _found(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [(), (), ()]
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
        names=["query_id", "vec_id", "score"],
    )


def _search_windows(batches: Iterator[pa.RecordBatch], k: int, every: int, window: int) -> Iterator[pa.RecordBatch]:
    """Compare the queries among consecutive keys with the vectors in their window and the one before."""
    before = None
    for batch in batches:
        for start in range(0, len(batch), window):
            part = batch.slice(start, window)
            own = (part["order"].to_numpy(), part["vec_id"].to_numpy(), _matrix(part["vector"]))
            order, ids, unit = own if before is None else (np.concatenate(x) for x in zip(before, own, strict=True))
            before, rows = own, []
            for o in np.unique(order):
                same = order == o
                asks = same & (ids % every == 0)
                rows += _best(unit[asks], ids[asks], unit[same], ids[same], k, np.full(asks.sum(), -np.inf))
            yield _found(rows)


def _search_block(block: pa.Table, k: int) -> pa.Table:
    """Compare a block of vectors with those queries that its nearest possible vector could still serve."""
    asks = np.asarray(block["least"].is_valid())
    ids, least = np.asarray(block["vec_id"]), np.asarray(block["least"].fill_null(-1.0))
    if asks.all() or not asks.any():
        return pa.Table.from_batches([_found([])])
    unit = _matrix(block["vector"].combine_chunks())
    rows, queries = unit[~asks], unit[asks]
    centre = rows.sum(axis=0)
    centre /= max(np.sqrt(centre @ centre), 1e-300)
    radius = np.arccos(np.clip((rows @ centre).min(), -1, 1))
    nearest = np.maximum(np.arccos(np.clip(queries @ centre, -1, 1)) - radius, 0)
    open_ = np.cos(nearest) >= least[asks] - SLACK
    return pa.Table.from_batches([_found(list(_best(queries[open_], ids[asks][open_], rows, ids[~asks], k, least[asks][open_])))])


def cut_blocks(line: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    """Number blocks of about ``block_rows`` rows with near keys in a column ``block``, and return how many there are.

    Rows that no border between keys can part, such as equal vectors, are dealt out by hash.
    """
    wanted = -(-line.count() // block_rows)
    # Block borders among the keys: a sketch is enough, as they only set the blocks' sizes.
    borders = line.approxQuantile("key", [i / wanted for i in range(1, wanted)], 0.1 / wanted) if wanted > 1 else []
    borders = sorted({int(b) for b in borders})
    span = F.size(F.filter(F.array(*map(F.lit, borders)), lambda b: b <= F.col("key"))) if borders else F.lit(0)
    line = line.withColumn("block", span)
    counts = {r["block"]: r["count"] for r in line.groupBy("block").count().collect()}
    # A block may be half as large again before it is dealt out: borders are not exact.
    parts = [-(-counts[b] // block_rows) if counts.get(b, 0) > 1.5 * block_rows else 1 for b in range(len(borders) + 1)]
    starts = [end - n for end, n in zip(accumulate(parts), parts, strict=True)]
    of_block = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("block") + 1)
    return line.withColumn("block", of_block(starts) + F.pmod(F.hash("vec_id", "vector"), of_block(parts))), sum(parts)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or empty, all components finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame, *, vec_id: str = "vec_id", vector: str = "embedding", query_every: int = 50, k: int = 5,
    orders: int = 4, window: int = 1024, block_rows: int = 8192, seed: int = 0,
) -> DataFrame:
    """The ``k`` nearest other vectors by cosine for every id divisible by ``query_every``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal
    scores are ranked by smaller id, and a query has fewer rows if there are
    fewer candidates. Vectors that are null, empty, zero or hold a null or
    non-finite component take no part, nor do rows without id and vectors of
    another length than the most frequent one. Rows with equal ids count once,
    by their nearest vectors, and are no neighbours of their own id.
    """
    spark, run = vectors.sparkSession, new_run_dir(vectors.sparkSession, "neighbours")
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == size["size"]).distinct()
    kind = rows.schema["vector"].dataType.simpleString()
    laid = rows.mapInArrow(partial(_keys, orders=orders, seed=seed), f"order int, key long, vec_id long, vector {kind}")
    laid = write_parquet(laid, f"{run}/orders")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    first = laid.repartitionByRange("order", "key", "vec_id").sortWithinPartitions("order", "key", "vec_id")
    first = first.mapInArrow(partial(_search_windows, k=k, every=query_every, window=window), FOUND)
    nearest = lambda found: found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    first = write_parquet(nearest(first), f"{run}/first")
    # The k-th score so far; a query with fewer candidates yet takes any.
    ranked = first.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") == k)
    least = ranked.select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    line = laid.where("order = 0")
    queries = line.where(F.col("vec_id") % query_every == 0).join(least, "vec_id", "left")
    (held, blocks), chunks = cut_blocks(line, block_rows), max(1, -(-queries.count() // block_rows))
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.select(
        spread(blocks).alias("block"), F.pmod(F.hash("vec_id"), F.lit(chunks)).alias("chunk"), "vec_id", "vector",
        F.coalesce("least", F.lit(-1.0)).alias("least"),
    )
    held = held.select("block", spread(chunks).alias("chunk"), "vec_id", "vector", F.lit(None).cast("double").alias("least"))
    further = asked.union(held).groupBy("block", "chunk").applyInArrow(lambda block: _search_block(block, k), FOUND)
    return (
        nearest(first.union(further))
        .withColumn("rank", F.row_number().over(by_score))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
