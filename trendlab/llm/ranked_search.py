"""Ranked lexical search: the best documents of the whole corpus for each query text.

A document's score is the sum of its impacts, one for each term it shares with
the query. Every task holds a part of the documents as impact lists, one per
term, highest first, and searches them by the Best Position Algorithm
(Akbarinia et al., VLDB 2007): whatever document it meets in one list it looks
up in all others, and notes the positions where it stands there. No unseen
document can score more than the impacts at the last positions up to which
everything has been seen, which is often much deeper than has been read. The
search of a part ends once that sum is strictly below the k-th best score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlab.llm.hashing import hash_spans, slices, text_bytes, word_spans
from trendlab.storage import new_run_dir, write_parquet

# ASCII letters and digits and all of other scripts belong to terms.
BETWEEN_TERMS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
DOCUMENTS_AT_ONCE = 50_000
FIRST_DEPTH = 64


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, with A-Z in lower case, and each text's first one (with a closing entry)."""
    data, offsets = text_bytes(texts)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    starts, ends, first = word_spans(data, offsets, BETWEEN_TERMS)
    return hash_spans(data, starts, ends), first


def _counted(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each document that has terms: how many, and how often it holds each wanted one."""
    for batch in batches:
        for part in slices(batch):
            hashes, first = _terms(part["text"])
            length = np.diff(first)
            term = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
            held = wanted[term] == hashes
            owner = np.repeat(np.arange(len(part)), length)[held]
            pairs, times = np.unique(owner * len(wanted) + term[held], return_counts=True)
            kept = np.flatnonzero(length)
            bounds = pa.array(np.searchsorted(pairs, np.append(kept, len(part)) * len(wanted)), pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, pa.array(x, pa.int32())) for x in (pairs % len(wanted), times)]
            columns = [part["id"].take(pa.array(kept)), pa.array(length[kept], pa.int64()), *lists]
            yield pa.RecordBatch.from_arrays(columns, ["id", "length", "terms", "times"])


class ImpactLists:
    """The impact lists of some documents, and for each document the way back into them."""

    def __init__(self, docs: pa.Table, weight: np.ndarray, documents: int, all_terms: int):
        terms = docs["terms"].combine_chunks()
        owner = np.repeat(np.arange(len(docs)), terms.value_lengths().to_numpy())
        times = docs["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
        self.term = terms.flatten().to_numpy()
        # Python's whole numbers do not overflow on very large corpora.
        norm = np.array([50 + 50 * n * documents // all_terms for n in docs["length"].to_pylist()], dtype=np.int64)
        self.impact = weight[self.term] * (1_000_000_000 * times // (1000 * times + 20 * norm[owner]))
        self.first = np.searchsorted(owner, np.arange(len(docs) + 1))
        by_impact = np.lexsort((-self.impact, self.term))
        self.starts = np.searchsorted(self.term[by_impact], np.arange(len(weight) + 1))
        self.position = np.empty(len(by_impact), dtype=np.int64)
        self.position[by_impact] = np.arange(len(by_impact))
        self.documents, self.impacts = owner[by_impact], self.impact[by_impact]
        self.wanted = np.zeros(len(weight), dtype=bool)

    def best(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that hold the ``k`` highest scores for the query's terms, ties included, and their scores."""
        starts, stops = self.starts[query], self.starts[query + 1]
        self.wanted[query] = True
        seen = np.zeros(len(self.documents), dtype=bool)
        met = np.zeros(len(self.first) - 1, dtype=bool)
        best_position, read, depth = starts.copy(), starts.copy(), FIRST_DEPTH
        found, scores = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        while (best_position < stops).any():
            upto = np.minimum(read + depth, stops)
            documents = np.unique(np.concatenate([self.documents[a:b] for a, b in zip(read, upto, strict=True)]))
            read, depth = upto, 2 * depth
            documents = documents[~met[documents]]
            met[documents] = True
            # Direct access: everything the new documents have in the query's lists.
            size = self.first[documents + 1] - self.first[documents]
            row = np.repeat(np.arange(len(documents)), size)
            at = np.arange(len(row)) + (self.first[documents] - np.cumsum(size) + size)[row]
            shared = self.wanted[self.term[at]]
            score = np.zeros(len(documents), dtype=np.int64)
            np.add.at(score, row[shared], self.impact[at[shared]])
            seen[self.position[at[shared]]] = True
            found.append(documents)
            scores.append(score)
            for i, (position, stop) in enumerate(zip(best_position, stops, strict=True)):
                gaps = ~seen[position:stop]
                best_position[i] = position + int(gaps.argmax()) if gaps.any() else stop
            total = np.concatenate(scores)
            open_lists = best_position < stops
            # A list without any seen position bounds nothing but by its first impact.
            threshold = self.impacts[np.maximum(best_position - 1, starts)[open_lists]].sum()
            if len(total) >= k and threshold < np.partition(total, -k)[-k]:
                break
        self.wanted[query] = False
        found, total = np.concatenate(found), np.concatenate(scores)
        least = np.partition(total, -k)[-k] if len(total) > k else 1
        kept = total >= max(least, 1)
        return found[kept], total[kept]


def _ranked(batches: Iterator[pa.RecordBatch], queries: list[np.ndarray], weight: np.ndarray, documents: int, all_terms: int, k: int) -> Iterator[pa.RecordBatch]:
    """The best documents of each part for every query."""

    def search(part: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs = pa.Table.from_batches(part)
        lists, ids = ImpactLists(docs, weight, documents, all_terms), docs["id"].combine_chunks()
        for number, query in enumerate(queries):
            found, scores = lists.best(query, k)
            # Of equal scores the smallest ids are enough.
            order = np.lexsort((ids.take(pa.array(found)).fill_null(-(2**63)).to_numpy(), -scores))[:k]
            columns = [pa.array(np.full(len(order), number), pa.int32()), ids.take(pa.array(found[order])), pa.array(scores[order])]
            yield pa.RecordBatch.from_arrays(columns, ["query", "id", "score"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= DOCUMENTS_AT_ONCE:
            yield from search(held)
            held = []
    if held:
        yield from search(held)


def best_documents(
    docs: DataFrame, items: DataFrame, *, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text", k: int = 50,
    query_bytes: int = 20_000_000,
) -> DataFrame:
    """The ``k`` documents of highest score for each item: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    in lower case. A term weighs more the fewer documents hold it, and counts
    more the more often a document repeats it and the shorter the document is.
    All arithmetic but the weight's logarithm is on whole numbers, so scores
    do not depend on the order of addition. Equal scores are ordered by
    ``doc_id``, null first; documents without a common term are not ranked.

    Ids are whole numbers. Items equal in id and text count once; items without
    terms have no rows. Every row of ``docs`` is ranked by itself. Items are
    searched in blocks of about ``query_bytes`` of text, one after the other,
    so what is sent to the tasks is bounded however many items there are.
    """
    spark, run = docs.sparkSession, new_run_dir(docs.sparkSession, "ranked-search")
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    rows = items.select(F.col(item_id).cast("long").alias("id"), F.col(text).alias("text")).where("text is not null")
    blocks = max(1, math.ceil((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / query_bytes))
    found = []
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).distinct().toArrow().combine_chunks()
        hashes, first = _terms(part["text"].combine_chunks()) if len(part) else (np.zeros(0, np.uint64), np.zeros(1, np.int64))
        if not len(hashes):
            continue
        wanted = np.unique(hashes)
        queries = [np.unique(np.searchsorted(wanted, hashes[a:b])) for a, b in zip(first[:-1], first[1:], strict=True)]
        counted = texts.mapInArrow(partial(_counted, wanted=wanted), "id long, length long, terms array<int>, times array<int>")
        counted = write_parquet(counted, f"{run}/{block}/counted")
        documents, all_terms = counted.agg(F.count(F.lit(1)), F.sum("length")).first()
        holding = np.zeros(len(wanted), dtype=np.int64)
        held = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).toArrow()
        holding[held["term"].to_numpy()] = held["n"].to_numpy()
        weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], dtype=np.int64)
        search = partial(_ranked, queries=queries, weight=weight, documents=documents, all_terms=all_terms, k=k)
        scored = counted.mapInArrow(search, "query int, id long, score long")
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("id")))
        best = scored.withColumn("rank", rank).where(F.col("rank") <= k)
        names = spark.createDataFrame(pa.table({"query": pa.array(range(len(part)), pa.int32()), "item": part["id"]}))
        found.append(write_parquet(best.join(names, "query").select("item", "rank", "id", "score"), f"{run}/{block}/best"))
    if not found:
        return spark.createDataFrame([], f"`{item_id}` long, rank int, `{doc_id}` long, score long")
    return reduce(DataFrame.union, found).select(F.col("item").alias(item_id), "rank", F.col("id").alias(doc_id), "score")
