"""Grouping operators.

Sums and counts aggregate partially on the map side before the shuffle, so a
hot group (one store or one month holding a large share of rows) sends one
partial row per task instead of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame) -> DataFrame:
    """One row holding the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None, values: Sequence[str] | None = None) -> DataFrame:
    """Rows equal in every column (or in ``columns``) kept once.

    A hash aggregate on those columns: each task first drops the copies it
    holds, so even a group of copies holding a large share of all rows sends
    at most one row per task through the shuffle.

    ``values`` names the only columns to return, taken or derived from the
    compared ones. Rows are then compared by these and a 128-bit hash of all
    compared columns, so a wide row is not shuffled for the few values needed.
    """
    cols = list(columns or df.columns)
    if values is None:
        return df.dropDuplicates(cols)
    # The hash function skips nulls, so where they stand is hashed as well.
    content = [*cols, *[F.isnull(c) for c in cols]]
    hashes = [F.xxhash64(F.lit(seed), *content).alias(f"_hash{seed}") for seed in (0, 1)]
    return df.select(*hashes, *values).dropDuplicates().select(*values)


def approx_distinct_by(
    df: DataFrame, keys: Sequence[str], id_col: str, *, name: str = "amount", rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null ids per group, in one shuffle.

    Each group's sketch has a fixed size (about 2^14 registers at ``rsd=0.01``),
    so memory does not grow with the group, and a 5% error bound is five
    standard errors wide.
    """
    return df.groupBy(*keys).agg(F.approx_count_distinct(id_col, rsd).alias(name))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """For each key, the values of the row that is greatest by ``order``.

    Order columns compare left to right with nulls lowest, so ties on the first
    fall to the next. Implemented as a max over a struct, which aggregates
    partially before the shuffle, so a hot key costs one row per task.
    """
    winner = F.max(F.struct(*[F.col(c) for c in order], *[F.col(v) for v in values if v not in order]))
    out = df.groupBy(*keys).agg(winner.alias("_w"))
    return out.select(*keys, *[F.col(f"_w.{v}").alias(v) for v in values])


# Registers per sketch as a power of two: a standard error of 0.8 % at no more than 16 KB.
SKETCH_SIZE = 14


def distinct_sketches(df: DataFrame, keys: Sequence[str], id_col: str, *, name: str) -> DataFrame:
    """A HyperLogLog sketch of the non-null ids per group, to be stored and united with others later."""
    return df.groupBy(*keys).agg(F.hll_sketch_agg(id_col, SKETCH_SIZE).alias(name))


def united_counts(sketches: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Estimated distinct ids per group over all its sketches; 0 for a column without any."""
    united = sketches.groupBy(*keys).agg(*[F.hll_union_agg(c).alias(c) for c in columns])
    return united.select(*keys, *[F.coalesce(F.hll_sketch_estimate(c), F.lit(0)).alias(c) for c in columns])
