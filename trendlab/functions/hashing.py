"""Repeatable hash splits.

A row's side of a train/test split is a function of its key and a seed only,
so it does not change with data size, partitioning or re-execution after a
lost executor (unlike ``randomSplit``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bucket(key, seed: int = 42, buckets: int = 100) -> Column:
    """Bucket of ``key``: the first 8 hex digits of md5('<seed>:<key>') as an unsigned number, mod ``buckets``."""
    c = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(buckets))


def split_label(key, seed: int = 42, train_buckets: int = 70, buckets: int = 100) -> Column:
    """'train' for keys whose bucket is below ``train_buckets``, else 'test'."""
    return F.when(hash_bucket(key, seed, buckets) < train_buckets, F.lit("train")).otherwise(F.lit("test"))
