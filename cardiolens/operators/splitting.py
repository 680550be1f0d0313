"""Seeded train/test assignment by a hash of a key, independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiolens.operators.cleaning import q

BUCKETS = 10_000


def hash_bucket(key: Column, seed: int = 42, buckets: int = BUCKETS) -> Column:
    """The first 8 hex digits of md5('<seed>:<key>') as an integer, modulo ``buckets``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


def keyed_split(df: DataFrame, key: str, seed: int = 42, train_share: float = 0.8,
                buckets: int = BUCKETS) -> DataFrame:
    """Add ``bucket`` and ``split`` ('train' below ``train_share * buckets``, else 'test').

    The assignment depends only on the key, so it is the same whatever the row order,
    partitioning or cluster size, unlike ``randomSplit``.
    """
    b = hash_bucket(q(key), seed, buckets)
    cut = int(round(train_share * buckets))
    return df.withColumn("bucket", b).withColumn(
        "split", F.when(F.col("bucket") < cut, "train").otherwise("test"))


def train_test_split(df: DataFrame, weights=(0.8, 0.2), seed: int = 42, key: str | None = None):
    """Two disjoint DataFrames; keyed and exact when ``key`` is given, else ``randomSplit``."""
    if key is None:
        return tuple(df.randomSplit(list(weights), seed))
    share = weights[0] / float(sum(weights))
    marked = keyed_split(df, key, seed, share)
    return (marked.filter(F.col("split") == "train").drop("bucket", "split"),
            marked.filter(F.col("split") == "test").drop("bucket", "split"))
