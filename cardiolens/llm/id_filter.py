"""Keep texts out of shuffles that would not find a partner.

A hashed bit set of the wanted ids, at most 262,144 rows whatever their number, is broadcast.
Rows that it rules out never enter the join; the join itself still decides about all others.
Only SQL functions are used, so no stage needs Python workers for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24


def split_by_ids(docs: DataFrame, ids: DataFrame, column: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """The documents whose ``doc_id`` may be among the ids (doc_id), and those that surely are not."""
    slot = F.pmod(F.xxhash64(column), F.lit(BITS))
    bit = F.expr("shiftleft(1L, cast(__slot % 64 as int))")
    words = (ids.select(slot.alias("__slot")).groupBy(F.shiftright("__slot", 6).alias("__word"))
             .agg(F.bit_or(bit).alias("__bits")))
    marked = (docs.withColumn("__slot", slot).withColumn("__word", F.shiftright("__slot", 6))
              .join(F.broadcast(words), "__word", "left"))
    maybe = F.coalesce(F.col("__bits").bitwiseAND(bit) != 0, F.lit(False))
    return marked.filter(maybe).select(docs.columns), marked.filter(~maybe).select(docs.columns)


def with_ids(docs: DataFrame, wanted: DataFrame, column: str = "doc_id") -> DataFrame:
    """Inner join of the documents with rows that carry a doc_id, or of any rows by another column."""
    return split_by_ids(docs, wanted, column)[0].join(wanted, column)


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id is not among the ids."""
    maybe, others = split_by_ids(docs, ids)
    return others.union(maybe.join(ids, "doc_id", "left_anti").select(docs.columns))
