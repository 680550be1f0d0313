"""From raw documents to token ids, in five stages.

Each stage takes (spark, docs, folder) and works on all documents that the one before it
kept. Rows without a doc_id pass the stages that remove documents by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.llm.decontaminate import contaminated
from cardiolens.llm.id_filter import without_ids
from cardiolens.llm.line_crf import good_documents, train
from cardiolens.llm.near_duplicates import near_duplicates
from cardiolens.llm.repeated_passages import repeated_passages, without_copies
from cardiolens.llm.sentence_pieces import default_model, encode_documents
from cardiolens.llm.storage import stored
from cardiolens.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose lines are mostly junk go."""
    return good_documents(docs, train(docs, read_table(spark, folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of similar documents the one with the least id stays."""
    copies = near_duplicates(docs).filter("doc_id != class_id").select("doc_id")
    return without_ids(docs, stored(copies, "copies"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages found in several documents stay in the first one only."""
    cut = without_copies(docs, stored(repeated_passages(docs), "passages"))
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    leaks = contaminated(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return without_ids(docs, stored(leaks, "leaks"))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every remaining document."""
    return encode_documents(docs, default_model())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
