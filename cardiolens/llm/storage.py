"""Reading the corpus tables, and intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardiolens.session import run_dir
from cardiolens.sources.tables import delete_own, read_table

#: Tables stored since the innermost call of ``settled`` began.
_on_the_way: ContextVar[list[str] | None] = ContextVar("on_the_way", default=None)

#: Spark's own limit is 64 MB, which each running task would hold in the JVM and again in Python.
BATCH_BYTES = 4 << 20


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Id and text of every document."""
    return read_table(spark, folder, "documents").select("doc_id", "text")


def new_path(spark: SparkSession, name: str) -> str:
    """An unused path for a table of this run, under the shared checkpoint folder."""
    return run_dir(spark, "llm", f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    This cuts the lineage: later steps, and retries after a lost executor, read the files
    instead of computing the table again.
    """
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    if (tables := _on_the_way.get()) is not None:
        tables.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(name: str, make: Callable[[], DataFrame]) -> DataFrame:
    """Store the table that ``make`` returns, then remove those that it stored on the way."""
    token = _on_the_way.set(tables := [])
    try:
        result = make()
    finally:
        _on_the_way.reset(token)
    result = stored(result, name)
    for path in tables:
        delete_own(result.sparkSession, path)
    return result


def map_batches(df: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with record batches of about 4 MB, or one longer row.

    The size is a setting of the session, so later Arrow jobs of the session use it too.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df.mapInArrow(function, schema)
