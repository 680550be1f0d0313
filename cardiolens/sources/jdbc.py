"""Database tables over JDBC: partitioned scans and loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, column: str,
               properties: dict | None = None) -> tuple[int, int]:
    """Smallest and largest value of a numeric key, pushed down as one SQL aggregate."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).collect()[0]
    return int(row[0] or 0), int(row[1] or 0)


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              fetch_size: int = 10_000) -> DataFrame:
    """Read a database table, with the schema from its metadata.

    Given a numeric ``column``, the read is split into ``num_partitions`` parallel range
    queries. Spark's stride split covers the whole key space: the first range is open
    below and the last open above, so bounds that are too narrow or too wide change only
    the balance of the split, never which rows come back.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower_bound is None or upper_bound is None:
        lo, hi = key_bounds(spark, url, table, column, props)
        lower_bound = lo if lower_bound is None else lower_bound
        upper_bound = hi if upper_bound is None else upper_bound
    if upper_bound <= lower_bound:
        upper_bound = lower_bound + 1
    parts = num_partitions or spark.sparkContext.defaultParallelism
    return spark.read.jdbc(url, table, column=column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=max(1, parts),
                           properties=props)


def jdbc_write(df: DataFrame, url: str, table: str, properties: dict | None = None,
               mode: str = "append", batch_size: int = 10_000,
               num_partitions: int | None = None) -> None:
    """Load rows into a database table; each partition writes over its own connection."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    if num_partitions:
        df = df.repartition(num_partitions)
    df.write.jdbc(url, table, mode=mode, properties=props)


def csv_ingest(spark: SparkSession, path: str, schema, null_value: str = "?",
               url: str | None = None, table: str | None = None,
               properties: dict | None = None, header: bool = True) -> DataFrame:
    """Read raw CSV files with a fixed schema and, given a database, load them into it.

    ``null_value`` marks missing fields; fields are trimmed. Returns the parsed rows.
    """
    df = (spark.read.schema(schema)
          .option("header", str(header).lower())
          .option("nullValue", null_value)
          .option("ignoreLeadingWhiteSpace", "true")
          .option("ignoreTrailingWhiteSpace", "true")
          .option("mode", "PERMISSIVE")
          .csv(path))
    if url and table:
        jdbc_write(df, url, table, properties)
    return df
