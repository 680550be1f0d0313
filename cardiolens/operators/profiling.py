"""Profiling aggregates: NULL audits, summaries and per-class moments.

Each operator is one aggregate pass over its input, with every column folded into the
same ``agg`` (partial aggregation runs map-side), followed by an ``explode`` of one small
row into long form. Nothing but the aggregated row reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from cardiolens.functions.numeric import round_half_even
from cardiolens.operators.cleaning import q


def _long(row_df: DataFrame, entries: list) -> DataFrame:
    return row_df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``column_name, data_type, null_count, nan_count``.

    ``null_count`` counts SQL NULL; ``nan_count`` counts NaN in floating columns (0
    elsewhere). ``data_type`` is Spark's lower-case type name.
    """
    fields = [f for f in df.schema.fields if cols is None or f.name in cols]
    aggs = []
    for i, f in enumerate(fields):
        aggs.append(F.count_if(q(f.name).isNull()).alias(f"n{i}"))
        if isinstance(f.dataType, (DoubleType, FloatType)):
            aggs.append(F.count_if(F.isnan(q(f.name))).alias(f"z{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"z{i}"))
    row = df.agg(*aggs)
    entries = [F.struct(F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"n{i}").alias("null_count"),
                        F.col(f"z{i}").alias("nan_count")) for i, f in enumerate(fields)]
    return _long(row, entries)


def total_nulls(df: DataFrame) -> DataFrame:
    """``total_missing_values``: NULL cells over all columns (NaN not counted)."""
    total = F.lit(0).cast("bigint")
    for c in df.columns:
        total = total + F.count_if(q(c).isNull())
    return df.agg(total.alias("total_missing_values"))


def row_counts(df: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Row count, overall or per group."""
    if not by:
        return df.agg(F.count(F.lit(1)).alias("n"))
    return df.groupBy(*[q(c) for c in by]).agg(F.count(F.lit(1)).alias("n"))


def summary_stats(df: DataFrame, cols: Sequence[str] | None = None,
                  decimals: int | None = 2) -> DataFrame:
    """``describe()`` as numbers: ``column_name, n, mean, stddev, min, max``.

    ``stddev`` is the sample deviation (NULL for one value). Doubles are rounded as
    pandas does when ``decimals`` is given. Rows are read in long form, one group per
    column, so the aggregate stays narrow (and in whole-stage codegen) however many
    columns are described.
    """
    cols = list(cols or df.columns)
    # One NULL stub per column keeps a row for every column even on empty input;
    # NULLs do not change any of the statistics.
    stubs = df.sparkSession.createDataFrame([(c, None) for c in cols], "column_name string, value double")
    long = melt(df, cols).unionByName(stubs)
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"), F.min("value").alias("min"),
        F.max("value").alias("max"))

    def r(name):
        col = F.col(name)
        return (round_half_even(col, decimals) if decimals is not None else col).alias(name)

    return stats.select("column_name", "n", r("mean"), r("stddev"), r("min"), r("max"))


def group_means(df: DataFrame, by: str, cols: Sequence[str] | None = None,
                count_as: str | None = "n") -> DataFrame:
    """Per class of ``by`` (NULL classes dropped): row count and the mean of each column."""
    cols = [c for c in (cols or df.columns) if c != by]
    aggs = ([F.count(F.lit(1)).alias(count_as)] if count_as else []) + [
        F.avg(q(c).cast("double")).alias(c) for c in cols]
    return df.filter(q(by).isNotNull()).groupBy(q(by).alias(by)).agg(*aggs)


def melt(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (),
         name: str = "column_name", value: str = "value") -> DataFrame:
    """Long form: one row per input row and listed column, values cast to double."""
    entries = [F.struct(F.lit(c).alias(name), q(c).cast("double").alias(value)) for c in cols]
    return df.select(*[q(k) for k in keep], F.explode(F.array(*entries)).alias("_e")).select(
        *[q(k) for k in keep], f"_e.{name}", f"_e.{value}")


def group_moments(df: DataFrame, value_cols: Sequence[str], by: str) -> DataFrame:
    """Per measure and class: ``column_name, <by>, n, mean, variance`` (population)."""
    long = melt(df.filter(q(by).isNotNull()), value_cols, keep=[by])
    return (long.groupBy("column_name", by)
            .agg(F.count("value").alias("n"), F.avg("value").alias("mean"),
                 F.var_pop("value").alias("variance")))
