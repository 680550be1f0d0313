"""Versions of records: their periods of validity, and positions in groups of any size."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardiolens.operators.evaluation import counts_below
from cardiolens.sources.tables import has_parts, read_latest_table, upsert_latest

PERIOD_COLUMNS = ("version", "valid_to", "changed_columns")


def with_valid_to(rows: DataFrame, key: str, order: str) -> DataFrame:
    """One row per (key, order), with ``valid_to``: when the key's next version came, null for its last.

    At any moment t at most one version of a key has order <= t and valid_to > t or null.
    """
    following = F.lead(order).over(Window.partitionBy(key).orderBy(order))
    return rows.dropDuplicates([key, order]).withColumn("valid_to", following)


def with_periods(rows: DataFrame, key: str, order: str) -> DataFrame:
    """Adds ``version`` (1, 2, ...), ``valid_to`` and ``changed_columns`` to the versions of each key.

    Null equals null and NaN equals NaN. Rows equal in key and order must be copies; one stays.
    """
    line = Window.partitionBy(key).orderBy(order)
    compared = [c for c in rows.columns if c != order]
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in compared]))
    none = F.array().cast("array<string>")
    return (with_valid_to(rows, key, order).withColumn("version", F.row_number().over(line))
            .withColumn("_before", F.lag(F.struct(*compared)).over(line))
            .withColumn("changed_columns", F.when(F.col("version") == 1, none).otherwise(changed))
            .select(*rows.columns, *PERIOD_COLUMNS))


def merge_versions(rows: DataFrame, table_dir: str, key: str, order: str) -> None:
    """Merge versions into a history table that holds each with its period of validity.

    Only keys among the new rows are worked out again, from all their versions, so a version that
    arrives late takes its place and one that arrives twice changes nothing.
    """
    if has_parts(rows.sparkSession, table_dir):
        known = read_versions(rows, table_dir, key, order).select(rows.columns)
        rows = rows.union(known.join(rows.select(key).distinct(), key, "left_semi"))
    merged = with_periods(rows, key, order).withColumn("_merged", F.lit(time.time_ns()))
    upsert_latest(merged, table_dir, [key, order], "_merged")


def read_versions(rows: DataFrame, table_dir: str, key: str, order: str) -> DataFrame:
    """The history table of versions that have the columns of ``rows``."""
    schema = with_periods(rows, key, order).withColumn("_merged", F.lit(0).cast("long")).schema
    return read_latest_table(rows.sparkSession, table_dir, [key, order], "_merged", schema).drop("_merged")


def with_position(rows: DataFrame, order: Sequence[F.Column], by: Sequence[str] = ()) -> DataFrame:
    """Adds ``position``: 1, 2, ... within each group, by an order without ties.

    Positions are prefix sums over ranges of rows, so no task holds a whole group.
    """
    ordered = rows.withColumn("_order", F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order)])).withColumn("_one", F.lit(1))
    return (counts_below(ordered, by, "_order", ["_one"]).withColumn("position", F.col("_one_below") + 1)
            .drop("_order", "_one", "_one_below"))
