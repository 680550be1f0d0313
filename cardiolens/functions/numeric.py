"""Numeric helpers: missing values and pandas-compatible rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField


def is_missing(field: StructField) -> Column:
    """NULL, or NaN for a floating column."""
    c = F.col(_quote(field.name))
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def not_missing(field: StructField) -> Column:
    return ~is_missing(field)


def round_half_even(value: Column, decimals: int = 2) -> Column:
    """Round as pandas does, ``rint(x * 10^d) / 10^d``: 1.015 gives 1.01, 0.125 gives 0.12."""
    scale = float(10 ** decimals)
    return F.rint(value * F.lit(scale)) / F.lit(scale)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
