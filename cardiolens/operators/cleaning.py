"""Projections, casts, NULL flags and category cleaning."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from cardiolens.functions.codes import as_number, canonical_code
from cardiolens.functions.numeric import is_missing


def q(name: str) -> Column:
    """A column by name, safe for names with dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def select_columns(df: DataFrame, keep: Sequence[str] | None = None,
                   drop: Sequence[str] | None = None) -> DataFrame:
    """Keep the named columns in order (all when ``keep`` is None), minus ``drop``."""
    cols = list(keep) if keep is not None else list(df.columns)
    dropped = set(drop or ())
    return df.select([q(c) for c in cols if c not in dropped])


def null_flags(df: DataFrame, cols: Sequence[str] | None = None,
               keep: Sequence[str] = (), suffix: str = "_null") -> DataFrame:
    """Copy ``keep`` and add a 0/1 ``<c>_null`` flag per column: 1 only for SQL NULL.

    NaN and text such as ``?`` or empty are values, not NULL.
    """
    cols = [c for c in (cols or df.columns) if c not in keep]
    return df.select([q(c) for c in keep]
                     + [q(c).isNull().cast("int").alias(f"{c}{suffix}") for c in cols])


def complete_filter(df: DataFrame, cols: Sequence[str] | None = None) -> Column:
    """Predicate: every listed column is non-NULL and, if floating, not NaN."""
    fields = {f.name: f for f in df.schema.fields}
    cond = F.lit(True)
    for c in (cols or df.columns):
        cond = cond & ~is_missing(fields[c])
    return cond


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with NULL or NaN in any listed column (all columns by default).

    Written as plain predicates, so the NOT NULL parts reach the Parquet scan.
    """
    return df.filter(complete_filter(df, cols))


def cast_numeric(df: DataFrame, cols: Sequence[str] | None = None,
                 keep: Sequence[str] = ()) -> DataFrame:
    """Copy ``keep`` and cast each listed column to double in one projection.

    Numbers keep their value (NaN stays NaN). Text is trimmed and becomes its number
    when it is a decimal number; any other text, and NULL, give NULL, never an error.
    """
    fields = {f.name: f for f in df.schema.fields}
    out = [q(c) for c in keep]
    for c in (cols or [c for c in df.columns if c not in keep]):
        dtype = fields[c].dataType
        if isinstance(dtype, StringType):
            out.append(as_number(c).alias(c))
        elif isinstance(dtype, NumericType):
            out.append(q(c).cast("double").alias(c))
        else:
            out.append(q(c).try_cast("double").alias(c))
    return df.select(out)


def ensure_label(df: DataFrame, target: str, label: str = "label") -> DataFrame:
    """Add ``label`` as the target cast to double, unless a ``label`` column exists."""
    if label in df.columns:
        return df
    return df.withColumn(label, q(target).cast("double"))


def standardize_categories(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Replace each listed code column by its canonical text (see ``canonical_code``)."""
    return df.withColumns({c: canonical_code(c) for c in cols})


def map_unexpected(df: DataFrame, col: str, allowed: Sequence[str], fallback: str) -> DataFrame:
    """Replace a missing or unexpected code by ``fallback``."""
    return df.withColumn(col, F.when(q(col).isin(list(allowed)), q(col)).otherwise(F.lit(fallback)))


def map_to_domains(df: DataFrame, domains: Mapping[str, tuple[Sequence[str], str]],
                   keep: Sequence[str] = (), count_as: str = "replaced") -> DataFrame:
    """Canonicalise codes and replace missing or unexpected ones by each column's fallback.

    ``domains`` maps a column to (allowed codes, fallback code). The allowed lists are
    small, so they become literal sets in the plan (no join). ``count_as`` counts the
    replaced columns of each row.
    """
    out = [q(c) for c in keep]
    replaced = F.lit(0)
    for col, (allowed, fallback) in domains.items():
        canon = canonical_code(col)
        ok = canon.isNotNull() & canon.isin(list(allowed))
        out.append(F.when(ok, canon).otherwise(F.lit(fallback)).alias(col))
        replaced = replaced + F.when(ok, 0).otherwise(1)
    return df.select(*out, replaced.cast("int").alias(count_as))


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """First ``n`` rows; ordered (planned as a top-k) when ``order_by`` is given."""
    if order_by:
        return df.orderBy(*[q(c) for c in order_by]).limit(n)
    return df.limit(n)
