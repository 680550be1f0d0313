"""Contingency tables, chi-square and ANOVA tests, post-hoc pairs and correlation.

Each test is a second, tiny aggregate over the grouped counts or moments of its input;
p-values come from Commons Math on the aggregated rows only.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.functions.pvalues import chi_square_upper_tail, f_upper_tail
from cardiolens.operators.cleaning import q
from cardiolens.operators.profiling import group_moments


def contingency(df: DataFrame, row: str, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Contingency cells with zeros: ``by..., <row>, <col>, observed, expected``.

    Over the row values R and column values K present (per ``by`` group), one cell per
    pair in R x K; ``expected = row_total * col_total / N``. Only grouped counts move:
    each row value carries its group's list of column values (bounded by the number of
    distinct column values) and expands it, so no join multiplies input rows.
    """
    by = list(by)
    base = df.filter(q(row).isNotNull() & q(col).isNotNull())
    if not by:
        base = base.withColumn("_grp", F.lit(0))
        keys = ["_grp"]
    else:
        keys = by
    cells = base.groupBy(*keys, q(row).alias(row), q(col).alias(col)).agg(
        F.count(F.lit(1)).alias("observed"))
    row_totals = cells.groupBy(*keys, row).agg(F.sum("observed").alias("_rt"))
    col_sets = (cells.groupBy(*keys, col).agg(F.sum("observed").alias("_ct"))
                .groupBy(*keys).agg(F.collect_list(F.struct(col, "_ct")).alias("_cols"),
                                    F.sum("_ct").alias("_n")))
    grid = row_totals.join(col_sets, keys).select(
        *keys, row, "_rt", "_n", F.explode("_cols").alias("_c")).select(
        *keys, row, F.col(f"_c.{col}").alias(col), "_rt", F.col("_c._ct").alias("_ct"), "_n")
    out = grid.join(cells, [*keys, row, col], "left").select(
        *keys, row, col, F.coalesce("observed", F.lit(0)).cast("bigint").alias("observed"),
        (F.col("_rt") * F.col("_ct") / F.col("_n")).alias("expected"),
        "_rt", "_ct", "_n")
    return out.drop("_grp") if not by else out


def chi_square(df: DataFrame, row: str, col: str, by: Sequence[str] = (),
               correction: bool = True) -> DataFrame:
    """Pearson chi-square test of independence: ``by..., statistic, dof, p_value``.

    Empty cells count. With ``correction`` and one degree of freedom, Yates' correction
    reduces each |o - e| by up to 0.5. No degrees of freedom gives statistic 0, p 1.
    """
    by = list(by)
    cells = contingency(df, row, col, by)
    if not by:
        cells = cells.withColumn("_grp", F.lit(0))
    keys = by or ["_grp"]
    shape = cells.groupBy(*keys).agg(
        F.count_distinct(row).alias("_r"), F.count_distinct(col).alias("_k"))
    dof = (F.col("_r") - 1) * (F.col("_k") - 1)
    diff = F.abs(F.col("observed") - F.col("expected"))
    corr = F.when(F.lit(correction) & (dof == 1), F.least(F.lit(0.5), diff)).otherwise(F.lit(0.0))
    term = F.pow(diff - corr, 2) / F.col("expected")
    stats = cells.join(shape, keys).groupBy(*keys).agg(
        F.sum(term).alias("_stat"), F.first(dof).cast("bigint").alias("dof"))
    statistic = F.when(F.col("dof") == 0, F.lit(0.0)).otherwise(F.col("_stat"))
    out = stats.select(*keys, statistic.alias("statistic"), "dof").withColumn(
        "p_value", chi_square_upper_tail(F.col("statistic"), F.col("dof")))
    return out.drop("_grp") if not by else out


def anova(df: DataFrame, value_cols: Sequence[str], by: str) -> DataFrame:
    """One-way ANOVA per measure: ``column_name, df_between, df_within, f_stat, p_value``.

    From per-class moments: SSB = sum n_i (m_i - m)^2, SSW = sum n_i v_i with population
    variances. Fewer than two classes, or N = k, gives NULL; SSW = 0 with SSB > 0 gives
    infinity and p 0.
    """
    m = group_moments(df, value_cols, by)
    totals = m.groupBy("column_name").agg(
        F.sum("n").alias("_total"), F.count(F.lit(1)).alias("_groups"),
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("grand"))
    sums = m.join(totals, "column_name").groupBy("column_name").agg(
        F.first("_total").alias("_N"), F.first("_groups").alias("_k"),
        F.sum(F.col("n") * F.pow(F.col("mean") - F.col("grand"), 2)).alias("ssb"),
        F.sum(F.col("n") * F.col("variance")).alias("ssw"))
    dfb = (F.col("_k") - 1).cast("bigint")
    dfw = (F.col("_N") - F.col("_k")).cast("bigint")
    valid = (F.col("_k") >= 2) & (F.col("_N") > F.col("_k"))
    f = (F.when(~valid, F.lit(None).cast("double"))
         .when((F.col("ssw") == 0) & (F.col("ssb") > 0), F.lit(float("inf")))
         .otherwise(F.try_divide(F.col("ssb") / dfb, F.col("ssw") / dfw)))
    p = (F.when(~valid, F.lit(None).cast("double"))
         .when((F.col("ssw") == 0) & (F.col("ssb") > 0), F.lit(0.0))
         .otherwise(f_upper_tail(F.col("ssb"), F.col("ssw"), dfb, dfw)))
    return sums.select("column_name", dfb.alias("df_between"), dfw.alias("df_within"),
                       f.alias("f_stat"), p.alias("p_value"))


def tukey_pairs(df: DataFrame, value: str, by: str) -> DataFrame:
    """Tukey-Kramer pairwise statistics after a one-way ANOVA.

    One row per pair of classes a < b: ``class_a, class_b, n_a, n_b, mean_diff, se, q,
    df_within`` with ``se = sqrt(MSW / 2 (1/n_a + 1/n_b))`` and ``q = |mean_diff| / se``.
    The classes' moments are gathered into one small array (one entry per class), and
    the pairs are formed from it, not by joining rows.
    """
    m = group_moments(df, [value], by)
    agg = m.agg(
        F.sort_array(F.collect_list(F.struct(F.col(by).alias("c"), "n", "mean"))).alias("cls"),
        F.sum("n").alias("_total"), F.count(F.lit(1)).alias("_groups"),
        F.sum(F.col("n") * F.col("variance")).alias("ssw"))
    pairs = agg.select(
        "_total", "_groups", "ssw",
        F.explode(F.flatten(F.transform(
            F.col("cls"), lambda a: F.transform(
                F.filter(F.col("cls"), lambda b: b["c"] > a["c"]),
                lambda b: F.struct(a.alias("a"), b.alias("b")))))).alias("p"))
    msw = F.try_divide(F.col("ssw"), (F.col("_total") - F.col("_groups")).cast("double"))
    se = F.sqrt(msw / 2 * (F.lit(1.0) / F.col("p.a.n") + F.lit(1.0) / F.col("p.b.n")))
    diff = F.col("p.b.mean") - F.col("p.a.mean")
    return pairs.select(
        F.col("p.a.c").cast("int").alias("class_a"), F.col("p.b.c").cast("int").alias("class_b"),
        F.col("p.a.n").alias("n_a"), F.col("p.b.n").alias("n_b"),
        diff.alias("mean_diff"), se.alias("se"),
        F.when(se > 0, F.abs(diff) / se).alias("q"),
        (F.col("_total") - F.col("_groups")).cast("bigint").alias("df_within"))


def correlation_matrix(df: DataFrame, cols: Sequence[str], pairwise: bool = False) -> DataFrame:
    """Pearson r for every ordered pair: ``col_a, col_b, r``.

    By default over rows complete in all columns. Each row expands into one entry per
    column carrying the row's value array, and one aggregate per column gathers min, max
    and its row of the covariance matrix: k groups of k + 2 fields, reduced map-side.
    Covariances are updated around running means, so large values with a small spread
    keep their precision. The k x k matrix then gives r; min and max recognise constant columns, whose r
    is NULL, never an error; r(a, a) is 1 otherwise. With ``pairwise``, each pair uses
    its own complete rows through ``regr_sxy``/``regr_sxx``/``regr_syy``.
    """
    cols = list(cols)
    if pairwise:
        return _pairwise_correlation(df, cols)
    spark = df.sparkSession
    k = len(cols)
    x = [q(c).cast("double") for c in cols]
    complete = df
    for xi in x:
        complete = complete.filter(xi.isNotNull() & ~F.isnan(xi))
    values = F.array(*x)
    long = complete.select(F.posexplode(values).alias("i", "xi"), values.alias("v"))
    gram = long.groupBy("i").agg(
        F.min("xi").alias("lo"),
        F.max("xi").alias("hi"), *[F.covar_pop("xi", F.col("v")[j]).alias(f"p{j}") for j in range(k)])
    rows = {r["i"]: r for r in gram.collect()}
    out = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            out.append((a, b, _pearson(rows, i, j)))
    return spark.createDataFrame(out, "col_a string, col_b string, r double")


def _pearson(rows: dict, i: int, j: int) -> float | None:
    if i not in rows or j not in rows:
        return None
    ri, rj = rows[i], rows[j]
    if not (ri["lo"] < ri["hi"] and rj["lo"] < rj["hi"]):
        return None
    if i == j:
        return 1.0
    # Both orders of a pair read the same cell, so r is exactly symmetric.
    cov, var_i, var_j = rows[min(i, j)][f"p{max(i, j)}"], ri[f"p{i}"], rj[f"p{j}"]
    if var_i <= 0 or var_j <= 0:
        return None
    return max(-1.0, min(1.0, cov / math.sqrt(var_i * var_j)))


def _pairwise_correlation(df: DataFrame, cols: list[str]) -> DataFrame:
    aggs = []
    for i, a in enumerate(cols):
        xa = q(a).cast("double")
        for j in range(i, len(cols)):
            xb = q(cols[j]).cast("double")
            aggs += [F.regr_sxy(xb, xa).alias(f"sxy_{i}_{j}"),
                     F.regr_sxx(xb, xa).alias(f"sxx_{i}_{j}"),
                     F.regr_syy(xb, xa).alias(f"syy_{i}_{j}")]
    row = df.agg(*aggs)
    entries = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            sxy, sxx, syy = (F.col(f"{k}_{lo}_{hi}") for k in ("sxy", "sxx", "syy"))
            r = F.when(sxx > 0, F.lit(1.0)) if i == j else F.try_divide(sxy, F.sqrt(sxx * syy))
            entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                    r.cast("double").alias("r")))
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def crosstab(df: DataFrame, row: str, col: str) -> DataFrame:
    """Contingency table with zero cells: ``<row>, <col>, observed, expected``."""
    return contingency(df, row, col).select(row, col, "observed", "expected")
