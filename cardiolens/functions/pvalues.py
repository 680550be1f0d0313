"""Upper-tail p-values of the F and chi-square distributions as column expressions.

Spark bundles Apache Commons Math; ``reflect`` calls its regularized incomplete beta and
gamma functions. These run only on aggregated rows (one per test), never per input row,
and are guarded so a NULL argument gives NULL instead of an exception.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _reflect(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def f_upper_tail(ssb: Column, ssw: Column, df_between: Column, df_within: Column) -> Column:
    """P(F > f) for f = (ssb / df_between) / (ssw / df_within).

    Equals I_x(df_within / 2, df_between / 2) with x = ssw / (ssw + ssb).
    """
    x = ssw / (ssw + ssb)
    valid = ssb.isNotNull() & ssw.isNotNull() & (df_between > 0) & (df_within > 0) & ((ssw + ssb) > 0)
    value = _reflect("org.apache.commons.math3.special.Beta", "regularizedBeta",
                     x, df_within / F.lit(2.0), df_between / F.lit(2.0))
    return F.when(valid, value)


def chi_square_upper_tail(statistic: Column, dof: Column) -> Column:
    """P(X > statistic) for a chi-square variable with ``dof`` degrees of freedom."""
    valid = statistic.isNotNull() & dof.isNotNull() & (dof > 0)
    value = _reflect("org.apache.commons.math3.special.Gamma", "regularizedGammaQ",
                     dof / F.lit(2.0), statistic / F.lit(2.0))
    return F.when(dof == 0, F.lit(1.0)).when(valid, value)
