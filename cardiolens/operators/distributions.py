"""Distributions: histograms, kernel density, box-plot statistics and outliers.

Heavy work is always an aggregate that runs map-side first (value counts per group),
so a class holding a third of all rows is reduced inside each input partition. Per-column
or per-class statistics are tiny, are size-checked and broadcast back.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.operators.evaluation import counts_below
from cardiolens.operators.profiling import melt
from cardiolens.operators.sizing import bounded_broadcast


def _column_ranges(long: DataFrame) -> DataFrame:
    return long.groupBy("column_name").agg(
        F.count("value").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"),
        F.stddev_samp("value").alias("s"))


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 20) -> DataFrame:
    """Equal-width histograms: ``column_name, bin, lower, upper, n``, empty bins included.

    Bins span each column's min to max and are closed on the left; the last bin also
    holds the max. A constant column spans value - 0.5 to value + 0.5. A value is placed
    by the same bin edges that are reported, so edge values never disagree with them.
    """
    long = melt(df, cols).filter(F.col("value").isNotNull() & ~F.isnan("value"))
    ranges = _column_ranges(long).select(
        "column_name",
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"))
    ranges = bounded_broadcast(ranges)
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))

    def edge(k):
        return F.when(k >= bins, F.col("hi")).otherwise(F.col("lo") + k * width)

    guess = F.least(F.greatest(
        F.floor((F.col("value") - F.col("lo")) / width).cast("int") + 1, F.lit(1)), F.lit(bins))
    placed = long.join(ranges, "column_name").withColumn("_b", guess)
    placed = placed.withColumn("_b", F.when(
        (F.col("_b") > 1) & (F.col("value") < edge(F.col("_b") - 1)), F.col("_b") - 1)
        .when((F.col("_b") < bins) & (F.col("value") >= edge(F.col("_b"))), F.col("_b") + 1)
        .otherwise(F.col("_b")))
    counts = placed.groupBy("column_name", F.col("_b").alias("bin")).agg(
        F.count(F.lit(1)).alias("n"))
    grid = ranges.select("column_name", "lo", "hi",
                         F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    grid = grid.select("column_name", "bin",
                       edge(F.col("bin") - 1).alias("lower"), edge(F.col("bin")).alias("upper"))
    return (grid.join(counts, ["column_name", "bin"], "left")
            .select("column_name", "bin", "lower", "upper",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def kde(df: DataFrame, cols: Sequence[str], grid_size: int = 200, bins: int = 20) -> DataFrame:
    """Gaussian kernel density on an even grid: ``column_name, grid_index, x, density, scaled_count``.

    Bandwidth is Scott's rule, h = s * n^(-1/5) with the sample deviation s; the grid
    runs from min to max; ``scaled_count = density * n * (max - min) / bins`` overlays
    the histogram. A column with s = 0 gives no rows. Work is distinct values x grid
    points: values are first reduced to (value, count) pairs, each pair adds its kernel
    to every grid point through a generated array, and the sums are aggregated.
    """
    long = melt(df, cols).filter(F.col("value").isNotNull() & ~F.isnan("value"))
    stats = _column_ranges(long).filter(F.col("s") > 0).withColumn(
        "h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    stats = bounded_broadcast(stats)
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    step = (F.col("hi") - F.col("lo")) / F.lit(float(grid_size - 1))
    kernels = counts.join(stats, "column_name").select(
        "column_name",
        F.posexplode(F.transform(
            F.sequence(F.lit(0), F.lit(grid_size - 1)),
            lambda i: F.col("c") * F.exp(-0.5 * F.pow(
                (F.col("lo") + i * step - F.col("value")) / F.col("h"), 2)))).alias("grid_index", "k"))
    sums = kernels.groupBy("column_name", "grid_index").agg(F.sum("k").alias("k"))
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    out = sums.join(stats, "column_name").select(
        "column_name", F.col("grid_index").cast("int").alias("grid_index"),
        (F.col("lo") + F.col("grid_index") * step).alias("x"),
        (F.col("k") / norm).alias("density"),
        (F.col("k") / norm * F.col("n") * (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
        .alias("scaled_count"))
    return out


def quartiles(df: DataFrame, cols: Sequence[str], by: str) -> DataFrame:
    """Exact, linearly interpolated quartiles: ``column_name, <by>, n, q1, median, q3``."""
    return _quartiles_with_counts(df, cols, by)[0]


def _quartiles_with_counts(df: DataFrame, cols: Sequence[str], by: str):
    """Exact, linearly interpolated quartiles per measure and class, and the value counts.

    Values are first reduced to (value, count) pairs per group. A distributed prefix sum
    gives each value its ranks, and the two values around each quartile's rank are picked
    by a plain aggregate, so no task holds the values of a group.
    """
    long = melt(df.filter(F.col(by).isNotNull()), cols, keep=[by]).filter(
        F.col("value").isNotNull() & ~F.isnan("value"))
    counts = counts_below(long.groupBy("column_name", by, "value").agg(F.count(F.lit(1)).alias("c")),
                          ["column_name", by], "value", ["c"])
    sizes = bounded_broadcast(counts.groupBy("column_name", by).agg(F.sum("c").alias("n")))

    def value_at(rank):
        holds = (F.col("c_below") <= rank) & (rank < F.col("c_below") + F.col("c"))
        return F.max(F.when(holds, F.col("value")))

    names = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    around = []
    for name, share in names.items():
        rank = (F.col("n") - 1) * share
        around += [value_at(F.floor(rank)).alias(f"_{name}_low"), value_at(F.ceil(rank)).alias(f"_{name}_high")]
    found = counts.join(sizes, ["column_name", by]).groupBy("column_name", by, "n").agg(*around)

    def between(name, share):
        rank = (F.col("n") - 1) * share
        low, high, rest = F.col(f"_{name}_low"), F.col(f"_{name}_high"), rank - F.floor(rank)
        return F.when(rest == 0, low).otherwise((1 - rest) * low + rest * high).alias(name)

    return found.select("column_name", by, "n", *[between(*x) for x in names.items()]), counts


def box_stats(df: DataFrame, cols: Sequence[str], by: str, whis: float = 1.5) -> DataFrame:
    """Box-plot numbers per measure and class.

    ``column_name, <by>, n, q1, median, q3, whisker_low, whisker_high``. Fences lie
    ``whis`` IQR beyond the quartiles; a whisker is the most extreme observed value
    within its fence, but never inside [q1, q3].
    """
    qs, counts = _quartiles_with_counts(df, cols, by)
    fences = bounded_broadcast(qs.withColumns({
        "_lo": F.col("q1") - whis * (F.col("q3") - F.col("q1")),
        "_hi": F.col("q3") + whis * (F.col("q3") - F.col("q1"))}))
    whiskers = counts.join(fences, ["column_name", by]).groupBy("column_name", by).agg(
        F.min(F.when(F.col("value") >= F.col("_lo"), F.col("value"))).alias("_wl"),
        F.max(F.when(F.col("value") <= F.col("_hi"), F.col("value"))).alias("_wh"))
    return fences.join(whiskers, ["column_name", by]).select(
        "column_name", by, "n", "q1", "median", "q3",
        F.least(F.col("_wl"), F.col("q1")).alias("whisker_low"),
        F.greatest(F.col("_wh"), F.col("q3")).alias("whisker_high"))


def box_outliers(df: DataFrame, cols: Sequence[str], by: str, keep: Sequence[str],
                 whis: float = 1.5) -> DataFrame:
    """Rows beyond their class's fences, one per (row, measure): ``keep..., column_name, <by>, value, side``.

    Values on a fence are not outliers. The fences (one row per measure and class) are
    broadcast, so input rows are filtered where they lie, without a shuffle.
    """
    qs = quartiles(df, cols, by)
    fences = bounded_broadcast(qs.select(
        "column_name", by,
        (F.col("q1") - whis * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + whis * (F.col("q3") - F.col("q1"))).alias("_hi")))
    long = melt(df.filter(F.col(by).isNotNull()), cols, keep=list(keep) + [by])
    flagged = long.join(fences, ["column_name", by]).withColumn(
        "side", F.when(F.col("value") < F.col("_lo"), "low")
        .when(F.col("value") > F.col("_hi"), "high"))
    return flagged.filter(F.col("side").isNotNull()).select(
        *keep, "column_name", by, "value", "side")


def approx_quartiles(df: DataFrame, cols: Sequence[str], by: str,
                     accuracy: int = 10_000) -> DataFrame:
    """Quartiles per measure and class with a bounded rank error (``percentile_approx``).

    Each returned value is an observed value whose rank is within n / accuracy of the
    exact one; memory per group is bounded by ``accuracy``, whatever the group size.
    """
    long = melt(df.filter(F.col(by).isNotNull()), cols, keep=[by]).filter(
        F.col("value").isNotNull() & ~F.isnan("value"))
    qs = long.groupBy("column_name", by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return qs.select("column_name", by, "n", F.col("_q")[0].alias("q1"),
                     F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def approx_deciles(df: DataFrame, cols: Sequence[str], accuracy: int = 100_000) -> DataFrame:
    """Deciles 1-9 of each column: ``column_name, decile, n, value`` (rank error n / accuracy)."""
    long = melt(df, cols).filter(F.col("value").isNotNull() & ~F.isnan("value"))
    ps = [k / 10 for k in range(1, 10)]
    qs = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("value", ps, accuracy).alias("_q"))
    return qs.select("column_name", "n", F.posexplode("_q").alias("_i", "value")).select(
        "column_name", (F.col("_i") + 1).cast("int").alias("decile"), "n", "value")
