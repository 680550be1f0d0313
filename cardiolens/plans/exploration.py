"""Exploration of the clean cohort: summaries, distributions, tests and correlation.

The cohort is one row per exam record (its latest version) with complete, numeric
codes and measures. Every job below is one or two aggregate passes over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.functions.timeutil import utc_date
from cardiolens.operators import cleaning, distributions, hypothesis, profiling
from cardiolens.operators.splitting import keyed_split as assign_split
from cardiolens.plans.cohort import (
    BOX_COLUMNS, CLINICAL_COLUMNS, CODE_COLUMNS, KEY, MEASURE_COLUMNS, TARGET, clean_cohort,
    exams, latest_versions, load_numeric_cohort)
from cardiolens.session import folder_tag, run_dir
from cardiolens.sources.tables import read_back, write_snapshot

CLINICAL_WITH_TARGET = CLINICAL_COLUMNS + (TARGET,)


def split_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """The numeric cohort with its keyed ``bucket`` and ``split``."""
    return assign_split(load_numeric_cohort(spark, folder), KEY, seed=42)


def keyed_split(spark: SparkSession, folder: str) -> DataFrame:
    """Train or test for every cohort record by a seeded hash of its record id."""
    return split_cohort(spark, folder).select(KEY, "bucket", "split")


def split_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort rows per split and diagnosis class."""
    return (split_cohort(spark, folder).groupBy("split", TARGET)
            .agg(F.count(F.lit(1)).alias("n")))


def summary_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample deviation, min and max per clinical column, two decimals."""
    return profiling.summary_stats(load_numeric_cohort(spark, folder), CLINICAL_WITH_TARGET, 2)


def class_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per diagnosis class: rows and the mean of every measurement and code."""
    return profiling.group_means(load_numeric_cohort(spark, folder), TARGET, CLINICAL_COLUMNS)


def class_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Per measurement and class: rows, mean and population variance."""
    return profiling.group_moments(load_numeric_cohort(spark, folder), MEASURE_COLUMNS, TARGET)


def contingency_table(spark: SparkSession, folder: str) -> DataFrame:
    """Sex by diagnosis class with observed and expected counts, empty cells included."""
    cells = hypothesis.contingency(load_numeric_cohort(spark, folder), "sex", TARGET)
    return cells.select("sex", TARGET, "observed", "expected")


def chi_square_test(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square test of independence of sex and diagnosis class."""
    return hypothesis.chi_square(load_numeric_cohort(spark, folder), "sex", TARGET)


def chi_square_all_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square test of every code column against diagnosis class, in one pass."""
    long = profiling.melt(load_numeric_cohort(spark, folder), CODE_COLUMNS, keep=[TARGET])
    return hypothesis.chi_square(long, "value", TARGET, by=["column_name"])


def anova_test(spark: SparkSession, folder: str) -> DataFrame:
    """One-way ANOVA of age across diagnosis classes."""
    return hypothesis.anova(load_numeric_cohort(spark, folder), ["age"], TARGET).drop("column_name")


def anova_all_measures(spark: SparkSession, folder: str) -> DataFrame:
    """One-way ANOVA of each measurement across diagnosis classes."""
    return hypothesis.anova(load_numeric_cohort(spark, folder), MEASURE_COLUMNS, TARGET)


def tukey_pairwise_means(spark: SparkSession, folder: str) -> DataFrame:
    """Tukey-Kramer statistics of mean age for every pair of classes."""
    return hypothesis.tukey_pairs(load_numeric_cohort(spark, folder), "age", TARGET)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r for all 196 ordered pairs of clinical columns, codes and diagnosis."""
    return hypothesis.correlation_matrix(load_numeric_cohort(spark, folder), CLINICAL_WITH_TARGET)


def value_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """20-bin equal-width histograms of the five measurements."""
    return distributions.histogram(load_numeric_cohort(spark, folder), MEASURE_COLUMNS, 20)


def density_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian kernel density of each measurement on 200 points, scaled to the histogram."""
    return distributions.kde(load_numeric_cohort(spark, folder), MEASURE_COLUMNS, 200, 20)


def box_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles and whiskers of blood pressure, cholesterol and max heart rate per class."""
    return distributions.box_stats(load_numeric_cohort(spark, folder), BOX_COLUMNS, TARGET)


def box_outlier_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort exams beyond their class's box-plot fences."""
    return distributions.box_outliers(load_numeric_cohort(spark, folder), BOX_COLUMNS, TARGET,
                                      keep=[KEY])


def approx_box_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles per measurement and class (rank error within 0.01 n)."""
    return distributions.approx_quartiles(load_numeric_cohort(spark, folder), BOX_COLUMNS,
                                          TARGET, accuracy=10_000)


def approx_measure_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate deciles of each measurement over current exam versions."""
    versions = latest_versions(exams(spark, folder).select(KEY, "loaded_at", *MEASURE_COLUMNS))
    return distributions.approx_deciles(versions, MEASURE_COLUMNS, accuracy=100_000)


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The five cohort rows with the smallest record ids, values as doubles."""
    df = load_numeric_cohort(spark, folder).select(
        KEY, *[F.col(c).cast("double").alias(c) for c in CLINICAL_WITH_TARGET])
    return cleaning.preview(df, 5, order_by=[KEY])


EXPORT_COLUMNS = (KEY, "site_id", "exam_ts", "exam_year", *MEASURE_COLUMNS, *CODE_COLUMNS, TARGET)


def export_cohort(exam_rows: DataFrame) -> DataFrame:
    """The clean cohort with canonical text codes and the UTC exam year."""
    cohort = clean_cohort(exam_rows).withColumn(
        "exam_year", F.year(utc_date(F.col("exam_ts"))).cast("int"))
    return cohort.select(*EXPORT_COLUMNS)


def clean_cohort_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean cohort partitioned by exam year as a new atomic snapshot; read it back."""
    cohort = export_cohort(exams(spark, folder))
    snapshot = write_snapshot(cohort,
                              run_dir(spark, "tables", f"clean_cohort_{folder_tag(folder)}"), partition_by=["exam_year"])
    return read_back(cohort, snapshot).select(*EXPORT_COLUMNS)
