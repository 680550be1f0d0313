"""The exam data model: column roles, current versions, and the clean analysis cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.functions.codes import canonical_code, is_decimal
from cardiolens.sources.tables import latest_by_key, read_table

# Category codes, stored as text and spelled differently by each source system.
CODE_COLUMNS = ("sex", "cp", "fbs", "restecg", "exang", "slope", "ca", "thal")
# Clinical measurements, stored as doubles.
MEASURE_COLUMNS = ("age", "trestbps", "chol", "thalach", "oldpeak")
# The thirteen clinical predictors in table order, then the diagnosis.
CLINICAL_COLUMNS = ("age", "sex", "cp", "trestbps", "chol", "fbs", "restecg", "thalach",
                    "exang", "oldpeak", "slope", "ca", "thal")
TARGET = "target"
KEY = "record_id"
VERSION = "loaded_at"
# The model's categorical and numeric predictors.
MODEL_CATEGORICAL = ("cp", "thal", "slope")
MODEL_NUMERIC = ("age", "trestbps", "chol", "thalach", "oldpeak")
# Measurements shown as box plots per class.
BOX_COLUMNS = ("trestbps", "chol", "thalach")


def exams(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "heart_exams")


def latest_versions(exam_rows: DataFrame) -> DataFrame:
    """Per record_id the stored row with the greatest loaded_at (copies tie)."""
    return latest_by_key(exam_rows, KEY, VERSION)


def latest_targets(exam_rows: DataFrame) -> DataFrame:
    """Per record_id the diagnosis of its latest version (NULL while pending).

    Only the key, version and target are read, and ``max_by`` over fixed-width values
    runs as a hash aggregate with map-side combining.
    """
    return (exam_rows.select(KEY, VERSION, TARGET).groupBy(KEY)
            .agg(F.max_by(TARGET, VERSION).alias(TARGET)))


def with_canonical_codes(df: DataFrame) -> DataFrame:
    return df.withColumns({c: canonical_code(c) for c in CODE_COLUMNS})


def cohort_filter() -> F.Column:
    """Complete rows: every code a number, measures and target present, no NaN.

    Tested on the trimmed raw text: a code's canonical form is a number exactly when its
    trimmed text is a decimal number, so rows can be filtered before any rewriting.
    """
    cond = F.col(TARGET).isNotNull()
    for c in CODE_COLUMNS:
        cond = cond & is_decimal(F.trim(F.col(c)))
    for c in MEASURE_COLUMNS:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(c)
    return cond


# Columns a cohort row carries; selecting them before the latest-version aggregate lets
# the Parquet scan skip the rest (notably the free-text note).
COHORT_COLUMNS = (KEY, VERSION, "site_id", "exam_ts", *MEASURE_COLUMNS, *CODE_COLUMNS, TARGET)


def current_cohort_rows(exam_rows: DataFrame) -> DataFrame:
    """Latest version per record of the cohort columns, complete rows only."""
    return latest_versions(exam_rows.select(*COHORT_COLUMNS)).filter(cohort_filter())


def clean_cohort(exam_rows: DataFrame) -> DataFrame:
    """The analysis cohort with canonical text codes.

    One row per record_id: its latest version, only rows whose codes are all numbers and
    whose measures and target are present and not NaN, codes made canonical.
    """
    return with_canonical_codes(current_cohort_rows(exam_rows))


def numeric_cohort(exam_rows: DataFrame) -> DataFrame:
    """The cohort with codes read as doubles.

    Codes become doubles before the latest version is picked: aggregates of fixed-width
    values run as hash aggregates, without sorting all rows, and columns that a job does
    not use drop out of the plan.
    """
    def code(name: str) -> F.Column:
        text = F.trim(F.col(name))
        return F.when(is_decimal(text), text.try_cast("double")).alias(name)

    rows = exam_rows.select(*[code(c) if c in CODE_COLUMNS else F.col(c) for c in COHORT_COLUMNS])
    latest = rows.groupBy(KEY).agg(*[F.max_by(c, VERSION).alias(c) for c in COHORT_COLUMNS if c != KEY])
    complete = F.col(TARGET).isNotNull()
    for c in CODE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    for c in MEASURE_COLUMNS:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(c)
    return latest.filter(complete)


def load_numeric_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return numeric_cohort(exams(spark, folder))


def code_domains(spark: SparkSession, folder: str) -> dict[str, tuple[list[str], str | None]]:
    """Allowed codes and the fallback code per column, from the small code table.

    Only the different codes of each column reach the plan, as literal sets, however many rows
    the table has.
    """
    rows = read_table(spark, folder, "code_domains").select("column_name", "code", "is_fallback").distinct().collect()
    out: dict[str, tuple[list[str], str | None]] = {}
    for r in rows:
        allowed, fallback = out.get(r["column_name"], ([], None))
        if r["is_fallback"]:
            fallback = r["code"]
        else:
            allowed.append(r["code"])
        out[r["column_name"]] = (allowed, fallback)
    return {name: (sorted(allowed), fallback) for name, (allowed, fallback) in out.items()}
