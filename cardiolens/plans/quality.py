"""Data-quality jobs over the raw exam store: NULL audits, codes, versions and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.functions.codes import canonical_code
from cardiolens.functions.timeutil import MICROS_PER_DAY, hours_between, micros_between, utc_month
from cardiolens.operators import cleaning, profiling
from cardiolens.plans.cohort import (
    CLINICAL_COLUMNS, CODE_COLUMNS, COHORT_COLUMNS, KEY, MEASURE_COLUMNS, MODEL_CATEGORICAL, MODEL_NUMERIC,
    TARGET, VERSION, code_domains, cohort_filter, exams, latest_versions, with_canonical_codes)
from cardiolens.session import folder_tag, output_dir
from cardiolens.sources.tables import read_back, read_table, write_split

CLINICAL_WITH_TARGET = CLINICAL_COLUMNS + (TARGET,)


def predictor_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The record id, the model's eight predictors and the label, values unchanged."""
    return cleaning.select_columns(
        exams(spark, folder), keep=[KEY, *MODEL_CATEGORICAL, *MODEL_NUMERIC, TARGET])


def null_indicator_flags(spark: SparkSession, folder: str) -> DataFrame:
    """A 0/1 NULL flag per column of every stored exam row."""
    return cleaning.null_flags(exams(spark, folder), keep=[KEY, VERSION])


def complete_exams(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows with all fourteen clinical values present (doubles not NaN)."""
    return cleaning.drop_incomplete(exams(spark, folder), list(CLINICAL_WITH_TARGET))


def numeric_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Every clinical column as double; unparsable text becomes NULL."""
    return cleaning.cast_numeric(exams(spark, folder),
                                 [*MEASURE_COLUMNS, *CODE_COLUMNS, TARGET], keep=[KEY, VERSION])


def label_column(spark: SparkSession, folder: str) -> DataFrame:
    """The diagnosis plus its double copy ``label`` for training."""
    df = exams(spark, folder).select(KEY, VERSION, TARGET)
    return cleaning.ensure_label(df, TARGET, "label")


def category_standardize(spark: SparkSession, folder: str) -> DataFrame:
    """The eight code columns in their canonical spelling."""
    df = exams(spark, folder).select(KEY, VERSION, *CODE_COLUMNS)
    return cleaning.standardize_categories(df, CODE_COLUMNS)


FALLBACK_COLUMNS = ("cp", "restecg", "slope", "ca", "thal")


def category_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Missing or unexpected codes replaced by each column's fallback code."""
    domains = code_domains(spark, folder)
    chosen = {c: domains[c] for c in FALLBACK_COLUMNS}
    return cleaning.map_to_domains(exams(spark, folder), chosen, keep=[KEY, VERSION])


def _staged(df: DataFrame, stage: str, producer) -> DataFrame:
    return producer(df).select(F.lit(stage).alias("stage"), "*")


def null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and NaN counts per column, for all rows and for complete rows."""
    df = exams(spark, folder)
    clean = cleaning.drop_incomplete(df, list(CLINICAL_WITH_TARGET))
    return (_staged(df, "raw", profiling.null_counts)
            .unionByName(_staged(clean, "clean", profiling.null_counts)))


def total_missing(spark: SparkSession, folder: str) -> DataFrame:
    """NULL cells over all columns, for all rows and for complete rows."""
    df = exams(spark, folder)
    clean = cleaning.drop_incomplete(df, list(CLINICAL_WITH_TARGET))
    return (_staged(df, "raw", profiling.total_nulls)
            .unionByName(_staged(clean, "clean", profiling.total_nulls)))


def _null_safe_equal(a: F.Column, b: F.Column) -> F.Column:
    return a.eqNullSafe(b)


def duplicate_record_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Records stored more than once: copies, versions and the fields that changed.

    One aggregate per record gives the row count, distinct versions, first and last
    load and the earliest and latest rows (``min_by``/``max_by``, computed map-side).
    Changed columns compare those two rows NULL-safely (NaN equals NaN).
    """
    df = exams(spark, folder)
    cols = [c for c in df.columns if c != VERSION]
    packed = F.struct(*[F.col(c) for c in cols])
    agg = (df.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(VERSION).alias("versions"),
        F.min(VERSION).alias("first_loaded"), F.max(VERSION).alias("last_loaded"),
        F.min_by(packed, VERSION).alias("_first"), F.max_by(packed, VERSION).alias("_last"))
        .filter(F.col("rows") > 1))
    changed = F.array(*[F.when(~_null_safe_equal(F.col(f"_first.{c}"), F.col(f"_last.{c}")),
                               F.lit(c)) for c in cols if c != KEY])
    return agg.select(KEY, "rows", "versions", "first_loaded", "last_loaded",
                      F.filter(changed, lambda x: x.isNotNull()).alias("changed_columns"))


def category_spelling_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw spelling of each code with its count, canonical form and whether allowed."""
    domains = code_domains(spark, folder)
    df = exams(spark, folder)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))
               for c in CODE_COLUMNS]
    counts = (df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
              .groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("n")))
    canon = canonical_code("raw_value")
    allowed = F.lit(False)
    for c in CODE_COLUMNS:
        codes = domains.get(c, ([], None))[0]
        allowed = F.when(F.col("column_name") == c, canon.isNotNull() & canon.isin(codes)).otherwise(allowed)
    return counts.select("column_name", "raw_value", "n", canon.alias("canonical"),
                         F.coalesce(allowed, F.lit(False)).alias("allowed"))


def late_arrival_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per clinic: rows, rows loaded over 24 hours after the exam, and the largest delay."""
    df = exams(spark, folder)
    late = micros_between(F.col(VERSION), F.col("exam_ts")) > F.lit(MICROS_PER_DAY)
    return (df.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"),
        F.max(hours_between(F.col(VERSION), F.col("exam_ts"))).alias("max_delay_hours"))
        .select("site_id", "rows", "late_rows", (F.col("late_rows") / F.col("rows")).alias("late_share"),
                "max_delay_hours"))


def monthly_intake_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per exam month and clinic: stored rows, distinct records and late-loaded rows."""
    df = exams(spark, folder)
    late = micros_between(F.col(VERSION), F.col("exam_ts")) > F.lit(MICROS_PER_DAY)
    return df.groupBy(utc_month(F.col("exam_ts")).alias("month"), "site_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(KEY).alias("records"),
        F.count_if(late).alias("late_rows"))


def approx_distinct_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Per clinic: rows and an estimate of distinct patients (HyperLogLog++, 1% standard error)."""
    df = exams(spark, folder)
    return df.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("patient_id", 0.01).cast("bigint").alias("patients"))


def site_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per clinic: current records, complete ones, mean age and cholesterol, disease share."""
    versions = latest_versions(exams(spark, folder).select(*COHORT_COLUMNS))
    complete = cohort_filter()
    per_site = versions.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(complete).alias("complete"),
        F.avg(F.when(complete, F.col("age"))).alias("mean_age"),
        F.avg(F.when(complete, F.col("chol"))).alias("mean_chol"),
        F.avg(F.when(complete, (F.col(TARGET) > 0).cast("double"))).alias("disease_share"))
    sites = read_table(spark, folder, "sites").select("site_id", "site_code")
    return per_site.join(sites, "site_id", "left").select(
        "site_id", "site_code", "records", "complete", "mean_age", "mean_chol", "disease_share")


def checked_tables(spark: SparkSession, name: str, folder: str) -> dict[str, str]:
    """Where the valid and the quarantined rows of a check lie, each a table that later jobs read."""
    return {status: output_dir(spark, "tables", f"{name}_{status}_{folder_tag(folder)}") for status in ("valid", "quarantined")}


def write_checked(df: DataFrame, name: str, folder: str) -> DataFrame:
    """Publish the valid and the quarantined rows as two tables and return all of them."""
    return read_back(df, write_split(df, "status", checked_tables(df.sparkSession, name, folder)))


def exam_validation(exam_rows: DataFrame, domains) -> DataFrame:
    """Latest version per record checked for completeness and allowed codes.

    ``reason`` is ``missing`` when any code, measure or the target is NULL or NaN, else
    ``bad_code`` when a code is not allowed for its column; ``bad_columns`` names the
    failing columns in order.
    """
    versions = with_canonical_codes(latest_versions(exam_rows))
    checked = list(CODE_COLUMNS) + list(MEASURE_COLUMNS) + [TARGET]
    missing = []
    for c in checked:
        m = F.col(c).isNull()
        if c in MEASURE_COLUMNS:
            m = m | F.isnan(c)
        missing.append(F.when(m, F.lit(c)))
    bad = [F.when(~F.col(c).isin(domains.get(c, ([], None))[0]), F.lit(c)) for c in CODE_COLUMNS]
    miss_list = F.filter(F.array(*missing), lambda x: x.isNotNull())
    bad_list = F.filter(F.array(*bad), lambda x: x.isNotNull())
    reason = F.when(F.size(miss_list) > 0, "missing").when(F.size(bad_list) > 0, "bad_code")
    bad_columns = (F.when(F.size(miss_list) > 0, miss_list).when(F.size(bad_list) > 0, bad_list)
                   .otherwise(F.array().cast("array<string>")))
    return versions.select("*", reason.alias("reason"), bad_columns.alias("bad_columns")).withColumn(
        "status", F.when(F.col("reason").isNull(), "valid").otherwise("quarantined"))


def exam_validation_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Valid and quarantined current exam records, with reason and failing columns.

    The valid ones become the curated table and the others the quarantine table, both of which
    last as long as the output folder.
    """
    checked = exam_validation(exams(spark, folder), code_domains(spark, folder))
    stored = write_checked(checked, "exam_validation", folder)
    return stored.select(KEY, "status", "reason", "bad_columns")


def request_validation(requests: DataFrame, domains) -> DataFrame:
    """Scoring requests checked before scoring: measures, then missing codes, then bad codes."""
    distinct = requests.dropDuplicates(["request_id"])
    canon = {c: canonical_code(c) for c in CODE_COLUMNS}
    missing_measure = F.lit(False)
    for c in MEASURE_COLUMNS:
        missing_measure = missing_measure | F.col(c).isNull() | F.isnan(c)
    missing_code = F.lit(False)
    bad_code = F.lit(False)
    for c in CODE_COLUMNS:
        missing_code = missing_code | canon[c].isNull()
        bad_code = bad_code | ~canon[c].isin(domains.get(c, ([], None))[0])
    reason = (F.when(missing_measure, "missing_measure").when(missing_code, "missing_code")
              .when(bad_code, "bad_code"))
    return distinct.select("*", reason.alias("reason")).withColumn(
        "status", F.when(F.col("reason").isNull(), "valid").otherwise("quarantined"))


def scoring_request_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Requests checked before scoring, quarantined ones written with their reason."""
    checked = request_validation(read_table(spark, folder, "scoring_requests"),
                                 code_domains(spark, folder))
    stored = write_checked(checked, "request_validation", folder)
    return stored.select("request_id", "status", "reason")


def category_drift_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per receipt month and code column: requests, non-canonical spellings, unexpected codes."""
    domains = code_domains(spark, folder)
    req = read_table(spark, folder, "scoring_requests").dropDuplicates(["request_id"])
    entries = []
    for c in CODE_COLUMNS:
        canon = canonical_code(c)
        entries.append(F.struct(
            F.lit(c).alias("column_name"),
            (F.col(c).isNotNull() & ~F.col(c).eqNullSafe(canon)).alias("non_canonical"),
            (canon.isNull() | ~canon.isin(domains.get(c, ([], None))[0])).alias("unexpected")))
    long = req.select(utc_month(F.col("received_at")).alias("month"),
                      F.explode(F.array(*entries)).alias("e")).select("month", "e.*")
    return long.groupBy("month", "column_name").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("non_canonical").alias("non_canonical"),
        F.count_if("unexpected").alias("unexpected"))


def site_code_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per clinic and exam month: stored rows and the share with non-canonical or unexpected codes.

    A row is non-canonical when any code's stored text differs from its canonical form,
    and unexpected when any canonical code is missing or outside its column's domain;
    clinics whose source systems need fixing stand out.
    """
    domains = code_domains(spark, folder)
    df = exams(spark, folder).select("site_id", "exam_ts", *CODE_COLUMNS)
    non_canonical = F.lit(False)
    unexpected = F.lit(False)
    for c in CODE_COLUMNS:
        canon = canonical_code(c)
        non_canonical = non_canonical | (F.col(c).isNotNull() & ~F.col(c).eqNullSafe(canon))
        unexpected = unexpected | canon.isNull() | ~canon.isin(domains.get(c, ([], None))[0])
    flagged = df.select("site_id", utc_month(F.col("exam_ts")).alias("month"),
                        non_canonical.alias("_nc"), F.coalesce(unexpected, F.lit(True)).alias("_ux"))
    return flagged.groupBy("site_id", "month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("_nc").alias("non_canonical_rows"),
        F.count_if("_ux").alias("unexpected_rows")).withColumns({
            "non_canonical_share": F.col("non_canonical_rows") / F.col("rows"),
            "unexpected_share": F.col("unexpected_rows") / F.col("rows")})
