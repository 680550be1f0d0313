"""Exam records and patients over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardiolens.functions.timeutil import MICROS_PER_DAY, micros_between
from cardiolens.operators.versions import merge_versions, read_versions, with_valid_to
from cardiolens.plans.cohort import KEY, VERSION, exams
from cardiolens.session import folder_tag, output_dir
from cardiolens.sources.tables import latest_by_key, read_table


def days_between(later: F.Column, earlier: F.Column) -> F.Column:
    """Days with fraction."""
    return micros_between(later, earlier) / F.lit(float(MICROS_PER_DAY))


def exam_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all stored exam versions into the history table and read it.

    Each version has its number, the moment when the next one replaced it and the columns that it
    changed, so the store's state at any past moment can be read back.
    """
    rows = exams(spark, folder)
    table = output_dir(spark, "tables", f"exam_history_{folder_tag(folder)}")
    merge_versions(rows, table, KEY, VERSION)
    return read_versions(rows, table, KEY, VERSION)


def request_patient_history(spark: SparkSession, folder: str) -> DataFrame:
    """For each scoring request the patient's earlier exams as the store knew them on its arrival.

    Each exam counts with the version that was valid when the request was received, so nothing
    loaded later changes a request's row.
    """
    requests = read_table(spark, folder, "scoring_requests").select(
        "request_id", "patient_id", F.col("exam_ts").alias("asked_ts"), "received_at").dropDuplicates(["request_id"])
    versions = with_valid_to(exams(spark, folder).select(KEY, VERSION, "patient_id", "exam_ts", "target"), KEY, VERSION)
    earlier = requests.filter("patient_id is not null").join(versions.filter("patient_id is not null"), "patient_id").filter(
        "loaded_at <= received_at and (valid_to is null or valid_to > received_at) and exam_ts < asked_ts")
    history = earlier.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("prior_exams"), F.max(F.struct("exam_ts", KEY, "target")).alias("last"), F.max("target").alias("worst_target"))
    return requests.join(history, "request_id", "left").select(
        "request_id", F.coalesce("prior_exams", F.lit(0)).cast("bigint").alias("prior_exams"),
        F.col(f"last.{KEY}").alias("last_record_id"), F.col("last.target").alias("last_target"),
        days_between(F.col("asked_ts"), F.col("last.exam_ts")).alias("days_since_last"), "worst_target")


def diagnosed_exams(spark: SparkSession, folder: str) -> DataFrame:
    """Current exams that have both a patient and a diagnosis."""
    rows = exams(spark, folder).select(KEY, VERSION, "patient_id", "exam_ts", "target")
    return latest_by_key(rows, KEY, VERSION).filter("patient_id is not null and target is not null")


def severity_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How often each diagnosis follows each other one at a patient's next exam, and after how long."""
    following = F.lead(F.struct("target", "exam_ts")).over(Window.partitionBy("patient_id").orderBy("exam_ts", KEY))
    pairs = diagnosed_exams(spark, folder).withColumn("next", following).filter("next is not null")
    per_patient = pairs.groupBy(F.col("target").alias("from_target"), F.col("next.target").alias("to_target"), "patient_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(days_between(F.col("next.exam_ts"), F.col("exam_ts"))).alias("days"))
    found = per_patient.groupBy("from_target", "to_target").agg(
        F.sum("n").alias("pairs"), F.count(F.lit(1)).alias("patients"), F.sum("days").alias("days"))
    share = F.col("pairs") / F.sum("pairs").over(Window.partitionBy("from_target"))
    return found.select("from_target", "to_target", "pairs", "patients", share.alias("share"), (F.col("days") / F.col("pairs")).alias("mean_days"))


def disease_free_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Kaplan-Meier curve of the time until patients first found healthy fall ill.

    One row per day, counted from a patient's first exam, on which at least one falls ill. Others
    are followed up to their last exam.
    """
    ill = F.min(F.when(F.col("target") > 0, F.col("exam_ts"))).alias("ill_ts")
    patients = (diagnosed_exams(spark, folder).groupBy("patient_id")
                .agg(F.min(F.struct("exam_ts", KEY, "target")).alias("first"), ill, F.max("exam_ts").alias("last_ts"))
                .filter("first.target = 0"))
    day = F.floor(days_between(F.coalesce("ill_ts", "last_ts"), F.col("first.exam_ts"))).cast("int")
    days = patients.groupBy(day.alias("day")).agg(F.count("ill_ts").alias("events"), F.count(F.lit(1)).alias("leave"))
    # One row per day of follow-up, a few thousand at most however many patients there are.
    later = Window.orderBy(F.desc("day"))
    known = days.withColumn("at_risk", F.sum("leave").over(later)).filter("events > 0")
    survival = F.product(1 - F.col("events") / F.col("at_risk")).over(Window.orderBy("day"))
    return known.select("day", "at_risk", "events", survival.alias("survival"))
