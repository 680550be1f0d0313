"""Streaming jobs run over the table files until every landed row is processed.

Each job streams its table, writes to a sink in the output folder with its own
checkpoint, stops when the input is drained (``availableNow``), and returns the sink's
content. Running it again resumes from the checkpoint and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.operators import models as mdl
from cardiolens.plans.cohort import KEY, VERSION, exams
from cardiolens.plans.modelling import _tag, saved_exam_model, score_requests
from cardiolens.session import output_dir
from cardiolens.sources import intake
from cardiolens.sources.tables import read_latest_table, read_snapshot, read_table
from cardiolens.streaming import jobs


def _source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    schema = read_table(spark, folder, name).schema
    return jobs.read_stream(spark, folder, schema, name=name)


def _dirs(spark: SparkSession, folder: str, job: str) -> tuple[str, str]:
    tag = _tag(folder)
    return output_dir(spark, "streams", f"{job}_{tag}", "sink"), output_dir(spark, "streams", f"{job}_{tag}", "checkpoint")


def stream_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score streamed scoring requests once each with the saved exam model."""
    model = mdl.load_model(saved_exam_model(spark, folder))
    sink, ckpt = _dirs(spark, folder, "scoring")
    jobs.stream_scoring(_source(spark, folder, "scoring_requests"),
                        lambda requests: score_requests(model, requests), sink, ckpt)
    return spark.read.parquet(sink).select("request_id", "received_at", "prediction", "probability")


def stream_exam_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Stream landed CSV lines into the exam store; return the stored rows."""
    sink, ckpt = _dirs(spark, folder, "exam_lines")
    jobs.stream_intake(_source(spark, folder, "intake_lines"), sink, f"{sink}_quarantine", ckpt)
    return spark.read.schema(intake.ACCEPTED_SCHEMA).parquet(sink).select(*intake.ACCEPTED_COLUMNS)


def stream_curated_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the curated latest-version exam table current from the streamed store rows."""
    sink, ckpt = _dirs(spark, folder, "curated")
    jobs.stream_curated_upsert(_source(spark, folder, "heart_exams"), sink, ckpt)
    return read_latest_table(spark, sink, KEY, VERSION, exams(spark, folder).schema)


def stream_null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Running NULL and NaN counts per column of streamed exam rows."""
    sink, ckpt = _dirs(spark, folder, "null_audit")
    jobs.stream_null_audit(_source(spark, folder, "heart_exams"), sink, ckpt)
    return read_snapshot(spark, sink).select("column_name", "data_type", "null_count", "nan_count")


def stream_site_daily_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct streamed requests per clinic and day."""
    sink, ckpt = _dirs(spark, folder, "site_daily")
    jobs.stream_site_daily_requests(_source(spark, folder, "scoring_requests"), sink, ckpt)
    return read_latest_table(spark, sink, ["site_id", "day"], "_epoch").select("site_id", "day", F.col("requests").cast("bigint"))


def stream_prediction_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed predictions with the current diagnosis of their exam, for monitoring and retraining."""
    sink, ckpt = _dirs(spark, folder, "feedback")
    jobs.stream_feedback(_source(spark, folder, "prediction_log"), _source(spark, folder, "heart_exams"), sink, ckpt)
    return jobs.read_feedback(spark, sink)
