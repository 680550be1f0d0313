"""Jobs see changed tables, tables in part files, empty tables and values of any size."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardiolens.operators.hypothesis import correlation_matrix
from cardiolens.plans import exploration, ingest, modelling, monitoring, quality, streams
from cardiolens.sources.tables import read_table


def copy_tables(spark, source, target, *names, parts=3, rows=None):
    for name in names:
        table = read_table(spark, source, name)
        (table.limit(rows) if rows is not None else table).repartition(parts).write.parquet(f"{target}/{name}.parquet")


def test_second_call_includes_appended_exams(spark, small_dir, scratch):
    copy_tables(spark, small_dir, scratch, "heart_exams", "code_domains", "sites")
    first = modelling.feature_assembly(spark, scratch).count()
    exams = read_table(spark, scratch, "heart_exams")
    exams.withColumn("record_id", F.col("record_id") + 10**9).write.mode("append").parquet(f"{scratch}/heart_exams.parquet")
    assert modelling.feature_assembly(spark, scratch).count() == 2 * first


@pytest.mark.parametrize(("stream", "batch"), [
    (streams.stream_curated_upsert, ingest.exam_upsert), (streams.stream_exam_intake, ingest.exam_csv_load)])
def test_streams_read_folder_tables(spark, small_dir, scratch, stream, batch):
    copy_tables(spark, small_dir, scratch, "heart_exams", "intake_lines", "code_domains", "sites")
    assert stream(spark, scratch).count() == batch(spark, small_dir).count() > 0


@pytest.mark.parametrize("job", [exploration.clean_cohort_export, monitoring.prediction_log_validation,
                                 monitoring.model_agreement, quality.exam_validation_quarantine, ingest.exam_upsert])
def test_empty_tables(spark, small_dir, scratch, job):
    copy_tables(spark, small_dir, scratch, "heart_exams", "prediction_log", rows=0, parts=1)
    copy_tables(spark, small_dir, scratch, "code_domains", "sites")
    assert job(spark, scratch).count() == 0


def test_correlation_of_large_values(spark):
    rows = spark.range(1000).select((1e9 + F.col("id") / 1000).alias("a"), (1e9 + F.sin("id") + F.col("id") / 100).alias("b"))
    found = {(r["col_a"], r["col_b"]): r["r"] for r in correlation_matrix(rows, ["a", "b"]).collect()}
    assert found["a", "b"] == pytest.approx(rows.select(F.corr("a", "b")).first()[0], abs=1e-6)
