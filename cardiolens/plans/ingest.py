"""Loading exams: landed CSV lines into the exam store, and latest-version curation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardiolens.plans.cohort import KEY, VERSION, exams
from cardiolens.session import folder_tag, output_dir
from cardiolens.sources import intake
from cardiolens.sources.jdbc import jdbc_scan
from cardiolens.sources.intake import load_intake
from cardiolens.sources.tables import read_latest_table, read_table, upsert_latest

def exam_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load landed CSV lines into the exam store table and return the stored rows."""
    store = output_dir(spark, "tables", f"exam_lines_{folder_tag(folder)}")
    quarantine = output_dir(spark, "tables", f"exam_lines_quarantine_{folder_tag(folder)}")
    load_intake(read_table(spark, folder, "intake_lines"), store, quarantine)
    return spark.read.schema(intake.ACCEPTED_SCHEMA).parquet(store).select(*intake.ACCEPTED_COLUMNS)


def ingest_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: lines, headers, blanks, accepted and rejected lines, re-landing."""
    return intake.file_summary(read_table(spark, folder, "intake_lines"))


def exam_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the stored exam versions into the curated latest-version table and read it."""
    curated = output_dir(spark, "tables", f"curated_exams_{folder_tag(folder)}")
    upsert_latest(exams(spark, folder), curated, KEY, VERSION)
    return read_latest_table(spark, curated, KEY, VERSION, exams(spark, folder).schema)


def read_exam_store(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    num_partitions: int | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None) -> DataFrame:
    """Read the clinical exam table over JDBC in parallel record_id ranges.

    The schema comes from the table's metadata. Bounds only balance the ranges: the first
    and last range are open-ended, so no row is lost or repeated whatever bounds or
    number of ranges are given.
    """
    return jdbc_scan(spark, url, table, properties, column=KEY, lower_bound=lower_bound,
                     upper_bound=upper_bound, num_partitions=num_partitions)
