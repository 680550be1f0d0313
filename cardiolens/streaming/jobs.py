"""Streaming jobs over landed files, each restartable from its checkpoint."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, FloatType, StructType

from cardiolens.functions.timeutil import utc_date
from cardiolens.session import is_folder
from cardiolens.sources.intake import load_intake
from cardiolens.sources.tables import read_latest_table, upsert_latest, write_snapshot

#: What the feedback table takes over from the prediction log.
FEEDBACK_LOGGED = ("pred_id", "record_id", "model_name", "predicted", "scored_at")


def read_stream(spark: SparkSession, folder: str, schema: StructType, name: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files landing in ``folder``; ``name`` picks one table file.

    With ``name``, only the table ``<name>.parquet`` is read, a folder of part files or a
    single file; without it every file landing in the folder is a new arrival.
    """
    reader = spark.readStream.schema(schema)
    if name and is_folder(spark, f"{folder}/{name}.parquet"):
        folder = f"{folder}/{name}.parquet"
    elif name:
        reader = reader.option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _run(query: StreamingQuery, until_done: bool) -> StreamingQuery:
    if until_done:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def stream_scoring(requests: DataFrame, scorer: Callable[[DataFrame], DataFrame], sink_dir: str,
                   checkpoint: str, available_now: bool = True, key: str = "request_id") -> StreamingQuery:
    """Score each distinct request once; Parquet sink, exactly once.

    ``scorer`` maps requests to predictions row by row (a fitted model's transform).
    Re-sent copies are dropped by ``key`` in the state store, with no watermark, so a
    request arriving weeks late is still scored, and a copy never is.
    """
    scored = scorer(requests.dropDuplicates([key]))
    writer = (scored.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .outputMode("append"))
    return _run(_trigger(writer, available_now).start(sink_dir), available_now)


def stream_intake(lines: DataFrame, store_dir: str, quarantine_dir: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Parse landed CSV lines per micro-batch into the exam store, skipping known lines.

    Each batch appends only (file_name, line_no) keys the store or quarantine does not
    hold yet, so a re-landed file or a replayed batch adds nothing.
    """
    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        load_intake(batch, store_dir, quarantine_dir)

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(_trigger(writer, available_now).start(), available_now)


def stream_curated_upsert(changes: DataFrame, table_dir: str, checkpoint: str, key: str = "record_id",
                          order: str = "loaded_at", available_now: bool = True) -> StreamingQuery:
    """Upsert each micro-batch of store changes into the latest-version table.

    An older version arriving after a newer one never replaces it; a replayed batch is a
    no-op, so restarts neither lose nor double-apply changes.
    """
    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        upsert_latest(batch, table_dir, key, order)

    writer = changes.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(_trigger(writer, available_now).start(), available_now)


def stream_null_audit(rows: DataFrame, table_dir: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Running NULL and NaN counts per column, kept in the state store.

    Each micro-batch adds its counts to the stored totals; the full (one row per column)
    result replaces the audit table atomically, so a replayed batch rewrites the same
    totals instead of counting twice.
    """
    entries = []
    for f in rows.schema.fields:
        nan = F.isnan(F.col(f.name)) if isinstance(f.dataType, (DoubleType, FloatType)) else F.lit(False)
        entries.append(F.struct(F.lit(f.name).alias("column_name"),
                                F.lit(f.dataType.simpleString()).alias("data_type"),
                                F.col(f.name).isNull().cast("long").alias("is_null"),
                                nan.cast("long").alias("is_nan")))
    counts = (rows.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
              .groupBy("column_name", "data_type")
              .agg(F.sum("is_null").alias("null_count"), F.sum("is_nan").alias("nan_count")))

    columns = [(f.name, f.dataType.simpleString(), 0, 0) for f in rows.schema.fields]

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        # Columns of a table without rows have counts too: zero. They are added to the batch, as a join
        # would skip its empty partitions, whose state must be kept as well.
        zeros = batch.sparkSession.createDataFrame(columns, batch.schema)
        write_snapshot(batch.union(zeros).groupBy("column_name", "data_type").agg(
            F.sum("null_count").alias("null_count"), F.sum("nan_count").alias("nan_count")), table_dir)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    return _run(_trigger(writer, available_now).start(), available_now)


def stream_site_daily_requests(requests: DataFrame, table_dir: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Distinct requests per clinic and UTC day of receipt, updated as requests stream in.

    Copies are dropped by request_id in the state store (no watermark, so late requests
    still count in their own day). Updated (site, day) totals are upserted into the
    result table keyed by (site_id, day), the latest batch winning; replaying a batch
    writes the same totals again.
    """
    counts = (requests.dropDuplicates(["request_id"])
              .groupBy("site_id", utc_date(F.col("received_at")).alias("day"))
              .agg(F.count(F.lit(1)).alias("requests")))

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        upsert_latest(batch.withColumn("_epoch", F.lit(epoch_id)), table_dir,
                      ["site_id", "day"], "_epoch")

    writer = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    return _run(_trigger(writer, available_now).start(), available_now)


def stream_feedback(predictions: DataFrame, exams: DataFrame, table_dir: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Match streamed predictions with the diagnoses that arrive before or after them.

    Both streams feed one query. A batch first updates the known predictions and the latest
    version of each exam, then works out again only the predictions that the batch touches. They
    wait as long as it takes, and a correction or withdrawal of a diagnosis reaches the feedback
    table as a newer row. Copies and replayed batches write the same rows again.
    """
    logged = predictions.select(*FEEDBACK_LOGGED).schema
    both = predictions.select(*logged.names, F.lit(None).cast("timestamp").alias("loaded_at"), F.lit(None).cast("int").alias("target")).union(
        exams.select(*[(F.col("record_id") if f.name == "record_id" else F.lit(None).cast(f.dataType)).alias(f.name) for f in logged.fields], "loaded_at", "target"))
    spark = predictions.sparkSession
    log_dir, exam_dir, feedback_dir = (f"{table_dir.rstrip('/')}/{name}" for name in ("predictions", "diagnoses", "feedback"))

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        new_log = batch.filter("pred_id is not null").select(*logged.names)
        new_exams = batch.filter("loaded_at is not null").select("record_id", "loaded_at", "target")
        upsert_latest(new_log, log_dir, "pred_id", "scored_at")
        upsert_latest(new_exams, exam_dir, "record_id", "loaded_at")
        log = read_latest_table(spark, log_dir, "pred_id", "scored_at", new_log.schema)
        known = read_latest_table(spark, exam_dir, "record_id", "loaded_at", new_exams.schema)
        touched = log.join(batch.select("record_id").distinct(), "record_id", "left_semi")
        upsert_latest(touched.join(known.withColumnRenamed("loaded_at", "diagnosed_at"), "record_id", "left")
                      .withColumn("_epoch", F.lit(epoch_id).cast("long")), feedback_dir, "pred_id", "_epoch")

    writer = both.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(_trigger(writer, available_now).start(), available_now)


def read_feedback(spark: SparkSession, table_dir: str) -> DataFrame:
    """The predictions whose exam has a diagnosis now, and whether they were right."""
    schema = ("pred_id long, record_id long, model_name string, predicted double, scored_at timestamp, "
              "diagnosed_at timestamp, target int, _epoch long")
    rows = read_latest_table(spark, f"{table_dir.rstrip('/')}/feedback", "pred_id", "_epoch", schema)
    return rows.filter("target is not null").select(*FEEDBACK_LOGGED, "target", "diagnosed_at", (F.col("predicted") == F.col("target")).alias("correct"))
