"""Streaming jobs: files land out of order in two rounds with a restart in between.

After both rounds each job's sink must equal the batch answer: nothing lost for
lateness, nothing counted or written twice across the restart.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from cardiolens.operators import profiling
from cardiolens.plans import modelling
from cardiolens.plans.cohort import latest_versions
from cardiolens.plans.ingest import load_intake
from cardiolens.sources.tables import read_latest_table, read_snapshot, read_table
from cardiolens.streaming import jobs


def _land(df, folder: str, parts: int, order_col: str, descending: bool = True) -> None:
    """Write rows as ``parts`` files, newest first, so the stream sees late rows last."""
    ranked = df.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(
            F.col(order_col).desc() if descending else F.col(order_col))))
    for p in range(1, parts + 1):
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def _stream(spark, folder, schema):
    return jobs.read_stream(spark, folder, schema, max_files_per_trigger=1)


def test_curated_upsert_stream_restarts(spark, small_dir, scratch):
    exams = read_table(spark, small_dir, "heart_exams")
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/curated", f"{scratch}/ckpt"
    first, second = exams.randomSplit([0.5, 0.5], seed=1)
    _land(first, landing, 3, "loaded_at")
    jobs.stream_curated_upsert(_stream(spark, landing, exams.schema), table, ckpt)
    _land(second, landing, 2, "loaded_at")
    jobs.stream_curated_upsert(_stream(spark, landing, exams.schema), table, ckpt)
    got = read_latest_table(spark, table, "record_id", "loaded_at")
    want = latest_versions(exams)
    assert got.count() == want.count() == want.select("record_id").distinct().count()
    assert got.select("record_id", "loaded_at").exceptAll(want.select("record_id", "loaded_at")).count() == 0


def test_scoring_stream_scores_each_request_once(spark, small_dir, scratch):
    model = modelling.mdl.load_model(modelling.saved_exam_model(spark, small_dir))
    requests = read_table(spark, small_dir, "scoring_requests")
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"
    _land(requests, landing, 2, "received_at")
    jobs.stream_scoring(_stream(spark, landing, requests.schema),
                        lambda df: modelling.score_requests(model, df), sink, ckpt)
    # The whole table lands again: every request is now a re-sent copy.
    _land(requests, landing, 2, "received_at", descending=False)
    jobs.stream_scoring(_stream(spark, landing, requests.schema),
                        lambda df: modelling.score_requests(model, df), sink, ckpt)
    got = spark.read.parquet(sink)
    batch = modelling.score_requests(model, requests.dropDuplicates(["request_id"]))
    assert got.count() == got.select("request_id").distinct().count() == batch.count()
    joined = got.alias("g").join(batch.alias("b"), "request_id")
    mismatched = joined.filter(~F.col("g.prediction").eqNullSafe(F.col("b.prediction"))).count()
    assert mismatched == 0


def test_intake_stream_skips_relanded_files(spark, small_dir, scratch):
    lines = read_table(spark, small_dir, "intake_lines")
    landing = f"{scratch}/landing"
    store, ckpt = f"{scratch}/store", f"{scratch}/ckpt"
    _land(lines, landing, 3, "file_name")
    jobs.stream_intake(_stream(spark, landing, lines.schema), store, f"{store}_q", ckpt)
    _land(lines.filter(F.col("line_no") < 5), landing, 1, "file_name")
    jobs.stream_intake(_stream(spark, landing, lines.schema), store, f"{store}_q", ckpt)
    batch_store = f"{scratch}/batch_store"
    load_intake(lines, batch_store, f"{batch_store}_q")
    got, want = spark.read.parquet(store), spark.read.parquet(batch_store)
    assert got.count() == want.count() == got.select("file_name", "line_no").distinct().count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_null_audit_stream_counts_once(spark, small_dir, scratch):
    exams = read_table(spark, small_dir, "heart_exams")
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/audit", f"{scratch}/ckpt"
    first, second = exams.randomSplit([0.6, 0.4], seed=2)
    _land(first, landing, 2, "loaded_at")
    jobs.stream_null_audit(_stream(spark, landing, exams.schema), table, ckpt)
    _land(second, landing, 2, "loaded_at")
    jobs.stream_null_audit(_stream(spark, landing, exams.schema), table, ckpt)
    got = {r.column_name: (r.null_count, r.nan_count) for r in read_snapshot(spark, table).collect()}
    want = {r.column_name: (r.null_count, r.nan_count) for r in profiling.null_counts(exams).collect()}
    assert got == want


def test_null_audit_stream_of_an_empty_table(spark, small_dir, scratch):
    exams = read_table(spark, small_dir, "heart_exams")
    exams.limit(0).write.parquet(f"{scratch}/landing")
    jobs.stream_null_audit(_stream(spark, f"{scratch}/landing", exams.schema), f"{scratch}/audit", f"{scratch}/ckpt")
    got = read_snapshot(spark, f"{scratch}/audit").collect()
    assert sorted(r.column_name for r in got) == sorted(exams.columns) and all(r.null_count == r.nan_count == 0 for r in got)


def test_null_audit_stream_of_fewer_columns_than_partitions(spark, scratch):
    landing, broadcast = f"{scratch}/landing", "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(broadcast)
    spark.conf.set(broadcast, "-1")
    try:
        for rows in ([(1, None), (None, float("nan"))], [(None, 2.0)]):
            df = spark.createDataFrame(rows, "a long, b double")
            df.write.mode("append").parquet(landing)
            jobs.stream_null_audit(_stream(spark, landing, df.schema), f"{scratch}/audit", f"{scratch}/ckpt")
    finally:
        spark.conf.set(broadcast, before)
    got = {tuple(r) for r in read_snapshot(spark, f"{scratch}/audit").collect()}
    assert got == {("a", "bigint", 2, 0), ("b", "double", 1, 1)}


def test_site_daily_stream_drops_copies_keeps_late(spark, small_dir, scratch):
    requests = read_table(spark, small_dir, "scoring_requests")
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/daily", f"{scratch}/ckpt"
    _land(requests, landing, 3, "received_at")
    jobs.stream_site_daily_requests(_stream(spark, landing, requests.schema), table, ckpt)
    _land(requests.sample(0.3, seed=4), landing, 1, "received_at", descending=False)
    jobs.stream_site_daily_requests(_stream(spark, landing, requests.schema), table, ckpt)
    got = {(r.site_id, r.day): r.requests for r in read_latest_table(spark, table, ["site_id", "day"], "_epoch").collect()}
    from cardiolens.functions.timeutil import utc_date

    want = {(r.site_id, r.day): r.n for r in requests.dropDuplicates(["request_id"]).groupBy(
        "site_id", utc_date(F.col("received_at")).alias("day")).agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == want
