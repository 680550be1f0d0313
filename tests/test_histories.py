"""Jobs over time against reference SQL, and their laws on late, repeated and corrected rows. Rows built here are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardiolens.operators.versions import merge_versions, read_versions, with_periods, with_position
from cardiolens.plans import histories, monitoring, streams
from cardiolens.plans import history_sql as ref
from cardiolens.sources.tables import read_table
from cardiolens.streaming import jobs

from .compare import assert_same

CASES = {
    "exam_version_history": (histories.exam_version_history, ref.EXAM_VERSION_HISTORY_SQL),
    "request_patient_history": (histories.request_patient_history, ref.REQUEST_PATIENT_HISTORY_SQL),
    "severity_transitions": (histories.severity_transitions, ref.SEVERITY_TRANSITIONS_SQL),
    "disease_free_survival": (histories.disease_free_survival, ref.DISEASE_FREE_SURVIVAL_SQL),
    "pending_diagnosis_worklist": (monitoring.pending_diagnosis_worklist, ref.PENDING_DIAGNOSIS_WORKLIST_SQL),
    "rescore_worklist": (monitoring.rescore_worklist, ref.RESCORE_WORKLIST_SQL),
    "request_feature_drift": (monitoring.request_feature_drift, ref.REQUEST_FEATURE_DRIFT_SQL),
    "stream_prediction_feedback": (streams.stream_prediction_feedback, ref.STREAM_PREDICTION_FEEDBACK_SQL),
}


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, request, name, tables):
    job, sql = CASES[name]
    folder = request.getfixturevalue(tables)
    assert_same(job(spark, folder), folder, sql)


def test_history_does_not_depend_on_batches(spark, small_dir, scratch):
    """Late versions first, a batch twice, records spread over batches: the same history."""
    exams = read_table(spark, small_dir, "heart_exams")
    newest, rest = exams.filter("loaded_at > '2023-01-01'"), exams.filter("loaded_at <= '2023-01-01'")
    half = rest.filter(F.col("record_id") % 2 == 0)
    for batch in (newest, half, half, rest, newest.limit(0)):
        merge_versions(batch, f"{scratch}/history", "record_id", "loaded_at")
    got = read_versions(exams, f"{scratch}/history", "record_id", "loaded_at")
    want = with_periods(exams, "record_id", "loaded_at")
    assert got.count() == want.count() > 0 and got.exceptAll(want.select(got.columns)).isEmpty()


def test_positions_follow_the_order_in_large_groups(spark):
    rows = spark.range(5000).select("id", (F.col("id") % 50 == 0).alias("small"), F.xxhash64("id").alias("h"))
    found = with_position(rows, [-F.col("h")], ["small"]).collect()
    for group in (True, False):
        own = sorted((r for r in found if r["small"] == group), key=lambda r: r["position"])
        assert [r["position"] for r in own] == list(range(1, len(own) + 1))
        assert [r["h"] for r in own] == sorted((r["h"] for r in own), reverse=True)


def test_feedback_follows_late_and_withdrawn_diagnoses(spark, scratch):
    log_schema = "pred_id long, record_id long, model_name string, predicted double, probability array<double>, scored_at timestamp"
    exam_schema = "record_id long, loaded_at timestamp, target int"
    day = [dt.datetime(2024, 1, d) for d in range(1, 9)]

    def land(name, schema, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")

    def run():
        log, exams = (spark.readStream.schema(schema).parquet(f"{scratch}/{name}") for name, schema in (("log", log_schema), ("exams", exam_schema)))
        jobs.stream_feedback(log, exams, f"{scratch}/table", f"{scratch}/checkpoint")
        return {r["pred_id"]: (r["target"], r["correct"], r["diagnosed_at"]) for r in jobs.read_feedback(spark, f"{scratch}/table").collect()}

    land("log", log_schema, [(1, 1, "m", 2.0, None, day[0]), (2, 1, "m", None, None, day[1]), (3, 2, "m", 0.0, None, day[1])])
    land("exams", exam_schema, [(9, day[0], 1)])
    assert run() == {}
    land("exams", exam_schema, [(1, day[3], 2), (2, day[2], 0), (2, day[2], 0)])
    assert run() == {1: (2, True, day[3]), 2: (2, None, day[3]), 3: (0, True, day[2])}
    land("exams", exam_schema, [(1, day[2], 4), (2, day[4], None)])
    land("log", log_schema, [(4, 9, "m", 3.0, None, day[5])])
    assert run() == {1: (2, True, day[3]), 2: (2, None, day[3]), 4: (1, False, day[0])}
    land("exams", exam_schema, [(1, day[6], 3)])
    expected = {1: (3, False, day[6]), 2: (3, None, day[6]), 4: (1, False, day[0])}
    assert run() == expected == run()
