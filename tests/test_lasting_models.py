"""The saved exam model across sessions, and the jobs that test models on other exams."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cardiolens.operators import evaluation as ev
from cardiolens.plans import exploration, ingest, modelling, quality, streams
from cardiolens.plans.cohort import code_domains, exams
from cardiolens.sources.tables import read_table

TRAIN = """
import sys
from cardiolens.plans.modelling import save_exam_model
from cardiolens.session import build_session
spark = build_session("local[2]", 2, extra={"spark.cardiolens.output.dir": sys.argv[2]})
print("saved", save_exam_model(spark, sys.argv[1]))
spark.stop()
"""


def majority(df, column):
    counts = [r["count"] for r in df.groupBy(column).count().collect()]
    return max(counts) / sum(counts)


def test_scoring_uses_the_model_of_an_earlier_session(spark, small_dir, scratch, monkeypatch):
    root = str(Path(modelling.__file__).resolve().parents[2])
    done = subprocess.run([sys.executable, "-c", TRAIN, small_dir, scratch], capture_output=True, text=True, timeout=300,
                          env=os.environ | {"PYTHONPATH": root})
    path = done.stdout.rpartition("saved ")[2].strip()
    spark.conf.set("spark.cardiolens.output.dir", scratch)
    monkeypatch.setattr(modelling, "fitted_model", lambda *_: pytest.fail("trained again"))
    try:
        assert modelling.saved_exam_model(spark, small_dir) == path
        batch = modelling.batch_scoring(spark, small_dir).select("request_id", "prediction")
        stream = streams.stream_scoring(spark, small_dir)
        assert batch.count() == stream.count() > 0 and batch.exceptAll(stream.select("request_id", "prediction")).isEmpty()
        landed = modelling.landed_exam_validation(spark, small_dir).collect()
    finally:
        spark.conf.unset("spark.cardiolens.output.dir")
    accepted = ingest.exam_csv_load(spark, small_dir).dropna()
    n = sum(r["n"] for r in landed)
    assert n == accepted.count() and all(r["accuracy"] <= r["presence_accuracy"] for r in landed)
    assert sum(r["n"] * r["accuracy"] for r in landed) / n > majority(accepted, "target")


def test_new_model_against_deployed_ones(spark, small_dir):
    found = modelling.new_model_vs_deployed(spark, small_dir).collect()
    assert found
    for r in found:
        assert r["new_accuracy"] - r["deployed_accuracy"] == pytest.approx((r["new_only"] - r["deployed_only"]) / r["n"])
        apart = r["new_only"] + r["deployed_only"]
        assert (r["statistic"] is None) == (apart == 0) == (r["p_value"] is None)
        assert apart == 0 or (r["statistic"] == pytest.approx((r["new_only"] - r["deployed_only"]) ** 2 / apart) and 0 <= r["p_value"] <= 1)


def test_backtest_trains_on_the_past_only(spark, small_dir, scratch):
    found = {r["year"]: r for r in modelling.walk_forward_backtest(spark, small_dir).collect()}
    assert len(found) > 3
    n = sum(r["test_rows"] for r in found.values())
    assert sum(r["test_rows"] * r["accuracy"] for r in found.values()) > sum(r["test_rows"] * r["majority_share"] for r in found.values()) and n
    year = sorted(found)[2]
    rows = exams(spark, small_dir)
    # Diagnoses that come later are turned around: made up, to show that they have no influence.
    later = F.col("loaded_at") >= F.lit(f"{year}-01-01").cast("timestamp")
    rows.withColumn("target", F.when(later, 4 - F.col("target")).otherwise(F.col("target"))).write.parquet(f"{scratch}/heart_exams.parquet")
    again = {r["year"]: r for r in modelling.walk_forward_backtest(spark, scratch).collect()}
    assert all(again[y]["train_rows"] == found[y]["train_rows"] for y in found if y <= year)


def test_wrong_diagnoses_move_to_the_front(spark, small_dir, scratch):
    """Every 20th diagnosis is replaced by another class for this test."""
    rows = exams(spark, small_dir)
    changed = F.col("record_id") % 20 == 7
    rows.withColumn("target", F.when(changed, (F.col("target") + 2) % 5).otherwise(F.col("target"))).write.parquet(f"{scratch}/heart_exams.parquet")
    found = modelling.suspect_diagnoses(spark, scratch).cache()
    n = found.count()
    assert [r["position"] for r in found.orderBy("target_probability", "record_id").select("position").collect()] == list(range(1, n + 1))
    place = {r["wrong"]: r["p"] for r in found.groupBy((F.col("record_id") % 20 == 7).alias("wrong")).agg(F.avg("position").alias("p")).collect()}
    assert place[True] < 0.8 * place[False]
    assert found.filter("suggested = target").count() / n > majority(found, "target")


def test_trees_beat_the_majority_class(spark, small_dir):
    for job in (modelling.decision_tree_classifier, modelling.random_forest_classifier):
        found = job(spark, str(Path(small_dir).parent / "sf0.01"))
        assert ev.weighted_metrics(ev.pair_counts(found)).first()["accuracy"] > majority(found, "label")


def test_metrics_of_the_reloaded_model(spark, small_dir):
    scored = modelling.softmax_classifier(spark, small_dir)
    right = scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    assert modelling.reloaded_model_metrics(spark, small_dir).first()["accuracy"] == pytest.approx(right)


def test_code_tables_of_any_size(spark, small_dir, scratch):
    """15,000 allowed codes that no exam has, next to the real ones."""
    for name in ("heart_exams", "scoring_requests"):
        read_table(spark, small_dir, name).write.parquet(f"{scratch}/{name}.parquet")
    real = read_table(spark, small_dir, "code_domains")
    more = spark.range(15_000).select(F.lit("cp").alias("column_name"), (F.col("id") + 1000).cast("string").alias("code"),
                                      F.lit("made up").alias("meaning"), F.lit(False).alias("is_fallback"))
    real.unionByName(more).write.parquet(f"{scratch}/code_domains.parquet")
    assert len(code_domains(spark, scratch)["cp"][0]) > 15_000
    got, want = (quality.category_fallback(spark, folder) for folder in (scratch, small_dir))
    assert got.exceptAll(want).isEmpty() and got.count() == want.count()


def test_estimates_are_close(spark, small_dir):
    exact = {(r["column_name"], r["target"]): r for r in exploration.box_statistics(spark, small_dir).collect()}
    for r in exploration.approx_box_statistics(spark, small_dir).collect():
        own = exact.get((r["column_name"], r["target"]))
        assert own is None or own["whisker_low"] - 20 <= r["median"] <= own["whisker_high"] + 20
    current = exams(spark, small_dir).groupBy("record_id").agg(F.max_by("chol", "loaded_at").alias("chol")).filter("chol is not null and not isnan(chol)")
    n = current.count()
    for r in exploration.approx_measure_deciles(spark, small_dir).filter("column_name = 'chol'").collect():
        below = current.filter(F.col("chol") <= r["value"]).count() / n
        before = current.filter(F.col("chol") < r["value"]).count() / n
        assert before - 0.02 <= r["decile"] / 10 <= below + 0.02
    patients = {r["site_id"]: r["n"] for r in exams(spark, small_dir).groupBy("site_id").agg(F.count_distinct("patient_id").alias("n")).collect()}
    for r in quality.approx_distinct_patients(spark, small_dir).collect():
        assert abs(r["patients"] - patients[r["site_id"]]) <= max(2, 0.05 * patients[r["site_id"]])
