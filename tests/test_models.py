"""Fitted models on the smallest tables: invariants, reload identity and scoring rules."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cardiolens.operators import models as mdl
from cardiolens.plans import modelling


@pytest.fixture(scope="module")
def test_share(spark, small_dir):
    rows = modelling.test_rows(spark, small_dir).groupBy("label").count().collect()
    total = sum(r["count"] for r in rows)
    return max(r["count"] for r in rows) / total


@pytest.mark.parametrize("job", [modelling.softmax_classifier, modelling.decision_tree_classifier,
                                 modelling.random_forest_classifier])
def test_predictions_are_distributions(spark, small_dir, job):
    rows = job(spark, small_dir).collect()
    assert rows
    for r in rows:
        assert len(r.probability) == 5 and math.isclose(sum(r.probability), 1.0, abs_tol=1e-9)
        assert int(np.argmax(r.probability)) == int(r.prediction)


def test_models_beat_majority(spark, small_dir, test_share):
    rows = {r.model: r for r in modelling.model_comparison(spark, small_dir).collect()}
    assert set(rows) == {"LogisticRegression", "DecisionTree", "RandomForest"}
    for r in rows.values():
        assert r.recall == pytest.approx(r.accuracy)
    assert rows["LogisticRegression"].accuracy > test_share


def test_confusion_cells_sum_to_test_rows(spark, small_dir):
    n_test = modelling.test_rows(spark, small_dir).count()
    cells = modelling.trained_model_confusion(spark, small_dir).collect()
    for name in modelling.MODEL_NAMES:
        mine = [c for c in cells if c.model == name]
        assert sum(c.n for c in mine) == n_test
        k = len({c.label for c in mine})
        assert len(mine) == k * k


def test_logistic_coefficients_reproduce_probabilities(spark, small_dir):
    coef = modelling.logistic_coefficients(spark, small_dir).collect()
    classes = sorted({c["class"] for c in coef})
    slots = max(c.slot for c in coef) + 1
    w = np.zeros((len(classes), slots))
    b = np.zeros(len(classes))
    for c in coef:
        if c.slot < 0:
            b[c["class"]] = c.coefficient
        else:
            w[c["class"], c.slot] = c.coefficient
    feats = {r.record_id: np.array(r.features) for r in modelling.feature_vectors(spark, small_dir).collect()}
    for r in modelling.softmax_classifier(spark, small_dir).limit(50).collect():
        z = w @ feats[r.record_id] + b
        p = np.exp(z - z.max())
        p /= p.sum()
        assert np.allclose(p, r.probability, atol=1e-6)


def test_importances_sum_to_one(spark, small_dir):
    slots = modelling.forest_importances(spark, small_dir).collect()
    assert math.isclose(sum(r.importance for r in slots), 1.0, abs_tol=1e-9)
    assert all(r.importance > 0 for r in slots)
    named = modelling.named_importances(spark, small_dir).collect()
    assert len(named) == 8 and math.isclose(sum(r.importance for r in named), 1.0, abs_tol=1e-9)
    raw = modelling.raw_importance_ranking(spark, small_dir).collect()
    assert len(raw) == 13 and math.isclose(sum(r.importance for r in raw), 1.0, abs_tol=1e-9)
    top = modelling.top_feature_importances(spark, small_dir).collect()
    assert [r.position for r in top] == list(range(1, 11))
    assert all(a.importance >= b.importance for a, b in zip(top, top[1:]))


def test_slot_names_cover_vector(spark, small_dir):
    names = modelling.feature_slot_names(spark, small_dir).collect()
    width = len(modelling.feature_vectors(spark, small_dir).first().features)
    assert [r.slot for r in names] == list(range(width))
    assert sum(1 for r in names if r.name.endswith("=unknown")) == 3


def test_one_hot_sums_to_one(spark, small_dir):
    for r in modelling.one_hot_encoding(spark, small_dir).limit(200).collect():
        for c in ("cp", "thal", "slope"):
            arr = getattr(r, f"{c}_ohe")
            assert sum(arr) == 1.0 and arr[int(getattr(r, f"{c}_index"))] == 1.0


def test_scaled_train_mean_is_zero(spark, small_dir):
    train_ids = {r.record_id for r in modelling.train_rows(spark, small_dir).select("record_id").collect()}
    rows = [r.scaled_numeric_features for r in modelling.standard_scaling(spark, small_dir).collect()
            if r.record_id in train_ids]
    assert np.allclose(np.array(rows).mean(axis=0), 0.0, atol=1e-9)


def test_reloaded_model_scores_identically(spark, small_dir):
    saved = {r.record_id: r for r in modelling.softmax_classifier(spark, small_dir).collect()}
    reloaded = modelling.train_save_reload_score(spark, small_dir).collect()
    assert len(reloaded) == len(saved)
    for r in reloaded:
        assert r.prediction == saved[r.record_id].prediction
        assert np.allclose(r.probability, saved[r.record_id].probability, atol=1e-12)


def test_saved_model_canonicalises_codes(spark, small_dir):
    model = mdl.load_model(modelling.saved_exam_model(spark, small_dir))
    base = {"request_id": 1, "received_at": None, "age": 60.0, "trestbps": 130.0, "chol": 240.0,
            "thalach": 150.0, "oldpeak": 1.0}
    # Made-up requests: the same exam with codes spelled three ways, an unseen code and a gap.
    rows = [dict(base, request_id=1, cp="4", thal="7", slope="2"),
            dict(base, request_id=2, cp="4.0", thal=" 7", slope="2 "),
            dict(base, request_id=3, cp=" 4 ", thal="7.0", slope="2.0"),
            dict(base, request_id=4, cp="zz", thal="7", slope="2"),
            dict(base, request_id=5, cp="4", thal="7", slope="2", chol=float("nan"))]
    df = spark.createDataFrame(rows, "request_id long, received_at timestamp, age double, trestbps double, "
                                     "chol double, thalach double, oldpeak double, cp string, thal string, slope string")
    out = {r.request_id: r for r in modelling.score_requests(model, df).collect()}
    assert out[1].probability == out[2].probability == out[3].probability
    assert out[4].prediction is not None and len(out[4].probability) == 5
    assert out[5].prediction is None and out[5].probability is None


def test_batch_scoring_one_row_per_request(spark, small_dir):
    out = modelling.batch_scoring(spark, small_dir)
    from cardiolens.sources.tables import read_table

    distinct = read_table(spark, small_dir, "scoring_requests").select("request_id").distinct().count()
    assert out.count() == distinct == out.select("request_id").distinct().count()


def test_tree_depth_search_chooses_one(spark, small_dir):
    rows = modelling.tree_depth_search(spark, small_dir, depths=(2, 4)).collect()
    assert sorted(r.max_depth for r in rows) == [2, 4] and sum(r.chosen for r in rows) == 1
    best = max(rows, key=lambda r: (r.mean_accuracy, -r.max_depth))
    assert best.chosen


def test_presence_auc_above_chance(spark, small_dir):
    row = modelling.presence_classifier_auc(spark, small_dir).first()
    assert row.n_test == modelling.test_rows(spark, small_dir).count()
    assert row.auc > 0.5 and 0.0 <= row.accuracy <= 1.0


def test_yearly_versions_leave_out_later_corrections(spark):
    """Made-up exams: record 1 is corrected two years later, record 2 twice in one year, record 3 becomes incomplete."""
    loads = [(1, "2018-03-01", 50.0), (1, "2020-03-01", 51.0), (2, "2018-05-01", 60.0), (2, "2018-06-01", 61.0), (3, "2018-01-01", 70.0), (3, "2019-01-01", None)]
    codes = ", ".join(f"'1' as {c}" for c in modelling.CODE_COLUMNS)
    rows = spark.createDataFrame(loads, "record_id long, loaded string, age double").selectExpr(
        "record_id", "timestamp(loaded) as loaded_at", "1 as site_id", "timestamp'2018-01-01' as exam_ts", "age", *codes.split(", "),
        *[f"1D as {c}" for c in ("trestbps", "chol", "thalach", "oldpeak")], "0 as target")
    found = {(r["record_id"], r["loaded"], r["replaced"], r["age"]) for r in modelling.yearly_versions(rows).collect()}
    assert found == {(1, 2018, 2020, 50.0), (1, 2020, None, 51.0), (2, 2018, None, 61.0), (3, 2018, 2019, 70.0)}
