"""Operators on degenerate inputs: one row, an all-NULL column and a single class."""

from __future__ import annotations

from cardiolens.operators import cleaning, distributions, evaluation, hypothesis, profiling


def test_one_row(spark):
    df = spark.createDataFrame([(1.0, 0, 5.0)], "x double, g int, y double")
    s = profiling.summary_stats(df, ["x"]).first()
    assert (s.n, s.mean, s.stddev) == (1, 1.0, None)
    assert distributions.box_stats(df, ["x"], "g").first().q1 == 1.0
    assert sum(r.n for r in distributions.histogram(df, ["x"]).collect()) == 1
    r = {(c.col_a, c.col_b): c.r for c in hypothesis.correlation_matrix(df, ["x", "y"]).collect()}
    assert r[("x", "y")] is None
    a = hypothesis.anova(df, ["x"], "g").first()
    assert a.f_stat is None and a.df_between == 0


def test_all_null_column(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0)], "x double, y double")
    counts = {r.column_name: r.null_count for r in profiling.null_counts(df).collect()}
    assert counts == {"x": 2, "y": 0}
    assert cleaning.drop_incomplete(df).count() == 0
    assert cleaning.drop_incomplete(df, ["y"]).count() == 2
    s = {r.column_name: (r.n, r.mean) for r in profiling.summary_stats(df).collect()}
    assert s["x"] == (0, None)
    assert distributions.histogram(df, ["x"]).count() == 0
    assert [r.x for r in cleaning.cast_numeric(df).collect()] == [None, None]


def test_single_class(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 1.0)], "label double, prediction double")
    m = evaluation.weighted_metrics(evaluation.pair_counts(df)).first()
    assert (m.accuracy, m.f1, m.precision, m.recall) == (1.0, 1.0, 1.0, 1.0)
    cells = evaluation.confusion_matrix(evaluation.pair_counts(df)).collect()
    assert [(c.label, c.prediction, c.n) for c in cells] == [(1.0, 1.0, 2)]
    scored = spark.createDataFrame([(0.3, True), (0.9, True)], "score double, positive boolean")
    auc = evaluation.roc_auc(scored, "score", "positive").first()
    assert (auc.positives, auc.negatives, auc.auc) == (2, 0, None)
    pts = evaluation.roc_points(scored, "score", "positive").collect()
    assert all(p.tpr is None and p.fpr is None for p in pts)


def test_predicted_class_never_labelled(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 5.0), (1.0, 1.0)], "label double, prediction double")
    counts = evaluation.pair_counts(df)
    cells = evaluation.confusion_matrix(counts).collect()
    assert sum(c.n for c in cells) == 3 and len(cells) == 9
    per = {r["class"]: r for r in evaluation.class_metrics(counts).collect()}
    assert per[5.0].support == 0 and per[5.0].recall is None and per[5.0].precision == 0.0
    w = evaluation.weighted_metrics(counts).first()
    assert w.n == 3 and abs(w.precision - (1.0 * 2 + 1.0 * 1) / 3) < 1e-12


def test_named_metrics_and_comparison(spark):
    a = spark.createDataFrame([(0.0, 0.0), (1.0, 0.0), (1.0, 1.0)], "label double, prediction double")
    b = spark.createDataFrame([(0.0, 0.0), (1.0, 1.0)], "label double, prediction double")
    assert abs(evaluation.accuracy(a).first()[0] - 2 / 3) < 1e-12
    assert evaluation.weighted_recall(a).first()[0] == evaluation.accuracy(a).first()[0]
    assert evaluation.weighted_precision(b).first()[0] == 1.0 and evaluation.weighted_f1(b).first()[0] == 1.0
    rows = {r.model: r for r in evaluation.compare_models({"a": a, "b": b}).collect()}
    assert rows["b"].accuracy == 1.0 and abs(rows["a"].accuracy - 2 / 3) < 1e-12
    cells = hypothesis.crosstab(a, "label", "prediction").collect()
    assert sum(c.observed for c in cells) == 3 and len(cells) == 4


def test_summary_keeps_every_column_on_empty_input(spark):
    empty = spark.createDataFrame([], "x double, y double")
    rows = {r.column_name: (r.n, r.mean) for r in profiling.summary_stats(empty).collect()}
    assert rows == {"x": (0, None), "y": (0, None)}
