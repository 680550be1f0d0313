"""Operators on small, hand-built inputs, including odd rows and awkward column names."""

from __future__ import annotations

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from cardiolens.operators import cleaning, distributions, evaluation, features, hypothesis, profiling
from cardiolens.operators.splitting import keyed_split, train_test_split


def test_drop_incomplete_and_null_counts(spark):
    df = spark.createDataFrame(
        [(1.0, "a"), (float("nan"), "?"), (None, "b"), (2.0, ""), (3.0, None)], "x double, y string")
    kept = sorted((r.x, r.y) for r in cleaning.drop_incomplete(df).collect())
    assert kept == [(1.0, "a"), (2.0, "")]
    counts = {r.column_name: (r.data_type, r.null_count, r.nan_count)
              for r in profiling.null_counts(df).collect()}
    assert counts == {"x": ("double", 1, 1), "y": ("string", 1, 0)}
    assert profiling.total_nulls(df).first().total_missing_values == 2


def test_cast_and_flags_keep_row_count(spark):
    df = spark.createDataFrame([("?",), (" 1.0 ",), (None,)], "s string")
    assert [r.s for r in cleaning.cast_numeric(df).collect()] == [None, 1.0, None]
    flags = [r.s_null for r in cleaning.null_flags(df).collect()]
    assert flags == [0, 0, 1]


def test_ensure_label_keeps_existing(spark):
    df = spark.createDataFrame([(1, 7.0)], "target int, label double")
    assert cleaning.ensure_label(df, "target").first().label == 7.0
    df2 = spark.createDataFrame([(3,), (None,)], "target int")
    assert [r.label for r in cleaning.ensure_label(df2, "target").collect()] == [3.0, None]


def test_map_to_domains_counts_replacements(spark):
    df = spark.createDataFrame([("1.0", " 9"), ("?", "2"), ("3", "x")], "a string, b string")
    out = cleaning.map_to_domains(df, {"a": (["1", "3"], "3"), "b": (["2"], "2")}).collect()
    assert [(r.a, r.b, r.replaced) for r in out] == [("1", "2", 1), ("3", "2", 1), ("3", "2", 1)]


def test_summary_rounds_like_pandas(spark):
    df = spark.createDataFrame([(0.125,)], "x double")
    row = profiling.summary_stats(df, ["x"], 2).first()
    assert (row.n, row.mean, row.stddev, row.min, row.max) == (1, 0.12, None, 0.12, 0.12)


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0, 0), (2.0, 0), (4.0, 0), (10.0, 0)], "x double, g int")
    row = distributions.box_stats(df, ["x"], "g").first()
    assert (row.q1, row.median, row.q3) == (1.75, 3.0, 5.5)
    assert row.whisker_low == 1.0 and row.whisker_high == 10.0


def test_box_outliers_strictly_beyond_fences(spark):
    rows = [(float(v), 0, i) for i, v in enumerate([1, 2, 3, 4, 5, 6, 7, 8, 100])]
    df = spark.createDataFrame(rows, "x double, g int, id int")
    out = distributions.box_outliers(df, ["x"], "g", keep=["id"]).collect()
    assert [(r.id, r.side) for r in out] == [(8, "high")]


def test_histogram_bins_sum_and_constant_column(spark):
    df = spark.createDataFrame([(float(v), 5.0) for v in range(29, 78)], "age double, k double")
    h = distributions.histogram(df, ["age", "k"], 20).collect()
    for col in ("age", "k"):
        bins = sorted((r.bin, r.lower, r.upper, r.n) for r in h if r.column_name == col)
        assert len(bins) == 20 and sum(b[3] for b in bins) == 49
    k = sorted((r.bin, r.lower, r.upper) for r in h if r.column_name == "k")
    assert k[0][1] == 4.5 and k[-1][2] == 5.5
    age_last = [r for r in h if r.column_name == "age" and r.bin == 20][0]
    assert age_last.upper == 77.0 and age_last.n >= 1


def test_kde_matches_direct_sum(spark):
    values = [1.0, 2.0, 2.0, 3.5, 7.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    out = {r.grid_index: r for r in distributions.kde(df, ["x"], 200, 20).collect()}
    n = len(values)
    mean = sum(values) / n
    s = math.sqrt(sum((v - mean) ** 2 for v in values) / (n - 1))
    h = s * n ** -0.2
    for i in (0, 57, 199):
        x = 1.0 + i * 6.0 / 199
        dens = sum(math.exp(-((x - v) / h) ** 2 / 2) for v in values) / (n * h * math.sqrt(2 * math.pi))
        assert math.isclose(out[i].density, dens, rel_tol=1e-9)
        assert math.isclose(out[i].scaled_count, dens * n * 6.0 / 20, rel_tol=1e-9)
    const = spark.createDataFrame([(1.0,), (1.0,)], "x double")
    assert distributions.kde(const, ["x"]).count() == 0


def test_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "a double, b double")
    r = {(x.col_a, x.col_b): x.r for x in hypothesis.correlation_matrix(df, ["a", "b"]).collect()}
    assert r[("a", "b")] is None and r[("a", "a")] is None and r[("b", "b")] == 1.0
    r2 = {(x.col_a, x.col_b): x.r for x in hypothesis.correlation_matrix(df, ["a", "b"], pairwise=True).collect()}
    assert r2[("a", "b")] is None


def test_correlation_matches_numpy(spark):
    import numpy as np

    rng = random.Random(3)
    rows = [(rng.gauss(0, 1), rng.gauss(5, 2)) for _ in range(200)]
    rows = [(a, 0.3 * a + b) for a, b in rows]
    df = spark.createDataFrame(rows, "a double, b double")
    got = {(x.col_a, x.col_b): x.r for x in hypothesis.correlation_matrix(df, ["a", "b"]).collect()}
    want = np.corrcoef(np.array(rows).T)[0, 1]
    assert math.isclose(got[("a", "b")], want, rel_tol=1e-9)
    assert got[("a", "b")] == got[("b", "a")]


def test_chi_square_with_and_without_yates(spark):
    rows = [(0, 0)] * 10 + [(0, 1)] * 20 + [(1, 0)] * 30 + [(1, 1)] * 15
    df = spark.createDataFrame(rows, "r int, c int")
    plain = hypothesis.chi_square(df, "r", "c", correction=False).first()
    yates = hypothesis.chi_square(df, "r", "c").first()
    assert math.isclose(plain.statistic, 8.035714, rel_tol=1e-6) and plain.dof == 1
    assert math.isclose(yates.statistic, 6.752232, rel_tol=1e-6)
    cells = hypothesis.contingency(df, "r", "c").collect()
    assert sum(x.observed for x in cells) == 75 and math.isclose(sum(x.expected for x in cells), 75)


def test_chi_square_single_class_has_no_dof(spark):
    df = spark.createDataFrame([(0, 1), (1, 1), (1, 1)], "r int, c int")
    row = hypothesis.chi_square(df, "r", "c").first()
    assert (row.statistic, row.dof, row.p_value) == (0.0, 0, 1.0)


def test_anova_edge_cases(spark):
    one = spark.createDataFrame([(1.0, 0), (2.0, 0)], "x double, g int")
    row = hypothesis.anova(one, ["x"], "g").first()
    assert row.f_stat is None and row.p_value is None
    flat = spark.createDataFrame([(1.0, 0), (1.0, 0), (2.0, 1), (2.0, 1)], "x double, g int")
    row = hypothesis.anova(flat, ["x"], "g").first()
    assert row.f_stat == float("inf") and row.p_value == 0.0


def test_tukey_pairs(spark):
    df = spark.createDataFrame([(1.0, 0), (2.0, 0), (3.0, 1), (5.0, 1), (9.0, 2)], "x double, g int")
    pairs = {(r.class_a, r.class_b): r for r in hypothesis.tukey_pairs(df, "x", "g").collect()}
    assert set(pairs) == {(0, 1), (0, 2), (1, 2)}
    msw = (0.25 * 2 + 1.0 * 2 + 0.0) / (5 - 3)
    se = math.sqrt(msw / 2 * (1 / 2 + 1 / 2))
    assert math.isclose(pairs[(0, 1)].se, se) and math.isclose(pairs[(0, 1)].q, 2.5 / se)


PREDS = [(0, 0), (2, 0), (1, 1), (0, 1), (0, 0), (0, 3)]


def test_metrics_on_fixture(spark):
    df = spark.createDataFrame([(float(p), float(l)) for p, l in PREDS], "prediction double, label double")
    m = evaluation.weighted_metrics(evaluation.pair_counts(df)).first()
    assert m.accuracy == 0.5 and m.recall == 0.5
    assert math.isclose(m.f1, 0.507937, abs_tol=1e-6) and math.isclose(m.precision, 0.583333, abs_tol=1e-6)
    cells = evaluation.confusion_matrix(evaluation.pair_counts(df)).collect()
    assert sum(c.n for c in cells) == 6 and len(cells) == 16


def test_metrics_match_mllib(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    rng = random.Random(7)
    rows = [(float(rng.randrange(4)), float(rng.randrange(3))) for _ in range(300)]
    df = spark.createDataFrame(rows, "prediction double, label double")
    ours = evaluation.weighted_metrics(evaluation.pair_counts(df)).first()
    for name, metric in (("f1", "f1"), ("precision", "weightedPrecision"), ("recall", "weightedRecall"),
                         ("accuracy", "accuracy")):
        theirs = MulticlassClassificationEvaluator(metricName=metric).evaluate(df)
        assert math.isclose(getattr(ours, name), theirs, rel_tol=1e-9), name


def _brute_auc(rows):
    pos = [s for s, y in rows if y]
    neg = [s for s, y in rows if not y]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg)) if pos and neg else None


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]), st.booleans()),
                min_size=1, max_size=60), st.integers(1, 5))
def test_roc_auc_matches_brute_force(spark, rows, parts):
    df = spark.createDataFrame(rows, "score double, positive boolean").repartition(parts)
    got = evaluation.roc_auc(df, "score", "positive").first()
    want = _brute_auc(rows)
    if want is None:
        assert got.auc is None
    else:
        assert math.isclose(got.auc, want, rel_tol=1e-12)


def test_roc_points_and_prefix_sums(spark):
    rng = random.Random(11)
    rows = [(rng.choice(["m1", "m2"]), round(rng.random(), 2), rng.random() < 0.4) for _ in range(400)]
    df = spark.createDataFrame(rows, "model string, score double, positive boolean")
    pts = evaluation.roc_points(df, "score", "positive", ["model"]).collect()
    for r in pts:
        tp = sum(1 for m, s, y in rows if m == r.model and y and s >= r.threshold)
        fp = sum(1 for m, s, y in rows if m == r.model and not y and s >= r.threshold)
        assert (r.tp, r.fp) == (tp, fp)


def test_calibration_bins(spark):
    df = spark.createDataFrame([(-0.1, True), (0.05, False), (1.0, True), (0.95, False)],
                               "score double, positive boolean")
    got = {r.bin: (r.n, r.observed_rate) for r in evaluation.calibration(df, "score", "positive").collect()}
    assert got == {0: (2, 0.5), 9: (2, 0.5)}


def test_keyed_split_is_partition_independent(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "record_id")
    a = {r.record_id: r.split for r in keyed_split(df.repartition(1), "record_id").collect()}
    b = {r.record_id: r.split for r in keyed_split(df.repartition(7), "record_id").collect()}
    assert a == b and set(a.values()) == {"train", "test"}
    train, test = train_test_split(df, key="record_id")
    assert train.count() + test.count() == 2000
    assert train.join(test, "record_id").count() == 0


def test_string_indexer_order_and_unseen(spark):
    df = spark.createDataFrame([(2.0,), (2.0,), (10.0,), (10.0,), (3.0,)], "k double")
    df = df.withColumn("k_code", F.col("k").cast("string"))
    idx = features.index_categories(["k_code"], ["k_index"]).fit(df)
    assert list(idx.labelsArray[0]) == ["10.0", "2.0", "3.0"]
    probe = spark.createDataFrame([("9.0",), (None,), ("2",)], "k_code string")
    assert [r.k_index for r in idx.transform(probe).collect()] == [3.0, 3.0, 3.0]
    ohe = features.one_hot(["k_index"], ["k_ohe"]).fit(idx.transform(df))
    assert ohe.transform(idx.transform(df)).first().k_ohe.size == 4


def test_standard_scale_constant_slot(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    pipe = Pipeline(stages=[features.assemble(["a", "b"], "v"), features.standard_scale("v", "s")]).fit(df)
    got = [list(r.s) for r in pipe.transform(df).collect()]
    assert got == [[-1.0, 0.0], [0.0, 0.0], [1.0, 0.0]]


def test_awkward_column_names_and_empty_input(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, 3.0)], "`a.b` double, `c d` double")
    counts = {r.column_name: r.null_count for r in profiling.null_counts(df).collect()}
    assert counts == {"a.b": 0, "c d": 1}
    assert cleaning.drop_incomplete(df).count() == 1
    stats = {r.column_name: r.n for r in profiling.summary_stats(df).collect()}
    assert stats == {"a.b": 2, "c d": 1}
    empty = spark.createDataFrame([], "x double, g int")
    assert profiling.group_means(empty, "g").count() == 0
    assert distributions.histogram(empty, ["x"]).count() == 0
    assert evaluation.pair_counts(spark.createDataFrame([], "label double, prediction double")).count() == 0


def test_group_moments_population_variance(spark):
    df = spark.createDataFrame([(1.0, 0), (3.0, 0), (5.0, 1)], "x double, g int")
    got = {r.g: (r.n, r.mean, r.variance) for r in profiling.group_moments(df, ["x"], "g").collect()}
    assert got == {0: (2, 2.0, 1.0), 1: (1, 5.0, 0.0)}


@pytest.mark.parametrize("parts", [1, 3])
def test_results_survive_repartitioning(spark, parts):
    rng = random.Random(5)
    rows = [(rng.randrange(3), rng.gauss(10, 3)) for _ in range(300)]
    df = spark.createDataFrame(rows, "g int, x double")
    base = sorted((r.column_name, r.g, r.q1, r.median, r.q3) for r in distributions.quartiles(df, ["x"], "g").collect())
    other = sorted((r.column_name, r.g, r.q1, r.median, r.q3)
                   for r in distributions.quartiles(df.repartition(parts), ["x"], "g").collect())
    assert base == other
