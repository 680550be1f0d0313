"""Model training, evaluation and scoring on the exam cohort.

The cohort is split by a keyed hash of record_id (train below bucket 8000 of 10000).
Feature stages are fitted on training rows only. Within one job, the cohort with its split
is written once to the run folder (cutting lineage, surviving lost executors) and fitted
stages are shared; the next job reads the tables anew.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import reduce, wraps

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardiolens.functions.codes import canonical_code
from cardiolens.functions.pvalues import chi_square_upper_tail
from cardiolens.functions.timeutil import utc_date
from cardiolens.operators import evaluation as ev
from cardiolens.operators import models as mdl
from cardiolens.operators.features import FeatureSpec, feature_stages, slot_names, vector_to_array
from cardiolens.operators.splitting import keyed_split
from cardiolens.operators.versions import with_position
from cardiolens.plans.cohort import (
    CLINICAL_COLUMNS, CODE_COLUMNS, COHORT_COLUMNS, KEY, MODEL_CATEGORICAL, MODEL_NUMERIC, TARGET, VERSION,
    clean_cohort, cohort_filter, exams, with_canonical_codes)
from cardiolens.plans.monitoring import current_predictions
from cardiolens.session import folder_tag, output_dir, run_dir
from cardiolens.sources.intake import accepted_rows, classify_lines
from cardiolens.sources.tables import content_tag, latest_by_key, publish, published, read_back, read_table, write_snapshot

SPEC = FeatureSpec(categorical=MODEL_CATEGORICAL, numeric=MODEL_NUMERIC, target=TARGET)
MODEL_NAMES = ("LogisticRegression", "DecisionTree", "RandomForest")
SEED = 42

def training_partitions(rows: int) -> int:
    """Partitions of the training rows, by their number alone, so models are the same on any number of cores.

    Small inputs train faster in few partitions; beyond 64 they hold more and more rows, up to a million.
    """
    return max(1, min(-(-rows // 10_000), 64), -(-rows // 1_000_000))

_job_state: ContextVar[dict | None] = ContextVar("job_state", default=None)


def job(run: Callable) -> Callable:
    """Share the cohort and fitted models within one call of ``run``, and forget them after it."""

    @wraps(run)
    def call(*args, **kwargs):
        if _job_state.get() is not None:
            return run(*args, **kwargs)
        token = _job_state.set({})
        try:
            return run(*args, **kwargs)
        finally:
            _job_state.reset(token)

    return call


def _state(folder: str) -> dict:
    state = _job_state.get()
    return {} if state is None else state.setdefault(folder, {})


def _tag(folder: str) -> str:
    return folder_tag(folder)


def model_rows(exam_rows: DataFrame) -> DataFrame:
    """The clean cohort of these exam rows with what the models and their reports need, and ``label``."""
    return clean_cohort(exam_rows).select(
        KEY, "site_id", "exam_ts", *CODE_COLUMNS, *MODEL_NUMERIC, TARGET, F.col(TARGET).cast("double").alias("label"))


@job
def model_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort rows with canonical codes, measures, target, ``label``, ``bucket`` and ``split``."""
    st = _state(folder)
    if "cohort_path" not in st:
        cohort = keyed_split(model_rows(exams(spark, folder)), KEY, seed=SEED)
        st["cohort_path"] = write_snapshot(
            cohort, run_dir(spark, "tables", f"model_cohort_{_tag(folder)}"))
    return spark.read.parquet(st["cohort_path"])


def _dealt(rows: DataFrame) -> DataFrame:
    """Training rows in partitions and an order that only their keys decide."""
    return rows.repartition(training_partitions(rows.count()), KEY).sortWithinPartitions(KEY)


@job
def train_rows(spark: SparkSession, folder: str) -> DataFrame:
    return model_cohort(spark, folder).filter(F.col("split") == "train")


@job
def test_rows(spark: SparkSession, folder: str) -> DataFrame:
    return model_cohort(spark, folder).filter(F.col("split") == "test")


@job
def fitted_features(spark: SparkSession, folder: str) -> PipelineModel:
    """The feature stages fitted on training rows."""
    st = _state(folder)
    if "features" not in st:
        st["features"] = Pipeline(stages=feature_stages(SPEC)).fit(train_rows(spark, folder))
    return st["features"]


def _classifier(name: str):
    if name == "LogisticRegression":
        return mdl.logistic_regression(max_iter=100, family="multinomial")
    if name == "DecisionTree":
        return mdl.decision_tree(max_depth=6, seed=SEED)
    if name == "RandomForest":
        return mdl.random_forest(num_trees=100, max_depth=8, seed=SEED)
    raise ValueError(f"unknown model {name}")


@job
def fitted_model(spark: SparkSession, folder: str, name: str) -> PipelineModel:
    """Feature stages plus one fitted classifier, trained on the training split."""
    st = _state(folder)
    key = f"model:{name}"
    if key not in st:
        feats = fitted_features(spark, folder)
        train = feats.transform(train_rows(spark, folder)).select(KEY, "features", "label")
        clf = _classifier(name).fit(train if name == "RandomForest" else _dealt(train))
        st[key] = PipelineModel(stages=list(feats.stages) + [clf])
    return st[key]


@job
def _test_predictions(spark: SparkSession, folder: str, name: str) -> DataFrame:
    scored = fitted_model(spark, folder, name).transform(test_rows(spark, folder))
    return vector_to_array(scored, "probability").select(KEY, "label", "prediction", "probability")


@job
def softmax_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Test predictions of unregularised multinomial logistic regression."""
    return _test_predictions(spark, folder, "LogisticRegression")


@job
def decision_tree_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Test predictions of a depth-6 Gini tree."""
    return _test_predictions(spark, folder, "DecisionTree")


@job
def random_forest_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Test predictions of a 100-tree, depth-8 forest."""
    return _test_predictions(spark, folder, "RandomForest")


@job
def _all_test_predictions(spark: SparkSession, folder: str) -> DataFrame:
    parts = [_test_predictions(spark, folder, n).select(F.lit(n).alias("model"), "label", "prediction")
             for n in MODEL_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@job
def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out accuracy and weighted F1, precision and recall of the three classifiers."""
    counts = ev.pair_counts(_all_test_predictions(spark, folder), ["model"])
    return ev.weighted_metrics(counts, ["model"]).select("model", "accuracy", "f1", "precision", "recall")


@job
def trained_model_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out confusion matrices of the three classifiers, every cell included."""
    counts = ev.pair_counts(_all_test_predictions(spark, folder), ["model"])
    return ev.confusion_matrix(counts, ["model"])


@job
def forest_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Forest importance per feature-vector slot, zero slots omitted."""
    return mdl.feature_importances(spark, fitted_model(spark, folder, "RandomForest"), nonzero=True)


@job
def named_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Forest importances summed per source column."""
    return mdl.named_importances(spark, fitted_model(spark, folder, "RandomForest"), SPEC)


@job
def _raw_ranking(spark: SparkSession, folder: str) -> DataFrame:
    st = _state(folder)
    if "raw_ranking" not in st:
        cohort = model_cohort(spark, folder).withColumns(
            {c: F.col(c).cast("double") for c in CODE_COLUMNS})
        st["raw_ranking"] = mdl.raw_feature_importances(
            cohort, CLINICAL_COLUMNS, TARGET, num_trees=100, max_depth=12, seed=SEED)
    return st["raw_ranking"]


@job
def raw_importance_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Importance and rank of all thirteen raw predictors, forest on the whole cohort."""
    return _raw_ranking(spark, folder)


@job
def top_feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most important raw predictors, descending."""
    return mdl.top_k_features(_raw_ranking(spark, folder), 10)


@job
def logistic_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Multinomial logistic weights per class and slot, with intercepts (slot -1)."""
    return mdl.coefficient_rows(spark, fitted_model(spark, folder, "LogisticRegression"), SPEC)


@job
def feature_slot_names(spark: SparkSession, folder: str) -> DataFrame:
    """Source column and name of each slot of the final feature vector."""
    rows = slot_names(fitted_features(spark, folder), SPEC)
    return spark.createDataFrame(rows, "slot int, source_column string, name string")


@job
def category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Training counts and index of each code of cp, thal and slope, plus the unknown index."""
    train = train_rows(spark, folder)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("code"))
               for c in SPEC.categorical]
    counts = (train.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
              .groupBy("column_name", "code").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("code"))
    seen = counts.withColumn("index", (F.row_number().over(w) - 1).cast("int"))
    unknown = counts.groupBy("column_name").agg(F.count(F.lit(1)).cast("int").alias("index")).select(
        "column_name", F.lit(None).cast("string").alias("code"), F.lit(0).cast("bigint").alias("n"), "index")
    return seen.select("column_name", "code", "n", "index").unionByName(unknown)


@job
def one_hot_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Index and indicator arrays of cp, thal and slope for every cohort exam."""
    out = fitted_features(spark, folder).transform(model_cohort(spark, folder))
    for c in SPEC.categorical:
        out = vector_to_array(out, SPEC.ohe_col(c))
    return out.select(KEY, *[SPEC.index_col(c) for c in SPEC.categorical],
                      *[SPEC.ohe_col(c) for c in SPEC.categorical])


@job
def feature_assembly(spark: SparkSession, folder: str) -> DataFrame:
    """The five measurements of each cohort exam as one ordered array."""
    return model_cohort(spark, folder).select(
        KEY, F.array(*[F.col(c) for c in SPEC.numeric]).alias("numeric_features"))


@job
def scaler_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Training mean and sample deviation of each numeric feature."""
    train = train_rows(spark, folder)
    aggs = []
    for i, c in enumerate(SPEC.numeric):
        aggs += [F.count(c).alias(f"n{i}"), F.avg(c).alias(f"m{i}"), F.stddev_samp(c).alias(f"s{i}")]
    entries = [F.struct(F.lit(c).alias("feature"), F.lit(i).alias("slot"), F.col(f"n{i}").alias("n"),
                        F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("std"))
               for i, c in enumerate(SPEC.numeric)]
    return train.agg(*aggs).select(F.explode(F.array(*entries)).alias("e")).select("e.*")


@job
def standard_scaling(spark: SparkSession, folder: str) -> DataFrame:
    """The five numeric features of every cohort exam z-scored with training parameters."""
    out = fitted_features(spark, folder).transform(model_cohort(spark, folder))
    return vector_to_array(out, "scaled_numeric_features").select(KEY, "scaled_numeric_features")


@job
def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each cohort exam's final feature array and label."""
    out = fitted_features(spark, folder).transform(model_cohort(spark, folder))
    return vector_to_array(out, "features").select(KEY, "features", "label")


@job
def tree_depth_search(spark: SparkSession, folder: str, depths=(2, 4, 6, 8, 10, 12)) -> DataFrame:
    """Mean 3-fold accuracy of trees of each depth on the training split; the best is chosen.

    Folds are the keyed bucket modulo 3, so they do not depend on partitioning; feature
    stages are refitted inside every fold.
    """
    train = train_rows(spark, folder).withColumn("fold", F.col("bucket") % 3)
    accuracy = MulticlassClassificationEvaluator(metricName="accuracy")
    found = []
    for fold in range(3):
        others, held = train.filter(F.col("fold") != fold), train.filter(F.col("fold") == fold)
        features = Pipeline(stages=feature_stages(SPEC)).fit(others)
        learn, test = (features.transform(rows).select(KEY, "features", "label") for rows in (others, held))
        learn, test = _dealt(learn).persist(), test.persist()
        found.append([accuracy.evaluate(mdl.decision_tree(depth, SEED).fit(learn).transform(test)) for depth in depths])
        learn.unpersist()
        test.unpersist()
    scores = [(depth, sum(parts) / 3) for depth, parts in zip(depths, zip(*found))]
    best = sorted(scores, key=lambda t: (-t[1], t[0]))[0][0]
    return spark.createDataFrame([(d, m, d == best) for d, m in scores],
                                 "max_depth int, mean_accuracy double, chosen boolean")


@job
def presence_classifier_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Binary logistic regression for disease presence: test size, exact ROC-AUC, accuracy."""
    def binary(df: DataFrame) -> DataFrame:
        return df.withColumn("label", (F.col(TARGET) > 0).cast("double"))

    feats = fitted_features(spark, folder)
    train = feats.transform(binary(train_rows(spark, folder))).select(KEY, "features", "label")
    clf = mdl.logistic_regression(max_iter=100, family="binomial").fit(_dealt(train))
    scored = clf.transform(feats.transform(binary(test_rows(spark, folder))))
    scored = vector_to_array(scored, "probability").select(
        "label", "prediction", F.col("probability")[1].alias("score"),
        (F.col("label") > 0).alias("positive"))
    auc = ev.roc_auc(scored, "score", "positive")
    acc = scored.agg(F.count(F.lit(1)).alias("n_test"),
                     F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
    # Both results are single rows keyed by the same constant group.
    return (acc.withColumn("_g", F.lit(0))
            .join(auc.select("auc").withColumn("_g", F.lit(0)), "_g")
            .select("n_test", "auc", "accuracy"))


def _models(spark: SparkSession, folder: str) -> str:
    return output_dir(spark, "models", f"exam_model_{_tag(folder)}")


@job
def save_exam_model(spark: SparkSession, folder: str) -> str:
    """Fit the exam model, feature stages and multinomial logistic regression, and publish it.

    Each save has a folder of its own and then becomes the current model in one step, so it never
    replaces one that is being read.
    """
    trained_on = content_tag(spark, f"{folder.rstrip('/')}/heart_exams.parquet")
    path = f"{_models(spark, folder)}/{uuid.uuid4().hex[:12]}"
    mdl.save_model(fitted_model(spark, folder, "LogisticRegression"), path)
    publish(spark, _models(spark, folder), [path, trained_on])
    return path


def saved_exam_model(spark: SparkSession, folder: str) -> str:
    """The folder of the current exam model, which any earlier job or session may have saved.

    It is trained first only if there is none yet or the exam table has changed since.
    """
    saved = published(spark, _models(spark, folder))
    if saved and saved[1] == content_tag(spark, f"{folder.rstrip('/')}/heart_exams.parquet"):
        return saved[0]
    return save_exam_model(spark, folder)


@job
def train_save_reload_score(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the exam model, reload it and score the test rows with the reloaded copy."""
    scored = mdl.load_model(save_exam_model(spark, folder)).transform(test_rows(spark, folder))
    return vector_to_array(scored, "probability").select(KEY, "label", "prediction", "probability")


@job
def reloaded_model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and weighted F1, precision and recall of the reloaded exam model on test rows."""
    counts = ev.pair_counts(train_save_reload_score(spark, folder))
    return ev.weighted_metrics(counts)


def score_requests(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Score requests row by row; incomplete measurements give NULL instead of failing.

    Codes are canonicalised inside the model, so unseen or missing cp, thal and slope fall
    in the unknown slot.
    """
    complete = F.lit(True)
    for c in MODEL_NUMERIC:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(c)
    scored = vector_to_array(model.transform(requests), "probability")
    return scored.select(
        "request_id", "received_at",
        F.when(complete, F.col("prediction")).alias("prediction"),
        F.when(complete, F.col("probability")).alias("probability"))


@job
def batch_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score every distinct scoring request with the saved exam model and write the predictions."""
    model = mdl.load_model(saved_exam_model(spark, folder))
    requests = read_table(spark, folder, "scoring_requests").dropDuplicates(["request_id"])
    preds = score_requests(model, requests).drop("received_at")
    snapshot = write_snapshot(preds, run_dir(spark, "tables", f"predictions_{_tag(folder)}"))
    return read_back(preds, snapshot)


@job
def unseen_category_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of distinct requests whose cp, thal or slope code was never seen in training."""
    def codes(rows: DataFrame, code: Callable) -> DataFrame:
        return rows.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), code(c).alias("code")) for c in SPEC.categorical])).alias("e")).select("e.*")

    seen = codes(train_rows(spark, folder), F.col).distinct().withColumn("seen", F.lit(True))
    requests = read_table(spark, folder, "scoring_requests").dropDuplicates(["request_id"])
    counts = codes(requests, canonical_code).groupBy("column_name", "code").agg(F.count(F.lit(1)).alias("n"))
    return (counts.join(seen, ["column_name", "code"], "left").groupBy("column_name")
            .agg(F.sum("n").alias("requests"), F.sum(F.when(F.col("seen"), 0).otherwise(F.col("n"))).alias("unseen"))
            .withColumn("unseen_share", F.col("unseen") / F.col("requests")))


def landed_exam_validation(spark: SparkSession, folder: str) -> DataFrame:
    """How well the saved exam model does on the complete exams that each clinic lands as CSV files."""
    landed = accepted_rows(classify_lines(read_table(spark, folder, "intake_lines"))).dropna()
    site = F.when(F.col("file_name").rlike("site=[^/]*/"), F.regexp_extract("file_name", "site=([^/]*)/", 1))
    rows = landed.select(site.alias("site_code"), TARGET, *MODEL_NUMERIC, *[F.col(c).cast("string") for c in MODEL_CATEGORICAL])
    scored = mdl.load_model(saved_exam_model(spark, folder)).transform(rows)

    def share(condition: F.Column) -> F.Column:
        return F.avg(condition.cast("double"))

    return scored.groupBy("site_code").agg(
        F.count(F.lit(1)).alias("n"), share(F.col(TARGET) > 0).alias("disease_share"), share(F.col("prediction") == F.col(TARGET)).alias("accuracy"),
        share((F.col("prediction") > 0) == (F.col(TARGET) > 0)).alias("presence_accuracy"))


@job
def new_model_vs_deployed(spark: SparkSession, folder: str) -> DataFrame:
    """McNemar's test of the newly trained exam model against each deployed one on the same test exams."""
    deployed = current_predictions(read_table(spark, folder, "prediction_log"))
    pairs = softmax_classifier(spark, folder).select(KEY, "label", "prediction").join(deployed, KEY).withColumns(
        {"old": F.col("predicted") == F.col("label"), "new": F.col("prediction") == F.col("label")})
    counts = pairs.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("old").cast("double")).alias("deployed_accuracy"), F.avg(F.col("new").cast("double")).alias("new_accuracy"),
        F.count_if(F.col("old") & ~F.col("new")).alias("deployed_only"), F.count_if(F.col("new") & ~F.col("old")).alias("new_only"))
    apart = F.col("new_only") + F.col("deployed_only")
    statistic = F.when(apart > 0, (F.col("new_only") - F.col("deployed_only")) ** 2 / apart)
    return counts.withColumn("statistic", statistic).withColumn("p_value", chi_square_upper_tail(F.col("statistic"), F.lit(1)))


def _fitted_on(train: DataFrame) -> PipelineModel:
    """Feature stages and multinomial logistic regression fitted on these rows only."""
    features = Pipeline(stages=feature_stages(SPEC)).fit(train)
    classifier = _classifier("LogisticRegression").fit(_dealt(features.transform(train).select(KEY, "features", "label")))
    return PipelineModel(stages=[*features.stages, classifier])


def yearly_versions(exam_rows: DataFrame) -> DataFrame:
    """What the store held of each record at the end of each year, complete rows only.

    A version counts from the year after ``loaded`` up to the year ``replaced``, or for good if that is null.
    """
    rows = exam_rows.select(*COHORT_COLUMNS).withColumn("loaded", F.year(utc_date(F.col(VERSION))))
    later = F.lead("loaded").over(Window.partitionBy(KEY).orderBy("loaded"))
    latest = latest_by_key(rows, [KEY, "loaded"], VERSION).withColumn("replaced", later).filter(cohort_filter())
    return with_canonical_codes(latest).select(
        KEY, F.year(utc_date(F.col("exam_ts"))).alias("year"), "loaded", "replaced", *MODEL_CATEGORICAL, *MODEL_NUMERIC, F.col(TARGET).cast("double").alias("label"))


def walk_forward_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, a model trained on what the store held when it began, tested on that year's exams.

    Exams that the model was trained on are not tested. Years without training or test rows are left out.
    """
    versions = yearly_versions(exams(spark, folder))
    versions = read_back(versions, write_snapshot(versions, run_dir(spark, "tables", f"backtest_{_tag(folder)}")))
    cohort = versions.filter(F.col("replaced").isNull())
    found = []
    for year in sorted(r["year"] for r in cohort.select("year").distinct().collect()):
        train = versions.filter((F.col("loaded") < year) & (F.col("replaced").isNull() | (F.col("replaced") >= year)))
        classes = train.groupBy("label").count().collect()
        test = cohort.filter(F.col("year") == year).join(train.select(KEY), KEY, "left_anti")
        if classes and not test.isEmpty():
            usual = min(classes, key=lambda r: (-r["count"], r["label"]))["label"]
            scored = _fitted_on(train).transform(test).agg(
                F.count(F.lit(1)).alias("n"), F.avg((F.col("label") == usual).cast("double")).alias("usual"),
                F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("right")).first()
            found.append((year, sum(r["count"] for r in classes), *scored))
    return spark.createDataFrame(found, "year int, train_rows bigint, test_rows bigint, majority_share double, accuracy double")


@job
def suspect_diagnoses(spark: SparkSession, folder: str, folds: int = 5) -> DataFrame:
    """All diagnosed exams, the least likely recorded diagnosis first.

    Each exam is scored by a model fitted on the other folds, so its own diagnosis has no say.
    """
    cohort = model_cohort(spark, folder).withColumn("fold", F.col("bucket") % folds)
    parts = []
    for fold in [r["fold"] for r in cohort.select("fold").distinct().collect()]:
        others = cohort.filter(F.col("fold") != fold)
        if not others.isEmpty():
            parts.append(vector_to_array(_fitted_on(others).transform(cohort.filter(F.col("fold") == fold)), "probability").select(
                KEY, "site_id", TARGET, F.coalesce(F.get("probability", F.col(TARGET)), F.lit(0.0)).alias("target_probability"),
                (F.array_position("probability", F.array_max("probability")) - 1).cast("int").alias("suggested")))
    if not parts:
        return spark.createDataFrame([], "record_id bigint, site_id int, target int, target_probability double, suggested int, position bigint")
    return with_position(reduce(DataFrame.unionByName, parts), [F.col("target_probability"), F.col(KEY)])
