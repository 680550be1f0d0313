"""Monitoring of deployed models from their prediction log.

Scored rows are log rows joined to the diagnosis of the latest version of their exam
record; every log row counts, re-scores included. The join is one shuffle of the log
against one narrow row per record (key and target only); a record scored very often is
split by adaptive skew-join handling rather than held in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.functions.codes import as_number, canonical_code
from cardiolens.functions.timeutil import utc_month
from cardiolens.operators import evaluation as ev
from cardiolens.operators.evaluation import counts_below
from cardiolens.operators.versions import with_position, with_valid_to
from cardiolens.plans.cohort import (
    CODE_COLUMNS, MEASURE_COLUMNS, MODEL_CATEGORICAL, MODEL_NUMERIC, clean_cohort, exams, latest_targets)
from cardiolens.plans.quality import write_checked
from cardiolens.session import checkpoint_root
from cardiolens.sources.tables import latest_by_key, read_table

MODEL = "model_name"
CLASSES = 5


def prediction_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "prediction_log")


def scored_rows(spark: SparkSession, folder: str, require_prediction: bool = True) -> DataFrame:
    """Log rows with ``label`` = latest diagnosis of their record; unlabelled rows left out."""
    log = prediction_log(spark, folder)
    if require_prediction:
        log = log.filter(F.col("predicted").isNotNull())
    labels = latest_targets(exams(spark, folder)).filter(F.col("target").isNotNull())
    return log.join(labels, "record_id").withColumn("label", F.col("target").cast("double"))


def disease_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scored rows with ``score`` = 1 - P(no disease) and ``positive`` = label above 0.

    Only rows whose probability has all five entries present are scored.
    """
    rows = scored_rows(spark, folder, require_prediction=False)
    p = F.col("probability")
    complete = p.isNotNull() & (F.size(p) == CLASSES) & F.forall(p, lambda x: x.isNotNull())
    return rows.filter(complete).select(
        MODEL, "scored_at", (F.lit(1.0) - p[0]).alias("score"), (F.col("label") > 0).alias("positive"))


def _counts(spark: SparkSession, folder: str) -> DataFrame:
    return ev.pair_counts(scored_rows(spark, folder), [MODEL], "label", "predicted")


def prediction_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of each deployed model against the diagnoses recorded later."""
    return ev.weighted_metrics(_counts(spark, folder), [MODEL]).select(MODEL, "n", "accuracy")


def weighted_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Class-weighted F1 of each deployed model."""
    return ev.weighted_metrics(_counts(spark, folder), [MODEL]).select(MODEL, "n", "f1")


def weighted_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Class-weighted precision of each deployed model (never-predicted class: 0)."""
    return ev.weighted_metrics(_counts(spark, folder), [MODEL]).select(MODEL, "n", "precision")


def weighted_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Class-weighted recall of each deployed model; it equals accuracy."""
    return ev.weighted_metrics(_counts(spark, folder), [MODEL]).select(MODEL, "n", "recall")


def model_metric_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Deployed models side by side: accuracy and weighted F1, precision and recall."""
    return ev.weighted_metrics(_counts(spark, folder), [MODEL]).select(
        MODEL, "n", "accuracy", "f1", "precision", "recall")


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Actual-by-predicted counts per deployed model, every cell of K x K included."""
    return ev.confusion_matrix(_counts(spark, folder), [MODEL])


def per_class_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and class: support, predictions, hits, precision, recall and F1."""
    return ev.class_metrics(_counts(spark, folder), [MODEL])


def disease_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC-AUC per model for presence of disease, score 1 - P(no disease)."""
    return ev.roc_auc(disease_scores(spark, folder), "score", "positive", [MODEL])


def roc_curve_points(spark: SparkSession, folder: str) -> DataFrame:
    """ROC points per model, one per distinct score threshold."""
    return ev.roc_points(disease_scores(spark, folder), "score", "positive", [MODEL])


def calibration_table(spark: SparkSession, folder: str) -> DataFrame:
    """Observed disease rate against predicted disease probability, ten bins per model."""
    return ev.calibration(disease_scores(spark, folder), "score", "positive", [MODEL], bins=10)


def monthly_model_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of each model per UTC month of scoring, to spot drift."""
    rows = scored_rows(spark, folder)
    return (rows.groupBy(MODEL, utc_month(F.col("scored_at")).alias("month"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy")))


def complete_probability() -> F.Column:
    """Whether a probability has an entry for each class, none null or NaN."""
    p = F.col("probability")
    return F.coalesce((F.size(p) == CLASSES) & F.forall(p, lambda x: x.isNotNull() & ~F.isnan(x)), F.lit(False))


def pending_diagnosis_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Exams without a diagnosis, per clinic, by descending probability of disease.

    The probability is that of the record's latest complete prediction, whatever the model; exams
    without one come last.
    """
    rows = latest_by_key(exams(spark, folder).select("record_id", "loaded_at", "site_id", "patient_id", "exam_ts", "target"), "record_id", "loaded_at")
    scored = (prediction_log(spark, folder).filter(complete_probability())
              .select("record_id", MODEL, "scored_at", "pred_id", (1 - F.col("probability")[0]).alias("risk")))
    newest = scored.groupBy("record_id").agg(*[F.max_by(c, F.struct("scored_at", "pred_id")).alias(c) for c in (MODEL, "risk")])
    pending = rows.filter("target is null").join(newest, "record_id", "left")
    order = [F.col("risk").isNull(), -F.col("risk"), F.col("exam_ts"), F.col("record_id")]
    return with_position(pending, order, ["site_id"]).select(
        "site_id", F.col("position").cast("int"), "record_id", "patient_id", "exam_ts", MODEL, "risk")


def rescore_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Current predictions whose exam values were corrected since, with the values that changed.

    Compared are the model's eight predictors, codes by canonical form. A correction that was
    undone later gives no row.
    """
    values = [canonical_code(c).alias(c) for c in MODEL_CATEGORICAL] + [F.col(c) for c in MODEL_NUMERIC]
    versions = with_valid_to(exams(spark, folder).select("record_id", "loaded_at", F.struct(*values).alias("values")), "record_id", "loaded_at")
    log = prediction_log(spark, folder).select("record_id", MODEL, "scored_at", "pred_id")
    log = log.groupBy("record_id", MODEL).agg(F.max(F.struct("scored_at", "pred_id")).alias("p")).select("record_id", MODEL, "p.*")
    scored = log.join(versions.withColumnRenamed("values", "then"), "record_id").filter(
        "loaded_at <= scored_at and valid_to > scored_at").drop("loaded_at", "valid_to")
    current = versions.filter("valid_to is null").select("record_id", F.col("loaded_at").alias("corrected_at"), "values")
    changed = F.array_compact(F.array(*[F.when(~F.col(f"values.{c}").eqNullSafe(F.col(f"then.{c}")), F.lit(c))
                                        for c in (*MODEL_CATEGORICAL, *MODEL_NUMERIC)]))
    return (scored.join(current, "record_id").withColumn("changed_columns", changed).filter(F.size("changed_columns") > 0)
            .select("pred_id", "record_id", MODEL, "scored_at", "corrected_at", "changed_columns"))


def request_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of receipt and column, how far requests' values are from those of the clean cohort.

    Measurements: the largest difference between the two cumulative distributions. Codes: half
    the summed differences of their shares. Requests without a value count as ``missing`` only.
    """
    def values(rows: DataFrame, *keys: F.Column) -> DataFrame:
        pairs = [F.struct(F.lit(c).alias("column_name"), (as_number(c) if c in CODE_COLUMNS else F.col(c)).alias("value"))
                 for c in (*CODE_COLUMNS, *MEASURE_COLUMNS)]
        return (rows.select(*keys, F.explode(F.array(*pairs)).alias("e")).select(*[k for k in ("month",) if keys], "e.*")
                .withColumn("value", F.when(~F.isnan("value"), F.col("value") + 0.0)))

    base = values(clean_cohort(exams(spark, folder))).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("base"))
    requests = read_table(spark, folder, "scoring_requests").dropDuplicates(["request_id"])
    months = values(requests, utc_month(F.col("received_at")).alias("month")).groupBy("month", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    checkpoint_root(spark)
    months = months.checkpoint()
    every = (base.join(months.filter("value is not null").select("column_name", "value").distinct(), ["column_name", "value"], "full")
             .withColumn("base", F.coalesce("base", F.lit(0))))
    below = counts_below(every, ["column_name"], "value", ["base"])
    total = base.groupBy("column_name").agg(F.sum("base").alias("base_total"))
    sizes = months.groupBy("month", "column_name").agg(F.sum("n").alias("requests"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("missing"))
    known = months.filter("value is not null").join(below, ["column_name", "value"])
    known = counts_below(known, ["month", "column_name"], "value", ["n"]).join(F.broadcast(total), "column_name", "left").join(
        sizes.withColumn("known", F.col("requests") - F.col("missing")), ["month", "column_name"])
    # Both distributions only change at values, so the largest difference is at one or just before it.
    step = F.greatest(F.abs((F.col("base_below") + F.col("base")) / F.col("base_total") - (F.col("n_below") + F.col("n")) / F.col("known")),
                      F.abs(F.col("base_below") / F.col("base_total") - F.col("n_below") / F.col("known")))
    share, base_share = F.col("n") / F.col("known"), F.col("base") / F.col("base_total")
    distance = (known.groupBy("month", "column_name").agg(
        F.max(step).alias("largest"), ((F.sum(F.abs(share - base_share)) + 1 - F.sum(base_share)) / 2).alias("half"))
        .select("month", "column_name", F.when(F.col("column_name").isin(*MEASURE_COLUMNS), F.col("largest")).otherwise(F.col("half")).alias("distance")))
    return sizes.join(distance, ["month", "column_name"], "left").select("month", "column_name", "requests", "missing", "distance")


def current_predictions(log: DataFrame) -> DataFrame:
    """Per (record, model) the latest non-NULL prediction (ties to the larger pred_id)."""
    return (log.filter(F.col("predicted").isNotNull())
            .groupBy("record_id", MODEL)
            .agg(F.max_by("predicted", F.struct("scored_at", "pred_id")).alias("predicted")))


def model_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How often two models predict the same class for the same exam, per model pair.

    Each record's predictions become one array, whose pairs are formed within the row and
    counted by pair: no self-join of the log.
    """
    predictions = F.array_sort(F.collect_list(F.struct(F.col(MODEL).alias("model"), "predicted")))
    records = current_predictions(prediction_log(spark, folder)).groupBy("record_id").agg(predictions.alias("p"))
    pairs = F.flatten(F.transform("p", lambda a, i: F.transform(
        F.slice("p", i + 2, F.size("p")), lambda b: F.struct(
            a["model"].alias("model_a"), b["model"].alias("model_b"), (a["predicted"] == b["predicted"]).alias("same")))))
    return (records.select(F.explode(pairs).alias("e")).select("e.*").groupBy("model_a", "model_b")
            .agg(F.count(F.lit(1)).alias("shared"), F.count_if("same").alias("agree"))
            .withColumn("agreement", F.col("agree") / F.col("shared")))


def prediction_log_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each logged prediction; the first failing check is its reason.

    Valid and quarantined rows become tables of their own, so monitoring can read the valid ones only.
    """
    checked = validate_predictions(prediction_log(spark, folder), keep_row=True)
    return write_checked(checked, "prediction_validation", folder).select("pred_id", "status", "reason")


def validate_predictions(log: DataFrame, keep_row: bool = False) -> DataFrame:
    """``pred_id, status, reason`` with reasons checked in order: no_prediction,
    no_probability, wrong_length, bad_sum (off 1 by more than 0.001), argmax_mismatch.

    With ``keep_row`` every log column is kept beside the result."""
    p = F.col("probability")
    argmax = F.array_position(p, F.array_max(p)) - 1
    reason = (F.when(F.col("predicted").isNull(), "no_prediction")
              .when(p.isNull() | F.exists(p, lambda x: x.isNull()), "no_probability")
              .when(F.size(p) != CLASSES, "wrong_length")
              .when(F.abs(F.aggregate(p, F.lit(0.0), lambda acc, x: acc + x) - 1) > 0.001, "bad_sum")
              .when(F.col("predicted") != argmax.cast("double"), "argmax_mismatch"))
    status = F.when(reason.isNull(), "valid").otherwise("quarantined").alias("status")
    if keep_row:
        return log.select("*", reason.alias("reason"), status)
    return log.select("pred_id", status, reason.alias("reason"))


def model_accuracy_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of each deployed model per clinic of the scored exam's latest version.

    Shows where a model underperforms; the clinic comes from the same latest-version
    aggregate as the diagnosis, so one narrow row per record is joined to the log.
    """
    log = prediction_log(spark, folder).filter(F.col("predicted").isNotNull())
    latest = (exams(spark, folder).select("record_id", "loaded_at", "site_id", "target")
              .groupBy("record_id")
              .agg(F.max_by(F.struct("target", "site_id"), "loaded_at").alias("_v"))
              .select("record_id", F.col("_v.target").alias("target"), F.col("_v.site_id").alias("site_id"))
              .filter(F.col("target").isNotNull()))
    rows = log.join(latest, "record_id")
    return rows.groupBy(MODEL, "site_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("predicted") == F.col("target").cast("double")).cast("double")).alias("accuracy"))


def class_calibration(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Per model, class and probability bin: predicted probability against observed class share.

    Every scored row with five present probabilities contributes one entry per class
    (its probability for that class and whether the recorded diagnosis is that class),
    so one aggregate gives all classes' reliability curves.
    """
    rows = scored_rows(spark, folder, require_prediction=False)
    p = F.col("probability")
    complete = p.isNotNull() & (F.size(p) == CLASSES) & F.forall(p, lambda x: x.isNotNull())
    entries = rows.filter(complete).select(
        MODEL, "label", F.posexplode(p).alias("class", "prob"))
    b = F.least(F.greatest(F.floor(F.col("prob") * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    return (entries.groupBy(MODEL, F.col("class").cast("int").alias("class"), b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("prob").alias("mean_probability"),
                 F.avg((F.col("label") == F.col("class").cast("double")).cast("double")).alias("observed_share")))
