"""Classifier evaluation from one shared aggregate of (label, prediction) counts.

``pred`` is any DataFrame with a label and a prediction column (and optional group
columns such as a model name). All multiclass metrics derive from
``groupBy(groups, label, prediction).count()``, a table of at most groups x K x K rows,
so evaluating many metrics or models costs one pass over the predictions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardiolens.operators.cleaning import q
from cardiolens.operators.sizing import bounded_broadcast
from cardiolens.session import checkpoint_root


def pair_counts(pred: DataFrame, by: Sequence[str] = (), label: str = "label",
                prediction: str = "prediction") -> DataFrame:
    """The shared aggregate: ``by..., label, prediction, n`` for non-NULL pairs."""
    return (pred.filter(q(label).isNotNull() & q(prediction).isNotNull())
            .groupBy(*by, q(label).cast("double").alias("label"),
                     q(prediction).cast("double").alias("prediction"))
            .agg(F.count(F.lit(1)).alias("n")))


def class_metrics(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group and class in the union of labels and predictions.

    ``class, support, predicted, correct, precision, recall, f1``; precision and recall
    are NULL when their divisor is 0, and f1 is 0 when both are 0.
    """
    by = list(by)
    as_label = counts.groupBy(*by, F.col("label").alias("class")).agg(
        F.sum("n").alias("support"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).alias("correct"))
    as_pred = counts.groupBy(*by, F.col("prediction").alias("class")).agg(
        F.sum("n").alias("predicted"))
    joined = as_label.join(as_pred, [*by, "class"], "full")
    support = F.coalesce("support", F.lit(0)).cast("bigint")
    predicted = F.coalesce("predicted", F.lit(0)).cast("bigint")
    correct = F.coalesce("correct", F.lit(0)).cast("bigint")
    p = F.when(predicted > 0, correct / predicted)
    r = F.when(support > 0, correct / support)
    f1 = F.when((p + r) > 0, 2 * p * r / (p + r)).when(p.isNotNull() & r.isNotNull(), F.lit(0.0))
    return joined.select(*by, "class", support.alias("support"), predicted.alias("predicted"),
                         correct.alias("correct"), p.alias("precision"), r.alias("recall"),
                         f1.alias("f1"))


def weighted_metrics(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., n, accuracy, f1, precision, recall``: weighted by true-class share.

    Classes are those among the labels; a class never predicted has precision 0; a class
    predicted but never labelled adds nothing. Weighted recall equals accuracy.
    """
    by = list(by)
    per = class_metrics(counts, by).filter(F.col("support") > 0)
    p = F.coalesce("precision", F.lit(0.0))
    r = F.coalesce("recall", F.lit(0.0))
    f1 = F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))
    agg = per.groupBy(*by).agg(
        F.sum("support").alias("n"), F.sum("correct").alias("_hits"),
        F.sum(F.col("support") * f1).alias("_f1"),
        F.sum(F.col("support") * p).alias("_p"),
        F.sum(F.col("support") * r).alias("_r"))
    n = F.col("n").cast("double")
    return agg.select(*by, F.col("n").cast("bigint").alias("n"),
                      (F.col("_hits") / n).alias("accuracy"), (F.col("_f1") / n).alias("f1"),
                      (F.col("_p") / n).alias("precision"), (F.col("_r") / n).alias("recall"))


def confusion_matrix(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every cell of K x K per group, K the union of its labels and predictions.

    ``by..., label, prediction, n`` with 0 for empty cells, so the cells sum to the
    number of predictions. Each class row expands its group's small class list.
    """
    by = list(by)
    keys = by or ["_grp"]
    c = counts if by else counts.withColumn("_grp", F.lit(0))
    classes = (c.select(*keys, F.col("label").alias("k"))
               .unionByName(c.select(*keys, F.col("prediction").alias("k"))).distinct())
    sets = classes.groupBy(*keys).agg(F.sort_array(F.collect_list("k")).alias("_ks"))
    grid = classes.join(sets, keys).select(
        *keys, F.col("k").alias("label"), F.explode("_ks").alias("prediction"))
    out = grid.join(c, [*keys, "label", "prediction"], "left").select(
        *keys, "label", "prediction", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    return out if by else out.drop("_grp")


def score_counts(scored: DataFrame, score: str, positive: str,
                 by: Sequence[str] = ()) -> DataFrame:
    """One row per group and distinct score: ``by..., score, pos, neg``."""
    return (scored.filter(q(score).isNotNull() & q(positive).isNotNull())
            .groupBy(*by, q(score).cast("double").alias("score"))
            .agg(F.count_if(q(positive)).alias("pos"), F.count_if(~q(positive)).alias("neg")))


def counts_below(dist: DataFrame, by: Sequence[str], order: str, cols: Sequence[str],
                 ranges: int | None = None) -> DataFrame:
    """Add ``<c>_below``: the sum of ``c`` over rows of the same group with smaller ``order``.

    A distributed prefix sum. Rows are range-partitioned by (group, order) so each task
    holds one contiguous, balanced slice; the per-slice totals (one row per slice) give
    each slice its offset, and a window inside each slice adds the rest. No task ever
    holds a whole group, however many distinct values it has.
    """
    by = list(by)
    if not by:
        return counts_below(dist.withColumn("_grp", F.lit(0)), ["_grp"], order, cols,
                            ranges).drop("_grp")
    spark = dist.sparkSession
    ranges = ranges or max(1, spark.sparkContext.defaultParallelism)
    checkpoint_root(spark)
    # Slices are checkpointed once: both the totals and the in-slice sums must see the
    # same range bounds, which a recomputed range exchange could sample differently.
    sliced = dist.repartitionByRange(ranges, *by, order).withColumn(
        "_slice", F.spark_partition_id()).checkpoint(eager=True)
    totals = sliced.groupBy(*by, "_slice").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    w_groups = Window.partitionBy(*by).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_slice", *[
        F.coalesce(F.sum(f"_t_{c}").over(w_groups), F.lit(0)).alias(f"_o_{c}") for c in cols])
    w_slice = Window.partitionBy(*by, "_slice").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    inner = sliced.select("*", *[
        F.coalesce(F.sum(c).over(w_slice), F.lit(0)).alias(f"_i_{c}") for c in cols])
    out = inner.join(bounded_broadcast(offsets), [*by, "_slice"])
    return out.select(*dist.columns, *[
        (F.col(f"_i_{c}") + F.col(f"_o_{c}")).cast("bigint").alias(f"{c}_below") for c in cols])


def roc_auc(scored: DataFrame, score: str, positive: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact area under the ROC curve: ``by..., positives, negatives, auc``.

    auc = (positive-negative pairs where the positive scores higher + half the ties) /
    (P x Q), computed from per-score counts and a distributed prefix sum of negatives;
    NULL when P or Q is 0.
    """
    by = list(by)
    dist = counts_below(score_counts(scored, score, positive, by), by, "score", ["neg"])
    agg = dist.groupBy(*by).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("_wins"))
    pq = F.col("positives") * F.col("negatives")
    return agg.select(*by, F.col("positives").cast("bigint").alias("positives"),
                      F.col("negatives").cast("bigint").alias("negatives"),
                      F.when(pq > 0, F.col("_wins") / pq).alias("auc"))


def roc_points(scored: DataFrame, score: str, positive: str, by: Sequence[str] = ()) -> DataFrame:
    """One ROC point per group and distinct score: ``by..., threshold, tp, fp, tpr, fpr``.

    tp and fp count positive and negative rows scoring at or above the threshold.
    """
    by = list(by)
    if not by:
        return roc_points(scored.withColumn("_grp", F.lit(0)), score, positive,
                          ["_grp"]).drop("_grp")
    dist = counts_below(score_counts(scored, score, positive, by), by, "score", ["pos", "neg"])
    totals = dist.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("Q"))
    joined = dist.join(bounded_broadcast(totals), by)
    tp = (F.col("P") - F.col("pos_below")).cast("bigint")
    fp = (F.col("Q") - F.col("neg_below")).cast("bigint")
    return joined.select(*by, F.col("score").alias("threshold"), tp.alias("tp"), fp.alias("fp"),
                         F.when((F.col("P") > 0) & (F.col("Q") > 0), tp / F.col("P")).alias("tpr"),
                         F.when((F.col("P") > 0) & (F.col("Q") > 0), fp / F.col("Q")).alias("fpr"))


def calibration(scored: DataFrame, score: str, positive: str, by: Sequence[str] = (),
                bins: int = 10) -> DataFrame:
    """Reliability table: ``by..., bin, n, mean_score, observed_rate`` in equal-width bins.

    bin = floor(bins x score), the top edge counted in the last bin and negative scores
    in bin 0.
    """
    s = q(score).cast("double")
    b = F.least(F.greatest(F.floor(s * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    return (scored.filter(s.isNotNull() & q(positive).isNotNull())
            .groupBy(*by, b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(s).alias("mean_score"),
                 F.avg(q(positive).cast("double")).alias("observed_rate")))


def _one_metric(pred: DataFrame, name: str, label: str, prediction: str) -> DataFrame:
    return weighted_metrics(pair_counts(pred, (), label, prediction)).select(name)


def accuracy(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Share of correct predictions, as a one-row DataFrame."""
    return _one_metric(pred, "accuracy", label, prediction)


def weighted_f1(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per-class F1 weighted by true-class share, as a one-row DataFrame."""
    return _one_metric(pred, "f1", label, prediction)


def weighted_precision(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per-class precision weighted by true-class share (never-predicted class: 0)."""
    return _one_metric(pred, "precision", label, prediction)


def weighted_recall(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per-class recall weighted by true-class share; always equals accuracy."""
    return _one_metric(pred, "recall", label, prediction)


def compare_models(preds_by_name: dict[str, DataFrame], label: str = "label",
                   prediction: str = "prediction") -> DataFrame:
    """Metrics side by side: ``model, accuracy, f1, precision, recall``.

    The prediction tables are unioned with their model name and evaluated by one grouped
    aggregate, instead of one pass per model and metric.
    """
    parts = [df.select(F.lit(name).alias("model"), q(label).alias("label"),
                       q(prediction).alias("prediction")) for name, df in preds_by_name.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return weighted_metrics(pair_counts(union, ["model"]), ["model"]).select(
        "model", "accuracy", "f1", "precision", "recall")
