"""Classifiers, scoring, persistence and feature importances, as MLlib stages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.operators.features import FeatureSpec, feature_stages, slot_names
from cardiolens.operators.forest import Forest


#: Split statistics that each task may hold while it builds a single tree.
TREE_MEMORY_MB = 32


def logistic_regression(max_iter: int = 100, family: str = "multinomial",
                        reg_param: float = 0.0, features: str = "features",
                        label: str = "label") -> LogisticRegression:
    """Softmax classifier, unregularised by default, intercept and standardisation on."""
    return LogisticRegression(featuresCol=features, labelCol=label, maxIter=max_iter,
                              regParam=reg_param, elasticNetParam=0.0, family=family,
                              tol=1e-6, fitIntercept=True, standardization=True)


def decision_tree(max_depth: int = 6, seed: int = 42, features: str = "features",
                  label: str = "label") -> DecisionTreeClassifier:
    """One Gini tree; leaf class shares are its probabilities."""
    return DecisionTreeClassifier(featuresCol=features, labelCol=label, maxDepth=max_depth,
                                  impurity="gini", seed=seed, maxMemoryInMB=TREE_MEMORY_MB)


def random_forest(num_trees: int = 100, max_depth: int = 8, seed: int = 42,
                  subset: str = "sqrt", features: str = "features",
                  label: str = "label", key: str = "record_id") -> Forest:
    """Bagged Gini trees on bootstrap samples, sqrt(slots) tried per split; ``key`` tells rows apart."""
    return Forest(num_trees, max_depth, seed, subset, features, label, key)


def train_pipeline(train: DataFrame, spec: FeatureSpec = FeatureSpec(),
                   classifier=None) -> PipelineModel:
    """Fit feature stages and a classifier together on training rows only."""
    clf = classifier if classifier is not None else logistic_regression(family="auto")
    return Pipeline(stages=feature_stages(spec) + [clf]).fit(train)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply a fitted model: input plus ``prediction`` and ``probability``."""
    return model.transform(df)


def save_model(model: PipelineModel, path: str, overwrite: bool = True) -> str:
    """Persist every fitted stage under ``path``."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Restore a saved pipeline to score new data."""
    return PipelineModel.load(path)


def feature_importances(spark: SparkSession, model, nonzero: bool = True) -> DataFrame:
    """Impurity-based importance per vector slot: ``feature_index, importance``."""
    forest = model.stages[-1] if isinstance(model, PipelineModel) else model
    imp = forest.featureImportances.toArray().tolist()
    rows = [(i, float(v)) for i, v in enumerate(imp) if (v > 0 or not nonzero)]
    return spark.createDataFrame(rows, "feature_index int, importance double")


def named_importances(spark: SparkSession, model: PipelineModel,
                      spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """Slot importances summed per source column: ``feature, importance``."""
    slots = slot_names(model, spec)
    imp = model.stages[-1].featureImportances.toArray().tolist()
    totals: dict[str, float] = {}
    for (slot, source, _), v in zip(slots, imp):
        totals[source] = totals.get(source, 0.0) + float(v)
    ordered = list(spec.categorical) + list(spec.numeric)
    return spark.createDataFrame([(c, totals.get(c, 0.0)) for c in ordered],
                                 "feature string, importance double")


def raw_feature_importances(df: DataFrame, predictors: Sequence[str], target: str,
                            num_trees: int = 100, max_depth: int = 12, seed: int = 42,
                            key: str = "record_id") -> DataFrame:
    """Rank raw numeric predictors with a forest on all rows: ``feature, importance, rank``.

    No encoding and no split: the predictors are assembled as they are and the label is
    the target. Importances sum to 1; rank 1 is the most important, ties by name.
    """
    spark = df.sparkSession
    data = VectorAssembler(inputCols=list(predictors), outputCol="_x").transform(
        df.withColumn("_y", F.col(target).cast("double")))
    forest = random_forest(num_trees, max_depth, seed, "sqrt", "_x", "_y", key).fit(data)
    imp = forest.featureImportances.toArray().tolist()
    ranked = sorted(zip(predictors, imp), key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame([(f, float(v), i + 1) for i, (f, v) in enumerate(ranked)],
                                 "feature string, importance double, rank int")


def top_k_features(importances: DataFrame, k: int = 10) -> DataFrame:
    """The k largest importances, descending (ties by feature name), with their position."""
    from pyspark.sql import Window

    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return (importances.orderBy(F.desc("importance"), F.asc("feature")).limit(k)
            .withColumn("position", F.row_number().over(w).cast("int"))
            .select("position", "feature", "importance"))


def coefficient_rows(spark: SparkSession, model: PipelineModel,
                     spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """Multinomial weights per class and slot, slot -1 being the intercept."""
    lr = model.stages[-1]
    names = [n for _, _, n in slot_names(model, spec)]
    matrix = lr.coefficientMatrix.toArray()
    intercepts = lr.interceptVector.toArray()
    rows = []
    for k in range(matrix.shape[0]):
        rows.append((k, -1, "intercept", float(intercepts[k])))
        for j in range(matrix.shape[1]):
            rows.append((k, j, names[j] if j < len(names) else f"slot{j}", float(matrix[k, j])))
    return spark.createDataFrame(rows, "class int, slot int, name string, coefficient double")
