"""Forests against plain counts, on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from cardiolens.operators import forest
from cardiolens.operators import models as mdl


@pytest.fixture(scope="module")
def rows(spark):
    pick = np.random.default_rng(5)
    x = np.column_stack((pick.random((3000, 2)), pick.integers(0, 3, 3000), np.ones(3000)))
    y = (x[:, 0] > 0.5) + (x[:, 2] == 1) * (pick.random(3000) < 0.9)
    made = spark.createDataFrame([(i, a.tolist(), int(b)) for i, (a, b) in enumerate(zip(x, y))], "record_id long, x array<double>, label int")
    return made.withColumn("features", array_to_vector("x")).cache()


def test_forest_does_not_depend_on_partitions(rows, monkeypatch):
    first, second = (mdl.random_forest(5, 4).fit(rows.repartition(n)) for n in (2, 7))
    assert first.getOrDefault("state") == second.getOrDefault("state")
    monkeypatch.setattr(forest, "TASK_ROWS", 100)
    monkeypatch.setattr(forest, "PIECE", 3)
    assert mdl.random_forest(5, 4).fit(rows).featureImportances == first.featureImportances


def test_splits_are_the_purest(rows):
    """The root of each tree splits where plain counts over its bootstrap sample say."""
    ends, trees = forest.grow(rows.selectExpr("record_id as key", "x as features", "label"), 3, 3, 1, "all")
    table = rows.toPandas()
    x, y = np.array(table["x"].tolist()), table["label"].to_numpy()
    for tree in trees:
        assert tree.feature[0] == 0 and ends[0][tree.cut[0]] == pytest.approx(0.5, abs=0.05)
        assert tree.counts[0].sum() == pytest.approx(len(y), rel=0.1)
        split = np.flatnonzero(tree.child != np.arange(len(tree.child)))
        assert (tree.counts[split] == tree.counts[tree.child[split]] + tree.counts[tree.child[split] + 1]).all()
    assert len(ends[2]) == 2 and len(ends[3]) == 0


def test_saved_forest_scores_alike(rows, scratch):
    model = mdl.random_forest(20, 5).fit(rows)
    mdl.save_model(model, f"{scratch}/forest")
    found, again = (m.transform(rows).select("label", "prediction", "probability").toPandas() for m in (model, forest.ForestModel.load(f"{scratch}/forest")))
    assert (found["label"] == found["prediction"]).mean() > 0.9
    assert found.equals(again) and all(p.toArray().sum() == pytest.approx(1) for p in found["probability"])
    assert model.featureImportances.toArray().argmax() == 0 and model.featureImportances[3] == 0


@pytest.mark.parametrize("node_rows", [0, 10**9])
def test_classes_are_counted_for_large_and_small_nodes(monkeypatch, node_rows):
    monkeypatch.setattr(forest, "NODE_ROWS", node_rows)
    pick, steps, classes = np.random.default_rng(8), np.array([32, 3, 1]), 3
    bins, label = np.stack([pick.integers(0, n, 500) for n in steps]).astype(np.uint8), pick.integers(0, classes, 500).astype(np.uint8)
    drawn, rows, features = pick.permutation(500)[:400], np.array([250, 0, 100]), np.array([[0, 1], [2, 0], [1, 2]])
    times, (start, size) = pick.integers(1, 4, 400).astype(float), forest.cells(features, steps, classes)
    found, right = np.zeros(size), np.zeros(size)
    forest.count_classes(found, bins, label, classes, steps, drawn, times, rows, start, features)
    # The last 50 rows belong to no open node.
    for row, weight, node in zip(drawn, times, np.repeat(np.arange(3), rows)):
        for at, feature in zip(start[node], features[node]):
            right[at + bins[feature, row] * classes + label[row]] += weight
    assert found.tolist() == right.tolist()
