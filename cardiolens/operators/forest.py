"""Random forests for tables of many rows.

Features are rounded to at most ``BINS`` steps and kept as one byte each. All trees grow one
level at a time: every task counts classes by step in its own rows, the counts are added up
over all tasks, and each node takes the split that lowers Gini impurity most. Tasks hold long
stretches of rows, so that counts are exchanged once for up to millions of them. How often a
tree draws a row for its bootstrap sample follows from the row's key alone, so a forest does
not depend on how rows are spread over machines.
"""

from __future__ import annotations

import base64
import io
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.session import run_dir
from cardiolens.sources.tables import read_back, write_snapshot

BINS = 32
#: Quantiles among which the steps of a feature are chosen, and about how many rows they are taken from. All rows are counted.
QUANTILES, STEP_SAMPLE = 1000, 200_000
#: Most rows that a task holds, at one byte for each feature, and rows that it counts at once.
TASK_ROWS, STEP_ROWS = 4_000_000, 1 << 16
#: Nodes whose counts are added up together.
PIECE = 1024
#: Drawn rows a node, on average, from which each node is counted on its own.
NODE_ROWS = 400
#: How often a tree draws a row, for 65,536 equally likely numbers: Poisson with mean 1.
DRAWS = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(i) for i in range(9)]), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(float)
SUBSETS = {"all": lambda n: n, "sqrt": lambda n: math.ceil(n**0.5), "log2": lambda n: max(1, math.ceil(math.log2(n))), "onethird": lambda n: math.ceil(n / 3)}


class Tree(NamedTuple):
    """Nodes, parents first. Rows above ``cut`` go on to ``child + 1``, others to ``child``; a leaf is its own child."""

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    counts: np.ndarray
    gain: np.ndarray

    def reached(self, bins: np.ndarray, rows: np.ndarray, depth: int) -> np.ndarray:
        """The node at this depth, or the leaf before it, that each of the rows (columns of ``bins``) reaches."""
        flat, start, node = bins.ravel(), self.feature * bins.shape[1], np.zeros(len(rows), np.int64)
        for _ in range(depth):
            node = self.child.take(node) + (flat.take(start.take(node) + rows) > self.cut.take(node))
        return node

    def grown(self, nodes: np.ndarray, best: np.ndarray) -> Tree:
        """Split these nodes as :func:`best_splits` says, where that makes them purer."""
        classes = self.counts.shape[1]
        gain, feature, cut, below, whole = np.split(best, [1, 2, 3, 3 + classes], axis=1)
        self.counts[nodes] = whole
        split = gain[:, 0] > 1e-9 * whole.sum(axis=1)
        at, n = nodes[split], len(self.child)
        self.feature[at], self.cut[at], self.gain[at] = feature[split, 0], cut[split, 0], gain[split, 0]
        self.child[at] = n + 2 * np.arange(len(at))
        more = leaves(n, np.stack((below[split], whole[split] - below[split]), axis=1).reshape(-1, classes))
        return Tree(*map(np.concatenate, zip(self, more)))

    def pruned(self) -> Tree:
        """Without splits between leaves that predict the same class."""
        own, likely = np.arange(len(self.child)), self.counts.argmax(axis=1)
        while True:
            at = np.flatnonzero(self.child != own)
            low = self.child[at]
            same = at[(self.child[low] == low) & (self.child[low + 1] == low + 1) & (likely[low] == likely[low + 1])]
            if not len(same):
                return self
            self.child[same], self.cut[same], self.gain[same] = same, 255, 0


def leaves(first: int, counts: np.ndarray) -> Tree:
    n = len(counts)
    return Tree(np.zeros(n, np.int64), np.full(n, 255, np.uint8), first + np.arange(n), counts, np.zeros(n))


def gini(counts: np.ndarray) -> np.ndarray:
    """Gini impurity times the number of rows."""
    total = counts.sum(axis=-1)
    return total - (counts**2).sum(axis=-1) / np.maximum(total, 1)


def cells(tried: np.ndarray, steps: np.ndarray, classes: int) -> tuple[np.ndarray, int]:
    """Where the counts of each node and feature tried begin, and how many there are in all."""
    ends = np.cumsum(steps[tried].ravel() * classes)
    return np.concatenate(([0], ends[:-1])).reshape(tried.shape), int(ends[-1])


def best_splits(counts: np.ndarray, tried: np.ndarray, steps: np.ndarray, classes: int) -> np.ndarray:
    """Gain, feature, cut, classes on the lower side and classes of all rows, for each node's best split."""
    start, _ = cells(tried, steps, classes)
    node, best = np.arange(len(tried)), None
    for feature, begin in zip(tried.T, start.T):
        inside = np.arange(BINS) < steps[feature][:, None]
        at = np.where(inside, begin[:, None] + np.arange(BINS) * classes, 0)[:, :, None] + np.arange(classes)
        below = np.where(inside[:, :, None], counts[at], 0.0).cumsum(axis=1)
        whole = below[:, -1]
        gain = gini(whole)[:, None] - gini(below) - gini(whole[:, None] - below)
        cut = gain.argmax(axis=1)
        found = np.column_stack((gain[node, cut], feature, cut, below[node, cut], whole))
        best = found if best is None else np.where(found[:, :1] > best[:, :1], found, best)
    return best


def count_classes(found: np.ndarray, bins: np.ndarray, label: np.ndarray, classes: int, steps: np.ndarray,
                  drawn: np.ndarray, times: np.ndarray, rows: np.ndarray, start: np.ndarray, features: np.ndarray) -> None:
    """Add up, in ``found``, the classes by step of the features that each node tries.

    ``drawn`` lists the rows of the first node, then those of the next; ``rows`` says how many each has.
    """
    ends = np.cumsum(rows)
    if ends[-1] >= NODE_ROWS * len(rows):
        for begin, end, first, tried in zip((ends - rows).tolist(), ends.tolist(), start.tolist(), features.tolist()):
            own, weight = drawn[begin:end], times[begin:end]
            kind = label.take(own)
            for at, feature in zip(first, tried):
                size = steps[feature] * classes
                found[at:at + size] = np.bincount(bins[feature].take(own) * np.int64(classes) + kind, weight, size)
        return
    own, weight, flat = drawn[:ends[-1]], times[:ends[-1]], bins.ravel()
    kind = label.take(own)
    for at, feature in zip(start.T, features.T):
        cell = np.repeat(at, rows) + flat.take(np.repeat(feature * bins.shape[1], rows) + own) * np.int64(classes) + kind
        found += np.bincount(cell, weight, len(found))


def binned(features: pa.Array, ends: list[np.ndarray]) -> np.ndarray:
    """The step of every row (column) in each feature (row)."""
    values = features.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(ends))
    return np.stack([np.searchsorted(e, values[:, i]) for i, e in enumerate(ends)]).astype(np.uint8)


def step_ends(quantiles: list[float]) -> np.ndarray:
    """Highest values of all steps but the last: one step for each value if they are few."""
    values = np.unique(quantiles)
    return (values if len(values) <= BINS else np.unique(np.quantile(quantiles, np.arange(1, BINS + 1) / BINS, method="lower")))[:-1]


def grow(rows: DataFrame, trees: int, depth: int, seed: int, subset: str) -> tuple[list[np.ndarray], list[Tree]]:
    """Steps of the features and trees, from rows of key, features (array<double>) and label (int)."""
    spark, one = rows.sparkSession, rows.first()
    if one is None:
        raise ValueError("a forest needs rows to learn from")
    width = len(one["features"])
    grid = [i / QUANTILES for i in range(QUANTILES + 1)]
    total, top = rows.agg(F.count(F.lit(1)), F.max("label")).first()
    some = rows if total <= STEP_SAMPLE else rows.filter(F.pmod(F.xxhash64("key"), F.lit(total)) < STEP_SAMPLE)
    quantiles = some.agg(*[F.percentile_approx(F.get("features", F.lit(i)), grid, 10 * QUANTILES) for i in range(width)]).first()
    ends, classes = [step_ends(q) for q in quantiles], top + 1
    steps, most = np.array([len(e) + 1 for e in ends]), SUBSETS[subset](width)
    draw_by = np.random.default_rng(seed).integers(1, 2**63, trees, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.ascontiguousarray(binned(batch.column(1), ends).T)
            offsets = np.arange(len(bins) + 1, dtype=np.int32) * width
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.Array.from_buffers(
                pa.binary(), len(bins), [None, pa.py_buffer(offsets), pa.py_buffer(bins)]), batch.column(2)], ["draw", "bins", "label"])

    cores = spark.sparkContext.defaultParallelism
    packed = rows.select(F.xxhash64("key", F.lit(seed)), "features", "label").mapInArrow(pack, "draw long, bins binary, label int")
    packed = packed.repartition(cores * -(-total // (cores * TASK_ROWS)))
    packed = read_back(packed, write_snapshot(packed, run_dir(spark, "tables", "forest_rows")))

    def tried(tree: int, level: int, nodes: int) -> np.ndarray:
        return np.random.default_rng([seed, tree, level]).random((nodes, width)).argsort(axis=1)[:, :most]

    forest = [leaves(0, np.zeros((1, classes))) for _ in range(trees)]
    opened = [np.zeros(1, np.int64)] * trees
    for level in range(depth):
        shared = spark.sparkContext.broadcast((forest, opened))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = [(b.column(0).to_numpy().view(np.uint64), np.frombuffer(b.column(1).buffers()[2], np.uint8, b.num_rows * width).reshape(-1, width).copy(),
                     b.column(2).to_numpy().astype(np.uint8)) for b in batches if b.num_rows]
            if not held:
                return
            draw, bins, label = map(np.concatenate, zip(*held))
            del held
            bins = np.ascontiguousarray(bins.T)
            for number, (tree, nodes) in enumerate(zip(*shared.value)):
                if not len(nodes):
                    continue
                features = tried(number, level, len(nodes))
                start, size = cells(features, steps, classes)
                slot, found = np.full(len(tree.child), len(nodes)), np.zeros(size)
                slot[nodes] = np.arange(len(nodes))
                slot = slot.astype(np.min_scalar_type(len(nodes)))
                drawn, times, at = [], [], []
                for i in range(0, len(draw), STEP_ROWS):
                    some = DRAWS.take((draw[i:i + STEP_ROWS] * draw_by[number] >> np.uint64(48)).astype(np.int64))
                    drawn.append(i + np.flatnonzero(some))
                    times.append(some.take(drawn[-1] - i))
                    at.append(slot.take(tree.reached(bins, drawn[-1], level)))
                drawn, times, at = map(np.concatenate, (drawn, times, at))
                # Rows by node, those of closed nodes last.
                order = at.argsort(kind="stable")
                drawn, times, rows = drawn.take(order), times.take(order), np.bincount(at, minlength=len(nodes))[:len(nodes)]
                count_classes(found, bins, label, classes, steps, drawn, times, rows, start, features)
                cuts = [*start[::PIECE, 0], size]
                for piece, (begin, end) in enumerate(zip(cuts, cuts[1:])):
                    filled = np.flatnonzero(found[begin:end])
                    yield pa.RecordBatch.from_pydict({
                        "tree": pa.array([number], pa.int32()), "piece": pa.array([piece], pa.int32()), "cells": pa.array([filled.astype(np.uint32).tobytes()]),
                        "counts": pa.array([found[begin:end][filled].astype(np.uint32).tobytes()])})

        def choose(key: tuple, counts: pa.Table) -> pa.Table:
            number, piece = (k.as_py() for k in key)
            own = slice(piece * PIECE, (piece + 1) * PIECE)
            features = tried(number, level, len(shared.value[1][number]))[own]
            total = np.zeros(cells(features, steps, classes)[1])
            for filled, n in zip(counts.column("cells"), counts.column("counts")):
                total[np.frombuffer(filled.as_py(), np.uint32)] += np.frombuffer(n.as_py(), np.uint32)
            best = best_splits(total, features, steps, classes)
            return pa.table({"tree": pa.array([number], pa.int32()), "piece": pa.array([piece], pa.int32()), "best": pa.array([best.tobytes()], pa.binary())})

        found = (packed.mapInArrow(count, "tree int, piece int, cells binary, counts binary").groupBy("tree", "piece")
                 .applyInArrow(choose, "tree int, piece int, best binary").collect())
        best: dict[int, list] = {}
        for r in sorted(found):
            best.setdefault(r["tree"], []).append(np.frombuffer(r["best"]).reshape(-1, 3 + 2 * classes))
        if not best:
            break
        for number, splits in best.items():
            n = len(forest[number].child)
            forest[number] = forest[number].grown(opened[number], np.concatenate(splits))
            opened[number] = n + np.flatnonzero(gini(forest[number].counts[n:]) > 0)
    return ends, [tree.pruned() for tree in forest]


class ForestModel(Model, DefaultParamsWritable, DefaultParamsReadable):
    """A grown forest. The probability of a class is its mean share in the leaves that a row reaches."""

    state = Param(Params._dummy(), "state", "steps and trees", TypeConverters.toString)
    features = Param(Params._dummy(), "features", "name of the vector column", TypeConverters.toString)

    def grown(self) -> tuple[int, list[np.ndarray], list[Tree]]:
        """Depth, highest values of the steps, and trees."""
        kept = np.load(io.BytesIO(base64.b64decode(self.getOrDefault("state"))))
        sizes = kept["sizes"]
        ends = np.split(kept["ends"], np.cumsum(kept["steps"])[:-1])
        parts = [np.split(kept[name], np.cumsum(sizes)[:-1]) for name in Tree._fields]
        return int(kept["depth"]), ends, [Tree(*t) for t in zip(*parts)]

    @property
    def featureImportances(self) -> DenseVector:
        """The share of each feature in what all splits gain, with equal weight for each tree."""
        _, ends, trees = self.grown()
        gains = [np.bincount(t.feature, t.gain, len(ends)) for t in trees]
        total = sum(g / g.sum() for g in gains if g.sum() > 0) + np.zeros(len(ends))
        return DenseVector(total / (total.sum() or 1))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        shared = dataset.sparkSession.sparkContext.broadcast(self.grown())

        @F.arrow_udf("array<double>")
        def probability(features: pa.Array) -> pa.Array:
            depth, ends, trees = shared.value
            bins = binned(features, ends)
            every = np.arange(bins.shape[1])
            total = sum((t.counts / t.counts.sum(axis=1, keepdims=True).clip(1))[t.reached(bins, every, depth)] for t in trees) / len(trees)
            return pa.ListArray.from_arrays(np.arange(len(total) + 1, dtype=np.int32) * total.shape[1], total.ravel())

        chances = dataset.withColumn("probability", probability(vector_to_array(F.col(self.getOrDefault("features")))))
        likeliest = F.array_position("probability", F.array_max("probability")) - 1
        return chances.withColumn("prediction", likeliest.cast("double")).withColumn("probability", array_to_vector("probability"))


class Forest(Estimator):
    """Gini trees on bootstrap samples. ``key`` names the column that tells rows apart."""

    def __init__(self, trees: int, depth: int, seed: int, subset: str, features: str, label: str, key: str):
        super().__init__()
        self.settings, self.columns = (trees, depth, seed, subset), (key, features, label)

    def _fit(self, dataset: DataFrame) -> ForestModel:
        key, features, label = self.columns
        rows = dataset.select(F.col(key).alias("key"), vector_to_array(F.col(features)).alias("features"), F.col(label).cast("int").alias("label"))
        ends, trees = grow(rows, *self.settings)
        kept = io.BytesIO()
        np.savez_compressed(kept, depth=self.settings[1], ends=np.concatenate(ends), steps=[len(e) for e in ends], sizes=[len(t.child) for t in trees],
                            **{name: np.concatenate([getattr(t, name) for t in trees]) for name in Tree._fields})
        model = ForestModel()
        return model._set(state=base64.b64encode(kept.getvalue()).decode(), features=features)
