"""Score texts with a hashed maximum-entropy language model.

The chance of a word is the chance of its class given the words before, times its chance
within that class given the same words. Classes follow the last letters of words. The class
model is a softmax over hashed features: the previous word, the one before it (a skip), and
both together. Within a class the word's hash leads down a binary tree. At each node the same
features, hashed with the node, correct the odds that word counts give to its two sides.
Trees have more leaves the more different words there are, up to ``2**DEPTH`` each; only words
that end in the same leaf are told apart by counts alone.
Every task improves the weights by gradient steps over its own texts, and the weighted mean
of all tasks starts the next round.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.llm.storage import documents, map_batches, stored
from cardiolens.llm.sums import summed
from cardiolens.llm.words import mix, pieces, split_words

WORD_CLASSES = 32
CLASSES = WORD_CLASSES + 1
BUCKETS = 1 << 12
FEATURES = 3
ROUNDS = 1
RATE = 0.15
STEP_TOKENS = 1 << 14
#: Tokens that are scored at once.
SCORED_TOKENS = 1 << 12
#: Most levels of a tree of words. The weights of ``HOP`` levels lie side by side, since they are used together.
DEPTH, HOP = 12, 4
#: Weights for all nodes of all trees, as a power of two.
NODE_BITS = 20
NODE_RATE = 0.3
NODE_TOKENS = 1 << 15
BLOCK = 1 << 14
#: Words that make up at least one token in so many go to every task, so there are at most as many.
FREQUENT = 1 << 17
#: Different words that a task holds before it passes their counts on.
HELD_WORDS = 1_000_000
END = np.uint64(0x2545F4914F6CDD1D)
NODE_STEP, NODE_MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


class Tokens(NamedTuple):
    """Hash, class and text of every token; each text closes with an end token."""

    hash: np.ndarray
    kind: np.ndarray
    first: np.ndarray


def tokens(texts: pa.Array) -> Tokens:
    words = split_words(texts, lower=True)
    tail = words.data[words.end - 1].astype(np.uint64) | np.uint64(0x20)
    before = words.data[np.maximum(words.end - 2, words.start)].astype(np.uint64) | np.uint64(0x20)
    kind = (mix(tail * np.uint64(256) + before) % np.uint64(WORD_CLASSES)).astype(np.int64)
    return Tokens(np.insert(words.hash, words.first[1:], END), np.insert(kind, words.first[1:], WORD_CLASSES),
                  words.first + np.arange(len(words.first)))


def contexts(found: Tokens) -> np.ndarray:
    """Hashes of what lies before each token (column): the last word, the one before it, and both. A text starts with a fixed mark."""
    last, skip = (np.concatenate((np.zeros(k, np.uint64), found.hash))[:len(found.hash)] for k in (1, 2))
    begin = found.first[:-1]
    last[begin], skip[begin] = 0, 0
    second = begin + 1
    skip[second[second < found.first[1:]]] = 0
    return np.stack([mix(h + np.uint64(i)) for i, h in enumerate((last, skip * np.uint64(3), last * np.uint64(5) + skip))])


def class_rows(context: np.ndarray) -> np.ndarray:
    """Rows of the class weights that are active for each token."""
    return (context % np.uint64(BUCKETS)).astype(np.int64).T + np.arange(FEATURES) * BUCKETS


def features(found: Tokens) -> np.ndarray:
    return class_rows(contexts(found))


def class_chances(weights: np.ndarray, active: np.ndarray) -> np.ndarray:
    """The probability of every class for each token. The last row of the weights always counts."""
    scores = weights.take(active[:, 0], axis=0)
    for rows in active.T[1:]:
        scores += weights.take(rows, axis=0)
    scores += weights[-1]
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def step(weights: np.ndarray, steps: np.ndarray, slope: np.ndarray, rate: float) -> None:
    """One gradient step in place; ``steps`` sums squared gradients and so slows known weights."""
    steps += slope * slope
    weights += rate * slope / np.sqrt(steps + 1)


def improve(weights: np.ndarray, steps: np.ndarray, active: np.ndarray, kind: np.ndarray) -> None:
    """Improve the class weights in place by what these tokens show."""
    missed = -class_chances(weights, active)
    missed[np.arange(len(kind)), kind] += 1
    slope = np.zeros_like(weights)
    for rows in active.T:
        np.add.at(slope.ravel(), (rows[:, None] * CLASSES + np.arange(CLASSES)).ravel(), missed.ravel())
    slope[-1] = missed.sum(axis=0)
    step(weights, steps, slope, RATE)


def node_odds(mass: np.ndarray) -> np.ndarray:
    """Log odds of the upper side at each node of every class's tree, from the ``mass`` of its leaves.

    The first node is 1, and node i leads to 2 i and 2 i + 1.
    """
    odds = np.zeros(mass.shape, np.float32)
    while (nodes := mass.shape[1] // 2):
        sides = mass.reshape(len(mass), nodes, 2)
        odds[:, nodes:2 * nodes] = np.log(sides[:, :, 1] / sides[:, :, 0])
        mass = sides.sum(axis=2)
    return odds


class Trees(NamedTuple):
    """One tree of words for each class, all of the same shape.

    ``odds`` holds the log odds of the upper side by class and node. The others say for each leaf and
    level which node lies on the way, its place among the weights of its hop, and the side taken.
    """

    odds: np.ndarray
    node: np.ndarray
    place: np.ndarray
    side: np.ndarray

    def leaf(self, words: np.ndarray) -> np.ndarray:
        return (words >> np.uint64(64 - DEPTH)).astype(np.int64) * len(self.node) >> DEPTH


def word_trees(mass: np.ndarray) -> Trees:
    """Trees whose leaves have this ``mass``, by class."""
    leaves = mass.shape[1]
    level = np.arange(leaves.bit_length() - 1)
    node = np.arange(leaves, 2 * leaves)[:, None] >> len(level) - level
    first = 1 << level % HOP
    return Trees(node_odds(mass), node, first + (node & first - 1), np.arange(leaves)[:, None] >> len(level) - 1 - level & 1)


def walk(weights: np.ndarray, trees: Trees, context: np.ndarray, kind: np.ndarray, leaf: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The way to the leaf of each word, by word and level: active weights of each feature, the side taken, and the log odds of the upper side."""
    node = trees.node.take(leaf, axis=0) + (kind * trees.odds.shape[1])[:, None]
    place, odds, active = trees.place.take(leaf, axis=0), trees.odds.ravel().take(node), []
    hop = node[:, ::HOP].astype(np.uint64) * NODE_STEP
    for before in context:
        begin = (before[:, None] ^ hop) * NODE_MIX >> np.uint64(64 - NODE_BITS + HOP) << np.uint64(HOP)
        active.append((begin.astype(np.int64)[:, :, None] + place.reshape(*hop.shape, HOP)).reshape(node.shape))
        odds += weights.take(active[-1])
    return active, trees.side.take(leaf, axis=0), odds.clip(-80, 80)


def improve_nodes(weights: np.ndarray, steps: np.ndarray, *words: Trees | np.ndarray) -> None:
    """Improve the weights at the nodes in place by what these words show."""
    active, side, odds = walk(weights, *words)
    missed, slope = (side - 1 / (1 + np.exp(-odds))).astype(weights.dtype).ravel(), np.zeros_like(weights)
    for own in active:
        np.add.at(slope, own.ravel(), missed)
    step(weights, steps, slope, NODE_RATE)


def word_chances(*words: np.ndarray | Trees) -> np.ndarray:
    """Log10 probability of the leaf of each word within its class."""
    _, side, odds = walk(*words)
    return -np.log1p(np.exp(np.where(side, -odds, odds))).sum(axis=1) / np.log(10)


def count_words(docs: DataFrame) -> DataFrame:
    """Class and count of every different token of the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, kinds, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for piece in pieces(batches):
            found = tokens(piece.column(0))
            own, first, n = np.unique(found.hash, return_index=True, return_counts=True)
            merged, at, where = np.unique(np.concatenate((words, own)), return_index=True, return_inverse=True)
            kinds = np.concatenate((kinds, found.kind[first]))[at]
            words, counts = merged, np.bincount(where, np.concatenate((counts, n))).astype(np.int64)
            if len(words) > HELD_WORDS:
                yield pa.RecordBatch.from_pydict({"word": words.astype(np.int64), "kind": kinds, "n": counts})
                words, kinds, counts = words[:0], kinds[:0], counts[:0]
        yield pa.RecordBatch.from_pydict({"word": words.astype(np.int64), "kind": kinds, "n": counts})

    return (docs.select("text").transform(map_batches, count, "word long, kind long, n long")
            .groupBy("word").agg(F.any_value("kind").alias("kind"), F.sum("n").alias("n")))


def train(docs: DataFrame, trees: Trees) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the class model and of the nodes within classes, from all texts."""
    shape = (FEATURES * BUCKETS + 1, CLASSES)
    classes = shape[0] * shape[1]
    weights = np.zeros(classes + (1 << NODE_BITS), np.float32)
    for _ in range(ROUNDS):
        start = docs.sparkSession.sparkContext.broadcast((weights, trees))

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            begin, trees = start.value
            own, steps, n = begin.copy(), np.zeros_like(begin), 0
            by_class, at_nodes = [x[:classes].reshape(shape) for x in (own, steps)], [x[classes:] for x in (own, steps)]
            for piece in pieces(batches):
                found = tokens(piece.column(0))
                context = contexts(found)
                active = class_rows(context)
                for at in range(0, len(active), STEP_TOKENS):
                    improve(*by_class, active[at:at + STEP_TOKENS], found.kind[at:at + STEP_TOKENS])
                words = np.flatnonzero(found.kind < WORD_CLASSES)
                for at in range(0, len(words), NODE_TOKENS):
                    some = words[at:at + NODE_TOKENS]
                    improve_nodes(*at_nodes, trees, context[:, some], found.kind[some], trees.leaf(found.hash[some]))
                n += len(active)
            change = (own - begin) * np.float32(n)
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([-1, *range(0, len(change), BLOCK)], pa.int32()),
                "values": pa.array([np.float32(n).tobytes(), *(change[i:i + BLOCK].tobytes() for i in range(0, len(change), BLOCK))], pa.binary())})

        total = {r["block"]: np.frombuffer(r["values"], np.float32) for r in
                 summed(docs.select("text").transform(map_batches, learn, "block int, values binary"), np.float32).collect()}
        n = total.pop(-1, np.zeros(1))[0]
        if n:
            weights = weights + np.concatenate([total[i] for i in sorted(total)]) / n
    return weights[:classes].reshape(shape), weights[classes:]


def score_texts(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Log10 probability of every text (doc_id, text), learned from the rows that ``learn_from`` picks.

    ``base_score`` is the one of a word-count model with add-one smoothing. A null text counts
    as empty: it has the end token only. Without any row to learn from, each word has the
    chance 1 in the base, and classes are equally likely in the model.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(learn_from, F.lit(False)).alias("learned"))
    training = docs.filter("learned").select("text")
    counts = stored(count_words(training), "word-counts")
    found = (counts.groupBy("kind", F.shiftrightunsigned("word", 64 - DEPTH).alias("leaf"))
             .agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("words")).toPandas())
    total, different = int(found["total"].sum()), int(found["words"].sum())
    # One more for the words of a leaf that were never seen.
    mass = np.ones((CLASSES, 1 << HOP * min(DEPTH // HOP, math.ceil(math.log2(different / WORD_CLASSES + 1) / HOP))))
    np.add.at(mass, (found["kind"].to_numpy(np.int64), found["leaf"].to_numpy(np.int64) * mass.shape[1] >> DEPTH),
              (found["total"] + found["words"]).to_numpy(np.float64))
    trees, room = word_trees(mass), np.log10(mass)
    often = F.col("n") * FREQUENT >= total
    frequent = counts.filter(often).select("word", "n").toPandas()
    order = np.argsort(frequent["word"].to_numpy(np.int64).astype(np.uint64))
    shared = spark.sparkContext.broadcast((
        *train(training, trees), trees, room, np.append(frequent["word"].to_numpy(np.int64).astype(np.uint64)[order], np.uint64(0)),
        np.append(np.log10(frequent["n"].to_numpy(np.float64)[order] + 1), 0.0)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_class, at_nodes, trees, room, words, logs = shared.value
        row = TaskContext.get().partitionId() << 40
        for piece in pieces(batches):
            found = tokens(piece.column(1))
            context, leaf = contexts(found), trees.leaf(found.hash)
            active, chance = class_rows(context), -room[found.kind, leaf]
            for at in range(0, len(chance), SCORED_TOKENS):
                own = slice(at, at + SCORED_TOKENS)
                kind = found.kind[own]
                chance[own] += np.log10(np.maximum(class_chances(by_class, active[own])[np.arange(len(kind)), kind], 1e-30))
                word = at + np.flatnonzero(kind < WORD_CLASSES)
                chance[word] += word_chances(at_nodes, trees, context[:, word], found.kind[word], leaf[word])
            at = np.searchsorted(words[:-1], found.hash)
            known = words[at] == found.hash
            begin = found.first[:-1]
            rare = np.concatenate(([0], np.cumsum(~known)))[found.first]
            yield pa.RecordBatch.from_pydict({
                "row": row + np.arange(piece.num_rows), "doc_id": piece.column(0), "learned": piece.column(2),
                "n_tokens": np.diff(found.first), "n_known": np.add.reduceat(known.astype(np.int64), begin),
                "counted": np.add.reduceat(np.where(known, logs[at], 0.0), begin),
                "in_context": np.add.reduceat(chance, begin),
                "rare": pa.ListArray.from_arrays(pa.array(rare, pa.int32()), found.hash[~known].astype(np.int64))})
            row += piece.num_rows

    scored = stored(docs.transform(map_batches, score, "row long, doc_id long, learned boolean, n_tokens long, n_known long, "
                                           "counted double, in_context double, rare array<long>"), "scored")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts.filter(~often).select("word", "n"), "word")
            .groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_counted")))
    counted = F.col("counted") + F.coalesce("more_counted", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * float(np.log10(total + different + 1))).alias("base_score"),
        (counted + F.col("in_context")).alias("score"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, learned from six sevenths of them."""
    return score_texts(documents(spark, folder), F.crc32(F.col("doc_id").cast("string")) % 7 != 2)
