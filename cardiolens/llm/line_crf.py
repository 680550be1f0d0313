"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad. Its own features, those of the lines around it and the step from
the line before decide how likely each is; forward-backward gives every line's probability
of being good, and a document's score is their mean weighted by line length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.llm.storage import documents, map_batches
from cardiolens.llm.words import pieces, split_lines, split_words
from cardiolens.sources.tables import read_table

#: About this many labelled documents train the field, each with at most this many lines in a row, from anywhere in it.
TRAINING_DOCUMENTS = 4000
TRAINING_LINES = 64
THRESHOLD = 0.3
ROUNDS = 150
N_FEATURES = 10

_CLASSES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "digit": b"0123456789",
            "symbol": b"#*$%&|<>^~=_+@{}[]\\", "mark": b".,;:!?"}
_TABLES = {name: np.isin(np.arange(256), list(chars)) for name, chars in _CLASSES.items()}


class Field(NamedTuple):
    """Weights of a line's features, and of each step ``[from, to]`` between bad (0) and good (1)."""

    weights: np.ndarray
    steps: np.ndarray


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines with those of both neighbours, line lengths, first line of each text.

    A text without lines, null included, counts as one empty line.
    """
    words = split_words(texts)
    start, end, first = split_lines(words.data, words.offsets)
    size = np.maximum(end - start, 1)

    def share(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[end] - total[start]

    found = {name: share(table[words.data]) for name, table in _TABLES.items()}
    odd = (_TABLES["symbol"] | _TABLES["mark"])[words.data]
    doubled = odd & np.concatenate(([False], odd[:-1]))[:len(odd)]
    a, b = np.searchsorted(words.start, start), np.searchsorted(words.start, end)
    n_words = np.maximum(b - a, 1)
    same = np.concatenate(([0, 0], np.cumsum(words.hash[1:] == words.hash[:-1])))[:len(words.hash) + 1]
    letters = np.maximum(found["upper"] + found["lower"], 1)
    own = np.stack([
        np.ones(len(size)), np.log1p(size) / 6, found["upper"] / letters, 5 * found["symbol"] / size,
        5 * found["digit"] / size, 5 * found["mark"] / size, 5 * share(doubled) / size,
        _TABLES["mark"][words.data[end - 1]] if len(end) else np.zeros(0),
        (same[b] - same[np.minimum(a + 1, b)]) / n_words, n_words * 5 / size], axis=1).astype(np.float32)
    empty = np.flatnonzero(np.diff(first) == 0)
    own = np.insert(own, first[empty], np.eye(1, N_FEATURES, dtype=np.float32), axis=0)
    size = np.insert(size, first[empty], 1)
    first = first + np.concatenate(([0], np.cumsum(np.diff(first) == 0)))
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.concatenate([own, before, after], axis=1), size, first


def marginals(field: Field, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected number of each step.

    All documents advance together, one line at a time, the longest first in order.
    """
    gain = (features @ field.weights).astype(np.float64)
    count = np.diff(first)
    order = np.argsort(-count, kind="stable")
    begin, count = first[:-1][order], count[order]
    longest = int(count[0]) if len(count) else 0
    active = np.searchsorted(-count, -np.arange(longest), "left")
    forward, backward = np.zeros((len(gain), 2)), np.zeros((len(gain), 2))
    forward[begin, 1] = gain[begin]
    for t in range(1, longest):
        at = begin[:active[t]] + t
        last = forward[at - 1]
        for y in (0, 1):
            forward[at, y] = np.logaddexp(last[:, 0] + field.steps[0, y], last[:, 1] + field.steps[1, y]) + y * gain[at]
    for t in range(longest - 1, 0, -1):
        at = begin[:active[t]] + t
        ahead = backward[at] + np.stack([np.zeros(len(at)), gain[at]], 1)
        for y in (0, 1):
            backward[at - 1, y] = np.logaddexp(ahead[:, 0] + field.steps[y, 0], ahead[:, 1] + field.steps[y, 1])
    whole = np.logaddexp(*(forward + backward).T)
    later = np.ones(len(gain), bool)
    later[first[:-1]] = False
    at, steps = np.flatnonzero(later), np.zeros((2, 2))
    for x in (0, 1):
        for y in (0, 1):
            steps[x, y] = np.exp(forward[at - 1, x] + field.steps[x, y] + y * gain[at] + backward[at, y] - whole[at]).sum()
    return np.exp(forward[:, 1] + backward[:, 1] - whole), steps


def fit(features: np.ndarray, first: np.ndarray, good: np.ndarray) -> Field:
    """Fit the field to documents whose lines all carry the document's label.

    Good and bad documents weigh the same in total. Steps with Adam on the log-likelihood.
    """
    field = Field(np.zeros(features.shape[1]), np.zeros((2, 2)))
    if not 0 < good.sum() < len(good):
        field.weights[0] = 4.0 if good.all() else -4.0
        return field
    count = np.diff(first)
    weight = np.where(good, 0.5 / good.mean(), 0.5 / (1 - good.mean()))
    of_line, label = np.repeat(weight, count), np.repeat(good.astype(float), count)
    kinds = [(first_of(first, good == y), y) for y in (False, True)]
    values, mean, square = np.zeros(features.shape[1] + 4), 0.0, 0.0
    for n in range(1, ROUNDS + 1):
        field = Field(values[:-4], values[-4:].reshape(2, 2))
        slope, steps = np.zeros(features.shape[1]), np.zeros((2, 2))
        for (lines, own_first), y in kinds:
            p, expected = marginals(field, features[lines], own_first)
            slope += features[lines].T @ ((label[lines] - p) * of_line[lines])
            steps -= expected * (0.5 / np.mean(good == y))
            steps[int(y), int(y)] += (len(lines) - len(own_first) + 1) * (0.5 / np.mean(good == y))
        up = np.concatenate([slope, steps.ravel()]) / len(features) - 1e-3 * values
        mean, square = 0.9 * mean + 0.1 * up, 0.99 * square + 0.01 * up**2
        values = values + 0.15 * (mean / (1 - 0.9**n)) / (np.sqrt(square / (1 - 0.99**n)) + 1e-8)
    return Field(values[:-4], values[-4:].reshape(2, 2))


def first_of(first: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lines of the chosen documents, and where each of these begins among them."""
    count = np.diff(first)
    return np.flatnonzero(np.repeat(chosen, count)), np.concatenate(([0], np.cumsum(count[chosen])))


def train(docs: DataFrame, labels: DataFrame) -> Field:
    """Fit the field on a bounded sample of labelled documents (doc_id, text) and (doc_id, quality).

    The sample is picked by a hash of the id, and so is the place of the lines taken from a long
    document. Only line features reach the driver. Null texts count as one empty line; rows
    without an id or a label take no part.
    """
    labels = labels.select("doc_id", "quality").dropna().dropDuplicates(["doc_id"])
    n = max(1, labels.count())
    share = min(1.0, TRAINING_DOCUMENTS / n)
    # The sample is bounded, so it can be sent to every task.
    chosen = F.broadcast(labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            rows, _, first = line_features(piece.column(0))
            spare = np.maximum(np.diff(first) - TRAINING_LINES, 0)
            begin = first[:-1] + piece.column(2).to_numpy() % (spare + 1)
            yield pa.RecordBatch.from_pydict({
                "rows": pa.array([rows[a:min(b, a + TRAINING_LINES)].tobytes() for a, b in zip(begin, first[1:])], pa.binary()),
                "good": piece.column(1)})

    sample = (docs.join(chosen, "doc_id").select("text", (F.col("quality") == 1).alias("good"), F.crc32(F.col("doc_id").cast("string")).alias("place"))
              .transform(map_batches, features, "rows binary, good boolean").toPandas())
    if sample.empty:
        return Field(np.eye(1, 3 * N_FEATURES)[0], np.zeros((2, 2)))
    rows = [np.frombuffer(x, np.float32).reshape(-1, 3 * N_FEATURES) for x in sample["rows"]]
    return fit(np.concatenate(rows), np.concatenate(([0], np.cumsum([len(x) for x in rows]))), sample["good"].to_numpy(bool))


def text_scores(texts: pa.Array, field: Field) -> np.ndarray:
    """Mean probability of a good line, weighted by line length, for each text."""
    rows, size, first = line_features(texts)
    good, _ = marginals(field, rows, first)
    return np.clip(np.add.reduceat(good * size, first[:-1]) / np.add.reduceat(size, first[:-1]), 0, 1)


def score_documents(docs: DataFrame, field: Field) -> DataFrame:
    """Quality between 0 and 1 of every document (doc_id, text); 1 is good. Null and empty texts are scored as one empty line."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": piece.column(0), "score": text_scores(piece.column(1), field)})

    return docs.select(F.col("doc_id").cast("long"), "text").transform(map_batches, score, "doc_id long, score double")


def good_documents(docs: DataFrame, field: Field) -> DataFrame:
    """The documents, all columns kept, whose quality reaches the threshold."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            yield piece.filter(pa.array(text_scores(piece.column("text"), field) >= THRESHOLD))

    return docs.transform(map_batches, choose, docs.schema)


def held_out() -> Column:
    """Whether a document's label takes no part in training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths of them."""
    docs = documents(spark, folder)
    field = train(docs, read_table(spark, folder, "labels").filter(~held_out()))
    return score_documents(docs, field).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
