"""Exact ranked search for many queries at once, with ball trees over sparse document vectors.

A document's score for a query is an inner product of whole numbers. Each task sorts its documents
into balanced trees, a block at a time. From a ball's centroid c and radius r follows that no
document in it scores above ``query * c + |query| * r``, with room for rounding. The best balls are
opened first, and those that cannot reach a query's k-th best score so far are skipped. Documents
in the leaves that remain are scored in exact integers.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardiolens.llm.spans import ranges
from cardiolens.llm.storage import documents, map_batches, stored
from cardiolens.llm.words import PLAIN, pieces, split_words
from cardiolens.sources.tables import read_table

BEST = 20
#: Documents in a tree and in a leaf.
BLOCK_DOCS = 1 << 13
LEAF_DOCS = 1 << 6
#: Queries that share a tree, and letters of queries held in memory at once.
GROUP_ITEMS = 256
BLOCK_CHARS = 20_000_000
#: Coordinates by which documents are sorted into a tree; they only decide how tight balls are.
_AXES = 16
_CELLS = 1 << 21


class Sparse(NamedTuple):
    """Rows of (column, value) entries; those of row i are ``first[i]`` up to ``first[i + 1]``."""

    first: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def rows(self, some: np.ndarray) -> Sparse:
        size = np.diff(self.first)[some]
        at = ranges(self.first[some], size)
        return Sparse(np.concatenate(([0], np.cumsum(size))), self.column[at], self.value[at])

    def columns(self, known: np.ndarray) -> Sparse:
        """Only entries of the known columns (sorted), by their place among them."""
        at = np.minimum(np.searchsorted(known, self.column), max(len(known) - 1, 0))
        keep = known[at] == self.column if len(known) else np.zeros(len(at), bool)
        first = np.concatenate(([0], np.cumsum(keep)))[self.first]
        return Sparse(first, at[keep], self.value[keep])


def term_counts(texts: pa.Array, known: np.ndarray) -> tuple[Sparse, np.ndarray]:
    """How often each text holds each of the known terms (sorted hashes), and all its terms."""
    words = split_words(texts, lower=True, inside=PLAIN)
    spot = np.minimum(np.searchsorted(known, words.hash), max(len(known) - 1, 0))
    keep = np.flatnonzero(known[spot] == words.hash) if len(known) else np.zeros(0, np.int64)
    keys, count = np.unique(words.text_of_word()[keep] * np.int64(len(known)) + spot[keep], return_counts=True)
    text, term = np.divmod(keys, max(len(known), 1))
    return Sparse(np.searchsorted(text, np.arange(len(texts) + 1)), term, count), words.counts()


class Balls(NamedTuple):
    """A balanced tree: ``order`` sorts the documents, level by level each ball is a range of them."""

    order: np.ndarray
    edges: list[np.ndarray]
    centroids: list[np.ndarray]
    radii: list[np.ndarray]


def build_tree(docs: Sparse, width: int) -> Balls:
    """Split the documents at the median of the coordinate that varies most, down to the leaves."""
    n = len(docs.first) - 1
    axes = np.random.default_rng(3).normal(size=(width, _AXES))
    value = docs.value.astype(np.float64)
    place = np.stack([np.bincount(np.repeat(np.arange(n), np.diff(docs.first)), value * axes[docs.column, k], n) for k in range(_AXES)], axis=1)
    order, edges = np.arange(n), [np.array([0, n])]
    while np.diff(edges[-1]).max() > LEAF_DOCS:
        cut = [0]
        for a, b in zip(edges[-1][:-1], edges[-1][1:]):
            own, middle = order[a:b], (b - a) // 2
            axis = place[own].var(axis=0).argmax() if b > a else 0
            order[a:b] = own[np.argpartition(place[own, axis], middle)] if b > a else own
            cut += [a + middle, b]
        edges.append(np.array(cut))
    docs = docs.rows(order)
    value, size = docs.value.astype(np.float64), np.diff(docs.first)
    square = np.bincount(np.repeat(np.arange(n), size), value**2, n)
    centroids, radii = [], []
    for cut in edges:
        ball = np.repeat(np.arange(len(cut) - 1), np.diff(cut))
        entry = np.repeat(ball, size)
        total = np.bincount(entry * width + docs.column, value, (len(cut) - 1) * width).reshape(-1, width)
        centroid = total / np.maximum(np.diff(cut), 1)[:, None]
        shared = np.bincount(np.repeat(np.arange(n), size), value * centroid[entry, docs.column], n)
        length = np.square(centroid).sum(axis=1)
        away = np.sqrt(np.maximum(square - 2 * shared + length[ball], 0) + 1e-10 * (square + length[ball]))
        radius = np.zeros(len(cut) - 1)
        np.maximum.at(radius, ball, away)
        centroids.append(centroid)
        radii.append(radius)
    return Balls(order, edges, centroids, radii)


class Best:
    """The k best documents of each query so far, equal scores by lesser id."""

    def __init__(self, queries: int, k: int):
        self.score = np.zeros((queries, k), np.int64)
        self.id = np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, query: int, score: np.ndarray, ids: np.ndarray) -> None:
        score, ids = np.concatenate((self.score[query], score)), np.concatenate((self.id[query], ids))
        top = np.lexsort((ids, -score))[:self.score.shape[1]]
        self.score[query], self.id[query] = score[top], ids[top]


def search_tree(tree: Balls, docs: Sparse, ids: np.ndarray, queries: np.ndarray, best: Best) -> int:
    """Update ``best`` with the documents of a tree; returns how many leaves were scored.

    A ball waits with the queries it may serve, the one with the largest possible gain first.
    """
    length = np.sqrt(np.square(queries.astype(np.float64)).sum(axis=1))[:, None]
    docs, ids = docs.rows(tree.order), ids[tree.order]
    most = []
    for centroids, radii in zip(tree.centroids, tree.radii):
        middle = queries.astype(np.float64) @ centroids.T
        most.append((middle + length * radii) * (1 + 1e-9) + 1)
    waiting, scored = [(0.0, 0, 0, np.arange(len(queries)))], 0
    while waiting:
        _, level, ball, own = heapq.heappop(waiting)
        # A document that only ties with the k-th best can still win by its id, and none may score 0.
        own = own[most[level][own, ball] >= np.maximum(best.score[own, -1], 1)]
        a, b = tree.edges[level][ball:ball + 2]
        if not len(own) or a == b:
            continue
        if level + 1 < len(tree.edges):
            for child in (2 * ball, 2 * ball + 1):
                gain = (most[level + 1][own, child] - best.score[own, -1]).max()
                heapq.heappush(waiting, (-gain, level + 1, child, own))
            continue
        scored += 1
        leaf = docs.rows(np.arange(a, b))
        some = np.flatnonzero(np.diff(leaf.first))
        for at in range(0, len(own) if len(some) else 0, step := max(1, _CELLS // max(len(leaf.column), 1))):
            part = own[at:at + step]
            score = np.add.reduceat(queries[part][:, leaf.column] * leaf.value, leaf.first[some], axis=1)
            good = score >= np.maximum(best.score[part, -1], 1)[:, None]
            for i in np.flatnonzero(good.any(axis=1)):
                best.add(part[i], score[i, good[i]], ids[a + some[good[i]]])
    return scored


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The k documents (doc_id, text) that score highest for each item (item_id, text).

    Terms are runs of letters, digits and characters beyond ASCII, A-Z as a-z. A term weighs
    floor(1000 ln((2 N + 2) / (2 df + 1))), and a document counts it with
    10^9 tf div (1000 tf + 12 m), where m = 75 + (25 n N) div L grows with its length n. N is the
    number of documents with a term, L that of all their terms. Repeated terms of an item count
    again. Returns item_id, rank from 1, doc_id and score above 0, equal scores by lesser doc_id.

    Null and empty texts match nothing, and rows without a doc_id are no results though their
    terms count. Repeated rows of items count once; different texts under one id are ranked apart.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    items = stored(items.select(F.col("item_id").cast("long"), "text").filter("text is not null").distinct()
                   .withColumn("item", F.xxhash64("text")), "items")
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    n_blocks = chars // BLOCK_CHARS + 1
    found = None
    for block in range(n_blocks):
        rows = items.filter(F.pmod("item", F.lit(n_blocks)) == block).collect()
        part = _search(spark, docs, rows, k)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item_id", "item").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def _document_counts(docs: DataFrame, known: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all terms of all documents, and documents with each known term."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, terms = np.zeros(len(shared.value), np.int64), 0, 0
        for piece in pieces(batches):
            found, sizes = term_counts(piece.column(0), shared.value)
            held += np.bincount(found.column, minlength=len(held))
            n, terms = n + np.count_nonzero(sizes), terms + int(sizes.sum())
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_pydict({"term": pa.array([-2, -1, *some], pa.int64()), "n": pa.array([n, terms, *held[some]], pa.int64())})

    counts = docs.select("text").transform(map_batches, count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros(len(known) + 2, np.int64)
    held[counts.column(0).to_numpy()] = counts.column(1).to_numpy()
    return int(held[-2]), int(held[-1]), held[:-2]


def _search(spark: SparkSession, docs: DataFrame, items: list, k: int) -> DataFrame:
    texts = pa.array([r["text"] for r in items], pa.large_string())
    known = np.unique(split_words(texts, lower=True, inside=PLAIN).hash)
    n_docs, n_terms, held = _document_counts(docs, known)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(x) + 1))) for x in held], np.int64)
    wanted, _ = term_counts(texts, known)
    wanted = wanted._replace(value=wanted.value * weight[wanted.column])
    names = [(r["item_id"], r["item"]) for r in items]
    shared = spark.sparkContext.broadcast((known, wanted, names))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, wanted, names = shared.value
        groups = []
        for at in range(0, len(names), GROUP_ITEMS):
            own = wanted.rows(np.arange(at, min(at + GROUP_ITEMS, len(names))))
            columns = np.unique(own.column)
            own, n = own.columns(columns), len(own.first) - 1
            dense = np.zeros((n, len(columns)), np.int64)
            dense[np.repeat(np.arange(n), np.diff(own.first)), own.column] = own.value
            groups.append((columns, dense, Best(n, k)))

        def look(parts: list[tuple[Sparse, np.ndarray]]) -> None:
            offset = np.cumsum([0, *(p.first[-1] for p, _ in parts)])
            every = Sparse(np.concatenate([*(p.first[:-1] + o for (p, _), o in zip(parts, offset)), offset[-1:]]),
                           np.concatenate([p.column for p, _ in parts]), np.concatenate([p.value for p, _ in parts]))
            ids = np.concatenate([x for _, x in parts])
            for columns, dense, best in groups:
                own = every.columns(columns)
                some = np.flatnonzero(np.diff(own.first))
                if len(some):
                    own = own.rows(some)
                    search_tree(build_tree(own, len(columns)), own, ids[some], dense, best)

        held = []
        for piece in pieces(batches):
            found, sizes = term_counts(piece.column(1), known)
            text = np.repeat(np.arange(len(sizes)), np.diff(found.first))
            m = 75 + (25 * sizes.astype(np.int64) * n_docs) // max(n_terms, 1)
            value = (1_000_000_000 * found.value) // (1000 * found.value + 12 * m[text])
            some = np.flatnonzero((np.diff(found.first) > 0) & piece.column(0).is_valid().to_numpy(zero_copy_only=False))
            held.append((found._replace(value=value).rows(some), piece.column(0).take(pa.array(some)).to_numpy()))
            if sum(len(x) for _, x in held) >= BLOCK_DOCS:
                look(held)
                held = []
        if held:
            look(held)
        at = 0
        for _, _, best in groups:
            row, place = np.nonzero(best.score)
            yield pa.RecordBatch.from_pydict({
                **{name: pa.array([names[at + i][side] for i in row], pa.int64()) for side, name in enumerate(("item_id", "item"))},
                "doc_id": best.id[row, place], "score": best.score[row, place]})
            at += len(best.score)

    return docs.transform(map_batches, search, "item_id long, item long, doc_id long, score long")


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return ranked_documents(documents(spark, folder), read_table(spark, folder, "benchmark"))
