"""Exact nearest vectors by inner product, as a join over Voronoi cells.

Every vector belongs to the cell of its nearest pivot. A query first meets its own cell, which
gives a lower bound for its k-th best score. From a cell's pivot p and radius r follows that no
vector in it scores above ``query * p + |query| * r``, so the query is copied only to the cells
that can still hold a better one, and each cell is solved on its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardiolens.llm.spans import ranges
from cardiolens.llm.storage import map_batches, stored
from cardiolens.sources.tables import read_table

SCALE = 256
#: Pivots follow the square root of the number of vectors, up to this many.
MOST_PIVOTS = 1024
#: Larger cells are dealt into parts, so that a task holds at most about this many vectors.
PART_ROWS = 1 << 14
_CELLS = 1 << 22
_LARGEST = 2**31 - 1
QUERY_STEP = 50


def whole_numbers(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and ``floor(256 * x)`` of all vectors without nulls, NaN or infinity, by length.

    Results beyond 32 bits are cut to the largest or least such number.
    """
    size = vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    begin = np.cumsum(np.maximum(size, 0)) - np.maximum(size, 0)
    for width in np.unique(size[size >= 0]):
        rows = np.flatnonzero(size == width)
        x = flat[ranges(begin[rows], np.full(len(rows), width))].reshape(len(rows), width)
        good = np.isfinite(x).all(axis=1)
        yield rows[good], np.clip(np.floor(SCALE * x[good]), -_LARGEST, _LARGEST).astype(np.int32)


def packed(x: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in x], pa.binary())


def matrix(values: list[bytes]) -> np.ndarray:
    """Packed vectors as rows; shorter ones are filled with zeros."""
    width = max(map(len, values), default=0)
    return np.frombuffer(b"".join(v.ljust(width, b"\0") for v in values), np.int32).reshape(len(values), width // 4)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of the rows of two integer matrices, exact where they fit in 64 bits."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    largest = math.prod(np.sqrt(np.square(x.astype(np.float64)).sum(axis=1).max(initial=0)) for x in (a, b))
    # By Cauchy-Schwarz no sum on the way is larger, so these floats hold whole numbers only.
    kind = np.float32 if largest < 2**23 else np.float64 if largest < 2**52 else np.int64
    return a.astype(kind) @ b.astype(kind).T


def best_rows(queries: list[int], q: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int) -> pa.RecordBatch:
    """The k best of the vectors (sorted by id) for each query, equal scores by lesser id."""
    found = []
    step = max(1, _CELLS // max(len(ids), 1))
    for at in range(0, len(queries), step):
        own = np.array(queries[at:at + step], np.int64)
        score = products(q[at:at + step], x)
        none = np.iinfo(np.int64).min if score.dtype == np.int64 else -np.inf
        left, right = np.searchsorted(ids, own), np.searchsorted(ids, own, "right")
        score[np.repeat(np.arange(len(own)), right - left), ranges(left, right - left)] = none
        rows = np.arange(len(own))
        for _ in range(min(k, len(ids))):
            top = score.argmax(axis=1)
            value = score[rows, top]
            some = value > none
            found.append((own[some], ids[top[some]], value[some].astype(np.int64)))
            score[rows, top] = none
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])


def solved(data: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k best of each part for every query sent there; both have (part, id, vector)."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, ids, vectors, ready = None, [], [], None
        for batch in batches:
            parts, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((np.diff(parts) != 0) | (asks[1:] != asks[:-1])) + 1
            for a, b in zip([0, *edges], [*edges, len(parts)]):
                own, values = batch.column(2)[a:b].to_pylist(), batch.column(3)[a:b].to_pylist()
                if own and parts[a] != part:
                    part, ids, vectors, ready = parts[a], [], [], None
                if own and not asks[a]:
                    ids, vectors = ids + own, vectors + values
                elif own and ids:
                    if ready is None:
                        order = np.argsort(ids, kind="stable")
                        ready = np.array(ids, np.int64)[order], matrix(vectors)[order]
                    yield best_rows(own, matrix(values), *ready, k)

    rows = data.select("part", F.lit(False).alias("asks"), "id", "vector").union(
        queries.select("part", F.lit(True).alias("asks"), "id", "vector"))
    return (rows.repartition("part").sortWithinPartitions("part", "asks")
            .transform(map_batches, solve, "query_id long, vec_id long, score long"))


def nearest_vectors(vectors: DataFrame, is_query: F.Column, k: int = 5) -> DataFrame:
    """The k vectors (vec_id, embedding) of greatest inner product for each that ``is_query`` marks.

    Components count as ``floor(256 * x)``, so scores are whole numbers. Returns query_id, rank
    from 1, vec_id and score, equal scores by lesser vec_id; fewer than k rows if there are not
    as many others. A query never finds its own vec_id. Null ids and vectors that are null or
    hold a null, NaN or infinity take no part; of vectors of different length the shared
    components count. Repeated rows are each found; of repeated query ids the least vector asks.
    Results are exact for any choice of pivots.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding"), is_query.alias("asks"))
    n = vectors.count()
    chosen = (vectors.filter("id is not null and embedding is not null")
              .orderBy(F.xxhash64("id"), "id").limit(min(MOST_PIVOTS, math.isqrt(n) // 8 + 1)).select("embedding").toArrow())
    found = _pivots(chosen.column(0))
    shared = spark.sparkContext.broadcast(found)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots = shared.value.astype(np.float64)
        for batch in batches:
            for rows, x in whole_numbers(batch.column(1)):
                far = _distances(x, pivots)
                cell = far.argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell.astype(np.int32)), batch.column(0).take(pa.array(rows)), packed(x),
                     pa.array(far[np.arange(len(rows)), cell]), batch.column(2).take(pa.array(rows))],
                    ["cell", "id", "vector", "distance", "asks"])

    placed = stored(vectors.filter("id is not null").transform(
        map_batches, place, "cell int, id long, vector binary, distance double, asks boolean"), "placed-vectors")
    radius, parts = np.zeros(len(found)), np.zeros(len(found), np.int64)
    for row in placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("radius")).collect():
        radius[row["cell"]], parts[row["cell"]] = row["radius"], -(-row["n"] // PART_ROWS)
    begin = np.cumsum(parts) - parts
    cells = spark.createDataFrame([(i, int(b), int(p)) for i, (b, p) in enumerate(zip(begin, parts))], "cell int, first int, parts int")
    placed = placed.join(F.broadcast(cells), "cell")
    data = placed.select((F.col("first") + F.pmod(F.xxhash64("id"), F.greatest("parts", F.lit(1)))).cast("int").alias("part"), "id", "vector")
    queries = stored(placed.filter("asks").groupBy("id").agg(F.min(F.struct("vector", "cell", "first", "parts")).alias("q"))
                     .select("id", "q.*"), "query-vectors")
    at_home = stored(solved(data, queries.select(F.explode(F.sequence("first", F.col("first") + F.col("parts") - 1)).alias("part"), "id", "vector"), k), "home-scores")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    bound = at_home.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("least"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots = shared.value.astype(np.float64)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                q = matrix(some.column(2).to_pylist())
                width = min(q.shape[1], pivots.shape[1])
                length = np.sqrt(np.square(q.astype(np.float64)).sum(axis=1))[:, None]
                middle = q[:, :width] @ pivots[:, :width].T
                most = middle + length * radius + 1 + 1e-9 * (np.abs(middle) + length * radius)
                least = some.column(3).to_numpy(zero_copy_only=False).astype(np.float64)[:, None]
                row, cell = np.nonzero((most >= np.where(np.isnan(least), -np.inf, least)) & (parts > 0)
                                       & (np.arange(len(parts)) != some.column(0).to_numpy()[:, None]))
                row, part = np.repeat(row, parts[cell]), ranges(begin[cell], parts[cell])
                yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), *some.select(["id", "vector"]).take(pa.array(row)).columns],
                                                 ["part", "id", "vector"])

    sent = queries.join(bound, "id", "left").select("cell", "id", "vector", "least").transform(
        map_batches, send, "part int, id long, vector binary")
    every = at_home.union(solved(data, sent, k))
    return (every.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _pivots(vectors: pa.ChunkedArray) -> np.ndarray:
    """The usable ones of the chosen vectors, or the origin if there are none."""
    rows = [row.tobytes() for chunk in vectors.chunks for _, x in whole_numbers(chunk) for row in x]
    return matrix(rows or [bytes(4)])


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of each row to each pivot, rounded up a little so that radii are never too small."""
    x = x.astype(np.float64)
    width = min(x.shape[1], pivots.shape[1])
    squares = np.square(x).sum(axis=1)[:, None] + np.square(pivots).sum(axis=1)
    return np.sqrt(np.maximum(squares - 2 * x[:, :width] @ pivots[:, :width].T, 0) + 1e-12 * squares)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every one whose id is divisible by 50."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
