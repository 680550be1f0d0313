"""Near-duplicate documents by weighted MinHash over TF-IDF shingles.

Consistent weighted sampling (Ioffe's improved form) draws the same shingle from two
documents with a probability equal to their weighted Jaccard similarity. Three draws form a
band; documents that agree in one of eight bands are compared exactly, and links form groups.
Plain MinHash bands do the same for shingles of equal weight, as copies in a large group share
only common shingles, which weigh little. Either similarity links two documents. At 0.8 a pair
is missed in at most 1 of 100 cases, more similar ones rarely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.llm.groups import apart_in_buckets, colliding_pairs, connected
from cardiolens.llm.id_filter import with_ids
from cardiolens.llm.shared_shingles import candidate_pairs
from cardiolens.llm.shingles import ROWS, Shingles, bands_for, bucket, min_hash_bands, shingles, similarity, weights
from cardiolens.llm.storage import documents, map_batches, stored
from cardiolens.llm.sums import summed
from cardiolens.llm.words import PIECE_BYTES, mix, pieces

SIMILAR = 0.8
BANDS = 8
PLAIN_BANDS = bands_for(SIMILAR, 0.99)
#: Document frequencies are kept for this many hash buckets, whatever the size of the corpus.
BUCKETS = 1 << 20
BLOCK = 1 << 12
_TABLE = 1 << 14


def shingle_rarity(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each bucket of shingles, counted over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(BUCKETS, np.int64), 0
        for piece in pieces(batches):
            total += np.bincount(bucket(shingles(piece.column(0)).shingle, BUCKETS), minlength=BUCKETS)
            n += piece.num_rows
        parts = total.reshape(-1, BLOCK)
        some = np.flatnonzero(parts.any(axis=1))
        yield pa.RecordBatch.from_pydict({
            "block": pa.array([*some, -1], pa.int32()),
            "values": pa.array([*(parts[i].tobytes() for i in some), np.int64(n).tobytes()], pa.binary())})

    found = {r["block"]: np.frombuffer(r["values"], np.int64)
             for r in summed(docs.select("text").transform(map_batches, count, "block int, values binary"), np.int64).collect()}
    n = found.pop(-1, np.zeros(1))[0]
    total = np.zeros((BUCKETS // BLOCK, BLOCK))
    for block, values in found.items():
        total[block] = values
    return np.log1p((n + 1) / (total.ravel() + 1)).astype(np.float32)


def _draws() -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.uint64]]:
    """For each draw: r, log c and beta by hash of the shingle, and the multiplier of that hash."""
    random = np.random.default_rng(11)
    return [(random.gamma(2, 1, _TABLE).astype(np.float32), np.log(random.gamma(2, 1, _TABLE)).astype(np.float32),
             random.random(_TABLE, np.float32), random.integers(1, 2**63, dtype=np.uint64) | np.uint64(1))
            for _ in range(BANDS * ROWS)]


def band_keys(found: Shingles, rarity: np.ndarray, draws: list) -> np.ndarray:
    """Band keys of every text that has shingles, one row for each."""
    begin = np.unique(found.first[:-1][np.diff(found.first) > 0])
    sizes = np.diff(np.append(begin, len(found.text)))
    weight = np.log(weights(found, rarity))
    picks = np.zeros((len(begin), BANDS * ROWS), np.uint64)
    for k, (r_table, c_table, beta_table, multiplier) in enumerate(draws if len(begin) else ()):
        spot = mix(found.shingle * multiplier) >> np.uint64(50)
        r, beta = r_table[spot], beta_table[spot]
        level = np.floor(weight / r + beta)
        rank = c_table[spot] - r * (level - beta + 1)
        least = np.flatnonzero(rank == np.repeat(np.minimum.reduceat(rank, begin), sizes))
        # Of equal ranks the first counts; shingles are sorted, so both texts agree on it.
        chosen = least[np.searchsorted(least, begin)]
        picks[:, k] = mix(found.shingle[chosen] ^ mix(level[chosen].astype(np.int64).astype(np.uint64)))
    bands = np.zeros((len(begin), BANDS), np.uint64)
    for k in range(ROWS):
        bands = mix(bands + picks[:, k::ROWS] + np.arange(BANDS, dtype=np.uint64))
    return bands


def linked_pairs(pairs: DataFrame, texts: DataFrame, least: float, rarity: np.ndarray | None = None) -> DataFrame:
    """The pairs (a, b) whose texts (id, text) are at least that similar."""
    shared = pairs.sparkSession.sparkContext.broadcast(rarity)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(iter([batch]), "text_a", PIECE_BYTES // 2):
                good = similarity(piece.column(2), piece.column(3), shared.value) >= least
                yield piece.select(["a", "b"]).filter(pa.array(good))

    return (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .select("a", "b", "text_a", "text_b").transform(map_batches, compare, "a long, b long"))


def similar_groups(rows: DataFrame, pairs: DataFrame, texts: DataFrame, least: float, rarity: np.ndarray | None = None) -> DataFrame:
    """The least id (``root``) that each id is linked with, for ids that share a bucket (key, id).

    The colliding pairs link most of each group. Texts (id, text) that still share a large bucket
    with another class are then compared by their rarest shingles, which misses no similar pair.
    """
    roots = stored(connected(linked_pairs(pairs, texts, least, rarity)), "roots")
    apart = stored(apart_in_buckets(rows, roots), "apart")
    if apart.isEmpty():
        return roots
    apart = stored(apart.join(texts.toDF("id", "text"), "id"), "apart-texts")
    more = stored(candidate_pairs(apart, least, shingle_rarity(apart), rarity), "more-pairs")
    return connected(roots.toDF("a", "b").union(linked_pairs(more, texts, least, rarity)))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Class of every document (doc_id, text): the least doc_id of its group.

    Equal texts are one group from the start and only one of them is compared. A document
    that is like no other is its own class, as is each one without any word.
    """
    rarity = shingle_rarity(docs)
    shared = docs.sparkSession.sparkContext.broadcast(rarity)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draws = _draws()
        for piece in pieces(batches):
            found = shingles(piece.column(1))
            some = np.flatnonzero(np.diff(found.first) > 0)
            bands = np.hstack([band_keys(found, shared.value, draws), min_hash_bands(found, PLAIN_BANDS)]).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*piece.take(pa.array(some)).select(["doc_id", "h1", "h2"]).columns,
                 pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1) * bands.shape[1], pa.int32()), bands.ravel())],
                ["doc_id", "h1", "h2", "bands"])

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = stored(docs.select("doc_id", "text", F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2"))
                    .transform(map_batches, sign, "doc_id long, h1 long, h2 long, bands array<long>"), "signed")
    texts = stored(signed.groupBy("h1", "h2").agg(F.min("doc_id").alias("id"), F.any_value("bands").alias("bands")), "texts")
    rows = texts.select("id", F.explode("bands").alias("key"))
    pairs = stored(colliding_pairs(rows), "pairs")
    wanted = stored(pairs.select("a").union(pairs.select("b")).distinct().toDF("doc_id"), "wanted")
    bodies = stored(with_ids(docs, wanted), "bodies")
    roots = similar_groups(rows, pairs, bodies, SIMILAR, rarity)
    classes = stored(texts.join(roots, "id", "left").select("h1", "h2", F.coalesce("root", "id").alias("class_id")), "classes")
    copies = signed.join(classes, ["h1", "h2"]).select("doc_id", "class_id")
    wordless = ~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    return copies.union(docs.filter(wordless).select("doc_id", F.col("doc_id").alias("class_id")))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicates(documents(spark, folder))
