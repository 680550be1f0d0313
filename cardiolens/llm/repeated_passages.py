"""Passages that repeat across documents: find all copies, keep the first, cut the others.

Texts are cut into paragraphs of about 13 words where the words themselves decide, so a passage is
cut alike wherever it stands. MinHash bands, as many as the wanted recall needs, bring similar
paragraphs together; their exact Jaccard similarity decides, and links form classes. Repeated
paragraphs that follow each other in both documents are joined, then grown word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardiolens.llm.groups import colliding_pairs
from cardiolens.llm.id_filter import split_by_ids, with_ids
from cardiolens.llm.near_duplicates import similar_groups
from cardiolens.llm.shingles import WORDS, bands_for, min_hash_bands, word_shingles
from cardiolens.llm.storage import documents, map_batches, settled, stored
from cardiolens.llm.words import SPACES, Words, mix, pieces, split_words

SIMILAR = 0.8
RECALL = 0.95
#: MinHash values in a band. With one, all paragraphs that share a common phrase would meet.
ROWS = 2
MIN_PASSAGE_WORDS = 50
#: A paragraph begins at a word whose hash is the least among so many words on both sides.
REACH = 6
#: Parts of a passage are joined over fewer other words than make up a shingle.
GAP = WORDS
_SLICE = 1 << 15
N_BANDS = bands_for(SIMILAR, RECALL, ROWS)


def paragraphs(words: Words) -> np.ndarray:
    """The first word of every paragraph, and the number of words as the last entry."""
    text, n = words.text_of_word(), len(words.hash)
    code = words.hash.copy()
    code[1:] += np.where(text[1:] == text[:-1], mix(words.hash[:-1]), np.uint64(0))
    code = mix(code)
    least = np.ones(n, bool)
    for k in range(1, min(REACH, n - 1) + 1):
        apart = text[k:] != text[:-k]
        least[k:] &= (code[k:] < code[:-k]) | apart
        least[:-k] &= (code[:-k] <= code[k:]) | apart
    least[words.first[:-1][words.counts() > 0]] = True
    return np.append(np.flatnonzero(least), n)


def paragraph_keys(words: Words, first: np.ndarray) -> np.ndarray:
    """A hash of the words of each paragraph, in order."""
    place = np.arange(len(words.hash)) - np.repeat(first[:-1], np.diff(first))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(words.hash + mix(place.astype(np.uint64))))))
    return mix(sums[first[1:]] - sums[first[:-1]])


def signed_paragraphs(docs: DataFrame) -> DataFrame:
    """Document, first word, words, key and bands of every paragraph of at least five words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = split_words(piece.column(1))
            first = paragraphs(words)
            keys = paragraph_keys(words, first)
            text = np.searchsorted(words.first, first[:-1], "right") - 1
            for at in range(0, len(keys), _SLICE):
                own = first[at:at + _SLICE + 1]
                bands = min_hash_bands(word_shingles(words._replace(first=own - own[0], hash=words.hash[own[0]:own[-1]])), N_BANDS, ROWS)
                some = np.flatnonzero(np.diff(own) >= WORDS)
                rows = text[at + some]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": piece.column(0).take(pa.array(rows)), "at": own[some] - words.first[rows], "n_words": np.diff(own)[some],
                    "key": keys[at + some].astype(np.int64),
                    **{f"band{k}": bands[some, k].astype(np.int64) for k in range(N_BANDS)}})

    bands = ", ".join(f"band{k} long" for k in range(N_BANDS))
    return docs.select("doc_id", "text").transform(map_batches, sign, f"doc_id long, at long, n_words long, key long, {bands}")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Every copy of each passage of 50 words or more that occurs in two or more documents (doc_id, text).

    Returns doc_id, the passage's first word (counted from 0) and number of words, the document it
    was compared with (``other_doc_id``), and whether it is ``kept``: a passage stays in the
    document of least doc_id. A passage may have one row for each earlier document that holds a
    part of it. Differences of fewer than five words in a row do not end a passage.

    Null and empty texts, texts that only repeat within themselves, and rows without a doc_id have
    no rows. Of repeated rows with one doc_id each is searched, but never against the others.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null")
    return settled("repeated-passages", lambda: _grown(docs, settled("repeated-runs", lambda: _runs(docs))))


def _runs(docs: DataFrame) -> DataFrame:
    """Repeated paragraphs, joined where they follow each other here (start, end) and in the other document."""
    signed = stored(signed_paragraphs(docs), "paragraphs")
    bands = signed.select(F.col("key").alias("id"), F.explode(F.array(*[f"band{k}" for k in range(N_BANDS)])).alias("key"))
    # Few bands hold different paragraphs; only their rows go on.
    mixed = stored(bands.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high").select("key"), "mixed-bands")
    rows = stored(with_ids(bands, mixed, "key").distinct(), "shared-bands")
    pairs = stored(colliding_pairs(rows), "pairs")
    texts = stored(pairs.select("a").union(pairs.select("b")).distinct().toDF("key"), "compared")
    wanted = stored(with_ids(signed.select("key", "doc_id", "at", "n_words"), texts, "key")
                    .groupBy("key").agg(F.min(F.struct("doc_id", "at", "n_words")).alias("place"))
                    .groupBy("place.doc_id").agg(F.collect_list(F.struct("place.at", "place.n_words", "key")).alias("wanted")), "wanted")
    roots = similar_groups(rows, pairs, stored(_bodies(with_ids(docs, wanted)), "bodies"), SIMILAR)
    member = stored(signed.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                    .join(roots.toDF("key", "root"), "key", "left").filter("low < high or root is not null")
                    .select("key", F.coalesce("root", "key").alias("class_id"), "low", "high"), "members")
    classes = member.groupBy("class_id").agg(F.min("low").alias("low"), F.max("high").alias("high")).filter("low < high").select("class_id")
    repeated = stored(member.join(classes, "class_id").select("key", "class_id"), "repeated-keys")
    found = stored(with_ids(signed.select("doc_id", "at", "n_words", "key"), repeated, "key")
                   .select("doc_id", "at", (F.col("at") + F.col("n_words")).alias("end"), "class_id"), "repeated")
    place = F.struct("doc_id", "at", "end")
    ends = found.groupBy("class_id").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    kept = F.col("doc_id") == F.col("first.doc_id")
    found = (found.join(ends, "class_id").withColumn("kept", kept).withColumn("other", F.when(kept, F.col("last")).otherwise(F.col("first")))
             .select("doc_id", "at", "end", "kept", F.col("other.doc_id").alias("other_doc_id"), F.col("other.at").alias("other_at"),
                     F.col("other.end").alias("other_end"), (F.col("at") - F.col("other.at")).alias("shift")))
    line = Window.partitionBy("doc_id", "other_doc_id", "kept", "shift").orderBy("at")
    begins = (F.col("at") > F.coalesce(F.lag("end").over(line), F.lit(-1))).cast("int")
    return (found.withColumn("begins", begins).withColumn("run", F.sum("begins").over(line))
            .groupBy("doc_id", "other_doc_id", "kept", "shift", "run")
            .agg(F.min("at").alias("start"), F.max("end").alias("end"), F.min("other_at").alias("other_start"), F.max("other_end").alias("other_end"))
            .drop("shift", "run"))


def _grown(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs with the equal words before and after them, joined over small gaps, if they are long enough."""
    run = ["doc_id", "other_doc_id", "kept", "start", "end"]
    # Similar paragraphs may be cut a word apart, so each end is also compared at the place that the other end points to.
    edges = stored(runs.select(*run, F.explode(F.array_distinct(F.array(*[
        F.struct(F.lit(before).alias("before"), F.col(at).alias("at"), F.expr(other).alias("other_at")) for before, at, other in (
            (True, "start", "other_start"), (True, "start", "other_end - end + start"),
            (False, "end", "other_end"), (False, "end", "other_start + end - start"))]))).alias("edge"))
        .select(*run, "edge.*").filter("other_at >= 0"), "edges")
    places = edges.select("doc_id", "before", "at").union(edges.select("other_doc_id", "before", "other_at")).distinct()
    wanted = stored(places.groupBy("doc_id").agg(F.collect_list(F.struct("at", "before")).alias("wanted")), "edge-places")
    around = stored(_surroundings(with_ids(docs, wanted)).dropDuplicates(["doc_id", "at", "before"]), "surroundings")
    other = around.select(F.col("doc_id").alias("other_doc_id"), F.col("at").alias("other_at"), "before", F.col("words").alias("other_words"))
    differs = F.expr("array_position(zip_with(words, other_words, (x, y) -> x <=> y), false)")
    equal = F.when(differs > 0, differs - 1).otherwise(F.size("words"))
    grown = (edges.join(around, ["doc_id", "at", "before"]).join(other, ["other_doc_id", "other_at", "before"])
             .withColumn("equal", equal).groupBy(*run)
             .agg((F.col("start") - F.max(F.when(F.col("before"), F.col("equal")).otherwise(0))).alias("from"),
                  (F.col("end") + F.max(F.when(F.col("before"), 0).otherwise(F.col("equal")))).alias("to"))
             .select("doc_id", "other_doc_id", "kept", "from", "to"))
    line = Window.partitionBy("doc_id", "other_doc_id", "kept").orderBy("from", "to")
    so_far = F.max("to").over(line.rowsBetween(Window.unboundedPreceding, -1))
    return (grown.withColumn("begins", (F.col("from") >= F.coalesce(so_far, F.lit(-GAP)) + GAP).cast("int"))
            .withColumn("passage", F.sum("begins").over(line))
            .groupBy("doc_id", "other_doc_id", "kept", "passage").agg(F.min("from").alias("first_word"), F.max("to").alias("to"))
            .withColumn("n_words", F.col("to") - F.col("first_word")).filter(F.col("n_words") >= MIN_PASSAGE_WORDS)
            .select("doc_id", "first_word", "n_words", "other_doc_id", "kept"))


def _bodies(docs: DataFrame) -> DataFrame:
    """Key and text of the wanted paragraphs of each document (doc_id, text, wanted)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = split_words(piece.column(1))
            raw = words.data.tobytes()
            found = [(x["key"], words.first[i] + x["at"], x["n_words"]) for i, row in enumerate(piece.column(2).to_pylist()) for x in row
                     if x["at"] + x["n_words"] <= words.first[i + 1] - words.first[i]]
            yield pa.RecordBatch.from_pydict({
                "key": pa.array([key for key, _, _ in found], pa.int64()),
                "text": pa.array([raw[words.start[a]:words.end[a + n - 1]].decode("utf-8") for _, a, n in found], pa.string())})

    return docs.select("doc_id", "text", "wanted").transform(map_batches, read, "key long, text string").dropDuplicates(["key"])


def _surroundings(docs: DataFrame) -> DataFrame:
    """Hashes of up to 50 words after each wanted place, or of those before it in backward order."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = split_words(piece.column(1))
            short = words.hash.astype(np.uint32).view(np.int32)
            rows, at, before, found = [], [], [], []
            for i, wanted in enumerate(piece.column(2).to_pylist()):
                low, high = words.first[i], words.first[i + 1]
                for x in wanted:
                    spot = low + x["at"]
                    found.append(short[max(low, spot - MIN_PASSAGE_WORDS):spot][::-1] if x["before"] else short[spot:min(high, spot + MIN_PASSAGE_WORDS)])
                    rows.append(i)
                    at.append(x["at"])
                    before.append(x["before"])
            sizes = np.cumsum([0, *map(len, found)])
            yield pa.RecordBatch.from_pydict({
                "doc_id": piece.column(0).take(pa.array(rows, pa.int64())), "at": pa.array(at, pa.int64()), "before": pa.array(before, pa.bool_()),
                "words": pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), np.concatenate([np.zeros(0, np.int32), *found]))})

    return docs.select("doc_id", "text", "wanted").transform(map_batches, read, "doc_id long, at long, before boolean, words array<int>")


def without_copies(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """The documents, all columns kept, with every copy of a passage but the first cut from ``text``.

    Texts without such copies, null and empty ones stay as they are.
    """
    cut = stored(passages.filter("not kept").groupBy("doc_id")
                 .agg(F.collect_set(F.struct("first_word", (F.col("first_word") + F.col("n_words")).alias("to"))).alias("__cuts")), "cuts")
    maybe, others = split_by_ids(docs, cut)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            at = piece.schema.get_field_index("text")
            words = split_words(piece.column(at))
            texts = piece.column(at).to_pylist()
            for i, cuts in enumerate(piece.column(piece.num_columns - 1).to_pylist()):
                if cuts and texts[i]:
                    # Where each word begins in its own text; what follows the last word goes with it.
                    begin = np.append(words.start[words.first[i]:words.first[i + 1]], words.offsets[i + 1]) - words.offsets[i]
                    raw, parts, last = texts[i].encode(), [], 0
                    for x in sorted(cuts, key=lambda x: x["first_word"]):
                        to = min(x["to"], len(begin) - 1)
                        if x["first_word"] < to:
                            parts.append(raw[last:max(last, begin[x["first_word"]])])
                            last = max(last, int(begin[to]))
                    texts[i] = b"".join([*parts, raw[last:]]).decode("utf-8").strip(SPACES.decode())
            columns = piece.columns[:-1]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, piece.schema.names[:-1])

    changed = maybe.join(cut, "doc_id", "left").select(*docs.columns, "__cuts").transform(map_batches, remove, docs.schema)
    return others.union(changed)


def passage_copies(spark: SparkSession, folder: str) -> DataFrame:
    """All copies of passages that repeat across documents."""
    return repeated_passages(documents(spark, folder))
