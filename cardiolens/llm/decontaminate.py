"""Find passages of benchmark items in documents, also where they were edited.

All four-word sequences of the items are seeds, however often they occur: where a document
holds one and enough of the item's words around it, both are aligned (Smith-Waterman over
words). Case and punctuation are ignored. Items are broadcast in blocks of bounded size, and
each block meets all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.llm.spans import ranges
from cardiolens.llm.storage import documents, map_batches
from cardiolens.llm.words import PLAIN, Words, mix, ngrams, pieces, split_words
from cardiolens.sources.tables import read_table

SEED_WORDS = 4
#: Words of a section, and between the starts of two. Any 50 words in a row lie half or more of a section deep in one.
SECTION, STRIDE = 100, 50
BLOCK_CHARS = 20_000_000
MATCH, OTHER, GAP = 2, -1, -1
#: Least alignment score, as a share of what the whole section would score.
MIN_SCORE = 0.5
CELLS = 2_000_000


class Items(NamedTuple):
    """Words of the items' sections, their seeds sorted by hash with section and place, and sorted keys of each section's words.

    ``owner`` is the item that each section belongs to; an item of up to 100 words is one section.
    """

    owner: np.ndarray
    words: np.ndarray
    first: np.ndarray
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray
    vocabulary: np.ndarray


def word_keys(item: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A hash of each item number together with a word."""
    return mix(word + mix(item.astype(np.uint64) + np.uint64(1)))


def read_items(texts: list[str | None]) -> Items:
    words = split_words(pa.array(texts, pa.large_string()), lower=True, inside=PLAIN)
    size = words.counts()
    sections = 1 + np.maximum(0, -(-(size - SECTION) // STRIDE))
    owner = np.repeat(np.arange(len(size)), sections)
    # The last section ends with its item.
    skip = np.minimum(ranges(np.zeros_like(sections), sections) * STRIDE, np.maximum(size - SECTION, 0)[owner])
    length = np.minimum(size, SECTION)[owner]
    words = words._replace(hash=words.hash[ranges(words.first[owner] + skip, length)], first=np.concatenate(([0], np.cumsum(length))))
    seeds, at = ngrams(words, SEED_WORDS)
    order = np.argsort(seeds, kind="stable")
    item = words.text_of_word()[at]
    return Items(owner, words.hash, words.first, seeds[order], item[order], (at - words.first[item])[order],
                 np.unique(word_keys(words.text_of_word(), words.hash)))


def align(queries: list[np.ndarray], windows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of each query with its window, and the window word it ends at.

    All pairs advance together, one query word at a time.
    """
    width, height = max(map(len, windows)), max(map(len, queries))
    q, w = np.zeros((len(queries), height), np.uint64), np.ones((len(queries), width), np.uint64)
    for i, (a, b) in enumerate(zip(queries, windows)):
        q[i, :len(a)], w[i, :len(b)] = a, b
    slope = np.arange(width, dtype=np.int32) * -GAP
    row = np.zeros((len(queries), width + 1), np.int32)
    best, end = np.zeros(len(queries), np.int32), np.zeros(len(queries), np.int64)
    for k in range(height):
        step = np.where(w == q[:, k:k + 1], MATCH, OTHER)
        now = np.maximum(np.maximum(row[:, :-1] + step, row[:, 1:] + GAP), 0)
        row[:, 1:] = np.maximum.accumulate(now + slope, axis=1) - slope
        at = row[:, 1:].argmax(axis=1)
        top = row[np.arange(len(row)), at + 1]
        end = np.where(top > best, at, end)
        best = np.maximum(best, top)
    return best, end


def candidates(words: Words, items: Items) -> np.ndarray:
    """Text, item, item size and word range of every window that may hold a passage above the limit."""
    grams, at = ngrams(words, SEED_WORDS)
    low, high = np.searchsorted(items.seeds, grams, "left"), np.searchsorted(items.seeds, grams, "right")
    some = np.flatnonzero(high > low)
    at, low, count = at[some], low[some], (high - low)[some]
    found = [np.zeros((5, 0), np.int64)]
    for own in portions(count):
        hit, seed = np.repeat(at[own], count[own]), ranges(low[own], count[own])
        item, begin = items.item[seed], hit - items.place[seed]
        text = np.searchsorted(words.first, hit, "right") - 1
        size = np.diff(items.first)[item]
        # Hits on about the same diagonal share one window around the whole item.
        keys = np.unique(np.stack([text, item, begin // size]), axis=1, return_index=True)[1]
        text, item, begin, size = text[keys], item[keys], begin[keys], size[keys]
        left = np.maximum(begin - size - 8, words.first[text])
        right = np.minimum(begin + 2 * size + 8, words.first[text + 1])
        # A score needs at least as many equal words, so windows with fewer words of the item need no alignment.
        for part in portions(right - left):
            width = (right - left)[part]
            keys = word_keys(np.repeat(item[part], width), words.hash[ranges(left[part], width)])
            spot = np.minimum(np.searchsorted(items.vocabulary, keys), len(items.vocabulary) - 1)
            shared = np.add.reduceat((items.vocabulary[spot] == keys).astype(np.int64), np.cumsum(width) - width)
            found.append(np.stack([text[part], item[part], size[part], left[part], right[part]])[:, shared >= MIN_SCORE * size[part]])
    return np.concatenate(found, axis=1)


def portions(counts: np.ndarray) -> list[slice]:
    """Consecutive slices whose counts add up to about ``CELLS``, or hold one entry."""
    edges = np.flatnonzero(np.diff(np.cumsum(counts) // CELLS)) + 1
    return [slice(a, b) for a, b in zip([0, *edges], [*edges, len(counts)]) if b > a]


def find_passages(words: Words, items: Items) -> dict[str, np.ndarray]:
    """Text, item, score and first and last word of the best passage for each pair above the limit."""
    text, item, size, left, right = candidates(words, items)
    order = np.argsort(size, kind="stable")
    score, last, start = np.zeros(len(text)), np.zeros(len(text), np.int64), np.zeros(len(text), np.int64)
    at = 0
    while at < len(order):
        to = at + 1
        while to < len(order) and (to - at) * 3 * (size[order[to]] + 8) < CELLS:
            to += 1
        some = order[at:to]
        queries = [items.words[items.first[i]:items.first[i + 1]] for i in item[some]]
        windows = [words.hash[a:b] for a, b in zip(left[some], right[some])]
        best, end = align(queries, windows)
        score[some], last[some] = best / (MATCH * size[some]), left[some] + end
        _, back = align([q[::-1] for q in queries], [w[:e + 1][::-1] for w, e in zip(windows, end)])
        start[some] = last[some] - back
        at = to
    item = items.owner[item]
    good = np.flatnonzero(score >= MIN_SCORE)
    good = good[np.lexsort((start[good], -score[good], item[good], text[good]))]
    pairs = np.stack([text[good], item[good]])
    good = good[np.unique(pairs, axis=1, return_index=True)[1]]
    return {"text": text[good], "item": item[good], "score": score[good],
            "first_word": start[good] - words.first[text[good]], "last_word": last[good] - words.first[text[good]]}


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document (doc_id, text) that holds a benchmark item (item_id, text), with each such item.

    One row for each pair: the alignment score of the item's best section, from 0.5 to 1 for a
    whole copy, and the first and last word of the passage that matches it, counted in
    letters-and-digits words from 0. Null or empty texts, and items of fewer than four words,
    match nothing: such short items are everyday phrases.
    """
    spark = docs.sparkSession
    benchmark = benchmark.select(F.col("item_id").cast("long"), "text").filter(F.col("text").isNotNull())
    chars = benchmark.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    n_blocks = chars // BLOCK_CHARS + 1
    found = []
    for block in range(n_blocks):
        rows = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        found.append(_search(docs, spark, [r["item_id"] for r in rows], read_items([r["text"] for r in rows])))
    return reduce(DataFrame.unionByName, found)


def _search(docs: DataFrame, spark: SparkSession, ids: list[int], items: Items) -> DataFrame:
    shared = spark.sparkContext.broadcast((np.array(ids, np.int64), items))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, items = shared.value
        for piece in pieces(batches):
            found = find_passages(split_words(piece.column(1), lower=True, inside=PLAIN), items)
            if len(found["text"]):
                yield pa.RecordBatch.from_pydict({
                    "doc_id": piece.column(0).take(pa.array(found["text"])), "item_id": item_ids[found["item"]],
                    **{name: found[name] for name in ("score", "first_word", "last_word")}})

    return docs.select(F.col("doc_id").cast("long"), "text").transform(map_batches,
        search, "doc_id long, item_id long, score double, first_word long, last_word long")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return contaminated(documents(spark, folder), read_table(spark, folder, "benchmark"))
