"""Searches and word variants against brute force. All texts and vectors are made up for the tests."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardiolens.llm import ranked_search, vector_search, word_variants

from .test_corpus_operators import DOCS, ODD, frame, prose, with_extra

VECTORS = "vec_id long, embedding array<double>"
LETTERS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def clustered(seed: int, n: int) -> list[list[float]]:
    """Vectors around twelve centres, of different length, a third of them equal."""
    pick = np.random.default_rng(seed)
    centres = pick.normal(size=(12, 8))
    rows = centres[pick.integers(0, 12, n)] + pick.normal(size=(n, 8)) / 10
    rows *= pick.uniform(0.2, 3, (n, 1))
    rows[::3] = centres[0]
    return rows.tolist()


@pytest.mark.parametrize("part_rows", [vector_search.PART_ROWS, 64])
def test_nearest_vectors_match_brute_force(spark, monkeypatch, part_rows):
    monkeypatch.setattr(vector_search, "PART_ROWS", part_rows)
    rows = list(enumerate(clustered(1, 700))) + [
        (700, None), (701, [1.0, None]), (702, [float("nan")] * 8), (703, [float("inf")] * 8), (704, []), (705, [2.5]),
        (710, [0.0] * 8), (720, [8e6, -8e6] * 4), (None, [1.0] * 8)]
    vectors = spark.createDataFrame(rows, VECTORS)
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows if i is not None and i not in (700, 701, 702, 703)}
    found = vector_search.nearest_vectors(vectors.selectExpr("*", "1 as id", "2 as part", "3 as score"), F.col("vec_id") % 10 == 0, 5).collect()
    expected = set()
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], x)), i) for i, x in whole.items() if i != q)
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_few_and_no_vectors(spark):
    two = spark.createDataFrame([(0, [1.0]), (1, [2.0])], VECTORS)
    assert [tuple(r) for r in vector_search.nearest_vectors(two, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 256 * 512)]
    for none in (two.limit(0), spark.createDataFrame([(0, None)], VECTORS)):
        assert vector_search.nearest_vectors(none, F.lit(True)).count() == 0


def variants_by_hand(texts: dict[int, str | None]) -> dict[str, tuple]:
    counts = Counter()
    for i, text in texts.items():
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LETTERS)
            h = zlib.crc32(f"{i}:{run}".encode())
            at = h % len(run)
            counts[run[:at] + run[at + 1:] if h % 97 == 0 else run] += 1
    counts = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}

    def near(a: str, b: str) -> bool:
        if abs(len(a) - len(b)) > 1 or a == b:
            return False
        a, b = sorted((a, b), key=len)
        i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return a[i + (len(a) == len(b)):] == b[i + 1:]

    found = {}
    for w, n in counts.items():
        others = sorted((-counts[v], v) for v in counts if near(w, v))
        form = others[0][1] if others and -others[0][0] >= 2 * n else None
        found[w] = (form, n, len(others), counts[form] if form else None)
    return found


@pytest.mark.parametrize("crowded", [word_variants.CROWDED, 2])
def test_word_variants_match_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(word_variants, "CROWDED", crowded)
    pick = random.Random(4)
    stems = ["".join(pick.choices("abcé", k=pick.randint(4, 9))) for _ in range(60)] + ["ÿ" * 6, "aaaaaa", "aaaaa", "aaaaaaa"]
    texts = dict(enumerate([*ODD, *(" ".join(pick.choices(stems, k=200)).upper() + "-É" for _ in range(40)), "Apple apples " * 9]))
    found = word_variants.variant_groups(word_variants.frequent_words(
        word_variants.letter_runs(with_extra(spark.createDataFrame(list(texts.items()), DOCS)), 97))).collect()
    expected = variants_by_hand(texts)
    assert {r["word"]: (r["form"], r["n"], r["n_near"], r["form_n"]) for r in found} == expected and len(found) == len(expected)
    for r in found:
        root = r["word"]
        while expected[root][0]:
            root = expected[root][0]
        assert r["root"] == root


def test_no_words(spark):
    runs = word_variants.letter_runs(frame(spark, [None, "", "12 34"]))
    assert word_variants.variant_groups(word_variants.frequent_words(runs)).count() == 0


def ranking_by_hand(texts: dict, items: list, k: int) -> set:
    terms = {i: [t.translate(LETTERS) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")] for i, t in texts.items()}
    n_docs, total = sum(map(bool, terms.values())), sum(map(len, terms.values()))
    held = Counter(t for own in terms.values() for t in set(own))
    counts = {i: Counter(own) for i, own in terms.items()}
    expected = set()
    for item, text in items:
        scores = []
        for i, own in terms.items():
            m = 75 + (25 * len(own) * n_docs) // total
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * ((10**9 * counts[i][t]) // (1000 * counts[i][t] + 12 * m))
                    for t in (t.translate(LETTERS) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")) if counts[i][t])
            scores += [(-s, i)] if s > 0 else []
        expected |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return expected


@pytest.mark.parametrize("block_docs,leaf_docs", [(ranked_search.BLOCK_DOCS, ranked_search.LEAF_DOCS), (50, 4)])
def test_ranked_documents_match_brute_force(spark, monkeypatch, block_docs, leaf_docs):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", block_docs)
    monkeypatch.setattr(ranked_search, "LEAF_DOCS", leaf_docs)
    pick = random.Random(8)
    vocabulary = [w.strip(".") for w in prose(70, 120).split()]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = dict(enumerate([*ODD, *(" ".join(pick.choices(vocabulary, weights, k=pick.randint(1, 80))) + "!" for _ in range(300))]))
    texts |= {1000 + i: "same text, Same text" for i in range(30)} | {2000: "long " * 250_000 + vocabulary[5]}
    items = [(i, " ".join(pick.choices(vocabulary, k=12))) for i in range(20)] + [(50, "SAME text"), (51, None), (52, ""), (53, "unknownword"), (54, "word")]
    found = ranked_search.ranked_documents(with_extra(spark.createDataFrame(list(texts.items()), DOCS)),
                                           spark.createDataFrame([*items, items[0]], "item_id long, text string"), 7).collect()
    expected = ranking_by_hand(texts, items, 7)
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_trees_skip_leaves_that_cannot_win():
    """Documents of twenty topics, each with six terms of its own; a query for one topic needs few of the 64 leaves."""
    pick = np.random.default_rng(5)
    column = pick.integers(0, 20, 4000)[:, None] * 6 + np.arange(6)
    value = pick.integers(800, 1000, column.shape)
    docs = ranked_search.Sparse(np.arange(4001) * 6, column.ravel(), value.ravel())
    queries = np.zeros((1, 120), np.int64)
    queries[0, 18:24] = 5
    best = ranked_search.Best(1, 20)
    scored = ranked_search.search_tree(ranked_search.build_tree(docs, 120), docs, np.arange(4000), queries, best)
    every = (queries[0][column] * value).sum(axis=1)
    assert best.id[0].tolist() == np.lexsort((np.arange(4000), -every))[:20].tolist() and scored < 20


def test_nothing_to_rank(spark):
    docs, items = frame(spark, [None, "word"]), spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert ranked_search.ranked_documents(docs.limit(0), items).count() == 0
    assert ranked_search.ranked_documents(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in ranked_search.ranked_documents(docs, items).collect()] == [(1, 1, 1)]
