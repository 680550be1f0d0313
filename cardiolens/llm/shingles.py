"""Five-word shingles of texts with their counts, and the similarity of text pairs."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cardiolens.llm.words import Words, mix, ngrams, split_words

WORDS = 5
#: MinHash values that make up one band.
ROWS = 3
_BITS = np.uint64(48)
_LOW = np.uint64((1 << 48) - 1)


class Shingles(NamedTuple):
    """Each different shingle (48-bit hash) of each text, how often it occurs, and where a text's begin."""

    text: np.ndarray
    shingle: np.ndarray
    count: np.ndarray
    first: np.ndarray


def shingles(texts: pa.Array) -> Shingles:
    """A text of one to four words has one shingle, made of all its words; an empty one has none.

    Takes at most 65,536 texts at once.
    """
    return word_shingles(split_words(texts))


def word_shingles(words: Words) -> Shingles:
    """The same for texts that are split into words already."""
    grams, at = ngrams(words, WORDS)
    text, counts = words.text_of_word(), words.counts()
    short = np.flatnonzero((counts > 0) & (counts < WORDS))
    if len(short):
        place = np.arange(len(text)) - words.first[text]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(words.hash + place.astype(np.uint64)))))
        grams = np.concatenate((grams, mix(sums[words.first[short + 1]] - sums[words.first[short]])))
    keys, count = np.unique(np.concatenate((text[at], short)).astype(np.uint64) << _BITS | grams >> np.uint64(16), return_counts=True)
    text = (keys >> _BITS).astype(np.int64)
    return Shingles(text, keys & _LOW, count, np.searchsorted(text, np.arange(len(counts) + 1)))


def bands_for(similar: float, recall: float, rows: int = ROWS) -> int:
    """The fewest bands that find a pair of that similarity with the wanted probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similar**rows))


def min_hash_bands(found: Shingles, n_bands: int, rows: int = ROWS) -> np.ndarray:
    """MinHash band keys of every text that has shingles, one row for each."""
    begin = found.first[:-1][np.diff(found.first) > 0]
    random = np.random.default_rng(5)
    bands = np.zeros((len(begin), n_bands), np.uint64)
    for band in range(n_bands if len(begin) else 0):
        for _ in range(rows):
            own = mix(found.shingle * (random.integers(1, 2**63, dtype=np.uint64) | np.uint64(1)))
            bands[:, band] = mix(bands[:, band] + np.minimum.reduceat(own, begin) + np.uint64(band))
    return bands


def similarity(a: pa.Array, b: pa.Array, rarity: np.ndarray | None = None) -> np.ndarray:
    """Jaccard similarity of each text of ``a`` with the one of ``b`` in the same row.

    Every shingle weighs 1. With ``rarity`` (a weight for each bucket of shingle hashes) it also
    weighs its count times its rarity, and the greater similarity of both counts: where many
    texts share most shingles these weigh little, and a single edited word would part copies.
    Texts without words are similar to none.
    """
    one, two = shingles(a), shingles(b)
    _, i, j = np.intersect1d(one.text.astype(np.uint64) << _BITS | one.shingle, two.text.astype(np.uint64) << _BITS | two.shingle,
                             assume_unique=True, return_indices=True)

    def share(w1: np.ndarray, w2: np.ndarray) -> np.ndarray:
        shared = np.bincount(one.text[i], np.minimum(w1[i], w2[j]), len(a))
        whole = np.bincount(one.text, w1, len(a)) + np.bincount(two.text, w2, len(a)) - shared
        return shared / np.maximum(whole, 1e-12)

    plain = share(np.ones(len(one.count)), np.ones(len(two.count)))
    return plain if rarity is None else np.maximum(plain, share(weights(one, rarity), weights(two, rarity)))


def weights(found: Shingles, rarity: np.ndarray) -> np.ndarray:
    """Count times rarity of each shingle."""
    return found.count * rarity[bucket(found.shingle, len(rarity))]


def bucket(shingle: np.ndarray, size: int) -> np.ndarray:
    """The bucket of each shingle in a table of ``size`` entries, a power of two."""
    return (shingle & np.uint64(size - 1)).astype(np.int64)
