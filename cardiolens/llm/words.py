"""Words of many texts at once, as flat numpy arrays over the texts' UTF-8 bytes.

A word is a longest run of bytes other than space, tab, newline, vertical tab, form feed
and carriage return. Those six are single bytes in UTF-8 and never part of another
character, so splitting bytes equals splitting characters. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
SPACES = b" \t\n\v\f\r"

_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SPACES)] = False
#: Letters, digits and every character beyond ASCII; all other bytes part words.
PLAIN = np.zeros(256, bool)
PLAIN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """``start`` and ``end`` are byte offsets into ``data``; the words of text i are those
    from ``first[i]`` up to ``first[i + 1]``; text i spans ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array, and where each text begins and ends in them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    if not len(offsets):
        return whole[:0], np.zeros(1, np.int64)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False, inside: np.ndarray = _IS_WORD) -> Words:
    """Split and hash every word; ``lower`` hashes A-Z as a-z, ``inside`` says which bytes form words."""
    data, offsets = text_bytes(texts)
    start, end = _runs(inside[data], offsets)
    return Words(data, offsets, start, end, np.searchsorted(start, offsets),
                 span_hashes(data, start, end, lower))


def split_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte offsets of every non-empty line, and the index of each text's first line."""
    start, end = _runs(data != 10, offsets)
    return start, end, np.searchsorted(start, offsets)


def _runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Longest runs of true values that do not cross from one text into the next."""
    cut = np.zeros(len(inside) + 1, bool)
    cut[offsets] = True
    before = np.concatenate(([False], inside))[:-1] & ~cut[:-1]
    after = np.concatenate((inside, [False]))[1:] & ~cut[1:]
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, PIECE_BYTES), base, np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte span; spans are in order and do not overlap."""
    codes = _LOWER_CODES if lower else _BYTE_CODES
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        base = start[at]
        to = max(at + 1, int(np.searchsorted(end, base + PIECE_BYTES, "right")))
        size = int(end[to - 1] - base)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[data[base:base + size]] * _power_table(_BASE, size + 1)[:size], out=sums[1:])
        first, last = start[at:to] - base, end[at:to] - base
        out[at:to] = (sums[last] - sums[first]) * _power_table(_BASE_INVERSE, size + 1)[first]
        at = to
    return mix(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word index of every n-word window that lies within one text."""
    total = len(words.hash) - n + 1
    if total <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    codes = np.zeros(total, np.uint64)
    for k in range(n):
        codes = codes * _STEP + words.hash[k:k + total]
    text = words.text_of_word()
    at = np.flatnonzero(text[:total] == text[n - 1:])
    return mix(codes[at]), at


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
           most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``most`` bytes of text, or one text."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(batch.schema.get_field_index(column)))
        at = 0
        while at < len(offsets) - 1:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to
