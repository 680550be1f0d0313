"""Token ids of byte spans, encoding each different span once and remembering it."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from cardiolens.llm.words import span_hashes


def ranges(start: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indices ``start[i] .. start[i] + counts[i] - 1`` of every i, one after another."""
    ends = np.cumsum(counts)
    return np.repeat(start - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)


class SpanEncoder:
    """Words repeat a lot, so a task encodes each different one once.

    ``encode`` turns a list of strings into all their ids and the number of ids of each. At most ``most`` spans
    are remembered; beyond that the memory starts afresh, which only costs time.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = 1_500_000):
        self.encode, self.most = encode, most
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int32)
        self.ids = [np.zeros(0, np.int32)]
        self.total = 0

    def __call__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and how many each span has. Spans are in order and disjoint."""
        keys, first, inverse = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > self.most:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        new = np.flatnonzero(np.append(self.keys, np.uint64(0))[at] != keys) if len(self.keys) else np.arange(len(keys))
        if len(new):
            raw = data.tobytes()
            texts = [raw[a:b].decode("utf-8") for a, b in zip(start[first[new]].tolist(), end[first[new]].tolist())]
            flat, size = self.encode(texts)
            self.keys = np.insert(self.keys, at[new], keys[new])
            self.at = np.insert(self.at, at[new], self.total + np.cumsum(size) - size)
            self.size = np.insert(self.size, at[new], size)
            self.ids = [np.concatenate([*self.ids, flat])]
            self.total += len(flat)
            at = np.searchsorted(self.keys, keys)
        counts = self.size[at][inverse]
        return self.ids[0][ranges(self.at[at][inverse], counts)], counts
