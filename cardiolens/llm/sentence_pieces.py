"""Encode and decode texts with the pieces of a SentencePiece model file.

Different words of equal length are segmented together in numpy: hashes of their substrings
are looked up among the sorted hashes of the pieces. Unigram models take the best path
(Viterbi); BPE models, whose scores are merge ranks and not path weights, merge the best
pair of each word step by step.
"""

from __future__ import annotations

import heapq
import os
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.llm.spans import SpanEncoder
from cardiolens.llm.storage import documents, map_batches
from cardiolens.llm.words import mix, pieces, text_bytes

SPACE = "▁"
LONG_WORD = 200
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_encoders: dict[int, SpanEncoder] = {}


class Pieces(NamedTuple):
    """All pieces by id, and hash, id and score of those that may form words, sorted by hash."""

    text: list[bytes]
    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    longest: int
    unknown: int
    byte_ids: np.ndarray | None
    merges: bool


def _powers(base: np.uint64, size: int) -> np.ndarray:
    return np.concatenate((np.ones(1, np.uint64), np.multiply.accumulate(np.full(size, base, np.uint64))))


def _prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Rows of code points to running sums, from which the hash of any substring follows."""
    sums = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
    np.cumsum(mix(codes.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, codes.shape[1])[:-1], axis=1, out=sums[:, 1:])
    return sums


def _codes(words: list[str], size: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), size)


def _by_length(words: list[str]) -> dict[int, list[int]]:
    groups = defaultdict(list)
    for i, word in enumerate(words):
        groups[len(word)].append(i)
    return groups


def load_pieces(model: bytes) -> Pieces:
    """Read a model file. Only models that leave the characters as they are can be used."""
    from sentencepiece import sentencepiece_model_pb2

    spec = sentencepiece_model_pb2.ModelProto()
    spec.ParseFromString(model)
    normal = spec.normalizer_spec
    if normal.precompiled_charsmap or normal.remove_extra_whitespaces or not normal.add_dummy_prefix:
        raise ValueError("the model changes characters or spaces before it splits them")
    kinds = spec.SentencePiece
    own = [i for i, p in enumerate(spec.pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED) and p.piece]
    words = [spec.pieces[i].piece for i in own]
    keys = np.zeros(len(words), np.uint64)
    for size, at in _by_length(words).items():
        keys[at] = _prefix_sums(_codes([words[i] for i in at], size))[:, -1]
    order = np.argsort(keys)
    in_bytes = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == kinds.BYTE}
    text = [bytes([int(p.piece[1:-1], 16)]) if p.type == kinds.BYTE else b"" if p.type == kinds.CONTROL else p.piece.replace(SPACE, " ").encode()
            for p in spec.pieces]
    return Pieces(text, keys[order], np.array(own, np.int32)[order],
                  np.array([spec.pieces[i].score for i in own])[order], max(map(len, words), default=1),
                  next((i for i, p in enumerate(spec.pieces) if p.type == kinds.UNKNOWN), 0),
                  np.array([in_bytes[f"<0x{b:02X}>"] for b in range(256)], np.int32) if len(in_bytes) == 256 else None,
                  spec.trainer_spec.model_type == spec.trainer_spec.BPE)


def _find(model: Pieces, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Id (or -1) and score (or minus infinity) of substrings by hash."""
    at = np.minimum(np.searchsorted(model.keys, keys), len(model.keys) - 1)
    found = model.keys[at] == keys
    return np.where(found, model.ids[at], -1), np.where(found, model.scores[at], -np.inf)


def _between(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the substrings from ``start`` to ``end``, row by row."""
    row = np.arange(len(sums)).reshape(-1, *[1] * (start.ndim - 1))
    return (sums[row, end] - sums[row, start]) * _powers(_INVERSE, sums.shape[1])[start]


def merge_words(model: Pieces, codes: np.ndarray) -> list[np.ndarray]:
    """Piece boundaries of equally long words under BPE.

    In every step each word that can still merge loses one boundary, so the boundaries of
    all such words stay one matrix.
    """
    sums, (n, size) = _prefix_sums(codes), codes.shape
    done: list[np.ndarray] = [np.zeros(0, np.int64)] * n
    row, cuts = np.arange(n), np.tile(np.arange(size + 1), (n, 1))
    scores = _find(model, _between(sums, cuts[:, :-2], cuts[:, 2:]))[1] if size > 1 else np.zeros((n, 0))
    while len(row):
        best = scores.argmax(axis=1) if scores.shape[1] else np.zeros(len(row), np.int64)
        going = scores[np.arange(len(row)), best] > -np.inf if scores.shape[1] else np.zeros(len(row), bool)
        for i in np.flatnonzero(~going):
            done[row[i]] = cuts[i]
        row, cuts, scores, best, sums = row[going], cuts[going], scores[going], best[going], sums[going]
        if not len(row):
            break
        each = np.arange(len(row))
        keep = np.ones(cuts.shape, bool)
        keep[each, best + 1] = False
        cuts = cuts[keep].reshape(len(row), -1)
        keep = np.ones(scores.shape, bool)
        keep[each, best] = False
        scores = scores[keep].reshape(len(row), -1)
        for pair in (best - 1, best):
            some = np.flatnonzero((pair >= 0) & (pair < scores.shape[1]))
            at = pair[some]
            scores[some, at] = _find(model, _between(sums[some], cuts[some, at], cuts[some, at + 2]))[1]
    return done


def merge_long_word(model: Pieces, codes: np.ndarray) -> np.ndarray:
    """Piece boundaries of one long word under BPE, with a queue of pairs instead of a matrix."""
    sums, size = _prefix_sums(codes[None])[0], len(codes)
    back = _powers(_INVERSE, size)
    after, before = list(range(1, size + 2)), list(range(-1, size))
    alive = [True] * size
    first = _find(model, (sums[2:] - sums[:-2]) * back[:size - 1])[1]
    queue = [(-first[i], i, i + 2) for i in np.flatnonzero(first > -np.inf).tolist()]
    heapq.heapify(queue)
    while queue:
        _, start, end = heapq.heappop(queue)
        middle = after[start] if alive[start] else size
        if middle >= size or after[middle] != end:
            continue
        alive[middle] = False
        after[start] = end
        if end < size:
            before[end] = start
        for a, b in ((before[start], end), (start, after[end] if end < size else size + 1)):
            if a >= 0 and b <= size:
                score = _find(model, (sums[b:b + 1] - sums[a:a + 1]) * back[a:a + 1])[1][0]
                if score > -np.inf:
                    heapq.heappush(queue, (-score, a, b))
    return np.append(np.flatnonzero(alive), size)


def best_paths(model: Pieces, codes: np.ndarray) -> list[np.ndarray]:
    """Piece boundaries of equally long words under a unigram model, by Viterbi."""
    sums, (n, size) = _prefix_sums(codes), codes.shape
    unknown = model.scores.min(initial=0) - 10
    total, back = np.full((n, size + 1), -np.inf), np.zeros((n, size + 1), np.int64)
    total[:, 0] = 0
    for end in range(1, size + 1):
        start = np.tile(np.arange(max(0, end - model.longest), end), (n, 1))
        scores = _find(model, _between(sums, start, np.full_like(start, end)))[1]
        scores[:, -1] = np.maximum(scores[:, -1], np.where(scores[:, -1] > -np.inf, -np.inf, unknown))
        scores += total[:, start[0]]
        best = scores.argmax(axis=1)
        total[:, end], back[:, end] = scores[np.arange(n), best], start[0][best]
    found = []
    for row in back:
        cuts = [size]
        while cuts[-1]:
            cuts.append(int(row[cuts[-1]]))
        found.append(np.array(cuts[::-1]))
    return found


def encode_words(model: Pieces, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words in order, and how many each has."""
    out: list[np.ndarray] = [np.zeros(0, np.int32)] * len(words)
    words = [w.replace(" ", SPACE) for w in words]
    for size, at in _by_length(words).items():
        codes = _codes([words[i] for i in at], size)
        if not model.merges:
            cuts = best_paths(model, codes)
        elif size > LONG_WORD:
            cuts = [merge_long_word(model, row) for row in codes]
        else:
            cuts = merge_words(model, codes)
        count = np.array([len(c) - 1 for c in cuts])
        row = np.repeat(np.arange(len(at)), count)
        start, end = np.concatenate([c[:-1] for c in cuts]), np.concatenate([c[1:] for c in cuts])
        sums = _prefix_sums(codes)
        ids = _find(model, (sums[row, end] - sums[row, start]) * _powers(_INVERSE, size)[start])[0].astype(np.int32)
        for i, own in zip(at, np.split(ids, np.cumsum(count)[:-1])):
            out[i] = own
        for k in np.unique(row[ids < 0]):
            out[at[k]] = _spell(model, words[at[k]], out[at[k]], cuts[k])
    return np.concatenate([*out, np.zeros(0, np.int32)]), np.array([len(x) for x in out], np.int64)


def _spell(model: Pieces, word: str, ids: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Write characters that are no piece as bytes, or as the unknown id where the model has no bytes."""
    parts = []
    for i, a, b in zip(ids, cuts[:-1], cuts[1:]):
        if i >= 0:
            parts.append([i])
        elif model.byte_ids is None:
            parts.append([model.unknown] if not parts or parts[-1] != [model.unknown] else [])
        else:
            parts.append(model.byte_ids[list(word[a:b].encode())])
    return np.concatenate(parts).astype(np.int32)


def encode_texts(texts: pa.Array, encoder: SpanEncoder) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, and where each text's ids begin. Words keep the spaces before them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())))
    data, offsets = text_bytes(texts)
    space = data == 32
    cut = space & ~np.concatenate(([False], space))[:-1]
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    start = np.flatnonzero(cut)
    ids, counts = encoder(data, start, np.append(start[1:], len(data))[:len(start)])
    return ids, np.concatenate(([0], np.cumsum(counts)))[np.searchsorted(start, offsets)]


def decode(model: Pieces, ids: np.ndarray) -> str:
    """The text of a sequence of ids."""
    return b"".join([model.text[i] for i in ids.tolist()])[1:].decode("utf-8", "replace")


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Ids of every document (doc_id, text), decoded again to compare with the text.

    A null text counts as empty and has no ids. ``exact`` is false where the model can't keep
    the text: it writes its own space mark, U+2581, as a space.
    """
    with open(model_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(load_pieces(f.read()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        key = hash((model.keys.tobytes(), model.merges))
        if key not in _encoders:
            _encoders[key] = SpanEncoder(lambda words: encode_words(model, words))
        for piece in pieces(batches):
            ids, first = encode_texts(piece.column(1), _encoders[key])
            texts = piece.column(1).to_pylist()
            yield pa.RecordBatch.from_pydict({
                "doc_id": piece.column(0), "ids": pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32())),
                "n_pieces": np.diff(first),
                "exact": [decode(model, ids[a:b]) == (text or "") for a, b, text in zip(first[:-1], first[1:], texts)]})

    return docs.select(F.col("doc_id").cast("long"), "text").transform(map_batches,
        encode, "doc_id long, ids array<int>, n_pieces long, exact boolean")


def document_pieces(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document."""
    return encode_documents(documents(spark, folder), model_file or default_model())


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
