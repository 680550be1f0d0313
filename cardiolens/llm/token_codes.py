"""Tokenised documents as directly addressable codes.

Every id is split into 8-bit chunks. Level 0 holds the lowest chunk of each id; a bitmap
says which ids continue, and level k + 1 holds the next chunk of only those. A rank
directory counts the set bits before each block of 512, so the chunks of any token are
found from its position alone, without decoding the tokens before it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardiolens.llm.spans import SpanEncoder
from cardiolens.llm.storage import documents, map_batches, new_path
from cardiolens.llm.words import pieces, text_bytes

BLOCK = 512
END_ID = 0
SCHEMA = ("part int, piece int, first_token long, n_tokens long, doc_ids array<long>, lengths array<long>, "
          "chunks array<binary>, continues array<binary>, ranks array<binary>")
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK = np.zeros(256, bool)
_MARK[list(b"!#$%&()*+,-./:;<=>?@[]^_`{|}~")] = True
_encoders: dict[int, SpanEncoder] = {}


class Codes(NamedTuple):
    """Per level: the chunks, the packed continuation bits and the rank directory."""

    chunks: list[np.ndarray]
    continues: list[np.ndarray]
    ranks: list[np.ndarray]


def pack(ids: np.ndarray) -> Codes:
    """Split unsigned 32-bit ids into levels of chunks."""
    codes, rest = Codes([], [], []), np.asarray(ids, np.uint32)
    while True:
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        codes.chunks.append((rest & np.uint32(255)).astype(np.uint8))
        codes.continues.append(bits)
        per_block = np.add.reduceat(np.bitwise_count(bits), np.arange(0, len(bits), BLOCK // 8), dtype=np.int64) if len(bits) else np.zeros(0, np.int64)
        codes.ranks.append(np.cumsum(per_block) - per_block)
        if not more.any():
            return codes
        rest = rest[more] >> np.uint32(8)


def _rank(bits: np.ndarray, ranks: np.ndarray, at: int) -> int:
    """How many bits are set before position ``at``."""
    block = at // BLOCK
    if block >= len(ranks):
        return int(ranks[-1] + np.bitwise_count(bits[(len(ranks) - 1) * BLOCK // 8:]).sum()) if len(ranks) else 0
    inside = np.unpackbits(bits[block * BLOCK // 8:at // 8 + 1], bitorder="little")[:at - block * BLOCK]
    return int(ranks[block]) + int(inside.sum())


def unpack(codes: Codes, start: int, stop: int) -> np.ndarray:
    """The ids at positions ``start`` up to ``stop``, reading only their own chunks."""
    ids = np.zeros(stop - start, np.uint32)
    at = np.arange(stop - start)
    for level, (chunks, bits, ranks) in enumerate(zip(*codes)):
        if start >= stop:
            break
        ids[at] |= chunks[start:stop].astype(np.uint32) << np.uint32(8 * level)
        more = np.unpackbits(bits[start // 8:(stop + 7) // 8], bitorder="little")[start % 8:][:stop - start]
        at = at[more.astype(bool)]
        start = _rank(bits, ranks, start)
        stop = start + len(at)
    return ids


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where a text may be cut without changing its byte-level BPE ids.

    The tokenizer's own pattern always ends a unit before a single space between two words,
    on both sides of a single newline, and between a letter and a punctuation mark other
    than the apostrophe. Cuts beside characters that may be Unicode white space are left
    out, as the pattern joins those to the run.
    """
    n = len(data)
    pad = np.concatenate((np.full(3, 32, np.uint8), data, np.full(1, 32, np.uint8)))
    here, after, before = pad[3:n + 3], pad[4:], pad[2:n + 2]
    solid = np.ones(256, bool)
    solid[[*range(9, 14), *range(28, 33), 0x85, 0xC2, 0xE1, 0xE2, 0xE3]] = False
    wide = (pad[1:n + 1] == 0xC2) | (pad[:n] >= 0xE1) & (pad[:n] <= 0xE3)
    alone = ((here == 32) | (here == 10)) & solid[after] & solid[before] & ~((before >= 0x80) & wide)
    cut = alone.copy()
    cut[1:] |= alone[:-1] & (here[:-1] == 10)
    accented = (pad[1:n + 1] == 0xC3) & (before >= 0x80) & (before != 0x97) & (before != 0xB7)
    cut |= _MARK[here] & (_LETTER[before] | accented)
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(cut)


def encode_words(tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of short strings and the number of each.

    Strings without inner white space go through the tokenizer together, one on each line:
    its pattern keeps the newline between them apart, so its id marks where each one ends.
    """
    newline = tokenizer.encode("\n", add_special_tokens=False).ids
    joined = np.fromiter((len(newline) == 1 and t.split() == [t[t[0] == " ":]] for t in texts), bool, len(texts))
    size = np.zeros(len(texts), np.int64)
    rest = [e.ids for e in tokenizer.encode_batch_fast(
        [t for t, j in zip(texts, joined) if not j], add_special_tokens=False)]
    size[~joined] = [len(ids) for ids in rest]
    lines = "".join(t + "\n" for t, j in zip(texts, joined) if j)
    ids = np.array(tokenizer.encode_batch_fast([lines], add_special_tokens=False)[0].ids, np.int32)
    ends = np.flatnonzero(ids == newline[0])
    size[joined] = np.diff(ends, prepend=-1) - 1
    flat = np.empty(size.sum(), np.int32)
    of_joined = np.repeat(joined, size)
    flat[of_joined] = np.delete(ids, ends)
    flat[~of_joined] = [i for each in rest for i in each]
    return flat, size


def encode_texts(texts: pa.Array, encoder: SpanEncoder) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each followed by the end id, and the number of ids of each."""
    data, offsets = text_bytes(texts)
    start = chunk_starts(data, offsets)
    ids, counts = encoder(data, start, np.append(start[1:], len(data)))
    before = np.concatenate(([0], np.cumsum(counts)))[np.searchsorted(start, offsets)]
    return np.insert(ids, before[1:], END_ID), np.diff(before) + 1


def write_token_codes(docs: DataFrame, tokenizer_file: str, path: str) -> None:
    """Encode (doc_id, text) with a tokenizer file of the tokenizers library and write the codes.

    Documents are dealt out in ranges of doc_id and sorted, so files, rows and ids follow
    ascending doc_id. Each row holds the codes of about 1 MB of text, or of one longer
    document. A null text counts as empty and yields the end id only.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        if hash(model.value) not in _encoders:
            tokenizer = Tokenizer.from_str(model.value)
            tokenizer.encode_special_tokens = True
            _encoders[hash(model.value)] = SpanEncoder(partial(encode_words, tokenizer))
        encoder, part, first = _encoders[hash(model.value)], TaskContext.get().partitionId(), 0
        for number, piece in enumerate(pieces(batches)):
            ids, lengths = encode_texts(piece.column(1), encoder)
            codes = pack(ids)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "piece": pa.array([number], pa.int32()),
                "first_token": [first], "n_tokens": [len(ids)],
                "doc_ids": pa.ListArray.from_arrays([0, len(lengths)], piece.column(0)), "lengths": [lengths],
                **{name: pa.array([[x.tobytes() for x in levels]], pa.list_(pa.binary()))
                   for name, levels in codes._asdict().items()}})
            first += len(ids)

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .transform(map_batches, encode, SCHEMA).write.parquet(path))


def read_codes(row: dict) -> Codes:
    """The codes of one row of the files."""
    return Codes([np.frombuffer(x, np.uint8) for x in row["chunks"]],
                 [np.frombuffer(x, np.uint8) for x in row["continues"]],
                 [np.frombuffer(x, np.int64) for x in row["ranks"]])


def placed_codes(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the files, with the number of ids in all parts before their own."""
    files = spark.read.schema(SCHEMA).parquet(path)
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("part_start"))
    # One row for each partition of the writing job, so the broadcast side stays small.
    return files.join(F.broadcast(before), "part")


def document_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back: per document its first token's position, length and checksum.

    The position counts the ids of all documents before it. ``ids_crc32`` is the CRC-32 of
    its ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                codes, lengths = read_codes(row), np.array(row["lengths"], np.int64)
                end = np.cumsum(lengths)
                sums = [zlib.crc32(unpack(codes, a, b).astype("<u4").tobytes())
                        for a, b in zip((end - lengths).tolist(), end.tolist())]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": end - lengths + row["first_token"] + row["part_start"],
                    "n_tokens": lengths, "ids_crc32": pa.array(sums, pa.int64())})

    return placed_codes(spark, path).transform(map_batches, read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokens_at(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """The ids at positions ``start`` up to ``stop`` of all ids in the files (position, id).

    Only the codes of these positions are unpacked; positions beyond the last id give no row.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                first = row["part_start"] + row["first_token"]
                a, b = max(start - first, 0), min(stop - first, row["n_tokens"])
                yield pa.RecordBatch.from_pydict({"position": first + np.arange(a, b), "id": unpack(read_codes(row), a, b).astype(np.int64)})

    first = F.col("part_start") + F.col("first_token")
    return (placed_codes(spark, path).filter((first < stop) & (first + F.col("n_tokens") > start))
            .transform(map_batches, read, "position long, id long"))


def token_files(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token codes and report each document as read back from the files."""
    path = new_path(spark, "token-codes")
    write_token_codes(documents(spark, folder),
                      tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return document_index(spark, path)
