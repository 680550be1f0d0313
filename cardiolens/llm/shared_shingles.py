"""All pairs of texts that can be similar enough, found by the rarest shingles they share.

With the shingles of every text in one order, rarest first, two similar texts share one near
their beginnings: what follows there weighs too little to make them similar. So a text needs
only its first shingles as keys, and phrases that many texts have in common are seldom keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.llm.shingles import Shingles, bucket, shingles, weights
from cardiolens.llm.storage import map_batches, stored
from cardiolens.llm.words import mix, pieces

#: Weights are summed in another order than in the exact comparison, so limits leave room for rounding.
ROUNDING = 1e-5


def leading_shingles(found: Shingles, weight: np.ndarray, order: np.ndarray, least: float) -> dict[str, np.ndarray]:
    """The keys of each text: its first shingles, until the rest weighs less than ``least`` of the text.

    ``rest`` is the weight from a shingle on and ``whole`` that of its text. ``short`` marks the
    fewer keys that a text needs towards heavier ones.
    """
    at = np.lexsort((found.shingle, -order[bucket(found.shingle, len(order))], found.text))
    text, weight = found.text[at], weight[at].astype(np.float64)
    whole = np.bincount(text, weight, len(found.first) - 1)[text]
    before = np.concatenate(([0.0], np.cumsum(weight)))
    rest = whole - (before[:-1] - before[found.first[text]])
    some = np.flatnonzero(rest >= (least - ROUNDING) * whole)
    return {"text": text[some], "shingle": found.shingle[at[some]], "rest": rest[some], "whole": whole[some],
            "short": rest[some] >= (2 * least / (1 + least) - ROUNDING) * whole[some]}


def candidate_pairs(texts: DataFrame, least: float, order: np.ndarray, rarity: np.ndarray | None = None) -> DataFrame:
    """Pairs (a, b), a < b, of different classes among texts (id, class, text) that may be similar.

    No pair with a similarity of ``least`` is missing. ``order`` says how rare each bucket of
    shingles is; ``rarity`` are the weights that count besides equal ones.
    """
    shared = texts.sparkSession.sparkContext.broadcast((order, rarity))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, rarity = shared.value
        for piece in pieces(batches):
            found = shingles(piece.column(2))
            for kind, weight in enumerate([np.ones(len(found.count))] + ([] if rarity is None else [weights(found, rarity)])):
                keys = leading_shingles(found, weight, order, least)
                rows = pa.array(keys["text"])
                yield pa.RecordBatch.from_pydict({
                    "key": mix(keys["shingle"] + np.uint64(kind << 48)).astype(np.int64),
                    "id": piece.column(0).take(rows), "class": piece.column(1).take(rows),
                    **{name: keys[name] for name in ("rest", "whole", "short")}})

    rows = stored(texts.select("id", "class", "text").transform(
        map_batches, read, "key long, id long, class long, rest double, whole double, short boolean"), "leading")
    # Texts of a key's largest class need no comparison with each other, only the others with all.
    keys = stored(rows.groupBy("key", "class").agg(F.count(F.lit(1)).alias("n")).groupBy("key")
                  .agg(F.max_by("class", F.struct("n", "class")).alias("main"), F.count(F.lit(1)).alias("classes"))
                  .filter("classes > 1").select("key", "main"), "shared-keys")
    rows = stored(rows.join(keys, "key"), "shared")
    a, b = rows.filter("class != main").alias("a"), rows.alias("b")
    overlap = least / (1 + least) - ROUNDING
    return (a.join(b, F.expr(f"""a.key = b.key and a.class != b.class
                and least(a.whole, b.whole) >= {least - ROUNDING} * greatest(a.whole, b.whole)
                and least(a.rest, b.rest) >= {overlap} * (a.whole + b.whole)
                and ((a.short and a.whole <= b.whole) or (b.short and b.whole <= a.whole))"""))
            .select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct())
