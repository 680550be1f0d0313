"""Sums of large arrays over all tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardiolens.llm.storage import map_batches


def summed(blocks: DataFrame, dtype: type) -> DataFrame:
    """Add up arrays (block, values binary) by block, streaming, so only sums are held."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = np.frombuffer(values, dtype)
                total[block] = total[block] + own if block in total else own
        yield pa.RecordBatch.from_pydict({"block": pa.array(total, pa.int32()),
                                          "values": pa.array([x.tobytes() for x in total.values()], pa.binary())})

    return blocks.repartition("block").transform(map_batches, add, "block int, values binary")
