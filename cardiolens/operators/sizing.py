"""Size checks before broadcasting a small side of a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.session import checkpoint_root

DEFAULT_MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast a small derived table only once its size is proven.

    The table (typically statistics per group) is materialised once with a reliable
    checkpoint into the shared checkpoint folder, which also cuts its lineage, and
    counted. Within ``max_rows`` it is marked for broadcast; above that it is returned
    as is and Spark plans a shuffle join, with adaptive skew handling.
    """
    checkpoint_root(df.sparkSession)
    frozen = df.checkpoint(eager=True)
    n = frozen.limit(max_rows + 1).count()
    return F.broadcast(frozen) if n <= max_rows else frozen


def bounded_collect(df: DataFrame, max_rows: int = 10_000, what: str = "values") -> list:
    """Collect a small table to the driver, refusing one that is not small."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"more than {max_rows} {what}; refusing to collect them")
    return rows
