"""Parquet tables: plain reads, atomic snapshots and keyed latest-version upserts."""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardiolens.session import list_names, make_folder, read_text, write_text

POINTER_PREFIX = "_snapshot_pointer-"
#: Folders of a table that takes up only new keys.
KEY_FOLDERS = 256


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_back(df: DataFrame, path: str) -> DataFrame:
    """Read what was written from ``df``, also when it had no rows and left no data file."""
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_snapshot(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write a new snapshot of a table and switch readers to it atomically.

    The rows go to a fresh ``snapshot-<id>`` folder; only after that write commits is a
    new pointer file published (written aside, then renamed into place). Pointer names
    sort by creation time and readers follow the newest, so a reader sees either the
    previous or the new snapshot, never a half-written one, and nothing is deleted.
    """
    snapshot = _write_part(df, table_dir, partition_by)
    publish(df.sparkSession, table_dir, [snapshot])
    return snapshot


def _write_part(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    part = f"{table_dir.rstrip('/')}/snapshot-{uuid.uuid4().hex[:16]}"
    df.write.mode("errorifexists").partitionBy(*(partition_by or [])).parquet(part)
    return part


def publish(spark: SparkSession, table_dir: str, parts: list[str]) -> None:
    """Make these folders the content of the table, in one step."""
    name = f"{POINTER_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    write_text(spark, f"{table_dir.rstrip('/')}/{name}", "\n".join(parts))


def published(spark: SparkSession, table_dir: str) -> list[str]:
    """The folders that the newest pointer names."""
    table_dir = table_dir.rstrip("/")
    pointers = sorted(list_names(spark, table_dir, POINTER_PREFIX))
    return read_text(spark, f"{table_dir}/{pointers[-1]}").split("\n") if pointers else []


def has_parts(spark: SparkSession, table_dir: str) -> bool:
    """Whether a table of this kind was written before."""
    return bool(published(spark, table_dir))


def content_tag(spark: SparkSession, path: str) -> str:
    """Changes whenever files of a table are added, replaced or removed."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(hpath, True)
    files = []
    while found.hasNext():
        status = found.next()
        files.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(files)).encode()).hexdigest()


def read_snapshot(spark: SparkSession, table_dir: str, schema: StructType | None = None) -> DataFrame | None:
    """Read the current snapshot of a table written by :func:`write_snapshot` or :func:`write_split`.

    ``schema`` is needed only where the table may hold no rows at all.
    """
    parts = published(spark, table_dir)
    return (spark.read.schema(schema) if schema else spark.read).parquet(*parts) if parts else None


def write_split(df: DataFrame, column: str, tables: dict[str, str]) -> str:
    """Write rows once and show those of each value of ``column`` as a table of its own.

    ``tables`` names the table folder of each value. The path of all rows together is returned.
    """
    spark = df.sparkSession
    snapshot = _write_part(df, next(iter(tables.values())), [column])
    for value, table_dir in tables.items():
        own = f"{snapshot}/{column}={value}"
        make_folder(spark, own)
        publish(spark, table_dir, [own])
    return snapshot


def latest_by_key(df: DataFrame, key, order: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value.

    Written as one aggregate of ``max_by(struct(*), order)``, which Spark computes
    map-side first, so a key holding a third of all rows is reduced inside every input
    partition before the shuffle instead of landing whole in one task (as a window
    would). Rows tied on (key, order) must be copies, so the choice is unique.
    """
    cols = df.columns
    keys = [key] if isinstance(key, str) else list(key)
    packed = F.struct(*[F.col(f"`{c}`") for c in cols])
    return (df.groupBy(*keys)
            .agg(F.max_by(packed, F.col(f"`{order}`")).alias("_latest"))
            .select([F.col("_latest").getField(c).alias(c) for c in cols]))


def upsert_latest(df: DataFrame, table_dir: str, key, order: str, compact_after: int = 32) -> None:
    """Merge rows into a table that shows exactly the latest version of each key.

    A merge only adds the latest of the new rows, as a folder of its own, so its cost
    follows the batch and not the table; :func:`read_latest_table` picks the latest version
    over all folders. Once there are ``compact_after`` of them, they are rewritten as one.
    Each change becomes visible by a new pointer file and nothing is replaced or deleted:
    a merge that stops half-way leaves the table as it was. An older version never hides a
    newer one, and applying the same rows again changes nothing, so a retried batch is
    harmless. One writer at a time may merge into a table.
    """
    spark = df.sparkSession
    parts = [*published(spark, table_dir), _write_part(latest_by_key(df, key, order), table_dir)]
    publish(spark, table_dir, parts)
    if len(parts) >= compact_after:
        write_snapshot(read_latest_table(spark, table_dir, key, order, df.schema), table_dir)


def read_latest_table(spark: SparkSession, table_dir: str, key, order: str,
                      schema: StructType | str | None = None) -> DataFrame:
    """The latest version of each key of a table written by :func:`upsert_latest`.

    ``schema`` is needed only where the table may hold no rows at all.
    """
    parts = published(spark, table_dir)
    reader = spark.read.schema(schema) if schema else spark.read
    rows = reader.parquet(*parts)
    return rows if len(parts) == 1 else latest_by_key(rows, key, order)


def append_new_keys(df: DataFrame, table_dir: str, keys: list[str], unique: bool = False) -> None:
    """Append only rows whose key is not yet in the table, so re-running adds no copies.

    The table is split into ``KEY_FOLDERS`` folders by the hash of the first key column, and only
    the folders that the new rows belong to are read. Readers select the columns they want, as
    ``key_folder`` is one more. ``unique`` declares the rows already unique per key, which skips
    their own dedupe.
    """
    spark = df.sparkSession
    fresh = (df if unique else df.dropDuplicates(keys)).withColumn("key_folder", F.pmod(F.xxhash64(keys[0]), F.lit(KEY_FOLDERS)).cast("int"))
    if has_data(spark, table_dir):
        fresh = fresh.join(known_keys(fresh, table_dir, keys), on=keys, how="left_anti")
        staging = f"{table_dir.rstrip('/')}_staging/{uuid.uuid4().hex[:16]}"
        fresh.write.mode("errorifexists").parquet(staging)
        if has_data(spark, staging):
            _append_to_folders(read_back(fresh, staging), table_dir)
        delete_own(spark, staging)
    else:
        _append_to_folders(fresh, table_dir)


def known_keys(fresh: DataFrame, table_dir: str, keys: list[str]) -> DataFrame:
    """Keys of the table in the folders that the new rows belong to."""
    touched = [r["key_folder"] for r in fresh.select("key_folder").distinct().collect()]
    return fresh.sparkSession.read.parquet(table_dir).filter(F.col("key_folder").isin(touched)).select(*keys)


def _append_to_folders(df: DataFrame, table_dir: str) -> None:
    # Few files for each folder, and several for one with many rows.
    df.hint("rebalance", F.col("key_folder")).write.mode("append").partitionBy("key_folder").parquet(table_dir)


def has_data(spark: SparkSession, table_dir: str) -> bool:
    """Whether a table folder holds data files (at any partition depth)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if name.endswith(".parquet") and not name.startswith((".", "_")):
            return True
    return False


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this run created."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)
