"""Session helpers: a configured SparkSession and the shared work folder of a run."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_RUN_DIRS: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "cardiolens", extra: dict | None = None) -> SparkSession:
    """Return a session tuned for these jobs: UTC, adaptive execution, no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    folder). Only a local-mode session without one gets a fresh folder of its own,
    because on a cluster a machine-local folder would not be shared by executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="cardiolens-ckpt-")
    sc.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A folder of this session's run under the shared checkpoint root.

    Each session gets its own uniquely named folder, so tables and models written here
    never overwrite anything this run did not create.
    """
    key = spark.sparkContext.applicationId
    if key not in _RUN_DIRS:
        root = checkpoint_root(spark)
        _RUN_DIRS[key] = _join(root, f"cardiolens-run-{uuid.uuid4().hex[:12]}")
    return _join(_RUN_DIRS[key], *parts)


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for tables and stream checkpoints that later sessions go on with.

    It lies under the setting ``spark.cardiolens.output.dir``, a folder that all machines
    share. Where that is unset, outputs last for this session's run only.
    """
    root = spark.conf.get("spark.cardiolens.output.dir", None)
    return _join(root, *parts) if root else run_dir(spark, *parts)


def folder_tag(folder: str) -> str:
    """A short stable tag of an input folder, so outputs of different inputs never mix."""
    import hashlib

    return hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:10]


def _join(base: str, *parts: str) -> str:
    path = base.rstrip("/")
    for part in parts:
        path = f"{path}/{part.strip('/')}"
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, through its Hadoop file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def make_folder(spark: SparkSession, path: str) -> None:
    """Make a folder unless it exists."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that appears whole: write a sibling, then rename it.

    The target must not exist yet; nothing is ever overwritten or deleted.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, target):
        raise OSError(f"could not publish {path}")


def list_names(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Names of the files in ``folder`` starting with ``prefix`` (empty if it is absent)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)
            if st.getPath().getName().startswith(prefix) and not st.getPath().getName().endswith(".tmp")]


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file through the Hadoop file system, or None when it is absent."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
