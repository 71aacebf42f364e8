"""Paths, scratch space and small file-system helpers.

Work areas live under the session's checkpoint directory (``spark.checkpoint.dir``), which on a
cluster names shared storage that every executor can reach. File-system calls go through the
Hadoop ``FileSystem`` of the session so they work on HDFS and object stores alike.
"""

from __future__ import annotations

import uuid

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

#: Names of the tables one staged drop folder holds.
STAGED_ENTITIES = ("patients", "encounters", "conditions", "medications", "claims_transactions")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint directory), else from
    ``spark.sql.streaming.checkpointLocation``, else a folder under the warehouse directory; all
    three name storage that every executor of the session can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        root = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_ingestflow"
    return root.rstrip("/")


def workspace(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job's tables and checkpoints."""
    return f"{checkpoint_root(spark)}/ingestflow/{label}-{uuid.uuid4().hex[:12]}"


def storage_of(root: str) -> tuple[FileSystem, str]:
    """The file system of a folder given by path or URI (local, HDFS, object store), and its path there."""
    system, base = FileSystem.from_uri(root or "/")
    return system, base.rstrip("/")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def make_dir(spark: SparkSession, path: str) -> None:
    """Create a folder unless it exists."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created earlier in the same job (recursive)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (markers, events) through the Hadoop file system."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def move(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a folder; the parent of ``dst`` is created when missing."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"cannot move {src} to {dst}")


def publish(spark: SparkSession, hidden: str, path: str, time_ms: int | None = None) -> None:
    """Give a finished file its name, and its modification time where the file system keeps one."""
    fs, source = _fs(spark, hidden)
    if time_ms is not None:
        fs.setTimes(source, time_ms, -1)
    _, target = _fs(spark, path)
    if not fs.rename(source, target):
        raise OSError(f"cannot rename {hidden} to {path}")
