"""Folder listings through the Hadoop file system of the session, so any shared store works."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def latest_batch_dir(spark: SparkSession, path: str, prefix: str = "batch_id=") -> str | None:
    """The ``batch_id=N`` sub-folder with the largest N that holds a completed write."""
    ids = sorted(int(n[len(prefix):]) for n in child_dirs(spark, path) if n.startswith(prefix))
    for i in reversed(ids):
        candidate = f"{path}/{prefix}{i}"
        if exists(spark, f"{candidate}/_SUCCESS"):
            return candidate
    return None
