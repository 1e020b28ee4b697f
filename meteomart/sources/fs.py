"""Small file-system helpers over the Hadoop FileSystem of the session,
so the same code lists local, HDFS or object-store paths."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(sc._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct subdirectories of ``path`` (empty if missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of all files and folders directly under ``path`` (empty if missing)."""
    fs, p = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and fs.getFileStatus(p).isDirectory()


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def remove_dir(spark: SparkSession, path: str) -> None:
    """Removes a folder that the caller made in this run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
