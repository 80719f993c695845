"""What lies directly below a folder, on any file system that Spark can write to."""

from __future__ import annotations

from pyspark.sql import SparkSession


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders below ``path`` whose write has finished, in order; none when ``path`` is missing."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    root = hadoop.Path(path)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(root):
        return []
    found = [entry.getPath().getName() for entry in files.listStatus(root) if entry.isDirectory()]
    return sorted(name for name in found if files.exists(hadoop.Path(f"{path}/{name}/_SUCCESS")))


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of all folders below ``path``; none when ``path`` is missing."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(root):
        return []
    return [entry.getPath().getName() for entry in files.listStatus(root) if entry.isDirectory()]
