"""Folders that hold one complete version of a small table each."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def written_versions(spark: SparkSession, table_dir: str) -> list[tuple[int, str]]:
    """Number and path of every version whose writing ended, oldest first."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_dir}/*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    folders = [status.getPath().getParent() for status in found or []]
    return sorted((int(folder.getName().split("-")[0]), folder.toString()) for folder in folders)


def new_version_path(table_dir: str, number: int) -> str:
    """A folder of its own for a version, so that a failed attempt is never overwritten."""
    return f"{table_dir}/{number:012d}-{uuid.uuid4().hex}"
