"""Tables written as numbered versions, ``<root>/v=<n>``: a new one never touches what readers use."""

from __future__ import annotations

from pyspark.sql import SparkSession


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:012d}"


def versions(spark: SparkSession, root: str, marker: str | None = "_SUCCESS") -> list[int]:
    """The versions under ``root`` that hold the file ``marker``, which is written last (None: all)."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folder = path(root)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    found = [status.getPath() for status in fs.listStatus(folder) if status.getPath().getName().startswith("v=")]
    return sorted(int(p.getName()[2:]) for p in found if marker is None or fs.exists(path(p, marker)))


def drop_version(spark: SparkSession, root: str, version: int) -> None:
    """Delete a version that the caller has written in this run and that nobody reads any more."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(version_path(root, version))
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
