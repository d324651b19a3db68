"""Tables replaced as a whole by writing a new version.

Each write goes to a new ``version=<n>`` folder under the table root; a
version counts once Spark's commit has written its ``_SUCCESS`` marker.
Readers take the newest committed version, so a failed or half-written
version is never read and a rerun simply commits the next one.  Paths go
through the Hadoop FileSystem API, so the same code works on any file system
the cluster mounts.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^version=(\d+)$")


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def subfolders(spark: SparkSession, root: str) -> set[str]:
    """Names of the folders directly below ``root``; none if it does not exist."""
    fs, path, _ = _fs(spark, root)
    if not fs.exists(path):
        return set()
    return {status.getPath().getName() for status in fs.listStatus(path) if status.isDirectory()}


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder; callers pass only folders that they wrote themselves."""
    fs, path, _ = _fs(spark, folder)
    fs.delete(path, True)


def _versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of all versions, committed or not, newest first."""
    found = [_VERSION.match(name) for name in subfolders(spark, root)]
    return sorted((int(m.group(1)) for m in found if m), reverse=True)


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed version, or None when there is none."""
    for version in _versions(spark, root):
        folder = f"{root.rstrip('/')}/version={version:06d}"
        fs, marker, _ = _fs(spark, f"{folder}/_SUCCESS")
        if fs.exists(marker):
            return folder
    return None


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version of the table at ``root``; returns its folder."""
    spark = df.sparkSession
    nxt = max(_versions(spark, root), default=0) + 1
    target = f"{root.rstrip('/')}/version={nxt:06d}"
    df.write.mode("errorifexists").parquet(target)
    return target


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    path = current_version(spark, root)
    return spark.read.parquet(path) if path else None
