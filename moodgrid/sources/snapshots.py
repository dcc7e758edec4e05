"""Numbered snapshots of a small table: the newest complete one is the table."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def snapshot_path(folder: str, number: int) -> str:
    return os.path.join(folder, f"epoch={number:012d}")


def newest_snapshot(spark: SparkSession, folder: str) -> int | None:
    """The number of the newest complete snapshot in a folder, or None; only the folder is listed, no file is read."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    path = hadoop.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return None
    numbered = [s.getPath() for s in files.listStatus(path) if s.getPath().getName().startswith("epoch=")]
    complete = [p for p in numbered if files.exists(hadoop.Path(p, "_SUCCESS"))]
    return max((int(p.getName().partition("=")[2]) for p in complete), default=None)
