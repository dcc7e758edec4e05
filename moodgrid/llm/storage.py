"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from moodgrid.session import work_root

# Whether Spark deletes a query's shuffle files when the query ends.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Rows that Spark and a Python worker hand each other at once. Both hold them in memory, and texts can be long.
ROWS_AT_ONCE = 1_000


def shared_path(df_or_session, name: str) -> str:
    """A new folder name under the shared work folder; each call gives another."""
    spark = getattr(df_or_session, "sparkSession", df_or_session)
    return f"{work_root(spark).rstrip('/')}/llm/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows read back from a Parquet table, so that later steps neither recompute nor change them.

    Nothing reads the write's shuffle files again, so executors may free their disks at once.
    """
    path, conf = shared_path(df, name), df.sparkSession.conf
    before = {SHUFFLE_CLEANUP_CONF: conf.get(SHUFFLE_CLEANUP_CONF, "false"), ARROW_ROWS_CONF: conf.get(ARROW_ROWS_CONF)}
    rows = int(before[ARROW_ROWS_CONF])
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    conf.set(ARROW_ROWS_CONF, str(min(rows, ROWS_AT_ONCE) if rows > 0 else ROWS_AT_ONCE))
    try:
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            conf.set(key, value)
    return df.sparkSession.read.schema(df.schema).parquet(path)
