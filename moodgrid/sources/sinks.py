"""Writers for prepared tables and headerless CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet table at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace a headerless CSV export; one part file only when asked for.

    A single file funnels every row through one task, so it is meant for small
    exports only.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", "false").csv(path)
