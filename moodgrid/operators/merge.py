"""Upsert post deliveries into a table keyed by post id.

The table keeps, per post, the earliest delivery and a map from batch id to the
number of deliveries that batch brought. Merging a batch replaces that batch's
entry, so merging the same batch again changes nothing, and because the
earliest delivery and a sum over distinct batches do not depend on order,
batches can be merged in any order.

Posts are spread over buckets by a hash of their id. A merge reads and rewrites
only the buckets that its batch has posts in, into a folder of its own, and then
writes a small list of where each bucket's newest files are. Readers follow the
newest list, so they never see half a merge. Only one writer may merge into a
table at a time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgrid.operators.posts import delivery_order
from moodgrid.sources.snapshots import newest_snapshot, snapshot_path

# For new tables; a table keeps the number it began with. Choose it so that a bucket's files have a few hundred MB.
DEFAULT_BUCKETS = 64

BUCKET_LIST_SCHEMA = "bucket int, version int, buckets int, batch_id string"


def _bucket_list(spark: SparkSession, table_path: str) -> tuple[int, dict[int, int], int | None]:
    """The newest version, each bucket's own version, and the number of buckets (None for a new table)."""
    lists = os.path.join(table_path, "lists")
    version = newest_snapshot(spark, lists)
    if version is None:
        return 0, {}, None
    rows = spark.read.schema(BUCKET_LIST_SCHEMA).parquet(snapshot_path(lists, version)).collect()
    return version, {r.bucket: r.version for r in rows}, rows[0].buckets if rows else None


def _read_buckets(spark: SparkSession, table_path: str, versions: dict[int, int]) -> DataFrame:
    return spark.read.parquet(*[os.path.join(table_path, "data", f"v{v:08d}", f"bucket={b}") for b, v in sorted(versions.items())])


def read_keyed_table(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The newest version of a keyed posts table, or None when nothing was merged yet."""
    _, versions, _ = _bucket_list(spark, table_path)
    return _read_buckets(spark, table_path, versions) if versions else None


def merge_batch(
    spark: SparkSession,
    table_path: str,
    batch: DataFrame,
    batch_id: str,
    key: str = "post_id",
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Merge one batch of deliveries and return the new table version.

    The result has one row per key with the columns of its earliest delivery,
    ``batches`` (batch id -> deliveries) and ``deliveries`` (their sum). Deliveries
    are ordered as in every other job that reads texts, so batches may come in any order.
    """
    version, versions, known = _bucket_list(spark, table_path)
    cols = [c for c in batch.columns if c != key]
    order = delivery_order(by_text=True)
    bucket = F.pmod(F.xxhash64(key), F.lit(known or buckets)).cast("int")
    both = batch.groupBy(key).agg(
        F.min_by(F.struct(*cols), order).alias("_first"),
        F.create_map(F.lit(batch_id), F.count(F.lit(1))).alias("batches"),
    )
    touched = {r[0] for r in batch.select(bucket.alias("bucket")).distinct().collect()}
    if old := {b: v for b, v in versions.items() if b in touched}:
        both = both.unionByName(_read_buckets(spark, table_path, old).select(key, F.struct(*cols).alias("_first"), "batches"))
    first = both.select(key, "_first.*").groupBy(key).agg(F.min_by(F.struct(*cols), order).alias("_first"))
    entries = both.select(key, F.explode("batches").alias("batch", "n"))
    per_batch = entries.groupBy(key, "batch").agg(F.max("n").alias("n"))
    counts = per_batch.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct("batch", "n"))).alias("batches"),
        F.sum("n").alias("deliveries"),
    )
    merged = first.join(counts, key).select(key, "_first.*", "batches", "deliveries", bucket.alias("bucket"))

    version += 1
    if touched:
        # Rows of a bucket come together, and large buckets are split over several files.
        merged.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(os.path.join(table_path, "data", f"v{version:08d}"))
    newest = versions | dict.fromkeys(touched, version)
    rows = [(b, v, known or buckets, batch_id) for b, v in sorted(newest.items())]
    spark.createDataFrame(rows, BUCKET_LIST_SCHEMA).coalesce(1).write.mode("overwrite").parquet(snapshot_path(os.path.join(table_path, "lists"), version))
    table = read_keyed_table(spark, table_path)
    return merged.drop("bucket") if table is None else table
