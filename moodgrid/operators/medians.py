"""Exact medians per group, however large a group is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def grouped_median(df: DataFrame, keys: Sequence[str], value: str, bucket_width: int) -> DataFrame:
    """``keys`` and ``median`` (double): the middle ``value`` of each group, or the mean of the middle two.

    ``value`` is a whole number; nulls are left out. Equal values are counted before
    they are shuffled. Counts per bucket of ``bucket_width`` values show which bucket
    holds the middle, and only its values are put in order, so no task ever sorts
    more than the buckets of a group or the values of a bucket.
    """
    keys = list(keys)
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_bucket", F.floor(F.col("_value") / bucket_width))
    upto = Window.partitionBy(*keys).orderBy("_bucket")
    whole = Window.partitionBy(*keys)
    buckets = counts.groupBy(*keys, "_bucket").agg(F.sum("_n").alias("_rows")).withColumns(
        {"_before": F.sum("_rows").over(upto) - F.col("_rows"), "_all": F.sum("_rows").over(whole)}
    )
    # Ranks of the middle values, equal for an odd number of rows.
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    buckets = buckets.withColumns({"_low": low, "_high": high}).where((F.col("_before") < F.col("_high")) & (F.col("_before") + F.col("_rows") >= F.col("_low")))
    same_bucket = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in [*keys, "_bucket"]]
    middle = counts.alias("a").join(buckets.alias("b"), same_bucket).select(*[F.col(f"a.{k}").alias(k) for k in [*keys, "_bucket"]], "_value", "_n", "_before", "_low", "_high")
    last = F.col("_before") + F.sum("_n").over(Window.partitionBy(*keys, "_bucket").orderBy("_value"))
    ranked = middle.withColumn("_last", last)
    holds = [((F.col("_last") - F.col("_n") < rank) & (F.col("_last") >= rank)).cast("int") for rank in (F.col("_low"), F.col("_high"))]
    return ranked.groupBy(*keys).agg((F.sum(F.col("_value") * (holds[0] + holds[1])) / 2).alias("median"))
