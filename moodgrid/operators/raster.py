"""Per-cell polarity of the map raster.

The map folds the points of a cell in file order as ``v = (v + p) / 2`` from
``v = 0``. Unrolled, the i-th of n points carries weight ``0.5 ** (n - i + 1)``,
so the fold is a weighted sum once each point knows how many points of its
cell come after it. Computing that rank in one window per cell would sort a
whole hot cell in one task; instead points are first folded per (cell, file),
which is bounded by the size of one file, and the per-file results are then
combined per cell: a file's partial value is scaled by ``0.5 ** (points in
later files)``. Both steps are exact restatements of the fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fold_polarity(points: DataFrame, keys: list[str], value: str = "polarity", file_col: str = "file", order_col: str = "line_no") -> DataFrame:
    """Fold ``value`` per ``keys`` in (file, order) order; also count and plain mean.

    Returns keys + polarity (the fold), points and mean_polarity.
    """
    within_file = Window.partitionBy(*keys, file_col).orderBy(F.col(order_col).desc())
    ranked = points.withColumn("_r", F.row_number().over(within_file))
    per_file = ranked.groupBy(*keys, file_col).agg(
        F.sum(F.col(value) * F.pow(F.lit(0.5), F.col("_r"))).alias("_v"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col(value)).alias("_s"),
    )
    later_files = (
        Window.partitionBy(*keys)
        .orderBy(F.col(file_col).desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    per_file = per_file.withColumn("_after", F.coalesce(F.sum("_n").over(later_files), F.lit(0)))
    return per_file.groupBy(*keys).agg(
        F.sum(F.col("_v") * F.pow(F.lit(0.5), F.col("_after"))).alias("polarity"),
        F.sum("_n").alias("points"),
        (F.sum("_s") / F.sum("_n")).alias("mean_polarity"),
    )
