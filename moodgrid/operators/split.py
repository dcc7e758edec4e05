"""Repeatable train/test assignment.

A row's side is decided by a 64-bit hash of chosen columns and a seed, so the
split is the same on every run and under any partitioning, needs no shuffle and
works on streams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SEED = 42
DEFAULT_TEST_SHARE = 0.1


def unit_hash(cols: Sequence[str | Column], seed: int = DEFAULT_SEED) -> Column:
    """A uniform value in [0, 1) that depends only on the columns' values and the seed."""
    exprs = [F.col(c) if isinstance(c, str) else c for c in cols]
    h = F.xxhash64(F.lit(seed), *exprs)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def assign_split(
    df: DataFrame,
    cols: Sequence[str | Column],
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
    out_col: str = "split",
) -> DataFrame:
    """Add ``out_col`` = 'test' for about ``test_share`` of rows, else 'train'."""
    return df.withColumn(out_col, F.when(unit_hash(cols, seed) < test_share, F.lit("test")).otherwise(F.lit("train")))


def split_frames(df: DataFrame, cols: Sequence[str | Column], test_share: float = DEFAULT_TEST_SHARE, seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """(train, test): disjoint and together every row."""
    u = unit_hash(cols, seed)
    return df.where(u >= test_share), df.where(u < test_share)
