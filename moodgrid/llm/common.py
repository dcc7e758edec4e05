"""Shared pieces of the corpus operators: readers, hold-out folds and Arrow text mapping."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from moodgrid.sources.tables import read_table

# Texts handled at once inside a task; bounds the decoded strings a worker holds.
CHUNK_ROWS = 256

# An operator's per-chunk function: texts in, one tuple of output values per text out.
TextFunction = Callable[[list], list]


# What operators keep in a worker from task to task, by the module that made it.
_KEPT: list[tuple[str, Callable]] = []


def kept_in_worker(build: Callable) -> Callable:
    """Keep what ``build`` returned last, until the worker runs another operator's tasks."""
    cached = lru_cache(maxsize=1)(build)
    free_after(build.__module__, cached)
    return cached


def free_after(module: str, cached: Callable) -> None:
    """Let workers free what a cached function holds once they run tasks of another operator than ``module``."""
    _KEPT.append((module, cached))


def free_others(module: str) -> None:
    """Let go of what other operators kept in this worker; Spark uses workers again for later stages."""
    for owner, cached in _KEPT:
        if owner != module and cached.cache_info().currsize:
            cached.cache_clear()
            gc.collect()


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def in_fold(id_column: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the id's text falls into one fold; rows without an id are in none."""
    return F.coalesce(F.crc32(id_column.cast("string")) % folds == fold, F.lit(False))


def hashed_below(key: Column, share: float) -> Column:
    """A fixed share of rows chosen by a hash of the key, the same in every run."""
    return F.pmod(F.xxhash64(key), F.lit(1_000_000)) < F.lit(int(share * 1_000_000))


def map_texts(
    df: DataFrame,
    carry: Sequence[str],
    text: str,
    outputs: str,
    make: Callable[[], TextFunction],
) -> DataFrame:
    """One output row per input row: the carried columns, then what ``make()`` returns for its text.

    ``outputs`` is a DDL column list. ``make`` runs once per task and returns a
    function from a list of texts (str or None) to a list of tuples. Only the
    carried columns and the text reach Python, so other columns may have any name.
    A text that is carried is sent once.
    """
    carried = text in carry and df.schema[text].dataType == StringType()
    text_at = list(carry).index(text) if carried else len(carry)
    sent = [F.col(c).alias(f"c{i}") for i, c in enumerate(carry)]
    source = df.select(*sent, *([] if carried else [F.col(text).cast("string").alias("text")]))
    spark = df.sparkSession
    kinds = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in carry)
    result = spark.createDataFrame([], f"{kinds}, {outputs}" if carry else outputs).schema
    names = result.names[len(carry) :]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        free_others(make.__module__)
        kinds = [to_arrow_type(result[n].dataType) for n in names]
        function = make()
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_ROWS):
                part = batch.slice(start, CHUNK_ROWS)
                rows = function(part.column(text_at).to_pylist())
                values = list(zip(*rows, strict=True)) or [()] * len(names)
                made = [pa.array(list(v), type=t) for v, t in zip(values, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(carry)], *made], names=result.names)

    return source.mapInArrow(run, result)
