"""Post feeds as streaming DataFrames, their filters, and a runner for sinks.

A feed is the landing folder of posts read with Structured Streaming and the
explicit post schema; every filter is a plain column expression, so the same
code filters a batch DataFrame and gives identical rows.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moodgrid.functions.geo import post_in_box
from moodgrid.functions.lexicons import Box
from moodgrid.functions.text import keyword_tokens, matches_any_phrase
from moodgrid.operators.split import unit_hash
from moodgrid.sources.tables import POSTS_SCHEMA

log = logging.getLogger("moodgrid")

SAMPLE_SEED = 7


def read_post_stream(
    spark: SparkSession,
    source_dir: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Landed posts under ``source_dir`` (files matching ``file_glob``) as a stream.

    Parquet or JSON lines; either way the explicit post schema is applied, so
    a malformed or partial file cannot change the stream's schema.
    """
    reader = spark.readStream.schema(POSTS_SCHEMA).format(file_format).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source_dir)


def landed_posts_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed post table of ``data_dir`` read as a stream, be it one file or a folder of part files."""
    # A stream accepts a single file only through a pattern, and a pattern matches a folder just as well.
    return read_post_stream(spark, f"{data_dir.rstrip('/')}/post_stream.parque[t]", "*.parquet", max_files_per_trigger)


def post_filter(
    phrases: Sequence[str] | None = None,
    languages: Sequence[str] | None = None,
    box: Box | None = None,
) -> Column:
    """Conjunction of the given filters; an absent filter keeps everything.

    Phrases match when all their words are tokens of the lowercased text;
    languages compare the tag exactly (null fails); the box keeps posts whose
    point is inside it or, without a point, whose place overlaps it.
    """
    cond = F.lit(True)
    if phrases is not None:
        cond = cond & matches_any_phrase(keyword_tokens("text"), phrases)
    if languages is not None:
        cond = cond & F.coalesce(F.col("lang").isin(*languages), F.lit(False))
    if box is not None:
        cond = cond & post_in_box("geo", "place", box)
    return cond


def sample_filter(rate: float, seed: int = SAMPLE_SEED) -> Column:
    """Keep a fixed share of posts chosen by a hash of post_id: every delivery of a post agrees."""
    if not 0 < rate <= 1:
        raise ValueError("rate must be in (0, 1]")
    return unit_hash(["post_id"], seed) < F.lit(float(rate))


def union_feeds(feeds: Sequence[DataFrame]) -> DataFrame:
    """Bag union of feeds with the same schema, tagging each row with its feed index."""
    tagged = [f.withColumn("feed", F.lit(k)) for k, f in enumerate(feeds)]
    out = tagged[0]
    for t in tagged[1:]:
        out = out.unionByName(t)
    return out


def run_stream(
    writer: DataStreamWriter,
    checkpoint: str,
    timeout_s: float | None = None,
    available_now: bool = True,
    interval: str = "5 minutes",
) -> StreamingQuery:
    """Start a checkpointed query and wait for it.

    With ``available_now`` the query processes what has landed and stops by
    itself; otherwise it takes a micro-batch every ``interval`` until ``timeout_s``
    and is then stopped. A
    restarted query resumes from the checkpoint, so committed rows are never
    written twice.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    query = writer.start()
    finished = query.awaitTermination(timeout_s) if timeout_s is not None else query.awaitTermination()
    if finished is False and query.isActive:
        log.info("stopping stream %s after %s s", query.name, timeout_s)
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


# Version of the streaming queries' logic. A checkpoint only fits the query
# that wrote it (stateful operators keep their state schema in it), so a change
# to a query's logic bumps this and the query starts a new checkpoint.
STREAM_LOGIC_VERSION = "v5"


def stream_paths(root: str) -> tuple[str, str]:
    """(output folder, checkpoint folder) under a job's work folder, for this logic version."""
    base = os.path.join(root, STREAM_LOGIC_VERSION)
    return os.path.join(base, "output"), os.path.join(base, "checkpoint")
