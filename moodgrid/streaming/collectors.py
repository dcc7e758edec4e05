"""Streaming collectors that archive landed posts as text lines, one file set per micro-batch.

* keyword collector: English travel posts, their text flattened to one line;
* country collector: English travel posts with a place, as ``ISO3||epoch_ms||text``;
* geo collector: English posts located in the Europe box, as ``lat,lon,epoch_ms,text``.

Each writes with a checkpointed text sink, so a stopped collector restarts
where it left off without writing a line twice; repeated deliveries are kept,
as de-duplication happens when the archives are parsed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgrid.functions.geo import approx_location
from moodgrid.functions.lexicons import DEFAULT_LANGUAGES, EUROPE_BOX, TRAVEL_PHRASES, Box
from moodgrid.functions.text import flatten_text
from moodgrid.operators.posts import attach_iso3
from moodgrid.session import work_path
from moodgrid.sources.archives import format_country_line, format_geo_line
from moodgrid.sources.tables import country_codes
from moodgrid.streaming.feeds import landed_posts_stream, post_filter, run_stream, stream_paths


def keyword_lines(posts: DataFrame, phrases: Sequence[str] = TRAVEL_PHRASES, languages: Sequence[str] = DEFAULT_LANGUAGES) -> DataFrame:
    """Batch or stream: flattened text of posts in ``languages`` matching a travel phrase."""
    kept = posts.where(post_filter(phrases=phrases, languages=languages))
    return kept.select(flatten_text("text").alias("line"))


def country_lines(posts: DataFrame, codes: DataFrame, phrases: Sequence[str] = TRAVEL_PHRASES, languages: Sequence[str] = DEFAULT_LANGUAGES) -> DataFrame:
    """Batch or stream: ``ISO3||epoch_ms||text`` for matching posts with a place ('' for unknown codes)."""
    kept = posts.where(F.col("place").isNotNull()).where(post_filter(phrases=phrases, languages=languages))
    kept = attach_iso3(kept.withColumn("place_code", F.col("place.country_code")), codes, "place_code", "iso3")
    return kept.select(format_country_line(F.col("iso3"), F.col("created_at_ms"), flatten_text("text")).alias("line"))


def geo_lines(posts: DataFrame, box: Box = EUROPE_BOX, languages: Sequence[str] = DEFAULT_LANGUAGES) -> DataFrame:
    """Batch or stream: ``lat,lon,epoch_ms,text`` for posts in ``languages`` located in the box."""
    kept = posts.where(post_filter(languages=languages, box=box)).withColumn("_loc", approx_location("geo", "place"))
    kept = kept.where(F.col("_loc").isNotNull())
    line = format_geo_line(F.col("_loc.lat"), F.col("_loc.lon"), F.col("created_at_ms"), flatten_text("text", with_commas=True))
    return kept.select(line.alias("line"))


KEYWORD_POSTS, COUNTRY_POSTS, GEO_POSTS = "keyword_posts", "country_posts", "geo_posts"


def archive_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """The folder that a collector writes its text files to."""
    return stream_paths(work_path(spark, "streams", name, data_dir, per_run=False))[0]


def _archive(spark: SparkSession, name: str, data_dir: str, lines: DataFrame, timeout_s: float | None) -> DataFrame:
    output, checkpoint = stream_paths(work_path(spark, "streams", name, data_dir, per_run=False))
    run_stream(lines.writeStream.format("text").option("path", output), checkpoint, timeout_s)
    return spark.read.text(output).withColumnRenamed("value", "line")


def collect_keyword_posts(spark: SparkSession, data_dir: str, timeout_s: float | None = None) -> DataFrame:
    """Stream English travel posts into the text archive and return the archived lines."""
    return _archive(spark, KEYWORD_POSTS, data_dir, keyword_lines(landed_posts_stream(spark, data_dir)), timeout_s)


def collect_country_posts(spark: SparkSession, data_dir: str, timeout_s: float | None = None) -> DataFrame:
    """Stream English travel posts with a place into the country archive and return its lines."""
    lines = country_lines(landed_posts_stream(spark, data_dir), country_codes(spark, data_dir))
    return _archive(spark, COUNTRY_POSTS, data_dir, lines, timeout_s)


def collect_geo_posts(spark: SparkSession, data_dir: str, timeout_s: float | None = None) -> DataFrame:
    """Stream English posts located in the Europe box into the geo archive and return its lines."""
    return _archive(spark, GEO_POSTS, data_dir, geo_lines(landed_posts_stream(spark, data_dir)), timeout_s)
