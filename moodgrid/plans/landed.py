"""Jobs that go all the way from landed posts to a result, through archives of their own.

The posts are collected by a checkpointed stream, so a job that is stopped halfway
goes on where it was and archives no line twice. The later steps read the archive
back from its path, as they would read any other folder of collected files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgrid.functions.geo import mercator_cell
from moodgrid.functions.time import cycle_text
from moodgrid.operators.split import DEFAULT_SEED, DEFAULT_TEST_SHARE, split_frames
from moodgrid.operators.text_model import score
from moodgrid.plans.corpora import emoticon_texts, geo_posts
from moodgrid.plans.models import HAPPINESS_EXPORT_SCHEMA, emoticon_model, train_text_model
from moodgrid.session import work_path
from moodgrid.sources.sinks import write_csv, write_table
from moodgrid.sources.tables import read_lines
from moodgrid.streaming.collectors import GEO_POSTS, KEYWORD_POSTS, archive_path, collect_geo_posts, collect_keyword_posts


def train_from_archive(spark: SparkSession, lines_path: str, data_dir: str, name: str) -> DataFrame:
    """Build the emoticon corpus from collected text files, then fit, evaluate and save the text model ``name``.

    One row: archived lines, distinct labelled texts, and the metrics of the model.
    """
    lines = read_lines(spark, lines_path)
    corpus_path = work_path(spark, "tables", f"{name}_corpus", data_dir)
    write_table(emoticon_texts(lines), corpus_path)
    corpus = spark.read.parquet(corpus_path)
    train, test = split_frames(corpus, ["raw_text"], DEFAULT_TEST_SHARE, DEFAULT_SEED)
    metrics = train_text_model(spark, name, data_dir, train, test)
    counts = [F.lit(n).cast("bigint").alias(c) for n, c in ((lines.count(), "collected"), (corpus.count(), "corpus_rows"))]
    return metrics.select(*counts, "*")


def train_from_landed_posts(spark: SparkSession, data_dir: str, timeout_s: float | None = None) -> DataFrame:
    """Collect English travel posts, archive their texts, and train the text model on that archive."""
    collect_keyword_posts(spark, data_dir, timeout_s)
    return train_from_archive(spark, archive_path(spark, KEYWORD_POSTS, data_dir), data_dir, "landed_posts")


def happiness_map_from_landed_posts(spark: SparkSession, data_dir: str, timeout_s: float | None = None) -> DataFrame:
    """Collect posts in the Europe box, score them, export the points, and average them per six-hour cycle and map cell."""
    collect_geo_posts(spark, data_dir, timeout_s)
    lines = read_lines(spark, archive_path(spark, GEO_POSTS, data_dir))
    scored = score(emoticon_model(spark, data_dir), geo_posts(lines))
    export = work_path(spark, "exports", "landed_happiness", data_dir)
    write_csv(scored.select("lat", "lon", cycle_text("created_at_ms").alias("cycle"), "polarity"), export)
    y, x = mercator_cell("lat", "lon")
    points = spark.read.schema(HAPPINESS_EXPORT_SCHEMA).csv(export).select("cycle", y.alias("cell_y"), x.alias("cell_x"), "polarity")
    cells = points.where(F.col("cell_y").isNotNull()).groupBy("cycle", "cell_y", "cell_x")
    return cells.agg(F.count(F.lit(1)).alias("points"), F.avg("polarity").alias("mean_polarity"))
