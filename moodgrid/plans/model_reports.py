"""Reports from saved text models: which one to use, and the mood that a model sees where emoticons are missing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgrid.functions.text import emoticon_label, strip_retweet
from moodgrid.functions.time import utc_day
from moodgrid.operators.metrics import confusion_counts, metric_columns
from moodgrid.operators.text_model import score
from moodgrid.plans.corpora import polarity_labelled
from moodgrid.plans.models import text_model
from moodgrid.plans.posts import first_posts, travel_posts

TEXT_MODELS = ("polarity", "emoticon", "country")


def compare_text_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each saved text model's hits, misses and metrics on the hand-labelled test file."""
    test = polarity_labelled(spark, data_dir).where(F.col("split") == "test").select("raw_text", "label")
    scored = [score(text_model(spark, name, data_dir), test).select(F.lit(name).alias("model"), "label", "prediction") for name in TEXT_MODELS]
    counts = confusion_counts(reduce(DataFrame.unionByName, scored), by=["model"])
    return counts.select("model", F.col("rows").alias("test_rows"), "tp", "fp", "tn", "fn", *metric_columns())


def _mood() -> list[Column]:
    """Posts and their mean polarity, next to the count and positive share of those with an emoticon label."""
    return [
        F.count(F.lit(1)).alias("posts"), F.avg("polarity").alias("mean_polarity"),
        F.count("label").alias("labelled"), F.count_if(F.col("label") == 1.0).alias("positive"), F.avg("label").alias("share"),
    ]


def country_model_polarity(spark: SparkSession, data_dir: str, model: str = "country") -> DataFrame:
    """Mean model polarity of English travel posts per country and UTC day, emoticons or not, next to the emoticon share."""
    scored = score(text_model(spark, model, data_dir), travel_posts(spark, data_dir))
    return scored.groupBy("country_code", utc_day("created_at_ms").alias("day")).agg(*_mood())


def daily_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean polarity of all posts per UTC day next to the emoticon share, to see when model and emoticons drift apart.

    ``labelled_polarity`` is the mean polarity of the labelled posts alone, so it and the share cover the same posts.
    """
    once = first_posts(spark, data_dir, "created_at_ms", "text")
    texts = once.select("created_at_ms", F.coalesce(strip_retweet("text"), F.lit("")).alias("raw_text"))
    scored = score(text_model(spark, "emoticon", data_dir), texts).withColumn("label", emoticon_label("raw_text"))
    labelled_polarity = F.avg(F.when(F.col("label").isNotNull(), F.col("polarity"))).alias("labelled_polarity")
    return scored.groupBy(utc_day("created_at_ms").alias("day")).agg(*_mood(), labelled_polarity)
