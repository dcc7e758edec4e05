"""From raw documents to packed training sequences, stage by stage.

Each stage takes all rows that the one before it kept, and is written as Parquet
before the next one reads it, so a failed run can be looked into at any stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgrid.llm import contamination, language, nearduplicates, packing, secrets
from moodgrid.llm.storage import written
from moodgrid.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents written in a language that the labelled documents teach."""
    return language.keep_known_languages(docs, language.learn_references(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: five-word shingles, similarity 0.8 or more."""
    return nearduplicates.keep_one_per_group(docs, percent=80, size=5)


def recounted(docs: DataFrame) -> DataFrame:
    """The documents with the characters of their texts counted anew."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a twentieth or more, and cut the passages from the others."""
    return recounted(contamination.remove_benchmark(docs, read_table(spark, data_dir, "benchmark")))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts, and count their characters anew."""
    return recounted(secrets.redact_secrets(docs))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and give every piece its place in a training sequence."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language identification", known_languages),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("secret scan", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
