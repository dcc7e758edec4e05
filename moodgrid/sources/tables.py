"""Readers for the landed tables, with the schemas the jobs rely on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])

# A landed post as the collectors deliver it.
POSTS_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("created_at_ms", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("geo", POINT),
        T.StructField(
            "place",
            T.StructType(
                [
                    T.StructField("country_code", T.StringType()),
                    T.StructField("ring", T.ArrayType(POINT)),
                ]
            ),
        ),
    ]
)

# Archive tables hold lines as a text reader returns them, with their position.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

WEATHER_GRID_SCHEMA = T.StructType(
    [
        T.StructField("cycle_ms", T.LongType()),
        T.StructField("y", T.LongType()),
        T.StructField("x", T.LongType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("pressure", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
    ]
)

COUNTRY_CODES_SCHEMA = T.StructType(
    [T.StructField("iso2", T.StringType()), T.StructField("iso3", T.StringType())]
)

TABLE_SCHEMAS = {
    "post_stream": POSTS_SCHEMA,
    "text_archive": LINES_SCHEMA,
    "country_archive": LINES_SCHEMA,
    "geo_archive": LINES_SCHEMA,
    "polarity_lines": LINES_SCHEMA,
    "happiness_lines": LINES_SCHEMA,
    "weather_grid": WEATHER_GRID_SCHEMA,
    "country_codes": COUNTRY_CODES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def spread_small(df: DataFrame) -> DataFrame:
    """Round-robin a narrow projection over the cores when its scan yields fewer partitions.

    A small table stored as one Parquet row group is read by one task, so
    per-row text work on it would use one core. Call this after selecting the
    needed columns (the repartition sits above the projection, so the scan is
    still pruned); inputs that already have enough splits are returned as they
    are, without a shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table; known tables are projected onto their schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_stream")


def archive_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def weather_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_grid")


def country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "country_codes")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzip text files as (file, line) rows; line numbers are not kept."""
    from pyspark.sql import functions as F

    return spark.read.text(path).select(F.input_file_name().alias("file"), F.col("value").alias("line"))
