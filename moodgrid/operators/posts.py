"""Operators over landed posts: one row per post, country codes and the labelled view."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodgrid.functions.lexicons import DEFAULT_LANGUAGES, TRAVEL_PHRASES
from moodgrid.functions.text import emoticon_label, keyword_tokens, matches_any_phrase, strip_retweet

# Lookups joined by broadcast must stay below this many rows.
LOOKUP_ROW_LIMIT = 100_000

ORDER_COL = "_delivery_order"


def delivery_order(by_text: bool = False) -> Column:
    """Sort key of a post's deliveries: earliest received first.

    Ties go to the smallest creation time, then user, text, language tag, country
    code and coordinates, nulls first. Only jobs that read the texts compare them
    (``by_text``); the others break ties by the narrow columns alone, so the key
    stays small in the shuffle and texts stay on disk.
    """
    if by_text:
        rest = [F.col("text"), F.col("lang"), F.col("place.country_code")]
    else:
        rest = [F.col("lang"), F.col("place").isNotNull(), F.col("place.country_code"), F.col("geo").isNotNull()]
    return F.struct(
        F.col("received_at"), F.col("created_at_ms"), F.col("user_id"), *rest, F.col("geo.lat"), F.col("geo.lon")
    ).alias(ORDER_COL)


def first_delivery(posts: DataFrame, columns: Sequence[str] | None = None, key: str = "post_id", count_as: str | None = None) -> DataFrame:
    """One row per post: ``columns`` of its earliest delivery.

    ``posts`` must carry the :func:`delivery_order` column. Ids are not
    promised to be unique, so two deliveries of one id may differ; every job
    that counts a post once takes its earliest delivery. Callers compute
    per-delivery values first and pass only those columns, so the shuffle
    carries narrow rows. The aggregate is partially applied before the
    shuffle, so an id delivered many times costs one row per map task.
    """
    cols = [c for c in (columns or posts.columns) if c not in (key, ORDER_COL)]
    aggs = [F.min_by(F.struct(*cols), F.col(ORDER_COL)).alias("_first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return posts.groupBy(key).agg(*aggs).select(key, "_first.*", *([count_as] if count_as else []))


def bounded_broadcast(df: DataFrame, max_rows: int = LOOKUP_ROW_LIMIT) -> DataFrame:
    """Mark a lookup for broadcast only after checking it has at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def attach_iso3(df: DataFrame, codes: DataFrame, code_col: str = "iso2", out_col: str = "country_code") -> DataFrame:
    """Map an ISO alpha-2 column to alpha-3 by exact match; unknown or null codes give ''.

    The lookup is joined by broadcast after a size check, so the post side is
    never shuffled for it.
    """
    lookup = bounded_broadcast(codes.select(F.col("iso2").alias("_iso2"), F.col("iso3").alias("_iso3")))
    joined = df.join(lookup, df[code_col] == lookup["_iso2"], "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_iso3"), F.lit(""))).drop("_iso2", "_iso3")


def is_travel_post(phrases: Sequence[str] = TRAVEL_PHRASES, languages: Sequence[str] = DEFAULT_LANGUAGES) -> Column:
    """In one of ``languages`` (exact tag, null fails) and matching a travel phrase."""
    return F.coalesce(F.col("lang").isin(*languages), F.lit(False)) & matches_any_phrase(keyword_tokens("text"), phrases)


def label_country_posts(posts: DataFrame, codes: DataFrame) -> DataFrame:
    """Add country_code (alpha-3, '' when unknown), raw_text (retweet-stripped) and label; no filtering."""
    out = attach_iso3(posts.withColumn("place_code", F.col("place.country_code")), codes, "place_code").drop("place_code")
    out = out.withColumn("raw_text", strip_retweet("text"))
    return out.withColumn("label", emoticon_label("raw_text"))
