"""Distinct values of a computed column, with later filters kept after the shuffle.

Catalyst pushes a filter on a grouping key below the aggregate and inlines the
key's expression into it. For keys computed by a chain of string functions
(tar unpacking, retweet stripping) a pushed filter such as an emoticon label
re-evaluates that chain once per reference, in the map stage and on every
duplicate. Grouping on the key but reading the value through ``any_value``
computes the chain once per row before the shuffle and keeps every later
filter after it, where rows are already distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_values(df: DataFrame, value: Column, name: str) -> DataFrame:
    """One row per distinct value of ``value``, as column ``name``; partially aggregated before the shuffle."""
    keyed = df.select(value.alias("_key"))
    return keyed.groupBy("_key").agg(F.any_value("_key").alias(name)).select(name)
