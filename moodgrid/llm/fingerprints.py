"""Fingerprints of texts by SimHash, and a search for all fingerprints that differ in a few bits.

Each word's hash votes on 64 bits, for a set bit or against it, with the word's
weight; the majority makes the fingerprint, so texts with mostly the same words
agree in most bits. Only built-in functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
# Two votes are counted in one 64-bit sum, each in its half.
HALF = BITS // 2
BOTH_HALVES = (1 << HALF) | 1
# Short words are mostly common ones, which say little about a text.
SHORT_WORD = 3
HEAVIEST_WORD = 16


def word_weight(word: Column) -> Column:
    """How many votes a word has: one if it is short, else as many as it has characters, up to a limit.

    The limit also keeps the votes of the longest possible text within half a sum.
    """
    length = F.length(word)
    return F.when(length <= SHORT_WORD, 1).otherwise(F.least(length, F.lit(HEAVIEST_WORD))).cast("bigint")


def fingerprints(df: DataFrame, keys: Sequence[str], text: str = "text") -> DataFrame:
    """The keys and a ``fingerprint`` (bigint) of each text.

    Equal texts get equal fingerprints; null counts as an empty text. Rows with
    equal keys, nulls included, count as one text whose words vote together.
    Other columns are ignored. A text's votes are summed where it is read, so a
    shuffle carries one small row per text.
    """
    named = {f"k{i}": F.col(k) for i, k in enumerate(keys)}
    words = F.split(F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))), r"\s+")
    rows = df.select(*[c.alias(n) for n, c in named.items()], F.explode(words).alias("word"))
    votes = rows.select(*named, F.xxhash64("word").alias("hash"), word_weight(F.col("word")).alias("weight"))
    bit_pairs = [F.sum(F.shiftrightunsigned("hash", i).bitwiseAND(F.lit(BOTH_HALVES)) * F.col("weight")).alias(f"b{i}") for i in range(HALF)]
    summed = votes.groupBy(*named).agg(F.sum("weight").alias("all"), *bit_pairs)
    low = [F.col(f"b{i}").bitwiseAND(F.lit((1 << HALF) - 1)) for i in range(HALF)]
    high = [F.shiftrightunsigned(f"b{i}", HALF) for i in range(HALF)]
    fingerprint = F.lit(0).cast("bigint")
    for i, agreed in enumerate([*low, *high]):
        fingerprint = fingerprint.bitwiseOR(F.when(agreed * 2 > F.col("all"), F.shiftleft(F.lit(1).cast("bigint"), i)).otherwise(F.lit(0).cast("bigint")))
    return summed.select(*[F.col(n).alias(k) for n, k in zip(named, keys, strict=True)], fingerprint.alias("fingerprint"))


def distance(a: Column, b: Column) -> Column:
    """In how many bits two fingerprints differ."""
    return F.bit_count(a.bitwiseXOR(b))


def likeness(a: Column, b: Column) -> Column:
    """The share of bits in which two fingerprints agree."""
    return 1 - distance(a, b) / F.lit(float(BITS))


def block_tables(rows: int, radius: int) -> list[int]:
    """Bit masks, one per table, of which any two fingerprints within the radius agree on at least one.

    The bits are cut into blocks. Differing bits spoil at most ``radius`` of them,
    so some choice of the others agrees in full. There are as many blocks as it
    takes for a choice to have about as many bits as the number of rows, so that
    few fingerprints agree on one by chance, however many rows there are.
    """
    if not 0 <= radius < BITS // 2:
        raise ValueError("radius must be at least 0 and below half of the bits")
    wanted = min(math.log2(max(rows, 2)), 40)
    blocks = next(n for n in range(radius + 1, BITS + 1) if (n - radius) * (BITS // n) >= wanted)
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(blocks)]
    return [sum(kept) for kept in combinations(masks, blocks - radius)] if radius else [(1 << BITS) - 1]


def find_near(queries: DataFrame, prints: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs (query, fingerprint) of different fingerprints that differ in at most ``radius`` bits.

    Both tables have a column ``fingerprint``; repeats and nulls in it are ignored, so
    copies cost nothing. The pairs are those between distinct values: join them back to the
    rows to see the texts.
    """
    asked = queries.select(F.col("fingerprint").alias("query")).where("query is not null").distinct()
    known = prints.select("fingerprint").where("fingerprint is not null").distinct()
    masks = block_tables(known.count(), radius)
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    tables = F.posexplode(F.array(*[F.lit(m).cast("bigint") for m in signed])).alias("table", "mask")

    def entries(df: DataFrame, value: str) -> DataFrame:
        return df.select(value, tables).select(value, "table", F.col(value).bitwiseAND(F.col("mask")).alias("block"))

    apart = distance(F.col("query"), F.col("fingerprint"))
    # Spark takes the entries to be as small as their fingerprints, and would broadcast them.
    found = entries(asked, "query").join(entries(known, "fingerprint").hint("merge"), ["table", "block"]).where(apart.between(1, radius))
    return found.select("query", "fingerprint").distinct()
