"""Spelling variants: words one edit away from a much more frequent word.

Asymmetric chunks find the pairs. One word of a pair gives two chunks that do not
overlap, its first half and its last; the other gives its substrings at all places
where such a chunk can stand after an edit. One edit spoils at most one chunk, and
moves the other by at most one place, so every pair within one edit shares a chunk.
The half with the edit is cut in two again by the same rule, and one of its parts
must be shared too: halves alone have too few letters to tell millions of words apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodgrid.llm.storage import written

LETTER = "[A-Za-z\\u00C0-\\u00FF]"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SHORTEST_WORD = 7
# A word is a variant of one that occurs at least this many times as often.
TIMES_AS_FREQUENT = 10


def lower_ascii(word: Column) -> Column:
    """The word with A to Z in lower case and all other letters as they are."""
    plain = F.length(word) == F.octet_length(word)
    return F.when(plain, F.lower(word)).otherwise(F.translate(word, CAPITALS, CAPITALS.lower()))


def letter_runs(df: DataFrame, text: str = "text", shortest: int = SHORTEST_WORD) -> DataFrame:
    """One row for each unbroken run of at least ``shortest`` Latin letters in a text, as column ``word``, next to the row's other columns.

    A null text or one without such a run gives no row. A column named ``word`` is replaced.
    """
    runs = F.regexp_extract_all(F.col(text).cast("string"), F.lit(f"{LETTER}{{{shortest},}}"), F.lit(0))
    others = [c for c in df.columns if c not in (text, "word")]
    return df.select(*others, F.explode(runs).alias("word")).withColumn("word", lower_ascii(F.col("word")))


def word_counts(words: DataFrame, shortest: int = SHORTEST_WORD, fewest: int = 2) -> DataFrame:
    """(word, n) for words of at least ``shortest`` characters that occur at least ``fewest`` times."""
    long = words.where(F.length("word") >= shortest)
    return long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= fewest)


def shared_chunks(length: Column) -> Column:
    """What a word within one edit still shares with a word of this length, one entry for each place of the edit.

    An entry (at, head, tail) has the number of characters kept at the start and at the end.
    """
    half = F.floor(length / 2).cast("int")
    part = F.floor((length - half) / 2).cast("int")
    nothing = F.lit(0)
    places = [(half + part, nothing), (half, part), (part, half), (nothing, half + part)]
    return F.array(*[F.struct(F.lit(i).alias("at"), head.alias("head"), tail.alias("tail")) for i, (head, tail) in enumerate(places)])


def chunks_of(words: DataFrame, like: Column) -> DataFrame:
    """(word, size, at, head, tail): the characters that a word shares with words of each length in ``like``, an array."""
    sizes = words.select("word", F.explode(like).alias("size"))
    places = sizes.select("word", "size", F.inline(shared_chunks(F.col("size"))))
    # The last characters are cut by position, since a word can be shorter than what they reach back over.
    head, tail = F.substring(F.col("word"), F.lit(1), F.col("head")), F.substring(F.col("word"), F.length("word") - F.col("tail") + 1, F.col("tail"))
    return places.select("word", "size", "at", head.alias("head"), tail.alias("tail"))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near): all ordered pairs of words that differ by one inserted, deleted or replaced character.

    Words must be distinct, not null and of at least two characters.
    """
    size = F.length("word")
    chunks = chunks_of(words, F.array(size))
    grams = chunks_of(words, F.array(size - 1, size, size + 1)).withColumnRenamed("word", "near")
    # Spark takes the grams to be as small as their words, and would broadcast them.
    met = chunks.join(grams.hint("merge"), ["size", "at", "head", "tail"]).where(F.levenshtein("word", "near", 1) == 1)
    return met.select("word", "near").distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for each (word, form): the end of the chain of forms that starts at the word.

    Each round doubles how far every word looks ahead. Forms are ever more frequent, so chains end.
    """
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        after = written(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        roots = after.select("word", "root")
        if after.where("moved").isEmpty():
            return roots


def spelling_variants(counts: DataFrame) -> DataFrame:
    """For each (word, n): its form, root, number of near words and the form's count.

    The form is the near word with the largest count, the first in character order
    among equals, if that count is at least ten times the word's own; else null.
    The root is where the forms lead, or the word itself.
    """
    counts = written(counts.select("word", "n"), "words")
    others = counts.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    nearest = near_words(counts.select("word")).join(others, "near").groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    frequent = -F.col("best.order") >= F.col("n") * TIMES_AS_FREQUENT
    rows = counts.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.order")).alias("form_n"),
    )
    rows = written(rows, "variants")
    roots = follow_forms(rows.where("form is not null"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
