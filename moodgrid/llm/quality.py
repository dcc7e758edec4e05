"""Quality rules: counts of words, symbols and repeats, and divergence from language references.

A document's histograms of character classes and of common words are compared
with those of each labelled language by Jensen-Shannon distance. Text in any known
language stays close to one of them; markup, shouting and word salad do not.
Everything is a DataFrame operation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodgrid.llm.common import documents
from moodgrid.llm.storage import written

# How many of its most common words are the bins of a language's word histogram.
COMMON_WORDS = 8
CHARACTER_CLASSES = {"upper": r"\p{Lu}", "digit": r"[0-9]", "mark": r"[.,;:!?'\"()-]", "foreign": r"[^\x00-\x7F]"}

BLANKS = r"[ \t-\r]+"
SYMBOLS = r"[#*$%&|<>]"
FEWEST_WORDS = 50
REPEAT_WORDS = 3
# Documents with fewer words have too coarse histograms to compare.
FEWEST_COMPARED_WORDS = 100
# Allowed distance of a very long document, and what chance adds to it, divided by the root of the word count.
MOST_DISTANCE = 0.16
CHANCE_DISTANCE = 0.6


def words_in_repeated_windows(words: Column, hashes: Column, size: int = REPEAT_WORDS) -> Column:
    """How many words lie in windows that occur at least twice, given each window's hash in text order."""
    placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(ordered: Column) -> Column:
        def repeated(x: Column, k: Column) -> Column:
            before, after = F.get(ordered, k - 1)["h"], F.get(ordered, k + 1)["h"]
            return F.coalesce(before == x["h"], F.lit(False)) | F.coalesce(after == x["h"], F.lit(False))

        starts = F.sort_array(F.transform(F.filter(ordered, repeated), lambda x: x["i"]))
        zero = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("end"))
        return F.aggregate(
            starts,
            zero,
            lambda a, i: F.struct((a["n"] + i + size - F.greatest(a["end"], i)).alias("n"), (i + size).alias("end")),
            lambda a: a["n"],
        )

    # A one-element array binds the sorted windows to a name, so they are sorted once.
    return F.get(F.transform(F.array(placed), covered), F.lit(0))


def common_words(docs: DataFrame, language: str = "lang", text: str = "text", most: int = COMMON_WORDS) -> dict[str, list[str]]:
    """The most common words of letters alone of each labelled language over all its documents, most common first."""
    words = docs.select(F.col(language).alias("lang"), F.explode(F.split(F.lower(F.col(text).cast("string")), BLANKS)).alias("word"))
    counts = words.where(F.col("lang").isNotNull() & (F.col("word") != "")).groupBy("lang", "word").agg(F.count("*").alias("n"))
    # The condition on the count keeps the pattern from running on every occurrence.
    counts = counts.where(F.when(F.col("n") > 0, F.col("word").rlike(r"^[\p{L}\p{M}]+$")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    found: dict[str, list[str]] = {}
    for r in sorted(counts.withColumn("place", place).where(F.col("place") <= most).collect(), key=lambda r: (r["lang"], r["place"])):
        found.setdefault(r["lang"], []).append(r["word"])
    return found


def all_words(common: dict[str, list[str]]) -> list[str]:
    """The common words of all languages; the place of a word is the number of its column."""
    return sorted({w for words in common.values() for w in words})


def count_features(docs: DataFrame, carry: Sequence[str] = ("doc_id",), text: str = "text", counted: Sequence[str] = ()) -> DataFrame:
    """Counts of every whole text; a null text is an empty one.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word
    that equal an earlier line), ``n_repeat_words`` (words in windows of three
    that occur twice or more), the character classes, and how often each of the
    ``counted`` words occurs.
    """
    rows = docs.select(*carry, F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"))
    rows = rows.withColumn("_words", F.filter(F.split("_text", BLANKS), lambda w: w != ""))
    rows = rows.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda s: s.rlike(r"[^ \t-\r]")))
    last = F.size("_words") - REPEAT_WORDS
    window = lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(REPEAT_WORDS)])
    rows = rows.withColumn("_hashes", F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), window)).otherwise(F.array().cast("array<bigint>")))
    rows = rows.withColumn("_sorted", F.sort_array("_hashes"))
    # Each word between blanks of its own, so that neighbours are counted apart.
    rows = rows.withColumn("_spaced", F.concat(F.lit(" "), F.lower(F.array_join("_words", "  ")), F.lit(" ")))
    repeats = F.exists(F.sequence(F.lit(1), F.greatest(F.size("_sorted") - 1, F.lit(1))), lambda i: F.coalesce(F.get("_sorted", i) == F.get("_sorted", i - 1), F.lit(False)))
    common = [((F.octet_length("_spaced") - F.octet_length(F.replace("_spaced", F.lit(f" {w} "), F.lit("")))) / (len(w.encode()) + 2)).cast("bigint").alias(f"w_{i}") for i, w in enumerate(counted)]
    return rows.select(
        *carry,
        F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.when(repeats, words_in_repeated_windows(F.col("_words"), F.col("_hashes"))).otherwise(F.lit(0)).cast("bigint").alias("n_repeat_words"),
        *[F.regexp_count("_text", F.lit(p)).cast("bigint").alias(f"c_{name}") for name, p in CHARACTER_CLASSES.items()],
        *common,
    )


def character_bins() -> list[Column]:
    """Shares of the character classes among a document's word characters; the last bin is the rest."""
    shares = [F.col("n_symbols") / F.col("word_chars"), *[F.col(f"c_{name}") / F.col("word_chars") for name in CHARACTER_CLASSES]]
    return [*shares, F.greatest(F.lit(0.0), F.lit(1.0) - sum(shares[1:], shares[0]))]


def word_bins(numbers: Sequence[int]) -> list[Column]:
    """Shares of the common words with these column numbers; the last bin is all other words."""
    shares = [F.col(f"w_{i}") / F.col("n_words") for i in numbers]
    return [*shares, F.greatest(F.lit(0.0), F.lit(1.0) - sum(shares[1:], shares[0]))]


def learn_references(features: DataFrame, common: dict[str, list[str]], language: str = "lang") -> dict[str, tuple[list[float], list[int], list[float]]]:
    """Mean histograms of each labelled language over all its documents of sufficient length.

    Returns the character shares, the column numbers of the language's common words, and the word shares.
    """
    number = {w: i for i, w in enumerate(all_words(common))}
    usable = features.where((F.col("n_words") >= FEWEST_COMPARED_WORDS) & F.col(language).isNotNull())
    characters = character_bins()
    shares = F.array(*characters, *[F.col(f"w_{i}") / F.col("n_words") for i in number.values()])
    means: dict[str, dict[int, float]] = {}
    for r in usable.select(F.col(language).alias("lang"), F.posexplode(shares).alias("bin", "share")).groupBy("lang", "bin").agg(F.avg("share").alias("mean")).collect():
        means.setdefault(r["lang"], {})[r["bin"]] = r["mean"]
    found = {}
    for lang, mean in sorted(means.items()):
        numbers = [number[w] for w in common.get(lang, ())]
        words = [mean[len(characters) + i] for i in numbers]
        if words:
            found[lang] = ([mean[i] for i in range(len(characters))], numbers, [*words, max(0.0, 1.0 - sum(words))])
    return found


def jensen_shannon(shares: Sequence[Column], reference: Sequence[float]) -> Column:
    """Jensen-Shannon distance (base 2, so from 0 to 1) of a histogram to fixed shares."""
    total = F.lit(0.0)
    for p, q in zip(shares, reference, strict=True):
        middle = (p + F.lit(q)) / 2
        total = total + F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0)
        if q > 0:
            total = total + F.lit(q) * F.log2(F.lit(q) / middle)
    return F.sqrt(F.greatest(F.lit(0.0), total / 2))


def judge_quality(features: DataFrame, references: dict, most_distance: float = MOST_DISTANCE) -> DataFrame:
    """Add ``base_failed``, ``distance`` to the closest language, and ``kept``.

    Documents too short to compare, and all when no reference is known, have a
    null distance and are judged by the base rules alone.
    """
    base_failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    by_language = [(jensen_shannon(character_bins(), c) + jensen_shannon(word_bins(numbers), w)) / 2 for c, numbers, w in references.values()]
    closest = F.array_min(F.array(*by_language)) if by_language else F.lit(None).cast("double")
    distance = F.when(F.col("n_words") >= FEWEST_COMPARED_WORDS, closest)
    judged = features.withColumn("base_failed", base_failed).withColumn("distance", distance)
    allowed = most_distance + CHANCE_DISTANCE / F.sqrt("n_words")
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= allowed, F.lit(True)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = documents(spark, data_dir)
    common = common_words(docs)
    features = written(count_features(docs, carry=("doc_id", "lang"), counted=all_words(common)), "quality")
    judged = judge_quality(features, learn_references(features, common))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
