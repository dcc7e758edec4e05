"""N-gram Jaccard join by prefix filtering under several global token orders.

Documents are sets of word shingles. If two sets are similar enough, then under
any fixed order of all shingles they share one among their first few. The first
order puts frequent shingles last, so passages that many documents contain make
no candidates; further orders, by other hashes, must agree before a pair's sets
are compared. A short sketch of each set rules out most pairs before any sets are
joined. Equal sets are one class from the start, so copies make no pairs.
Large groups of near copies are found first by comparing each set with one hub
per leading shingle; pairs are then sought only between what is still apart.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgrid.llm.common import CHUNK_ROWS, documents, free_others, map_texts
from moodgrid.llm.components import connected_components
from moodgrid.llm.storage import written

SHINGLE_WORDS = 4
LEAST_PERCENT = 85
# A shingle in so many documents is frequent; at most MOST_FREQUENT of them are sent to the tasks.
FREQUENT = 20
MOST_FREQUENT = 400_000
# Each set meets a hub under so many of its smallest shingles.
HUB_SHINGLES = 4
FILTER_BITS = 1 << 24
SKETCH_BITS = 1024
FURTHER_ORDERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; with fewer words, of the whole sequence."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    count = len(words) - size + 1
    out = np.full(count, size, np.uint64)
    for k in range(size):
        out = mix(out + hashes[k : k + count])
    return np.unique(out)


def prefix_length(size: int, percent: int) -> int:
    """How many first tokens of a set must meet those of any set that is similar enough."""
    return size - -(-percent * size // 100) + 1 if size else 0


def set_key(tokens: np.ndarray) -> str:
    """A name for a set that equal sets share."""
    return xxhash.xxh3_128_hexdigest(tokens.tobytes())


def parity_sketch(tokens: np.ndarray) -> list[int]:
    """SKETCH_BITS bits as 64-bit integers, each telling whether an odd number of tokens falls on it.

    The sketches of two sets differ in at most as many bits as the sets do in tokens.
    """
    falls = np.bincount((tokens % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((falls & 1).astype(bool)).view(np.int64).tolist()


def signed(tokens: np.ndarray) -> list[int]:
    return tokens.view(np.int64).tolist()


def each_shingle(docs: DataFrame, size: int) -> DataFrame:
    """The shingles (token) of every CHUNK_ROWS texts, each with the number of these texts (n) that have it."""

    def run(batches):
        import pyarrow as pa

        free_others(__name__)
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_ROWS):
                sets = [shingle_set(text, size) for text in batch.column(0).slice(start, CHUNK_ROWS).to_pylist()]
                tokens, n = np.unique(np.concatenate(sets), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(n, pa.int64())], names=["token", "n"])

    return docs.select(F.col("text").cast("string")).mapInArrow(run, "token bigint, n bigint")


def shingle_counts(docs: DataFrame, size: int) -> DataFrame:
    """How many texts have each shingle (token, count).

    Nearly all shingles are rare. Adding them up before the shuffle would fill the
    memory of a task and leave about as many rows, so they are dealt out first. Both
    steps of Spark's sum then hold a task's shingles, hence twice the usual partitions.
    """
    partitions = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return each_shingle(docs, size).repartition(partitions, "token").groupBy("token").agg(F.sum("n").alias("count"))


def frequent_shingles(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles most documents share, sorted, and how frequent each is as a power of two."""
    counts = written(shingle_counts(docs, size).where(F.col("count") >= FREQUENT), "frequent")
    rows = counts.orderBy(F.desc("count"), "token").limit(MOST_FREQUENT).toPandas()
    tokens = rows["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], np.log2(rows["count"].to_numpy(np.float64)[order]).astype(np.int64)


def document_sets(docs: DataFrame, carry: Sequence[str], percent: int, size: int) -> DataFrame:
    """Every row's set key, set size, number of rare shingles, prefix by frequency and hash, smallest shingles and sketch."""
    frequent, power = frequent_shingles(docs, size)
    shared = docs.sparkSession.sparkContext.broadcast((frequent, power))

    def make():
        frequent, power = shared.value

        def prefixes(texts: list) -> list:
            out = []
            for value in texts:
                tokens = shingle_set(value, size)
                length = prefix_length(len(tokens), percent)
                if not length:
                    out.append((None, 0, 0, [], [], []))
                    continue
                first, rare = tokens, len(tokens)
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)
                    level = np.where(frequent[at] == tokens, power[at], 0)
                    first, rare = tokens[np.argsort(level, kind="stable")], int(np.count_nonzero(level == 0))
                out.append((set_key(tokens), len(tokens), rare, signed(first[:length]), signed(tokens[:HUB_SHINGLES]), parity_sketch(tokens)))
            return out

        return prefixes

    outputs = "set_key string, n_shingles bigint, n_rare bigint, prefix array<bigint>, smallest array<bigint>, sketch array<bigint>"
    return map_texts(docs, carry, "text", outputs, make)


def hub_pairs(classes: DataFrame) -> DataFrame:
    """Each class with one hub per leading shingle: a few pairs per class at most.

    The hub is the class with the fewest rare shingles. Among edited copies of a
    text that is the least edited one, which most of the others resemble.
    """
    leading = classes.select("class", "n_rare", F.explode("smallest").alias("token"))
    hubs = leading.groupBy("token").agg(F.min(F.struct("n_rare", "class")).alias("hub"), F.count("*").alias("n")).where("n > 1")
    met = leading.join(hubs.select("token", F.col("hub.class").alias("hub")), "token").where(F.col("hub") != F.col("class"))
    return met.select(F.least("hub", "class").alias("a"), F.greatest("hub", "class").alias("b")).distinct()


def candidate_pairs(classes: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes (a < b) in different groups (column ``found``) that share a token of the first prefix.

    The first token that a similar pair shares stands early in both sets, for all
    tokens before it are missing in the other set; later places are left out.
    """
    postings = classes.select("class", "found", "n_shingles", F.posexplode("prefix").alias("place", "token"))
    left, right = postings.alias("x"), postings.alias("y")
    n, m = F.col("x.n_shingles"), F.col("y.n_shingles")
    # |x and y| >= percent / (100 + percent) * (n + m), and at most what follows the shared place.
    needed = F.lit(percent) * (n + m)
    fits = (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (
        (100 + percent) * F.least(n - F.col("x.place"), m - F.col("y.place")) >= needed
    )
    met = left.join(right, (F.col("x.token") == F.col("y.token")) & (F.col("x.class") < F.col("y.class")) & (F.col("x.found") != F.col("y.found")) & fits)
    return met.select(F.col("x.class").alias("a"), F.col("y.class").alias("b")).distinct()


def alike_in_sketch(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Leave out pairs whose sketches differ in more bits than similar sets can differ in tokens."""
    sketches = classes.select("class", "n_shingles", "sketch")
    both = pairs.join(sketches.toDF("a", "n", "x"), "a").join(sketches.toDF("b", "m", "y"), "b")
    differing = sum((F.bit_count(F.col("x")[k].bitwiseXOR(F.col("y")[k])) for k in range(SKETCH_BITS // 64)), F.lit(0))
    return both.where((100 + percent) * differing <= (100 - percent) * (F.col("n") + F.col("m"))).select("a", "b")


def agree_in_other_orders(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sets also share a prefix token under each further order."""
    for seed in FURTHER_ORDERS:
        prefixes = []
        for tokens in (x, y):
            order, length = mix(tokens ^ np.uint64(seed)), prefix_length(len(tokens), percent)
            prefixes.append(np.partition(order, length - 1)[:length])
        if not len(np.intersect1d(*prefixes, assume_unique=True)):
            return False
    return True


def verified_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sets (class, tokens as sorted little-endian integers) reach the similarity."""
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")

    def check(batches):
        import pyarrow as pa

        for batch in batches:
            keep = []
            for x, y in zip(batch["set_a"], batch["set_b"], strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                near = 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)) and agree_in_other_orders(x, y, percent)
                common = len(np.intersect1d(x, y, assume_unique=True)) if near else 0
                keep.append(near and 100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "set_a", "set_b").mapInArrow(check, "a bigint, b bigint")


def maybe_wanted(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Leave out most rows whose ``_id`` is not in ``ids`` before they are shuffled.

    A bitmap of FILTER_BITS bits says which hashes occur; it is broadcast as a
    table of at most FILTER_BITS / 64 rows, however many ids there are.
    """
    slot = F.pmod("_id", F.lit(FILTER_BITS))
    word, bit = F.floor(slot / 64).alias("_word"), F.pmod(slot, F.lit(64)).cast("int")
    bitmap = ids.select(word, bit.alias("_bit")).groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    marked = rows.select("*", word, bit.alias("_bit")).join(F.broadcast(bitmap), "_word")
    return marked.where(F.expr("shiftright(_bits, _bit) & 1L") == 1).drop("_word", "_bit", "_bits")


def sets_of(pairs: DataFrame, classes: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """The shingle sets of all classes in ``pairs``, made again from one text each."""
    met = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct().join(classes.select("class", "set_key", "_id"), "class")
    ids = written(met, "wanted")
    # Copies of a text are put together within each task first. An inner join: a semi join would be moved before the filter.
    once = maybe_wanted(texts.select("text", F.xxhash64("text").alias("_id")), ids).dropDuplicates(["_id"])
    wanted = once.join(ids, "_id")

    def make():
        return lambda texts: [(set_key(s := shingle_set(t, size)), s.tobytes()) for t in texts]

    made = map_texts(wanted, ["class", "set_key"], "text", "made_key string, tokens binary", make)
    return made.where(F.col("made_key") == F.col("set_key")).select("class", "tokens")


def group_documents(docs: DataFrame, carry: Sequence[str] = ("doc_id",), percent: int = LEAST_PERCENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """Group rows (with a ``text``) by Jaccard similarity of their shingles, at least ``percent``.

    Returns one row per input row: the carried columns, ``n_shingles``,
    ``set_key`` (equal for equal sets, null without words) and ``group_key`` (equal
    for all rows linked directly or through others). Rows without words are linked
    with nothing. Null texts have no words.
    """
    texts = docs.select(*carry, F.col("text").cast("string").alias("text"))
    rows = written(document_sets(texts.withColumn("_id", F.xxhash64("text")), [*carry, "_id"], percent, size), "sets")
    classes = rows.where(F.col("set_key").isNotNull()).groupBy("set_key").agg(
        *[F.first(c).alias(c) for c in ("n_shingles", "n_rare", "prefix", "smallest", "sketch")], F.min("_id").alias("_id")
    )
    # The numbers are fixed by writing them.
    classes = written(classes.withColumn("class", F.monotonically_increasing_id()), "classes")

    def compare(pairs: DataFrame) -> DataFrame:
        pairs = written(alike_in_sketch(pairs, classes, percent), "pairs")
        return written(verified_links(pairs, written(sets_of(pairs, classes, texts, size), "compared"), percent), "links")

    near_hubs = compare(hub_pairs(classes))
    found = connected_components(near_hubs).toDF("class", "found")
    apart = classes.join(found, "class", "left").withColumn("found", F.coalesce("found", "class"))
    links = near_hubs.unionByName(compare(candidate_pairs(apart, percent)))
    groups = connected_components(links).toDF("class", "group_key")
    named = classes.select("set_key", "class").join(groups, "class", "left").select("set_key", F.coalesce("group_key", "class").alias("group_key"))
    return rows.select(*carry, "n_shingles", "set_key").join(named, "set_key", "left").select(*carry, "n_shingles", "set_key", "group_key")


def smallest_in_group(groups: DataFrame, id_column: str) -> DataFrame:
    """Add ``component_id``: the smallest id in each row's group; a row without a group is its own."""
    smallest = groups.where(F.col("group_key").isNotNull()).groupBy("group_key").agg(F.min(id_column).alias("component_id"))
    joined = groups.join(smallest, "group_key", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", F.col(id_column)))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest id.

    Returns groups, not all links: pairs already known to share a group are not compared.
    """
    groups = written(group_documents(documents(spark, data_dir)), "groups")
    return smallest_in_group(groups, "doc_id").select("doc_id", "n_shingles", "component_id")


def keep_one_per_group(docs: DataFrame, percent: int = LEAST_PERCENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each near-duplicate group, with all its columns: the one with the smallest doc_id.

    Documents without words are all kept. Of rows that tie in doc_id one stays.
    """
    names = docs.columns
    plain = docs.toDF(*[f"d{i}" for i in range(len(names))]).withColumn("_row", F.xxhash64(*[F.col(f"d{i}") for i in range(len(names))]))
    numbered = plain.withColumn("text", F.col(f"d{names.index('text')}")).withColumn("doc", F.col(f"d{names.index('doc_id')}"))
    groups = written(group_documents(numbered, carry=("doc", "_row"), percent=percent, size=size), "groups")
    with_words = groups.where(F.col("group_key").isNotNull())
    order = F.struct(F.col("doc").isNull(), F.col("doc"), F.col("_row"))
    first = with_words.groupBy("group_key").agg(F.min(order).alias("first")).select(F.col("first._row").alias("_row"))
    # Equal rows have equal hashes; only one of them is the group's document.
    once = plain.join(first, "_row", "left_semi").dropDuplicates(["_row"])
    empty = plain.join(groups.where(F.col("group_key").isNull()).select("_row").distinct(), "_row", "left_semi")
    return once.unionByName(empty).select(*[F.col(f"d{i}").alias(n) for i, n in enumerate(names)])
