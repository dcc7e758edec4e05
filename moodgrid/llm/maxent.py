"""Language-model scores from a hashed maximum-entropy model with class-factored softmax.

A word's probability is that of its class given the words before it, times its
share within the class. Class weights belong to hashed n-gram and skip features;
every task improves them by gradient steps over its own documents, and the
tasks' weights are averaged. Word counts stay in a table: tasks hold only the
most frequent words, and the others are joined.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgrid.llm.common import documents, in_fold, map_texts
from moodgrid.llm.storage import written

END = b""  # the token after a text's last word; no word is empty
FEATURES = 1 << 14
OWN_CLASSES = 15  # the most frequent words are classes of their own
ENDING_CLASSES = 16  # all others are classed by their last two bytes
CLASSES = 1 + OWN_CLASSES + ENDING_CLASSES
FREQUENT_WORDS = 200_000
ROUNDS = 2
EVENTS = 1 << 15  # tokens of a gradient step
SCORED = 1 << 12  # tokens whose class scores are held at once in scoring
CACHED_WORDS = 400_000
PART_CHARACTERS = 1 << 21  # characters of the texts whose tokens are held at once
WORD_BYTES = np.array([not bytes([b]).isspace() for b in range(256)])


def words_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def count_words(docs: DataFrame) -> DataFrame:
    """(word, count) over all texts, with one end token per row; summed in each task before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(counts: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "count"])

        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(words_of(text.as_py()))
                counts[END] += 1
                if len(counts) > CACHED_WORDS:
                    yield flush(counts)
                    counts = Counter()
        if counts:
            yield flush(counts)

    partial = docs.select(F.col("text").cast("string")).mapInArrow(run, "word binary, count bigint")
    return partial.groupBy("word").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class Vocabulary:
    """What tasks need of the counts: the frequent words, and each class's size."""

    own: tuple[bytes, ...]
    frequent: dict[bytes, int]
    class_tokens: np.ndarray
    class_words: np.ndarray
    tokens: int
    words: int

    def classes_of(self, words: pa.Array) -> np.ndarray:
        endings = pc.binary_slice(words, -2).dictionary_encode()
        by_ending = np.array([1 + OWN_CLASSES + zlib.crc32(e) % ENDING_CLASSES for e in endings.dictionary.to_pylist()])
        named = pc.index_in(words, value_set=pa.array([END, *self.own], words.type)).fill_null(-1).to_numpy()
        return np.where(named < 0, by_ending[endings.indices.to_numpy()], named)


def most_frequent(counts: DataFrame, words: int) -> DataFrame:
    """The rows of the given number of most frequent words, ties by word.

    Collecting a sorted limit sends that many rows of every partition to the driver.
    So the least count is found first, and the rows are chosen by tasks and written.
    """
    least, above = 0, 0
    for r in counts.groupBy("count").agg(F.count("*").alias("words")).orderBy(F.desc("count")).collect():
        least, above = r["count"], above + r["words"]
        if above >= words:
            break
    return written(counts.where(F.col("count") >= least).orderBy(F.desc("count"), "word").limit(words), "frequent-words")


def learn_vocabulary(counts: DataFrame, frequent_words: int = FREQUENT_WORDS) -> Vocabulary:
    """Summarise a table of counts; at most ``frequent_words`` words reach the driver."""
    top = most_frequent(counts, frequent_words).select("word", "count").toArrow()
    pairs = zip(top["word"].to_pylist(), top["count"].to_pylist(), strict=True)
    frequent = dict(sorted(pairs, key=lambda pair: (-pair[1], pair[0])))
    own = tuple(w for w in frequent if w != END)[:OWN_CLASSES]
    ending = F.crc32(F.substring("word", -2, 2)) % ENDING_CLASSES + (1 + OWN_CLASSES)
    is_own = [F.when(F.col("word") == F.lit(w), 1 + i) for i, w in enumerate(own)]
    short = F.when(F.length("word") < 2, F.crc32("word") % ENDING_CLASSES + (1 + OWN_CLASSES))
    klass = F.coalesce(F.when(F.length("word") == 0, 0), *is_own, short, ending)
    tokens, words = np.zeros(CLASSES), np.zeros(CLASSES)
    total, distinct = 0, 0
    for r in counts.groupBy(klass.cast("int").alias("class")).agg(F.sum("count").alias("n"), F.count("*").alias("v")).collect():
        tokens[r["class"]], words[r["class"]] = r["n"], r["v"]
        total, distinct = total + r["n"], distinct + r["v"]
    return Vocabulary(own, frequent, tokens, words, total, distinct)


def in_parts(texts: Iterable[str | None], characters: int = PART_CHARACTERS) -> Iterator[list[str | None]]:
    """The texts in lists of limited length together; a text beyond the limit is alone."""
    part, held = [], 0
    for text in texts:
        size = len(text or "")
        if part and held + size > characters:
            yield part
            part, held = [], 0
        part.append(text)
        held += size
    if part:
        yield part


def tokens_of(texts: Sequence[str | None]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different tokens of some texts, the number in that array of every token, and where each text's tokens end.

    The tokens are those of ``words_of`` and one ``END`` per text. Python handles
    each different word once, not each occurrence.
    """
    raw = [text.encode("utf-8", "surrogatepass").lower() if text else b"" for text in texts]
    data = np.frombuffer(b" ".join([b"", *raw, b""]), np.uint8)
    inside = WORD_BYTES[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1  # a word's start and its end in turn
    words_before = np.searchsorted(edges[1::2], np.cumsum([len(r) + 1 for r in raw]), side="right")  # each text's end
    lengths = np.insert(edges[1::2] - edges[::2], words_before, len(END))
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    words = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]).dictionary_encode()
    return words.dictionary, words.indices.to_numpy(), words_before + np.arange(1, len(raw) + 1)


def context_features(words: Sequence[bytes], tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashed features of every token: the word before, the two before, and the one before the last.

    Nothing stands before a text's first token.
    """
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))[tokens]
    one, two = np.zeros_like(hashes), np.zeros_like(hashes)
    one[1:], two[2:] = hashes[:-1], hashes[:-2]
    one[ends[:-1]] = two[ends[:-1]] = 0
    two[np.minimum(ends[:-1] + 1, len(two) - 1)] = 0
    mixed = [one * np.uint64(0x9E3779B97F4A7C15), (one ^ (two >> np.uint64(7))) * np.uint64(0xC2B2AE3D27D4EB4F), two * np.uint64(0x165667B19E3779F9)]
    return np.stack([(m >> np.uint64(50)).astype(np.uint16) for m in mixed])  # 14 bits: FEATURES


def class_log_odds(weights: np.ndarray, bias: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Natural log probabilities of all classes for every token."""
    scores = weights[features[0]]
    scores += weights[features[1]]
    scores += weights[features[2]]
    scores += bias
    scores -= scores.max(axis=1, keepdims=True)
    scores -= np.log(np.exp(scores).sum(axis=1, keepdims=True))
    return scores


def gradient_step(weights: np.ndarray, squares: np.ndarray, bias: np.ndarray, features: np.ndarray, classes: np.ndarray, rate: float = 0.3) -> None:
    """One adaptive step on the tokens' mean log-likelihood per feature, in place."""
    error = class_log_odds(weights, bias, features)
    np.negative(np.exp(error, out=error), out=error)
    error[np.arange(len(classes)), classes] += 1
    sorted_error = np.empty_like(error)
    for f in features:
        order = np.argsort(f, kind="stable")  # a radix sort, as features have 16 bits
        f = f[order]
        starts = np.flatnonzero(np.concatenate([[True], f[1:] != f[:-1]]))
        rows = f[starts]
        np.take(error, order, axis=0, out=sorted_error, mode="clip")  # this mode writes to ``out`` directly
        gradient = np.add.reduceat(sorted_error, starts, axis=0)
        total = squares[rows] + gradient**2
        squares[rows] = total
        weights[rows] += rate * gradient / np.sqrt(total + 1)


def add_blocks(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum rows of (keys..., weight, values) with values as binary float32, group by group and row by row."""

    def total(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, values = 0.0, None
        for batch in batches:
            for w, v in zip(batch["weight"], batch["values"], strict=True):
                v = np.frombuffer(v.as_buffer(), np.float32)
                weight, values = weight + w.as_py(), v.copy() if values is None else values + v
        yield pa.RecordBatch.from_arrays([*[pa.array([k.as_py()], pa.int32()) for k in key], pa.array([weight]), pa.array([values.tobytes()], pa.binary())], names=[*keys, "weight", "values"])

    return parts.groupBy(*keys).applyInArrow(total, ", ".join(f"{k} int" for k in keys) + ", weight double, values binary")


def train(docs: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS, blocks: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Class weights learned from all rows of ``docs``, a share of them per round.

    In a round every task starts from the common weights and takes gradient steps
    over its documents; the results are averaged by their numbers of tokens, block
    by block in two levels, so no task and not the driver sees more than one model
    per group of tasks.
    """
    sc = docs.sparkSession.sparkContext
    bias = np.log((vocabulary.class_tokens + 1) / (vocabulary.class_tokens.sum() + CLASSES)).astype(np.float32)
    weights = np.zeros((FEATURES, CLASSES), np.float32)
    words = sc.broadcast(vocabulary)
    for turn in range(rounds):
        start = sc.broadcast(weights)

        def run(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            from pyspark import TaskContext

            own, squares, seen = start.value.copy(), np.zeros_like(start.value), 0
            features, classes, held = [], [], 0

            def learn() -> None:
                f, c = np.concatenate(features, axis=1), np.concatenate(classes)
                for at in range(0, len(c), EVENTS):
                    gradient_step(own, squares, bias, f[:, at : at + EVENTS], c[at : at + EVENTS])

            for batch in batches:
                for part in in_parts(text.as_py() for text in batch.column(0)):
                    found, tokens, ends = tokens_of(part)
                    of_token = context_features(found.to_numpy(zero_copy_only=False).tolist(), tokens, ends)
                    class_of_token = words.value.classes_of(found)[tokens]
                    for f, c in zip(np.split(of_token, ends[:-1], axis=1), np.split(class_of_token, ends[:-1]), strict=True):
                        features.append(f)
                        classes.append(c)
                        held, seen = held + len(c), seen + len(c)
                        if held >= EVENTS:
                            learn()
                            features, classes, held = [], [], 0
            if held:
                learn()
            if seen:
                group = TaskContext.get().partitionId() % 64
                values = [(b.astype(np.float32) * np.float32(seen)).tobytes() for b in np.split(own, blocks)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(blocks), pa.int32()), pa.array([group] * blocks, pa.int32()), pa.array([float(seen)] * blocks), pa.array(values, pa.binary())],
                    names=["block", "part", "weight", "values"],
                )

        share = docs.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == turn).select(F.col("text").cast("string"))
        parts = share.mapInArrow(run, "block int, part int, weight double, values binary")
        summed = add_blocks(add_blocks(parts, ["block", "part"]).drop("part"), ["block"]).collect()
        if summed:
            by_block = {r["block"]: np.frombuffer(r["values"], np.float32) / np.float32(r["weight"]) for r in summed}
            weights = np.concatenate([by_block[b] for b in range(blocks)]).reshape(FEATURES, CLASSES)
        start.unpersist()
    return weights, bias


def score_texts(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, weights: np.ndarray, bias: np.ndarray, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Log10 probability of every whole text under the model and under smoothed word counts.

    Returns the carried columns, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``base_score`` and ``score``. A null text is an empty one, whose only
    token is the end. Repeated rows are scored one by one.
    """
    model = docs.sparkSession.sparkContext.broadcast((vocabulary, weights, bias))
    within = np.log10(vocabulary.class_tokens + vocabulary.class_words + 1)

    def make():
        vocabulary, weights, bias = model.value

        def score_part(texts: list) -> Iterator[tuple]:
            found, tokens, ends = tokens_of(texts)
            words = found.to_numpy(zero_copy_only=False).tolist()
            features, classes = context_features(words, tokens, ends), vocabulary.classes_of(found)[tokens]
            counts = np.array([vocabulary.frequent.get(w, -1) for w in words])[tokens]  # -1: not among the frequent
            chosen = np.empty(len(tokens))
            for at in range(0, len(tokens), SCORED):
                c = classes[at : at + SCORED]
                chosen[at : at + SCORED] = class_log_odds(weights, bias, features[:, at : at + SCORED])[np.arange(len(c)), c]
            start = 0
            for end in ends.tolist():
                n = counts[start:end]
                known = n >= 0
                rare = Counter(words[i] for i in tokens[start:end][~known].tolist())
                factored = float(chosen[start:end].sum()) / np.log(10) - float(within[classes[start:end]].sum())
                yield end - start, int(known.sum()), float(np.log10(n[known] + 1).sum()), factored, list(rare.items())
                start = end

        def score(texts: list) -> list:
            return [scored for part in in_parts(texts) for scored in score_part(part)]

        return score

    outputs = "n_tokens bigint, known bigint, logs double, factored double, rare array<struct<word:binary,times:bigint>>"
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    # The row numbers are fixed by writing them.
    scored = written(map_texts(numbered, [*carry, "_row"], "text", outputs, make), "scores")
    rare = scored.select("_row", F.explode("rare").alias("r")).select("_row", "r.word", "r.times").join(counts, "word")
    sums = rare.groupBy("_row").agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("count") + 1)).alias("more_logs"))
    both = scored.join(sums, "_row", "left")
    logs: Column = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    total = float(np.log10(vocabulary.tokens + vocabulary.words + 1))
    return both.select(
        *carry,
        "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (logs - F.col("n_tokens") * F.lit(total)).alias("base_score"),
        (logs + F.col("factored")).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model of those outside the held-out fold."""
    docs = documents(spark, data_dir)
    held_out = in_fold(F.col("doc_id"), 7, 2)
    training = docs.where(~held_out)
    counts = written(count_words(training), "counts")
    vocabulary = learn_vocabulary(counts)
    weights, bias = train(training, vocabulary)
    scored = score_texts(docs, counts, vocabulary, weights, bias)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
