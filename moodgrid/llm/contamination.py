"""Benchmark decontamination with a suffix automaton of the benchmark items.

The automaton over the items' words follows a document's words and gives, at
each word, the longest run ending there that occurs in some item. Runs of a
window's length mark contaminated words. Items are handled in blocks of bounded
size, so the automaton always fits into a worker however large the benchmark is.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgrid.llm.common import documents, kept_in_worker, map_texts
from moodgrid.sources.tables import read_table

WINDOW_WORDS = 13
BLOCK_WORDS = 200_000

# Bytes that separate words: everything in ASCII but digits and letters.
_ALPHANUMERIC = b"0123456789abcdefghijklmnopqrstuvwxyz"
_SEPARATED = bytes(b if b >= 128 or b in _ALPHANUMERIC else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Words of ASCII letters and digits and all non-ASCII characters, with A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_SEPARATED).split()


def places_of(text: str, spans: Sequence[Sequence[int]]) -> list[list[int]]:
    """Where spans of a text's words begin and end, in characters."""
    whole = text.encode("utf-8", "surrogatepass")
    words = [m.span() for m in re.finditer(rb"[^ ]+", whole.lower().translate(_SEPARATED))]
    # A character begins at every byte that does not continue one.
    begins = np.cumsum((np.frombuffer(whole, np.uint8) & 0xC0) != 0x80)
    return [[int(begins[words[first][0]]) - 1, int(begins[words[end - 1][1] - 1])] for first, end in spans]


def merged(spans: Column) -> Column:
    """Spans (first word, end, first character, end) with those that touch or overlap joined, in order."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.array(last[0], F.greatest(last[1], span[1]), last[2], F.greatest(last[3], span[3]))
        touches = (F.size(done) > 0) & (span[0] <= F.try_element_at(done, F.lit(-1))[1])
        return F.when(touches, F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.array().cast("array<array<int>>"), add)


def without_places(text: Column, places: Column) -> Column:
    """The text without the characters of disjoint places (begin, end), given in order; what stands around them stays."""
    begins = F.concat(F.array(F.lit(0)), F.transform(places, lambda p: p[1]))
    ends = F.concat(F.transform(places, lambda p: p[0]), F.array(F.length(text)))
    return F.array_join(F.zip_with(begins, ends, lambda begin, end: F.substring(text, begin + 1, end - begin)), "")


class WordAutomaton:
    """Generalised suffix automaton over the items' words, with the windows each item consists of."""

    def __init__(self, items: Iterable[tuple[str, str]], window: int):
        self.window, self.number, self.windows = window, {}, {}
        self.edges, self.link, self.length = [{}], [-1], [0]
        for item, text in items:
            ids = [self.number.setdefault(w, len(self.number)) for w in words_of(text)]
            if not ids:
                continue
            size = min(window, len(ids))
            for i in range(len(ids) - size + 1):
                self.windows.setdefault(tuple(ids[i : i + size]), set()).add(item)
            at = 0
            for word in ids:
                at = self._extend(at, word)
        self.sizes = sorted({len(w) for w in self.windows})

    def _extend(self, last: int, word: int) -> int:
        """Append one word after state ``last``; states that exist already are used again."""
        edges, link, length = self.edges, self.link, self.length
        to = edges[last].get(word)
        if to is not None and length[to] == length[last] + 1:
            return to
        if to is not None:
            return self._split(last, word, to)
        new = len(length)
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and word not in edges[at]:
            edges[at][word] = new
            at = link[at]
        if at >= 0:
            to = edges[at][word]
            link[new] = to if length[to] == length[at] + 1 else self._split(at, word, to)
        return new

    def _split(self, at: int, word: int, to: int) -> int:
        twin = len(self.length)
        self.edges.append(dict(self.edges[to]))
        self.length.append(self.length[at] + 1)
        self.link.append(self.link[to])
        self.link[to] = twin
        while at >= 0 and self.edges[at].get(word) == to:
            self.edges[at][word] = twin
            at = self.link[at]
        return twin

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Half-open spans of words inside occurring windows, in order, and the items they belong to."""
        shortest = self.sizes[0] if self.sizes else len(words) + 1
        if len(words) < shortest:
            return [], set()
        ids = np.fromiter(map(self.number.get, words, repeat(-1)), np.int64, len(words))
        # Only runs of words that all occur in the benchmark can hold a window.
        unknown = np.flatnonzero(ids < 0)
        starts = np.concatenate([[0], unknown + 1])
        ends = np.concatenate([unknown, [len(ids)]])
        long_enough = ends - starts >= shortest
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        for start, end in zip(starts[long_enough].tolist(), ends[long_enough].tolist(), strict=True):
            run = ids[start:end].tolist()
            at = matched = 0
            for i, word in enumerate(run, 1):
                while at and word not in self.edges[at]:
                    at = self.link[at]
                    matched = self.length[at]
                at = self.edges[at].get(word, 0)
                matched = matched + 1 if at else 0
                for size in reversed(self.sizes):
                    if size > matched:
                        continue
                    owners = self.windows.get(tuple(run[i - size : i]))
                    if owners:
                        items |= owners
                        spans.append((start + i - size, start + i))
        return merge_spans(spans), items


def merge_spans(spans: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    """Union of half-open spans as disjoint spans in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(map(tuple, spans)):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


@kept_in_worker
def _automaton(items: tuple, window: int) -> WordAutomaton:
    return WordAutomaton(items, window)


def item_blocks(benchmark: DataFrame, item: str = "item_id", text: str = "text", block_words: int = BLOCK_WORDS):
    """Benchmark items as tuples of (id, text), block by block; a block holds about ``block_words`` words."""
    block, size = [], 0
    rows = benchmark.select(F.col(item).cast("string"), F.col(text).cast("string")).where(F.col(text).isNotNull() & F.col(item).isNotNull())
    for name, value in rows.toLocalIterator():
        block.append((name, value))
        size += len(words_of(value))
        if size >= block_words:
            yield tuple(block)
            block, size = [], 0
    if block:
        yield tuple(block)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    carry: Sequence[str] = ("doc_id",),
    text: str = "text",
    window: int = WINDOW_WORDS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Words of every document that lie inside a benchmark window, and the items concerned.

    A window is ``window`` consecutive words of an item; a shorter item is one
    window. Adds ``n_words``, ``spans`` (disjoint word spans, end exclusive),
    ``places`` (the same in characters) and ``items`` (ids as sorted strings). Null and wordless texts have no words;
    items without id or words are ignored; repeated items count once.
    """
    carried = [f"c{i}" for i in range(len(carry))]
    result = docs.select(*[F.col(c).alias(n) for c, n in zip(carry, carried, strict=True)], F.col(text).alias("text"))

    def scanner(items: tuple):
        def make():
            def scan(texts: list) -> list:
                automaton = _automaton(items, window)
                out = []
                for value in texts:
                    words = words_of(value)
                    spans, owners = automaton.scan(words)
                    places = places_of(value, spans) if spans else []
                    out.append((len(words), [[*s, *p] for s, p in zip(spans, places, strict=True)], sorted(owners)))
                return out

            return scan

        return make

    # One pass over the texts per block; its findings stay beside the row until all are in.
    found: list[str] = []
    for k, items in enumerate(item_blocks(benchmark, block_words=block_words)):
        outputs = f"words{k} bigint, spans{k} array<array<int>>, items{k} array<string>"
        result = map_texts(result, [*carried, "text", *found], "text", outputs, scanner(items))
        found += [f"words{k}", f"spans{k}", f"items{k}"]
    if not found:
        result = map_texts(result, carried, "text", "words0 bigint, spans0 array<array<int>>, items0 array<string>", scanner(()))
        found = ["words0", "spans0", "items0"]
    spans, items = F.col("spans0"), F.col("items0")
    if len(found) > 3:
        spans = merged(F.concat(*found[1::3]))
        items = F.array_sort(F.array_distinct(F.concat(*found[2::3])))
    return result.select(
        *[F.col(n).alias(c) for c, n in zip(carry, carried, strict=True)], F.col("words0").alias("n_words"),
        F.transform(spans, lambda s: F.slice(s, 1, 2)).alias("spans"), F.transform(spans, lambda s: F.slice(s, 3, 2)).alias("places"), items.alias("items"),
    )


def words_in(spans: Column) -> Column:
    """How many words disjoint spans cover."""
    return F.aggregate(spans, F.lit(0).cast("bigint"), lambda n, s: n + s[1] - s[0])


def is_contaminated(n_hit: Column, n_words: Column, least_percent: int = 5) -> Column:
    """Whether benchmark windows cover at least this share of a document's words."""
    return (n_hit > 0) & (100 * n_hit >= least_percent * n_words)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document occurs in the benchmark, with a digest of the items it shares words with."""
    found = find_contamination(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    hit = found.withColumn("n_hit", words_in(F.col("spans")))
    return hit.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
        "spans",
    )


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, least_words: int = WINDOW_WORDS) -> DataFrame:
    """Documents without their benchmark passages, with all their columns.

    Documents of which benchmark windows cover a twentieth or more are dropped.
    From the others every passage of at least ``least_words`` words is cut; shorter
    ones, which only items shorter than a window have, are common phrases and stay.
    """
    names = docs.columns
    text = f"d{names.index('text')}"
    found = find_contamination(docs.toDF(*[f"d{i}" for i in range(len(names))]), benchmark, carry=[f"d{i}" for i in range(len(names))], text=text)
    kept = found.where(~is_contaminated(words_in(F.col("spans")), F.col("n_words")))
    long = F.transform(F.filter(F.arrays_zip("spans", "places"), lambda s: s["spans"][1] - s["spans"][0] >= least_words), lambda s: s["places"])
    cut = F.when(F.size(long) > 0, without_places(F.col(text), long)).otherwise(F.col(text))
    return kept.withColumn(text, cut).select(*[F.col(f"d{i}").alias(n) for i, n in enumerate(names)])
