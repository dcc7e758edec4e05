"""Packing tokenised documents into fixed windows by non-negative least squares.

Documents are cut into full windows and one rest. The rests' lengths form a
histogram with at most one bin per token count, whatever the size of the corpus.
Combinations of few lengths that fill a window exactly are weighted by
non-negative least squares against that histogram and rounded; what remains is
packed greedily. The plan of combinations then tells each piece its place from
its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodgrid.llm.common import documents, free_after, map_texts
from moodgrid.llm.storage import written
from moodgrid.llm.tokens import byte_pair_encoder

WINDOW = 2048
END_ID = 1
# Groups into which the pieces of one length are dealt, so that no length is ranked by one task.
RANK_GROUPS = 64

free_after(__name__, byte_pair_encoder)


def cut(ids: bytes, window: int) -> list[tuple[int, int, int]]:
    """(start, length, crc32) of a document's pieces: full windows, then the rest."""
    total = len(ids) // 4
    return [
        (start, min(window, total - start), zlib.crc32(ids[4 * start : 4 * min(start + window, total)]))
        for start in range(0, total, window)
    ]


def document_pieces(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID, text: str = "text", carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Pieces of every document's ids followed by the end id; a null or empty text is that id alone."""
    end = end_id.to_bytes(4, "little")

    def make():
        encode = byte_pair_encoder(tokenizer)

        def split(texts: list) -> list:
            out = []
            for value in texts:
                ids = (encode(value) if value else b"") + end
                out.append(([list(p) for p in cut(ids, window)], len(ids) // 4))
            return out

        return split

    found = map_texts(docs, carry, text, "pieces array<array<bigint>>, doc_tokens bigint", make)
    piece = F.explode("pieces").alias("piece")
    return found.select(*carry, "doc_tokens", piece).select(
        *carry,
        F.col("piece")[0].alias("start"),
        F.col("piece")[1].alias("length"),
        F.col("piece")[2].alias("ids_crc32"),
        "doc_tokens",
    )


def filling_combinations(lengths: np.ndarray, window: int, most: int = 400_000) -> np.ndarray:
    """Pairs and triples of the given lengths that fill the window exactly, as rows padded with 0.

    With very many lengths the triples are thinned evenly to about ``most``;
    what they would have packed is left to the greedy step.
    """
    present = np.zeros(window + 1, dtype=bool)
    present[lengths] = True
    pairs = np.array([(window - a, a, 0) for a in lengths if a <= window - a and present[window - a]], dtype=np.int64).reshape(-1, 3)
    triples = []
    for a in lengths[lengths <= window // 3]:
        b = lengths[(lengths >= a) & (lengths <= (window - a) // 2)]
        b = b[present[window - a - b]]
        triples.append(np.column_stack([window - a - b, b, np.full(len(b), a)]))
    triples = np.concatenate(triples) if triples else np.zeros((0, 3), np.int64)
    step = max(1, -(-len(triples) // most))
    return np.concatenate([pairs, triples[::step]])


def repeat_counts(combinations: np.ndarray, histogram: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative repeats x that bring the combinations' total lengths closest to the histogram.

    Minimises |A x - h|^2 for x >= 0, where A counts a combination's lengths,
    by accelerated projected gradients.
    """
    used = combinations > 0
    flat, rows = combinations[used], np.nonzero(used)[0]
    target = histogram.astype(float)
    target[0] = 0

    def forward(x: np.ndarray) -> np.ndarray:
        return np.bincount(flat, weights=x[rows], minlength=len(target))

    def backward(r: np.ndarray) -> np.ndarray:
        return np.bincount(rows, weights=r[flat], minlength=len(combinations))

    # The largest eigenvalue of A'A, by power iteration, gives the step.
    v = np.ones(len(combinations))
    for _ in range(20):
        v = backward(forward(v / np.linalg.norm(v)))
    rate = 1 / (1.1 * np.linalg.norm(v))
    x = y = np.zeros(len(combinations))
    t = 1.0
    for _ in range(steps):
        after = np.maximum(0, y - rate * backward(forward(y) - target))
        t_after = (1 + np.sqrt(1 + 4 * t * t)) / 2
        y = after + (t - 1) / t_after * (after - x)
        x, t = after, t_after
    return x


def plan_windows(histogram: np.ndarray, window: int = WINDOW) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths with their repeats, which use up the histogram exactly.

    ``histogram[n]`` is the number of pieces of length n, 0 < n <= window.
    """
    left = histogram.astype(np.int64).copy()
    plan: list[tuple[tuple[int, ...], int]] = []

    def use(pattern: tuple[int, ...], repeats: int) -> None:
        for n in pattern:
            left[n] -= repeats
        plan.append((pattern, repeats))

    if left[window]:
        use((window,), int(left[window]))
    lengths = np.flatnonzero(left)
    combinations = filling_combinations(lengths, window) if len(lengths) else np.zeros((0, 3), np.int64)
    if len(combinations):
        wanted = repeat_counts(combinations, left)
        for at in np.argsort(-wanted, kind="stable"):
            if wanted[at] < 0.5:
                break
            pattern = tuple(int(n) for n in combinations[at] if n)
            fits = min(int(left[n]) // pattern.count(n) for n in pattern)
            if repeats := min(fits, int(round(wanted[at]))):
                use(pattern, repeats)
    # Greedy rest: the longest piece, then always the longest that still fits.
    while len(rest := np.flatnonzero(left)):
        free, pattern, taken = window, [], {}
        while free:
            fitting = rest[: np.searchsorted(rest, free, side="right")]
            n = next((int(m) for m in fitting[::-1] if left[m] > taken.get(int(m), 0)), 0)
            if not n:
                break
            pattern.append(n)
            taken[n] = taken.get(n, 0) + 1
            free -= n
        use(tuple(pattern), min(int(left[n]) // k for n, k in taken.items()))
    return plan


def slots_of(plan: Sequence[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, repeats, first sequence, offset) for every place in every pattern."""
    slots, next_rank, sequence = [], {}, 0
    for pattern, repeats in plan:
        offset = 0
        for n in pattern:
            first = next_rank.get(n, 0)
            slots.append((n, first, repeats, sequence, offset))
            next_rank[n] = first + repeats
            offset += n
        sequence += repeats
    return slots


def place_pieces(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Give every piece (column ``length``) its ``sequence_id`` and ``offset``.

    ``pieces`` must be a written table, since it is read twice and has to be the
    same both times. Repeated rows are pieces of their own.
    """
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*pieces.columns), F.lit(RANK_GROUPS)))
    sizes = dealt.groupBy("length", "_group").count().collect()  # at most window x RANK_GROUPS rows
    histogram = np.zeros(window + 1, dtype=np.int64)
    starts = []
    for r in sorted(sizes, key=lambda r: (r["length"], r["_group"])):
        starts.append((r["length"], r["_group"], int(histogram[r["length"]])))
        histogram[r["length"]] += r["count"]
    slots = slots_of(plan_windows(histogram, window))

    place = _placer(starts, slots)
    ranked = dealt.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_group").orderBy(*pieces.columns)) - 1)
    placed = ranked.withColumn("_place", place("length", "_group", "_rank"))
    return placed.select(*pieces.columns, F.col("_place.sequence_id").alias("sequence_id"), F.col("_place.offset").alias("offset"))


def _placer(starts: list, slots: list):
    begin = {(n, g): s for n, g, s in starts}
    table = np.array(sorted(slots), dtype=np.int64).reshape(-1, 5)
    # One sorted key for (length, rank): lengths are small, ranks stay far below 2^48.
    keys = (table[:, 0] << 48) + table[:, 1]

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, group: pd.Series, rank: pd.Series) -> pd.DataFrame:
        n = length.to_numpy(np.int64)
        first = np.fromiter((begin[k] for k in zip(n.tolist(), group.tolist(), strict=True)), np.int64, len(n))
        within = first + rank.to_numpy(np.int64)
        slot = table[np.searchsorted(keys, (n << 48) + within, side="right") - 1]
        return pd.DataFrame({"sequence_id": slot[:, 3] + within - slot[:, 1], "offset": slot[:, 4]})

    return place


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pack the documents (doc_id, text) into windows; one row per piece.

    An empty table gives no rows. Every piece lies whole in one sequence, and a
    sequence's pieces follow one another from offset 0.
    """
    pieces = written(document_pieces(docs, tokenizer, window, end_id), "pieces")
    return place_pieces(pieces, window).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into windows of 2048 tokens with the byte-level vocabulary."""
    return pack(documents(spark, data_dir), os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
