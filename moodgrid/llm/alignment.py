"""Tokens of two tokenizers, aligned by the bytes of the text that they cover.

All tokens of both are ordered by their first byte. A running maximum of where they
end shows the places that no token crosses; between two such places lies a group, a
shortest stretch of text that both tokenizers cut out whole. Words recur, so tasks
remember how a word's tokens align.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgrid.llm.common import documents, map_texts
from moodgrid.llm.storage import written
from moodgrid.llm.tokens import WORD_PATTERN, merge_ranks

# A link's two ids in one number.
SECOND_BITS = 32
# Links between the most frequent pairs of ids find their counts in a table that every task holds.
FREQUENT_LINKS = 100_000

# Words whose alignment a task remembers, and words of a text that are looked up at once.
MEMORY_WORDS = 200_000
LOOKUP_WORDS = 50_000
# Neither tokenizer has a token that crosses the start of a single blank and a word after it.
WORD_STARTS = re.compile(r"(?<! )(?= \S)")
BLANKS_TOGETHER = re.compile(r" \s| \Z|\A\s")

# Text in, token ids out; and the bytes of each id.
Encoder = tuple[Callable[[str], np.ndarray], list[bytes]]
# A word's groups as text, its links as bytes, and its tokens: those of the first, and in the upper half those of the second.
Aligned = tuple[str, bytes, int]


def byte_level_encoder(tokenizer: str) -> Encoder:
    """Encoder for a byte-level vocabulary file. Special tokens within a text are ordinary text."""
    import tiktoken
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core already
    with open(tokenizer, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"] for t in content["added_tokens"]}
    ranks = merge_ranks({t: i for t, i in content["model"]["vocab"].items() if t not in special})
    fast = tiktoken.Encoding("vocabulary file", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, i in ranks.items():
        pieces[i] = piece

    def ids(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
        except ValueError:  # a run of about a million blanks
            whole = Tokenizer.from_file(tokenizer)
            whole.encode_special_tokens = True
            return np.array(whole.encode(text, add_special_tokens=False).ids, dtype=np.int64)

    return ids, pieces


def sentence_piece_encoder(model: str) -> Encoder:
    """Encoder for a sentencepiece model, which puts a blank before the text by itself."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_file=model)
    names = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    pieces = [bytes([int(p[3:-1], 16)]) if processor.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
    return (lambda text: np.array(processor.encode(text), dtype=np.int64)), pieces


def token_groups(first_ends: np.ndarray, second_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the group that each token of either side belongs to; the ends are those of tokens laid end to end.

    A group begins at each token that starts where everything before it has ended.
    """
    ends = np.concatenate([first_ends, second_ends])
    starts = np.concatenate([[0], first_ends[:-1], [0], second_ends[:-1]])
    order = np.argsort(starts, kind="stable")
    reached = np.maximum.accumulate(ends[order])
    begins = np.ones(len(order), dtype=np.int64)
    begins[1:] = starts[order][1:] >= reached[:-1]
    groups = np.empty(len(order), dtype=np.int64)
    groups[order] = np.cumsum(begins) - 1
    return groups[: len(first_ends)], groups[len(first_ends) :]


def words_of(text: str) -> list[str]:
    """A text with a blank before it, cut at the starts of words."""
    if BLANKS_TOGETHER.search(text):
        return [w for w in WORD_STARTS.split(" " + text) if w]
    return [" " + w for w in text.split(" ")]


class Aligner:
    """Aligns the tokens of texts, and remembers words."""

    def __init__(self, tokenizer: str, model: str) -> None:
        self.encode_first, self.first_pieces = byte_level_encoder(tokenizer)
        self.encode_second, self.second_pieces = sentence_piece_encoder(model)
        self.first_sizes, self.second_sizes = (np.array([len(p) for p in pieces]) for pieces in (self.first_pieces, self.second_pieces))
        # Each id followed by each mark that can stand after it: within and at the end of a group's first ids, then of its second ids.
        sides = ((self.first_pieces, ",|"), (self.second_pieces, ",;"))
        self.written_ids = [f"{i}{mark}" for pieces, marks in sides for mark in marks for i in range(len(pieces))]
        self.memory: dict[str, Aligned | None] = {}
        if any(b" " in p.lstrip(b" ") for p in self.second_pieces):
            raise ValueError("the model has pieces that reach from one word into the next")

    def align(self, words: list[str]) -> list[Aligned | None]:
        """Each word's alignment, or None if a tokenizer does not give the word back. All words are encoded as one text."""
        text = "".join(words)
        a, b = self.encode_first(text), self.encode_second(text[1:])
        covered = b"".join([self.second_pieces[i] for i in b.tolist()])
        if covered != b"".join([self.first_pieces[i] for i in a.tolist()]) or covered != text.encode():
            return [None] if len(words) == 1 else [self.align([w])[0] for w in words]
        a_ends, b_ends = np.cumsum(self.first_sizes[a]), np.cumsum(self.second_sizes[b])
        a_groups, b_groups = token_groups(a_ends, b_ends)
        # Every token covers a byte, so only the last tokens of a group's two sides end together.
        a_last, b_last = np.append(a_groups[1:] != a_groups[:-1], True), np.append(b_groups[1:] != b_groups[:-1], True)
        firsts, seconds = len(self.first_pieces), len(self.second_pieces)
        marked = np.concatenate([a + firsts * a_last, b + 2 * firsts + seconds * b_last])
        order = np.argsort(np.concatenate([2 * a_groups, 2 * b_groups + 1]), kind="stable")
        ids = [self.written_ids[i] for i in marked[order].tolist()]
        links = ((a[a_last] << SECOND_BITS) | b[b_last]).tobytes()
        word_ends = np.cumsum([len(w.encode()) for w in words])
        a_to, b_to = np.searchsorted(a_ends, word_ends, "right").tolist(), np.searchsorted(b_ends, word_ends, "right").tolist()
        links_to = np.searchsorted(a_ends[a_last], word_ends, "right").tolist()
        found, i, j, k = [], 0, 0, 0
        for x, y, z in zip(a_to, b_to, links_to, strict=True):
            found.append(("".join(ids[i + j : x + y]), links[8 * k : 8 * z], (x - i) | (y - j) << 32))
            i, j, k = x, y, z
        return found

    def known(self, words: list[str]) -> list[Aligned | None]:
        memory = self.memory
        if new := [w for w in dict.fromkeys(words) if w not in memory]:
            if len(memory) + len(new) > MEMORY_WORDS:
                memory.clear()
                new = list(dict.fromkeys(words))
            memory.update(zip(new, self.align(new), strict=True))
        return [memory[w] for w in words]

    def __call__(self, text: str | None) -> tuple:
        """Numbers of tokens of both sides and of groups, the groups as text, and the links."""
        words = words_of(text) if text else []
        parts = [p for i in range(0, len(words), LOOKUP_WORDS) for p in self.known(words[i : i + LOOKUP_WORDS])]
        if not parts or None in parts:
            return 0, 0, 0, "", []
        tokens = sum([p[2] for p in parts])
        links = np.frombuffer(b"".join([p[1] for p in parts]), dtype=np.int64)
        return tokens & 0xFFFFFFFF, tokens >> 32, len(links), "".join([p[0] for p in parts])[:-1], links


@lru_cache(maxsize=1)
def aligner(tokenizer: str, model: str) -> Callable[[list], list]:
    align = Aligner(tokenizer, model)
    return lambda texts: [align(t) for t in texts]


def aligned_tokens(df: DataFrame, carry: Sequence[str], tokenizer: str, model: str, text: str = "text") -> DataFrame:
    """The carried columns with ``n_first``, ``n_second``, ``n_groups``, ``groups`` and ``links`` of each text.

    ``tokenizer`` is a byte-level vocabulary file, ``model`` a sentencepiece model.
    ``groups`` reads ``first ids|second ids;...``. ``links`` has, for each pair of
    tokens that end at the same byte, both ids in one number. A text that is null or
    empty, or that a tokenizer does not give back byte by byte, has no tokens: zeros,
    an empty text and no links.
    """
    columns = "n_first bigint, n_second bigint, n_groups bigint, groups string, links array<bigint>"
    return map_texts(df, carry, text, columns, lambda: aligner(tokenizer, model))


def link_counts(links: DataFrame) -> DataFrame:
    """(link, n, best) over a table of links: how often each occurs, and whether its second id has no more frequent one."""
    counts = written(links.groupBy("link").agg(F.count(F.lit(1)).alias("n")), "links")
    second = F.col("link").bitwiseAND(F.lit((1 << SECOND_BITS) - 1)).alias("second")
    most = counts.groupBy(second).agg(F.max("n").alias("most"))
    return counts.select("link", "n", second).join(most, "second").select("link", "n", (F.col("n") == F.col("most")).alias("best"))


def link_sums(aligned: DataFrame, key: str) -> DataFrame:
    """(key, n_best, count_sum) for rows with links: links that are the best of their second id, and the sum of all links' counts.

    Frequent links meet their counts where they are read, so only rare ones are shuffled.
    """
    links = aligned.select(key, F.explode("links").alias("link"))
    counts = written(link_counts(links), "link-counts")
    frequent = written(counts.orderBy(F.col("n").desc(), "link").limit(FREQUENT_LINKS), "frequent-links")
    known = links.join(F.broadcast(frequent), "link", "left")
    sums = [F.sum(F.col("best").cast("bigint")).alias("n_best"), F.sum("n").alias("count_sum")]
    rare = known.where("n is null").select(key, "link").join(counts.hint("merge"), "link")
    parts = known.where("n is not null").groupBy(key).agg(*sums).unionByName(rare.groupBy(key).agg(*sums))
    return parts.groupBy(key).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def document_alignment(spark, data_dir: str) -> DataFrame:
    """How the documents' tokens under two public tokenizers line up, and how usual their links are in all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = aligned_tokens(documents(spark, data_dir), ["doc_id"], os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    # The rows are numbered as they are written, so repeated ids stay apart.
    rows = written(aligned.select("doc_id", F.monotonically_increasing_id().alias("row"), "n_first", "n_second", "n_groups", digest, "links"), "aligned")
    sums = link_sums(rows.where("n_groups > 0"), "row")
    zero = F.lit(0).cast("bigint")
    # The links are counted before the join, which would shuffle them otherwise.
    counted = rows.withColumn("n_links", F.size("links").cast("bigint")).drop("links")
    return counted.join(sums, "row", "left").select(
        "doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", "n_links",
        F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256",
    )
