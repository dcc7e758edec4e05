"""Language identification by cross-parsing against labelled reference words.

Each language gets a suffix automaton over its most frequent labelled words. A
text is cut, word by word, into the longest phrases that occur in a language's
reference; each phrase costs the bits of a pointer into that reference. The
language with the smallest cost wins.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodgrid.llm.common import documents, hashed_below, in_fold, kept_in_worker, map_texts

LETTERS = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"
# Word costs a worker remembers before it starts afresh.
CACHED_WORDS = 300_000


def words_of(text: str) -> list[str]:
    """Maximal runs of letters. Patterns take fractions and raised digits for letters, so these are cut out here."""
    found = LETTERS.findall(text)
    if text.isascii() or all(map(str.isalpha, found)):
        return found
    return "".join(c if c.isalpha() else " " for c in " ".join(found)).split()


class SuffixAutomaton:
    """All substrings of a text, with greedy parsing of other texts into them."""

    def __init__(self, text: str):
        self.edges: list[dict[str, int]] = [{}]
        link, length, last = [-1], [0], 0
        for ch in text:
            new = len(length)
            self.edges.append({})
            length.append(length[last] + 1)
            link.append(0)
            at = last
            while at >= 0 and ch not in self.edges[at]:
                self.edges[at][ch] = new
                at = link[at]
            if at >= 0:
                to = self.edges[at][ch]
                if length[to] == length[at] + 1:
                    link[new] = to
                else:
                    twin = len(length)
                    self.edges.append(dict(self.edges[to]))
                    length.append(length[at] + 1)
                    link.append(link[to])
                    while at >= 0 and self.edges[at].get(ch) == to:
                        self.edges[at][ch] = twin
                        at = link[at]
                    link[to] = link[new] = twin
            last = new

    def phrases(self, text: str) -> int:
        """How many longest matches cover the text; an unseen character is a phrase of its own."""
        count, at = 0, None
        for ch in text:
            at = self.edges[at].get(ch) if at is not None else None
            if at is None:
                count += 1
                at = self.edges[0].get(ch)
        return count


class WordCosts(dict):
    """Row numbers of words in a growing table of costs, one column per language."""

    def __init__(self, references: Sequence[tuple[str, Sequence[tuple[str, float]]]]):
        super().__init__()
        self.automata, self.bits, self.shares = [], [], []
        for _, words in references:
            text = " " + " ".join(w for w, _ in words) + " "
            self.automata.append(SuffixAutomaton(text))
            self.bits.append(math.log2(len(text) + 1))
            self.shares.append(dict(words))
        self.table = np.zeros((1024, len(references)))

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        # A word's share among the reference words only decides between equal phrase counts.
        self.table[row] = [
            a.phrases(f" {word} ") * b - s.get(word, 0.0)
            for a, b, s in zip(self.automata, self.bits, self.shares, strict=True)
        ]
        self[word] = row
        return row


@kept_in_worker
def _word_costs(references: tuple) -> WordCosts:
    return WordCosts(references)


def learn_references(
    labelled: DataFrame,
    text: str = "text",
    language: str = "lang",
    documents_per_language: int = 300,
    words_per_language: int = 5_000,
) -> tuple:
    """The most frequent words of each language with their shares, from a bounded sample of labelled rows.

    About ``documents_per_language`` rows of each language are chosen by a hash
    of their text. Rows without text or language are ignored. An empty table
    gives no languages.
    """
    rows = labelled.select(F.col(language).cast("string").alias("lang"), F.col(text).cast("string").alias("text"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = [(r["lang"], r["count"]) for r in rows.groupBy("lang").count().collect()]
    chosen = F.lit(False)
    for lang, count in sizes:
        chosen = chosen | ((F.col("lang") == lang) & hashed_below(F.col("text"), min(1.0, documents_per_language / count)))
    words = (
        rows.where(chosen)
        .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    ranked = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    top = words.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= words_per_language).collect()
    found: dict[str, list] = {}
    for r in sorted(top, key=lambda r: (r["lang"], r["rank"])):
        found.setdefault(r["lang"], []).append((r["word"], r["count"]))
    return tuple(
        (lang, tuple((w, c / sum(n for _, n in words)) for w, c in words)) for lang, words in sorted(found.items())
    )


def identify(docs: DataFrame, references: tuple, carry: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """Predict the language of every row from its whole text.

    Adds ``lang_pred``, ``score`` (the winner's posterior share when each
    language's cost is read as a code length) and ``phrase_letters`` (letters
    per phrase of the winner; low when no known language explains the text).
    Null texts, texts without letters and an empty reference give ``und`` with
    score 0. Ties go to the language whose name sorts first.
    """
    names = [lang for lang, _ in references]

    def make():
        def score(texts: list) -> list:
            costs = _word_costs(references)
            out = []
            for value in texts:
                words = words_of(value.lower()) if value else []
                if not words or not names:
                    out.append((UNDETERMINED, 0.0, 0.0))
                    continue
                if len(costs) > CACHED_WORDS:
                    costs.clear()
                rows = np.fromiter(map(costs.__getitem__, words), np.int64, len(words))
                total = costs.table[rows].sum(axis=0)
                best = int(total.argmin())
                share = float(1 / np.exp2(np.minimum(total[best] - total, 0)).sum())
                letters = sum(map(len, words)) + 2 * len(words)
                out.append((names[best], share, float(letters * costs.bits[best] / max(total[best], 1e-9))))
            return out

        return score

    return map_texts(docs, carry, text, "lang_pred string, score double, phrase_letters double", make)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled documents outside the held-out fold."""
    docs = documents(spark, data_dir)
    held_out = in_fold(F.col("doc_id"), 4, 2)
    references = learn_references(docs.where(~held_out))
    found = identify(docs, references)
    return found.select("doc_id", in_fold(F.col("doc_id"), 4, 2).alias("held_out"), "lang_pred", "score", "phrase_letters")


def keep_known_languages(docs: DataFrame, references: Mapping | tuple, least_phrase_letters: float = 2.0) -> DataFrame:
    """Documents written in one of the learned languages, with all their columns.

    Drops rows whose language is undetermined (no text, no letters) and rows
    whose text falls apart into phrases shorter than ``least_phrase_letters``,
    which is what text in an unknown language or script does.
    """
    names = docs.columns
    found = identify(docs, references, carry=names, text="text")
    # The outputs follow the documents' own columns, which may have the same names.
    renamed = found.toDF(*[f"c{i}" for i in range(len(names))], "lang_pred", "score", "phrase_letters")
    known = renamed.where((F.col("lang_pred") != UNDETERMINED) & (F.col("phrase_letters") >= least_phrase_letters))
    return known.select(*[F.col(f"c{i}").alias(n) for i, n in enumerate(names)])
