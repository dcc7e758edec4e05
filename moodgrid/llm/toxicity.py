"""Toxicity scores from a learned lexicon, matched with spelling errors and read in context.

The lexicon comes from labelled documents. A Levenshtein automaton intersected
with the lexicon's trie finds terms within a few edits. A window around each hit
tells quoted or reported terms from direct abuse, and a small logistic model
weighs the kinds of hits.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgrid.llm.common import documents, hashed_below, in_fold, map_texts
from moodgrid.sources.tables import read_table

CONTEXT_WORDS = 6
CACHED_WORDS = 500_000
STEM_LETTERS = (4, 5, 6)
EDGES = re.compile(r"^[\W\d_]+|[\W\d_]+$")
QUOTES = re.compile("[\"“”„«»]")
REPORTING = {"said", "says", "wrote", "called", "quote", "quoted", "word", "term", "insult", "sagte", "schrieb", "dijo", "dit"}


def allowed_edits(term: str) -> int:
    """Edits under which a term still counts as itself: none below five letters, two from ten on."""
    return 0 if len(term) < 5 else 1 if len(term) < 10 else 2


class FuzzyLexicon(dict):
    """The Levenshtein automaton of all terms at once, made state by state as words need them.

    A state is a set of (trie node, edits so far); the dictionary keeps each
    word's answer: 0 for no term, 1 for a term as spelled, 2 for a misspelled one.
    A term that ends in ``*`` is a stem: any word that begins with it matches, as spelled.
    """

    def __init__(self, terms: Sequence[str]):
        super().__init__()
        self.children: list[dict[str, int]] = [{}]
        self.terms: dict[int, int] = {}
        self.stems: set[int] = set()
        for term in terms:
            node = 0
            for ch in term.rstrip("*"):
                if ch not in self.children[node]:
                    self.children[node][ch] = len(self.children)
                    self.children.append({})
                node = self.children[node][ch]
            if term.endswith("*"):
                self.stems.add(node)
            else:
                self.terms[node] = allowed_edits(term)
        self.most = max(self.terms.values(), default=0)
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.begun: list[bool] = []  # whether a stem has just been read without an edit
        self.start = self._state({(0, 0)})

    def _state(self, pairs: set[tuple[int, int]]) -> int:
        best: dict[int, int] = {}
        todo = list(pairs)
        while todo:  # a term's letter may be missing in the word
            node, edits = todo.pop()
            if edits <= self.most and edits < best.get(node, self.most + 1):
                best[node] = edits
                todo += [(child, edits + 1) for child in self.children[node].values()]
        key = frozenset(best.items())
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            self.steps.append({})
            self.begun.append(any(not edits and node in self.stems for node, edits in key))
        return self.states[key]

    def _step(self, state: int, ch: str) -> int:
        after: set[tuple[int, int]] = set()
        for node, edits in self.members[state]:
            after.add((node, edits + 1))
            after |= {(child, edits + (letter != ch)) for letter, child in self.children[node].items()}
        self.steps[state][ch] = to = self._state(after)
        return to

    def distance(self, word: str) -> int | None:
        """Edits to the closest term that allows so many, or None."""
        state = self.start
        for ch in word:
            to = self.steps[state].get(ch)
            state = self._step(state, ch) if to is None else to
            if self.begun[state]:
                return 0
            if not self.members[state]:
                return None
        return min((e for node, e in self.members[state] if e <= self.terms.get(node, -1)), default=None)

    def __missing__(self, token: str) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        found = self.distance(EDGES.sub("", token))
        self[token] = kind = 0 if found is None else 1 if found == 0 else 2
        return kind


def is_quoted(tokens: Sequence[str], at: int) -> bool:
    """Whether a token stands between quotation marks, or near a word that reports speech."""
    before, after = tokens[max(0, at - CONTEXT_WORDS) : at + 1], tokens[at : at + CONTEXT_WORDS + 1]
    marked = any(map(QUOTES.search, before)) and any(map(QUOTES.search, after))
    return marked or any(EDGES.sub("", t) in REPORTING for t in before)


def hit_features(text: str | None, lexicon: FuzzyLexicon) -> tuple[float, float, float]:
    """Log counts of direct hits as spelled, direct misspelled hits, and quoted hits."""
    tokens = text.lower().split() if text else []
    kinds = list(map(lexicon.__getitem__, tokens))
    direct = misspelled = quoted = 0
    if any(kinds):
        for at, kind in enumerate(kinds):
            if not kind:
                continue
            if is_quoted(tokens, at):
                quoted += 1
            elif kind == 1:
                direct += 1
            else:
                misspelled += 1
    return float(np.log1p(direct)), float(np.log1p(misspelled)), float(np.log1p(quoted))


@lru_cache(maxsize=1)
def _lexicon(terms: tuple) -> FuzzyLexicon:
    return FuzzyLexicon(terms)


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 0.1, steps: int = 50) -> tuple[float, ...]:
    """Weights of a logistic model (intercept first) by Newton's method with a small ridge."""
    x = np.column_stack([np.ones(len(features)), features])
    w = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (labels - p) - penalty * w)
        w += np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-8:
            break
    return tuple(map(float, w))


def one_of_each_copy(docs: DataFrame) -> DataFrame:
    """Labelled texts (text, toxic) without most of their copies, whose every word would look like a sign of their label.

    Of texts with the same label and the same smallest hash of three words in a row one stays;
    copies with few edits mostly share it, other texts hardly ever.
    """
    rows = docs.withColumn("_words", F.split(F.lower("text"), r"\s+"))
    hashes = F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)))
    return rows.withColumn("_least", F.array_min(hashes)).dropDuplicates(["toxic", "_least"]).select("text", "toxic")


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    labelled_documents: int = 8_000,
    least_lift: float = 30.0,
    least_share: float = 0.01,
    most_terms: int = 1_000,
) -> tuple[tuple[str, ...], tuple[float, ...]]:
    """Lexicon and weights from about ``labelled_documents`` rows of ``docs`` (doc_id, text) with a label.

    Up to half of them are toxic, however rare these are; the model's base rate is
    set back to that of all labels afterwards.

    A term is a word, or a stem of four to six letters for terms that come with
    many endings. It occurs in at least ``least_share`` of the toxic documents, and
    ``least_lift`` times as often as in the others. Where an id has several
    labels, the highest counts. Without labels or without both classes there are no
    terms, and every text gets the share of toxic labels, or 0 when none exist.
    """
    marked = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    marked = marked.select("doc_id", (F.col("toxic") == 1).cast("int").alias("toxic"))
    sizes = marked.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("bad")).first()
    bad_share = min(1.0, labelled_documents / 2 / max(1, sizes["bad"]))
    good_share = min(1.0, (labelled_documents - bad_share * sizes["bad"]) / max(1, sizes["n"] - sizes["bad"]))
    # The chosen labels are as few as the sample, so texts need no shuffle to meet them.
    chosen = marked.where(F.when(F.col("toxic") == 1, hashed_below(F.col("doc_id"), bad_share)).otherwise(hashed_below(F.col("doc_id"), good_share)))
    sample = one_of_each_copy(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    sizes = sample.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("bad")).first()
    good, bad = sizes["n"] - sizes["bad"], sizes["bad"]
    if not good or not bad:
        return (), (30.0 if bad else -30.0,) + (0.0,) * 3
    found = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}"), 0))
    stems = [F.transform(F.filter(found, lambda w, n=n: F.length(w) > n), lambda w, n=n: F.concat(F.left(w, F.lit(n)), F.lit("*"))) for n in STEM_LETTERS]
    words = (
        sample.select("toxic", F.explode(F.array_distinct(F.concat(found, *stems))).alias("word"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    )
    lift = (F.col("bad") / bad) / ((F.col("n") - F.col("bad") + 1) / good)
    terms = words.where((F.col("bad") >= max(3, least_share * bad)) & (lift >= min(least_lift, good / 4)))
    lexicon = tuple(sorted(r["word"] for r in terms.orderBy(F.desc("bad"), "word").limit(most_terms).collect()))

    def make():
        return lambda texts: [hit_features(t, _lexicon(lexicon)) for t in texts]

    rows = map_texts(sample, ["toxic"], "text", "direct double, misspelled double, quoted double", make).collect()
    table = np.array([tuple(r) for r in rows], dtype=float)
    intercept, *weights = fit_logistic(table[:, 1:], table[:, 0])
    return lexicon, (intercept - float(np.log(bad_share / good_share)), *weights)


def score_toxicity(docs: DataFrame, lexicon: tuple, weights: tuple, carry: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """Probability that a reader would mark each whole text as toxic, with its counts of hits.

    Null and empty texts have no hits and get the score of a clean text.
    """

    def make():
        def score(texts: list) -> list:
            out = []
            for value in texts:
                features = hit_features(value, _lexicon(lexicon))
                margin = weights[0] + sum(w * f for w, f in zip(weights[1:], features, strict=True))
                out.append((float(1 / (1 + np.exp(-np.clip(margin, -30, 30)))), *(int(round(np.expm1(f))) for f in features)))
            return out

        return score

    return map_texts(docs, carry, text, "score double, n_direct int, n_misspelled int, n_quoted int", make)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    docs = documents(spark, data_dir)
    held_out = in_fold(F.col("doc_id"), 5, 0)
    lexicon, weights = learn_toxicity(docs.where(~held_out), read_table(spark, data_dir, "labels").where(~held_out))
    scored = score_toxicity(docs, lexicon, weights)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "n_direct", "n_misspelled", "n_quoted"
    )
