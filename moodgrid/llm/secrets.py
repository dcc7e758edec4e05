"""Secret scans: fixed credential patterns, and values that would take many guesses.

Besides keys of known shape, any value that follows a credential word is judged
by its guess cost: the cheapest way to build it from common words, dates,
repeats, keyboard walks and brute-force spans. A value that stays expensive is
taken for a secret; a placeholder or an ordinary word is not.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgrid.llm.common import documents, kept_in_worker, map_texts

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGNMENT_WORDS = ("passw", "secret", "token", "api")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "guess")

# Words that announce a credential; the value is whatever follows up to a blank or closing quote.
CREDENTIAL = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|bearer|authorization|(?:api|access|private|auth|client)[_\x20-]?key)["']?\x20*[:=]\x20*["']?(?:(?:bearer|basic)\x20+)?([^\s"'<>,;|]{8,})""",
    re.IGNORECASE | re.ASCII,
)
CREDENTIAL_WORDS = ("pass", "pwd", "secret", "token", "credential", "bearer", "authorization", "key")
LEAST_GUESSES = 10.0  # as a power of ten

# Words that people put into passwords and placeholders; the most frequent words of the texts follow them.
COMMON_WORDS = """
password passwd secret token key apikey admin administrator root user username login guest test demo example sample
default changeme change me welcome hello letmein master dragon monkey shadow sunshine princess football baseball
superman batman summer winter spring autumn january february march april may june july august september october
november december monday tuesday wednesday thursday friday saturday sunday love money computer internet server
database production staging development local public private company office your my the this that here none null
true false undefined placeholder redacted hidden value string text insert enter todo
""".split()
KEYBOARD_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "qwertzuiop", "azertyuiop", "abcdefghijklmnopqrstuvwxyz")
DATE = re.compile(r"(?:19|20)\d\d(?:[-./]?(?:0[1-9]|1[0-2])(?:[-./]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-./]?(?:0[1-9]|1[0-2])[-./]?(?:(?:19|20)\d\d|\d\d)")
PER_SEGMENT = math.log10(2)  # the guesser must also find out how the value is cut


class WordCosts(dict):
    """Guesses for each word as a power of ten, by its rank; words met twice keep their first rank."""

    def __init__(self, words: Sequence[str]):
        super().__init__((w, math.log10(rank + 2)) for rank, w in reversed([*enumerate(words)]))
        self.longest = max(map(len, words), default=0)


BASIC_COSTS = WordCosts(COMMON_WORDS)


@kept_in_worker
def _costs_with(words: tuple[str, ...]) -> WordCosts:
    return WordCosts([*COMMON_WORDS, *words])


def guess_cost(value: str, words: WordCosts = BASIC_COSTS, enough: float = math.inf) -> float:
    """Power of ten of the guesses for a value: the cheapest segmentation, found by dynamic programming.

    Costs of a segment: a common word by its rank (twice as much with capitals),
    a date by the days in two centuries, a repeat of what stands before it by its
    length, a keyboard walk by its start and length, any other character by the
    size of its class. Once no segmentation can stay below ``enough``, the rest of
    the value is not looked at, and the result is a lower bound.
    """
    low, n = value.lower(), len(value)
    cost = [0.0] + [math.inf] * n
    repeated = [0] * 9  # by length of the unit: up to where its repeats are known to go
    look = 16
    for i in range(n):
        if i == look:  # every segmentation has a cut here or passes over to a later one
            look *= 2
            if (least := min(cost[i:])) >= enough:
                return least
        here = cost[i]
        ch = value[i]
        single = 10 if ch.isdigit() else 26 if ch.isalpha() and ch.isascii() else 33 if ch.isascii() else 1000
        cost[i + 1] = min(cost[i + 1], here + math.log10(single))
        here += PER_SEGMENT
        if date := DATE.match(value, i):
            cost[date.end()] = min(cost[date.end()], here + math.log10(73_000))
        for end in range(i + 2, min(n, i + words.longest) + 1):
            rank = words.get(low[i:end])
            if rank is not None:
                cost[end] = min(cost[end], here + rank + (0 if low[i:end] == value[i:end] else math.log10(2)))
        # A unit of up to eight characters before this place, repeated from here on.
        for unit in range(1, min(i, 8) + 1):
            end = max(i, repeated[unit])
            while end < n and value[end] == value[end - unit]:
                end += 1
            repeated[unit] = end
            if end - i >= max(2, unit):
                cost[end] = min(cost[end], here + math.log10(8 * (end - i)))
        for row in KEYBOARD_ROWS:
            for line in (row, row[::-1]):
                at, end = line.find(low[i]), i
                while at >= 0 and end < n and at < len(line) and low[end] == line[at]:
                    at, end = at + 1, end + 1
                if end - i >= 3:
                    cost[end] = min(cost[end], here + math.log10(2 * 47 * (end - i)))
    return cost[n]


def frequent_words(docs: DataFrame, text: str = "text", most: int = 10_000) -> tuple[str, ...]:
    """The ``most`` frequent words of 4 to 20 letters over all texts, which a guesser would try first."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower(F.col(text).cast("string")), F.lit(r"\p{L}{4,}"), 0)).alias("word"))
    counts = words.groupBy("word").count().where(F.length("word") <= 20)
    return tuple(r["word"] for r in counts.orderBy(F.desc("count"), "word").limit(most).collect())


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans of the fixed patterns as (start, end, kind), in code points."""
    low = text.lower()
    spans = []
    if any(w in low for w in ASSIGNMENT_WORDS):
        spans += [(*m.span(), "assign") for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in ACCESS_KEY.finditer(text)]
    spans += [(*m.span(), "hex") for m in HEX_RUN.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def costly_values(text: str, known: Sequence[tuple[int, int, str]], words: WordCosts = BASIC_COSTS, least_guesses: float = LEAST_GUESSES) -> list[tuple[int, int, str]]:
    """Spans of credential values that no known span covers whole and that take at least 10^least_guesses guesses."""
    low = text.lower()
    if not any(w in low for w in CREDENTIAL_WORDS):
        return []
    return [
        (*m.span(1), "guess")
        for m in CREDENTIAL.finditer(text)
        if not any(s <= m.start(1) and m.end(1) <= e for s, e, _ in known)
        and guess_cost(m[1], words, enough=least_guesses) >= least_guesses
    ]


def secret_spans(text: str | None, words: WordCosts = BASIC_COSTS) -> tuple[list, list]:
    """Pattern spans, and all spans with those found by guess cost, each by start and kind."""
    if not text:
        return [], []
    base = pattern_spans(text)
    return base, sorted(base + costly_values(text, base, words), key=lambda s: (s[0], KINDS.index(s[2])))


def joined(spans: Sequence[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_secrets(docs: DataFrame, carry: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """Secrets of every whole text: counts per pattern, and the spans as kind:start:end in code points.

    Null and empty texts have none. ``base_sha256`` digests the pattern spans alone.
    """
    frequent = frequent_words(docs, text)

    def make():
        words = _costs_with(frequent)

        def scan(texts: list) -> list:
            out = []
            for value in texts:
                base, every = secret_spans(value, words)
                kinds = [k for _, _, k in base]
                digest = hashlib.sha256(joined(base).encode()).hexdigest()
                out.append((*(kinds.count(k) for k in KINDS[:3]), digest, joined(every)))
            return out

        return scan

    outputs = "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    return map_texts(docs, carry, text, outputs, make)


def redact(text: str | None, words: WordCosts = BASIC_COSTS, mark: str = "[SECRET]") -> str | None:
    """The text with every secret span replaced; spans that overlap become one mark."""
    _, spans = secret_spans(text, words)
    if not spans:
        return text
    parts, done = [], 0
    for start, end, _ in spans:
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join(parts) + text[done:]


def redact_secrets(docs: DataFrame) -> DataFrame:
    """Documents with their secrets replaced in ``text``; every other column stays as it is."""
    names = docs.columns
    hidden = docs.toDF(*[f"d{i}" for i in range(len(names))])
    at = names.index("text")
    carry = [f"d{i}" for i in range(len(names)) if i != at]
    frequent = frequent_words(docs)

    def make():
        words = _costs_with(frequent)
        return lambda texts: [(redact(t, words),) for t in texts]

    clean = map_texts(hidden, carry, f"d{at}", "clean string", make)
    return clean.select(*[clean["clean" if i == at else f"d{i}"].alias(n) for i, n in enumerate(names)])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(documents(spark, data_dir))
