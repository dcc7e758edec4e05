"""Column expressions over post text.

Everything here is a ``Column -> Column`` function built from Spark's own
string, regex and array functions, so it runs inside whole-stage codegen and
works the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from string import ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodgrid.functions.lexicons import (
    MARKER_LINE_PREFIXES,
    NEGATIVE_MARKERS,
    POSITIVE_MARKERS,
    TRAVEL_PHRASES,
)

# Characters U+0000 to U+0020: what a JVM string trim removes.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# Token separator for keyword matching: anything but a letter or a digit.
NON_WORD_CHARS = r"[^\p{L}\p{Nd}]+"

# Anything but a-z, 0-9 and whitespace. Java looks listed characters up in one table;
# ranges and \s in a class cost it a chain of calls for each character.
UNWANTED_CHARS = f"[^{ascii_lowercase}{digits} \t\n\v\f\r]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flatten_text(text: Column | str, with_commas: bool = False) -> Column:
    """Replace each run of CR and LF (and commas, for comma-separated records) by one space."""
    pattern = r"[\n\r,]+" if with_commas else r"[\n\r]+"
    return F.regexp_replace(_col(text), pattern, " ")


def trim_blanks(text: Column | str) -> Column:
    """Trim every character at or below U+0020 from both ends (tabs and NULs too)."""
    return F.btrim(_col(text), F.lit(CONTROL_AND_SPACE))


def strip_retweet(text: Column | str) -> Column:
    """Remove one leading ``RT`` (no word boundary) and then trim blanks at both ends."""
    return trim_blanks(F.regexp_replace(_col(text), r"\ART", ""))


def reduce_features(text: Column | str, url_token: str = "URL", user_token: str = "USERNAME") -> Column:
    """Lowercase, replace links and mentions by placeholders, and cut letter runs to two.

    The placeholders are upper case on purpose: the sanitizing step that follows
    deletes capitals, so neither placeholder reaches the model.
    """
    t = F.lower(_col(text))
    t = F.regexp_replace(t, r"https?://\S*", url_token)
    t = F.regexp_replace(t, r"\B@\w*", user_token)
    return F.regexp_replace(t, r"([a-z])\1+", "$1$1")


def sanitize_text(text: Column | str) -> Column:
    """Delete everything but a-z, 0-9 and whitespace, collapse whitespace, trim."""
    t = F.regexp_replace(_col(text), UNWANTED_CHARS, "")
    t = F.regexp_replace(t, r"\s+", " ")
    return F.btrim(t, F.lit(" "))


def clean_text(text: Column | str) -> Column:
    """The text the sentiment model sees: feature reduction followed by sanitizing."""
    return sanitize_text(reduce_features(text))


def keyword_tokens(text: Column | str) -> Column:
    """Lowercased text split at every character that is not a letter or a digit."""
    return F.split(F.lower(_col(text)), NON_WORD_CHARS)


def phrase_words(phrase: str) -> list[str]:
    return [w for w in phrase.lower().split() if w]


def phrase_matches(tokens: Column | str, phrase: str) -> Column:
    """True when every word of ``phrase`` is one of ``tokens``, in any order."""
    tokens = _col(tokens)
    cond = None
    for w in phrase_words(phrase):
        term = F.array_contains(tokens, w)
        cond = term if cond is None else (cond & term)
    return cond if cond is not None else F.lit(False)


def _split_phrases(phrases: Sequence[str]) -> tuple[list[str], list[str]]:
    single = [p for p in phrases if len(phrase_words(p)) == 1]
    multi = [p for p in phrases if len(phrase_words(p)) > 1]
    return single, multi


def matches_any_phrase(tokens: Column | str, phrases: Sequence[str] = TRAVEL_PHRASES) -> Column:
    """Keyword filter: some phrase has all of its words among the tokens.

    One-word phrases are tested together with a single hash-based
    ``arrays_overlap``; only multi-word phrases need per-word lookups.
    """
    tokens = _col(tokens)
    single, multi = _split_phrases(phrases)
    cond = None
    if single:
        words = sorted({phrase_words(p)[0] for p in single})
        cond = F.arrays_overlap(tokens, F.array(*[F.lit(w) for w in words]))
        cond = F.coalesce(cond, F.lit(False))
    for p in multi:
        m = phrase_matches(tokens, p)
        cond = m if cond is None else (cond | m)
    return cond if cond is not None else F.lit(False)


def matched_phrases(tokens: Column | str, phrases: Sequence[str] = TRAVEL_PHRASES) -> Column:
    """Array of the phrases (as written) whose words all occur among the tokens."""
    tokens = _col(tokens)
    single, multi = _split_phrases(phrases)
    parts = []
    if single:
        written = {}
        for p in single:
            written.setdefault(phrase_words(p)[0], []).append(p)
        words = sorted(written)
        found = F.array_intersect(tokens, F.array(*[F.lit(w) for w in words]))
        lookup = F.create_map(*[x for w in words for x in (F.lit(w), F.array(*[F.lit(p) for p in written[w]]))])
        parts.append(F.flatten(F.transform(found, lambda w: F.element_at(lookup, w))))
    if multi:
        parts.append(F.array_compact(F.array(*[F.when(phrase_matches(tokens, p), F.lit(p)) for p in multi])))
    if not parts:
        return F.array().cast("array<string>")
    return parts[0] if len(parts) == 1 else F.concat(*parts)


# Sentinels that single-code-point markers are translated to before a plain
# substring test; any sentinel already in the text is deleted first.
_SENTINEL_A = "\u0001"
_SENTINEL_B = "\u0002"


def _single_marker_flags(text: Column, first: Sequence[str], second: Sequence[str]) -> tuple[Column | None, Column | None]:
    """Whether any single-code-point marker of each list occurs, using one ``translate`` pass."""
    a = [m for m in first if len(m) == 1]
    b = [m for m in second if len(m) == 1]
    if not a and not b:
        return None, None
    mapped = F.translate(text, "".join(a) + "".join(b) + _SENTINEL_A + _SENTINEL_B, _SENTINEL_A * len(a) + _SENTINEL_B * len(b))
    return (mapped.contains(_SENTINEL_A) if a else None), (mapped.contains(_SENTINEL_B) if b else None)


def _any_of(flags: list[Column]) -> Column:
    cond = None
    for c in flags:
        cond = c if cond is None else (cond | c)
    return cond if cond is not None else F.lit(False)


def contains_any(text: Column | str, markers: Iterable[str]) -> Column:
    """Case-sensitive substring test against a list of markers."""
    text = _col(text)
    markers = list(markers)
    single, _ = _single_marker_flags(text, markers, [])
    flags = ([single] if single is not None else []) + [text.contains(m) for m in markers if len(m) > 1]
    return _any_of(flags)


def emoticon_label(
    text: Column | str,
    positive: Sequence[str] = POSITIVE_MARKERS,
    negative: Sequence[str] = NEGATIVE_MARKERS,
) -> Column:
    """1.0 when only positive markers occur, 0.0 when only negative ones, else null.

    Emoji markers are single code points and are all tested in one
    ``translate`` pass; the ASCII emoticons are plain substring tests.
    """
    text = _col(text)
    pos_single, neg_single = _single_marker_flags(text, positive, negative)
    pos = _any_of(([pos_single] if pos_single is not None else []) + [text.contains(m) for m in positive if len(m) > 1])
    neg = _any_of(([neg_single] if neg_single is not None else []) + [text.contains(m) for m in negative if len(m) > 1])
    # Exactly one side present: the label is that side. Each test appears once,
    # so a filter on the label (which gets no common-subexpression elimination)
    # evaluates each marker test once.
    return F.when(pos != neg, pos.cast("double"))


def is_marker_line(text: Column | str, prefixes: Sequence[str] = MARKER_LINE_PREFIXES) -> Column:
    """True for collector marker lines (case-sensitive prefixes)."""
    text = _col(text)
    cond = None
    for p in prefixes:
        c = text.startswith(p)
        cond = c if cond is None else (cond | c)
    return cond if cond is not None else F.lit(False)
