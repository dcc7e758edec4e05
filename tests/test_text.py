"""Text cleaning, keyword matching and emoticon labels."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from moodgrid.functions.text import (
    clean_text,
    emoticon_label,
    flatten_text,
    is_marker_line,
    keyword_tokens,
    matches_any_phrase,
    reduce_features,
    sanitize_text,
    strip_retweet,
)
from moodgrid.sources.tables import posts


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "t string").select(expr(F.col("t")).alias("v")).first()["v"]


@pytest.mark.parametrize(
    "text, reduced, cleaned",
    [
        ("Sooooo HAPPY @Bob http://t.co/x #Travel!!! :)", "soo happy USERNAME URL #travel!!! :)", "soo happy travel"),
        ("mail a@b.com", "mail a@b.com", "mail abcom"),
        ("don't go to the café", "don't go to the café", "dont go to the caf"),
        ("@ 1111 aa-aa", "USERNAME 1111 aa-aa", "1111 aaaa"),
        ("@http://x.y z", "USERNAME z", "z"),
        ("😍", "😍", ""),
    ],
)
def test_reduce_and_clean(spark, text, reduced, cleaned):
    assert one(spark, reduce_features, text) == reduced
    assert one(spark, clean_text, text) == cleaned


@pytest.mark.parametrize(
    "text, expected",
    [("RT hi ", "hi"), ("RTE news", "E news"), (" RT hi", "RT hi"), ("rt hi", "rt hi"), ("\tRT\x00 x\r\n", "RT\x00 x"), ("", "")],
)
def test_strip_retweet(spark, text, expected):
    assert one(spark, strip_retweet, text) == expected


@pytest.mark.parametrize(
    "text, label",
    [("ok :)", 1.0), ("no 😭", 0.0), (":) :) :(", None), ("plain", None), (":d", None), ("Re:Dinner", 1.0), ("❤️ love", 1.0)],
)
def test_emoticon_label(spark, text, label):
    assert one(spark, emoticon_label, text) == label


@pytest.mark.parametrize(
    "text, keep",
    [("#Wanderlust", True), ("spot so touristic", True), ("detour", False), ("touristic", False), ("TravelTuesday!", True)],
)
def test_keyword_filter(spark, text, keep):
    assert one(spark, lambda c: matches_any_phrase(keyword_tokens(c)), text) is keep


def test_marker_lines(spark):
    rows = spark.createDataFrame([("collected x",), ("Collected x",), ("COLLECTED x",)], "t string")
    got = [r[0] for r in rows.select(is_marker_line("t")).collect()]
    assert got == [True, True, False]


def test_flatten_text(spark):
    assert one(spark, flatten_text, "a\r\n\nb\tc") == "a b\tc"
    assert one(spark, lambda c: flatten_text(c, with_commas=True), "a,\nb,c") == "a b c"


@settings(max_examples=40, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("aAbB zZ@:/._-é😍\t\n1")), max_size=30))
def test_clean_is_lowercase_and_sanitized(spark, text):
    cleaned = one(spark, clean_text, text)
    assert cleaned == cleaned.lower()
    assert re.fullmatch(r"([a-z0-9]+( [a-z0-9]+)*)?", cleaned)


@settings(max_examples=40, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("aAbB zZ\t\n1")), max_size=30))
def test_clean_is_idempotent_without_deleted_characters(spark, text):
    cleaned = one(spark, clean_text, text)
    assert cleaned == one(spark, clean_text, cleaned)


def test_sanitizing_judges_every_character(spark):
    characters = [chr(c) for c in range(0x20000) if not 0xD800 <= c < 0xE000]
    rows = spark.createDataFrame([("x" + "x".join(characters[i : i + 4096]) + "x",) for i in range(0, len(characters), 4096)], "text string")
    for row in rows.select("text", sanitize_text("text").alias("clean")).collect():
        kept = re.sub(r"[^a-z0-9 \t\n\v\f\r]", "", row.text)
        assert row.clean == re.sub(r"[ \t\n\v\f\r]+", " ", kept).strip(" ")


def test_deletion_can_join_letter_runs(spark):
    # Runs are cut before other characters are deleted, so a deleted ':' can
    # join two runs; a second cleaning then cuts the joined run.
    assert one(spark, clean_text, "AA:A") == "aaa"
    assert one(spark, clean_text, "aaa") == "aa"


def _py_strip(text):
    text = text[2:] if text.startswith("RT") else text
    return text.strip("".join(chr(c) for c in range(33)))


def test_contains_any(spark):
    from moodgrid.functions.text import contains_any

    markers = ["😍", ":)", "❤"]
    got = [one(spark, lambda c: contains_any(c, markers), t) for t in ["a 😍", "x:)", "❤️", "none", ":"]]
    assert got == [True, True, True, False, False]
