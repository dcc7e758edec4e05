"""Spelling variants against comparing all pairs of words."""

import random

from pyspark.sql import functions as F

from moodgrid.llm.spelling import letter_runs, near_words, spelling_variants, word_counts


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[start + (len(a) == len(b)) :] == b[start + 1 :]


def made_up_words():
    """Random words over few letters, so that many are one edit apart."""
    chance = random.Random(5)
    words = {"".join(chance.choice("abé") for _ in range(chance.randint(2, 9))) for _ in range(700)}
    return {w: chance.choice([2, 3, 25, 40, 400, 5_000]) for w in words}


def test_all_pairs_within_one_edit_are_found(spark):
    words = made_up_words()
    got = {tuple(r) for r in near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert got == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_forms_and_roots_match_a_plain_version(spark):
    n = made_up_words()
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in form.items() if n[v] >= 10 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    got = {tuple(r) for r in spelling_variants(spark.createDataFrame(list(n.items()), "word string, n bigint")).collect()}
    assert got == {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def test_words_are_runs_of_latin_letters(texts):
    rows = [(1, "HARBOUR Harbour-side ÀÉÎÕÜßÿ"), (2, None), (3, ""), (4, "x1harbours2 short Ωmega漢字"), (5, "harbour " * 50_000)]
    counts = {r.word: r.n for r in word_counts(letter_runs(texts(rows)), fewest=1).collect()}
    assert counts == {"harbour": 50_002, "ÀÉÎÕÜßÿ": 1, "harbours": 1}
    assert {r.word for r in letter_runs(texts(rows), shortest=1).where(F.col("doc_id") == 4).collect()} == {"x", "harbours", "short", "mega"}


def test_no_words_no_variants(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n bigint")).count() == 0
