"""SimHash against a plain version, and the search for near fingerprints against comparing all pairs."""

import random
import re

import pytest
import xxhash

from moodgrid.llm.fingerprints import BITS, block_tables, find_near, fingerprints

# Made-up texts: empty, blank, repeated, one word, no letters, long.
TEXTS = [
    (1, "The ferry leaves the old harbour at noon"), (2, "The ferry leaves the old harbour at noon"), (3, None), (4, ""), (5, "  \n "),
    (6, "word"), (7, "### $$ ###"), (8, "Überall Größe\tund   Maß"), (9, "again and again " * 20_000), (10, "x" * 100_000),
]


def plain_fingerprint(text):
    votes = [0] * BITS
    for word in re.split(r"\s+", (text or "").lower()):
        hashed, weight = xxhash.xxh64(word.encode(), seed=42).intdigest(), 1 if len(word) <= 3 else min(len(word), 16)
        for i in range(BITS):
            votes[i] += weight if hashed >> i & 1 else -weight
    return sum(1 << i for i, v in enumerate(votes) if v > 0)


def test_fingerprints_match_a_plain_version(texts):
    got = {r.doc_id: r.fingerprint & (1 << BITS) - 1 for r in fingerprints(texts(TEXTS), ["doc_id"]).collect()}
    assert got == {i: plain_fingerprint(t) for i, t in TEXTS}
    assert got[1] == got[2] and got[3] == got[4]


def test_rows_with_equal_keys_vote_together(texts):
    both = fingerprints(texts([(None, "one two"), (None, "three")]), ["doc_id"]).collect()
    assert [(r.doc_id, r.fingerprint & (1 << BITS) - 1) for r in both] == [(None, plain_fingerprint("one two three"))]


def test_no_texts_no_fingerprints(texts):
    assert fingerprints(texts([]), ["doc_id"]).count() == 0


@pytest.mark.parametrize("radius", [0, 1, 3])
def test_search_finds_all_within_the_radius(spark, radius):
    chance = random.Random(radius)
    values = [chance.getrandbits(BITS) for _ in range(40)]
    for v in values[:40]:
        for flips in (1, 2, 3, 4):
            values.append(v ^ sum(1 << b for b in chance.sample(range(BITS), flips)))
    signed = [v - (1 << BITS) if v >> BITS - 1 else v for v in values]
    table = spark.createDataFrame([(v,) for v in [*signed, *signed[:9], None]], "fingerprint bigint")
    asked = spark.createDataFrame([(v,) for v in signed[:60]], "fingerprint bigint")
    got = {tuple(r) for r in find_near(asked, table, radius).collect()}
    mask = (1 << BITS) - 1
    assert got == {(a, b) for a in signed[:60] for b in signed if 1 <= ((a ^ b) & mask).bit_count() <= radius}


def test_more_rows_get_longer_blocks():
    kept = [min(m.bit_count() for m in block_tables(rows, 3)) for rows in (1_000, 10**6, 10**10)]
    assert kept == sorted(kept) and kept[-1] >= 30
