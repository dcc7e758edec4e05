"""Token alignment against one that walks through the bytes."""

import os
from collections import Counter

from pyspark.sql import functions as F

from moodgrid.llm.alignment import SECOND_BITS, aligned_tokens, byte_level_encoder, link_counts, link_sums, sentence_piece_encoder

# Made-up texts with blanks in odd places, strings of special tokens, long runs and letters outside the vocabularies.
TEXTS = [
    None, "", " ", "a", "The harbour's old ferry, again!", "two  blanks", " first and last ", "tab\t and \n\n lines \n", "x \ny", "<|endoftext|> <s> </s>",
    "Größe ½ ﬁ 漢字かな 🙂🙂", "no" * 5_000, "words and words " * 3_000, "  hard blank", "▁ low ▁line", "The harbour's old ferry, again!", "\x1c \x85 odd",
]


def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def walk(text):
    """Groups as text and links, byte by byte, from each whole text's own encoding."""
    (first, first_pieces), (second, second_pieces) = byte_level_encoder(files()[0]), sentence_piece_encoder(files()[1])
    if not text:
        return "", []
    ends = []
    for ids, pieces in ((first(" " + text).tolist(), first_pieces), (second(text).tolist(), second_pieces)):
        if b"".join(pieces[i] for i in ids) != (" " + text).encode():
            return "", []
        at, found = 0, {}
        for i in ids:
            at += len(pieces[i])
            found[at] = i
        ends.append(found)
    groups, links, sides = [], [], ([], [])
    for at in sorted(ends[0].keys() | ends[1].keys()):
        for side, found in zip(sides, ends, strict=True):
            if at in found:
                side.append(str(found[at]))
        if at in ends[0] and at in ends[1]:
            groups.append("|".join(",".join(side) for side in sides))
            links.append((ends[0][at], ends[1][at]))
            sides = ([], [])
    return ";".join(groups), links


def test_groups_and_links_match_a_walk_through_the_bytes(texts):
    rows = aligned_tokens(texts(list(enumerate(TEXTS))), ["doc_id"], *files()).orderBy("doc_id").collect()
    for text, row in zip(TEXTS, rows, strict=True):
        groups, links = walk(text)
        assert (row.groups, [(v >> SECOND_BITS, v & (1 << SECOND_BITS) - 1) for v in row.links]) == (groups, links), text
        assert row.n_groups == len(links)
        assert row.n_first + row.n_second == (groups.count(",") + groups.count("|") + groups.count(";") + 1 if groups else 0)


def test_sums_match_counts_over_all_texts(spark, monkeypatch):
    monkeypatch.setattr("moodgrid.llm.alignment.FREQUENT_LINKS", 2)
    code = lambda a, b: a << SECOND_BITS | b
    rows = {1: [code(1, 1), code(2, 1), code(1, 1)], 2: [code(1, 1), code(3, 2), code(4, 2)], 3: [code(5, 3)]}
    table = spark.createDataFrame(list(rows.items()), "row bigint, links array<bigint>")
    n = Counter(v for links in rows.values() for v in links)
    best = {v: n[v] == max(m for w, m in n.items() if w & 0xFF == v & 0xFF) for v in n}
    got = {r.row: (r.n_best, r.count_sum) for r in link_sums(table, "row").collect()}
    assert got == {k: (sum(best[v] for v in links), sum(n[v] for v in links)) for k, links in rows.items()}
    assert link_counts(table.select(F.explode("links").alias("link"))).where("best").count() == 4


def test_no_texts_no_rows(texts):
    assert aligned_tokens(texts([]), ["doc_id"], *files()).count() == 0
