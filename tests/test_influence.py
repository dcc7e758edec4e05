"""Influence and its sources against a plain version."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from moodgrid.functions.text import CONTROL_AND_SPACE
from moodgrid.operators.posts import is_travel_post
from moodgrid.plans.influence import influence, influential_accounts
from moodgrid.plans.posts import first_posts


def plain_influence(echoes):
    gives, by = defaultdict(set), defaultdict(set)
    for fan, author in echoes:
        gives[fan].add(author)
        by[author].add(fan)
    values = dict.fromkeys(by, 1.0)
    for _ in range(300):
        values = {a: 1 + 0.85 * sum(values.get(f, 1.0) / len(gives[f]) for f in fans) for a, fans in by.items()}
    return values


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_accounts_equal_a_plain_version(spark, request, folder):
    data = request.getfixturevalue(folder)
    rows = first_posts(spark, data, "created_at_ms", "user_id", "lang", "text").withColumn("travel", is_travel_post()).collect()
    first = {}
    for r in sorted(rows, key=lambda r: (r.created_at_ms, r.post_id)):
        first.setdefault(r.text.strip(CONTROL_AND_SPACE), r)
    echoes, shared = set(), defaultdict(set)
    for r in rows:
        text = r.text.strip(CONTROL_AND_SPACE)
        if not re.match(r"RT[\x00-\x20]", text):
            continue
        rest = re.sub(r"\A@[^\x00-\x20:]+:", "", text[2:].strip(CONTROL_AND_SPACE)).strip(CONTROL_AND_SPACE)
        source = first.get(rest) if rest else None
        if source and source.created_at_ms < r.created_at_ms and source.travel and source.user_id != r.user_id:
            echoes.add((r.user_id, source.user_id))
            shared[source.user_id].add(source.post_id)
    values = plain_influence(echoes)
    got = {r.user_id: r for r in influential_accounts(spark, data).collect()}
    assert got.keys() == values.keys()
    for user, value in values.items():
        assert got[user].influence == pytest.approx(value, rel=1e-3)
        assert (got[user].echoed_by, got[user].posts) == (sum(a == user for _, a in echoes), len(shared[user]))


def test_influence_flows_around_circles_and_along_chains(spark, tmp_path):
    circle = [(1, 2), (2, 3), (3, 1), (3, 4)]
    chain = [(i, i + 1) for i in range(10, 16)] + [(fan, 10) for fan in range(100, 140)]
    table = spark.createDataFrame(circle + chain, "fan bigint, user_id bigint")
    got = {r.user_id: r.influence for r in influence(spark, table, str(tmp_path)).collect()}
    assert got == {k: pytest.approx(v, rel=1e-3) for k, v in plain_influence(circle + chain).items()}
    assert influence(spark, table.where(F.lit(False)), str(tmp_path / "none")).count() == 0
