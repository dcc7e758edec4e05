"""Travel reports against plain versions of their rules, and the laws that they keep."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from moodgrid.operators.medians import grouped_median
from moodgrid.operators.text_model import tokenize
from moodgrid.plans import travel
from moodgrid.plans.posts import travel_posts


@pytest.fixture(params=["sf001", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


def test_medians_equal_sorting(spark):
    chance = random.Random(3)
    rows = [(chance.choice(["a", "b", None]), chance.randint(-50, 5_000) // chance.choice([1, 400])) for _ in range(999)] + [("one", 7), ("two", 1), ("two", 2), ("none", None)]
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    table = spark.createDataFrame(rows, "key string, value bigint")
    for width in (1, 100, 10**6):
        assert {r.key: r.median for r in grouped_median(table, ["key"], "value", width).collect()} == {k: median(v) for k, v in groups.items()}


def test_moves_do_not_depend_on_slices(spark):
    chance = random.Random(4)
    visits = [(chance.choice([1, 1, 1, 2]), chance.randint(0, 90), i, chance.choice(["FRA", "ESP", "ITA"])) for i in range(500)]
    expected, last = Counter(), {}
    for user, at, _, country in sorted(visits, key=lambda v: v[:3]):
        if user in last and last[user][1] != country:
            expected[user, last[user][1], country, at - last[user][0]] += 1
        last[user] = (at, country)
    table = spark.createDataFrame(visits, "user_id bigint, created_at_ms bigint, post_id bigint, country_code string")
    for slice_ms in (1, 7, 1_000):
        assert Counter(tuple(r) for r in travel.country_moves(table, slice_ms).collect()) == expected


def test_talking_points_equal_a_plain_version(spark, data):
    posts = travel_posts(spark, data).where("country_code <> ''").select("country_code", "raw_text").distinct()
    rows = [(r.country_code, set(r.terms) - {""}) for r in tokenize(posts, "raw_text").select("country_code", "terms").collect()]
    sizes, here = Counter(c for c, _ in rows), Counter((c, t) for c, terms in rows for t in terms)
    everywhere = Counter(t for _, terms in rows for t in terms)
    scored = defaultdict(list)
    for (country, term), a in here.items():
        b, e = everywhere[term] - a, everywhere[term] * sizes[country] / len(rows)
        if a > e:
            score = round(2 * (a * math.log(a / e) + (b * math.log(b / (a + b - e)) if b else 0)), 6)
            if score > 0:
                scored[country].append((-score, term, a))
    expected = {(c, i): (t, a, -s) for c, terms in scored.items() for i, (s, t, a) in enumerate(sorted(terms)[:10], 1)}
    got = {(r.country_code, r.rank): (r.term, r.texts, r.score) for r in travel.country_talking_points(spark, data).collect()}
    assert expected and got.keys() == expected.keys()
    assert all(got[k][:2] == v[:2] and got[k][2] == pytest.approx(v[2], abs=2e-6) for k, v in expected.items())


def test_no_account_is_sent_where_it_has_been(spark, data):
    offered = travel.recommend_destinations(spark, data)
    assert offered.count() > 0
    assert offered.join(travel.account_countries(spark, data), ["user_id", "country_code"]).count() == 0
    assert offered.agg(F.max("rank"), F.min("score")).first()[0] <= 3


def test_no_account_has_more_than_all_posts(spark, data):
    rows = travel.promo_free_country_share(spark, data, max_share=1).collect()
    assert rows and all(r["shift"] == 0 and r.kept_labelled == r.labelled for r in rows)
    assert all(r.kept_labelled <= r.labelled for r in travel.promo_free_country_share(spark, data).collect())


def test_adjusted_shares_cancel_out(spark, data):
    total, rows = travel.weather_adjusted_country_sentiment(spark, data).agg(F.sum(F.col("labelled") * F.col("adjusted")), F.count("*")).first()
    assert rows > 0 and abs(total) < 1e-5
