"""Path templates of urls against a plain version, and on urls whose labels are hidden."""

import os
import random
import re
from collections import Counter, defaultdict
from math import sqrt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from moodgrid.llm import urlfilter


def made_up_urls(seed):
    """Hosts with sections built alike, sections of their own, slugs, deep paths and odd paths."""
    choice, rows = random.Random(seed), []
    for host in ("a.example", "b.example"):
        for section, bad in [("en", None), ("de", True), ("fr", True), ("shop", False)] * 60:
            tail = choice.choice(["{n}", "{n}", "{n}.html"]) if section != "shop" else choice.choice(["cart", "item/{n}/reviews/{n}/text"])
            label = None if choice.random() < 0.3 else bad
            rows.append((host, f"/{section}/" + tail.replace("{n}", str(choice.randrange(10**6))), label))
        rows += [(host, f"/blog/title-{''.join(choices)}/page", i % 9 > 0) for i, choices in enumerate(choice.choices("abcdefgh", k=9) for _ in range(40))]
    return [*rows, ("", "", None), ("a.example", "//", True), ("a.example", "/" + "x/" * 3000, None), ("a.example", None, None)]


def rejected_leaves(rows):
    """The same judgement, leaf by leaf in plain Python."""
    shape = lambda s: re.sub("[0-9]+", "<n>", re.sub("[0-9a-f]{16,}(?:-[0-9a-f]+)*", "<id>", s))
    leaves = [(h, tuple(shape(s) for s in p.split("/") if s), bad) for h, p, bad in rows if p is not None]
    uses = Counter((h, i, s) for h, path, _ in leaves for i, s in enumerate(path))
    rare = Counter((h, i) for (h, i, s), n in uses.items() if n < 3)
    general = {(h, p): tuple("*" if uses[h, i, s] < 3 and rare[h, i] >= 20 else s for i, s in enumerate(p)) for h, p, _ in leaves}
    children = defaultdict(Counter)
    for h, p, _ in leaves:
        t = general[h, p]
        for i in range(len(t) - 1):
            children[h, t[: i + 1]][t[i + 1]] += 1
    pools = defaultdict(Counter)
    main = {k: max((n, c) for c, n in counts.items())[1] for k, counts in children.items()}
    for (h, node), counts in children.items():
        pools[h, node[:-1], main[h, node]].update(counts)
    alike = set()
    for (h, node), counts in children.items():
        pool = pools[h, node[:-1], main[h, node]]
        total, everything, freedom = counts.total(), pool.total(), len(pool) - 1
        expected = {c: total * n / everything for c, n in pool.items()}
        moved = sum(abs(counts[c] - e) for c, e in expected.items()) / 2 / total
        if moved <= 0.1 or sum((counts[c] - e) ** 2 / e for c, e in expected.items()) <= freedom + 3 * sqrt(2 * freedom):
            alike.add((h, node))
    merged = {(h, t): tuple(f"**/{main[h, t[: i + 1]]}" if i < len(t) - 1 and (h, t[: i + 1]) in alike else s for i, s in enumerate(t)) for (h, _), t in general.items()}
    own, branch, kin = defaultdict(list), defaultdict(list), defaultdict(list)
    for h, p, bad in leaves:
        t = general[h, p]
        if bad is not None:
            own[h, t].append(bad)
            branch[h, t[:-1]].append(bad)
            kin[h, merged[h, t]].append(bad)

    def rejected(h, t):
        share = (sum(kin[h, merged[h, t]]) + 1) / (len(kin[h, merged[h, t]]) + 2)
        for labels in (branch[h, t[:-1]], own[h, t]):
            share = (sum(labels) + share) / (len(labels) + 1)
        return share >= 0.7 and max(len(kin[h, merged[h, t]]), len(branch[h, t[:-1]])) >= 3

    return {(h, p) for (h, p), t in general.items() if rejected(h, t)}


@pytest.mark.parametrize("seed", [1, 2])
def test_rejected_templates_equal_a_plain_version(spark, seed):
    rows = made_up_urls(seed)
    urls = spark.createDataFrame([r for r in rows if r[1] is not None], "host string, path string, bad boolean")
    got = {(r["host"], tuple(r["shapes"])) for r in urlfilter.judge_templates(urlfilter.path_tree(urls)).collect()}
    assert got == rejected_leaves(rows)
    # Nothing is labelled in the English section, but it is built like the bad ones.
    assert ("a.example", ("en", "<n>")) in got and not any(p[:1] == ("shop",) for _, p in got)


def test_templates_judge_urls_whose_rules_are_hidden(spark, data_root):
    """Labels of every fifth url that rules decide are hidden; templates judge them alike on hosts with enough urls."""
    pages = spark.read.parquet(os.path.join(data_root, "sf0.1", "pages.parquet"))
    urls = pages.select("page_id", urlfilter.host_of(F.col("url")).alias("host"), urlfilter.path_of(F.col("url")).alias("path"))
    urls = urls.withColumn("blocked", urlfilter.matching_rule(F.col("host"), F.col("path"), urlfilter.RULES)["verdict"] == "block")
    hidden = F.col("page_id") % 5 == 0
    tree = urlfilter.path_tree(urls.select("host", "path", F.when(~hidden, F.col("blocked")).alias("bad")))
    rejected = urlfilter.judge_templates(tree).withColumn("rejected", F.lit(True))
    judged = urls.withColumn("uses", F.count("*").over(Window.partitionBy("host"))).where(hidden & F.col("blocked").isNotNull())
    judged = judged.withColumn("shapes", urlfilter.segment_shapes(F.col("path"))).join(rejected, ["host", "shapes"], "left")
    counts = judged.groupBy("blocked", (F.col("uses") >= 30).alias("enough")).agg(F.avg(F.coalesce("rejected", F.lit(False)).cast("int")).alias("share"))
    share = {(r["blocked"], r["enough"]): r["share"] for r in counts.collect()}
    assert share[True, True] >= 0.9 and share[False, True] == share[False, False] == 0, share


def test_no_urls(spark):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string, host int")
    assert urlfilter.filter_urls(pages).collect() == []
