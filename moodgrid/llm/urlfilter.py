"""URL filters: explicit rules, and templates of paths that labelled urls show to be bad.

Per host, paths form a tree of segments. Numbers and ids become wildcards by
their shape, rare segments where a host has many of them at the same depth.
Sibling branches whose children are spread alike are merged, so that what labels
say of one branch also counts for the others. A template is rejected when its
labelled urls are bad often enough, after smoothing; without evidence a url is
allowed. Everything is a DataFrame operation, and paths count at their full depth.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodgrid.llm.storage import written
from moodgrid.sources.tables import read_table

# (verdict, host with its subdomains, start of the path)
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
COUNTS = ("n", "labelled", "bad")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query, fragment or end, with A-Z lower-cased."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """The path after the host, up to the query, fragment or end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict, or null."""
    ordered = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = [((host == h) | host.endswith(f".{h}")) & path.startswith(p) for _, h, p in ordered]
    return F.coalesce(*[F.when(f, F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for f, (v, h, p) in zip(fits, ordered, strict=True)])


def segment_shape(segment: Column) -> Column:
    """A segment with its variable parts generalised: long hexadecimal ids, then runs of digits."""
    return F.regexp_replace(F.regexp_replace(segment, r"[0-9a-f]{16,}(?:-[0-9a-f]+)*", "<id>"), r"[0-9]+", "<n>")


def segment_shapes(path: Column) -> Column:
    """The shapes of all segments of a path; empty segments do not count."""
    return F.transform(F.filter(F.split(path, "/"), lambda s: s != ""), segment_shape)


def summed() -> list[Column]:
    return [F.sum(c).alias(c) for c in COUNTS]


def path_tree(urls: DataFrame) -> DataFrame:
    """Leaves of every host's tree (host, shapes) with counts of urls, labelled and bad ones.

    ``urls`` has host, path and bad (null: no label).
    """
    counts = [F.count("*").alias("n"), F.count("bad").alias("labelled"), F.count(F.when(F.col("bad"), 1)).alias("bad")]
    return urls.groupBy("host", segment_shapes(F.col("path")).alias("shapes")).agg(*counts)


def renamed_segments(leaves: DataFrame, segments: str, names: DataFrame, keys: Sequence[str], places: DataFrame) -> DataFrame:
    """Leaves with ``renamed``: their segments, each replaced by the ``name`` that ``names`` has for its ``keys``, if any.

    ``places`` has a row per leaf (host, ``segments``), ``depth`` and segment, with the keys.
    """
    changed = places.join(names, list(keys)).groupBy("host", segments).agg(F.map_from_entries(F.collect_list(F.struct("depth", "name"))).alias("_new"))
    renamed = F.transform(F.col(segments), lambda s, i: F.coalesce(F.try_element_at("_new", i), s))
    return leaves.join(changed, ["host", segments], "left").withColumn("renamed", F.coalesce(renamed, F.col(segments))).drop("_new")


def generalise_values(tree: DataFrame, many_values: int = 20, few_uses: int = 3) -> DataFrame:
    """Add ``template``: the shapes, with a wildcard for segments that are seen fewer than ``few_uses`` times.

    Only where a host has at least ``many_values`` such segments at the same depth.
    """
    places = tree.select("host", "shapes", "n", F.posexplode("shapes").alias("depth", "segment"))
    rare = places.groupBy("host", "depth", "segment").agg(F.sum("n").alias("n")).where(F.col("n") < few_uses)
    variable = rare.groupBy("host", "depth").count().where(F.col("count") >= many_values)
    names = rare.join(variable, ["host", "depth"]).select("host", "depth", "segment", F.lit("*").alias("name"))
    return renamed_segments(tree, "shapes", names, ("host", "depth", "segment"), places.drop("n")).withColumnRenamed("renamed", "template")


def similar_branches(places: DataFrame, most_difference: float = 0.1) -> DataFrame:
    """Branches (``node``) whose children are spread like those of all their kin taken together.

    ``main`` is a branch's most frequent child. Kin are the branches under the same parent with the same most frequent child.
    Either no more than ``most_difference`` of a branch's urls would have to move to
    another child, or the chi-square statistic lies within three deviations of
    what chance gives.
    """
    children = places.where(F.col("child").isNotNull()).groupBy("host", "parent", "node", "child").agg(F.sum("n").alias("n"))
    totals = children.groupBy("host", "node").agg(F.sum("n").alias("total"), F.max(F.struct("n", "child"))["child"].alias("main"))
    children = children.join(totals, ["host", "node"])
    pool = children.groupBy("host", "parent", "main", "child").agg(F.sum("n").alias("pooled"))
    sizes = pool.groupBy("host", "parent", "main").agg(F.sum("pooled").alias("all"), (F.count("*") - 1).alias("freedom"))
    compared = children.join(pool, ["host", "parent", "main", "child"]).join(sizes, ["host", "parent", "main"])
    own, expected = F.col("n") / F.col("total"), F.col("pooled") / F.col("all")
    spread = compared.groupBy("host", "node").agg(
        (F.first("total") * (F.sum(own * own / expected) - 1)).alias("chi_square"),
        (1 - F.sum(F.least(own, expected))).alias("difference"),
        F.first("freedom").alias("freedom"),
        F.first("main").alias("main"),
    )
    by_chance = F.col("freedom") + 3 * F.sqrt(2 * F.col("freedom"))
    return spread.where((F.col("difference") <= most_difference) | (F.col("chi_square") <= by_chance)).select("host", "node", "main")


def merge_branches(templates: DataFrame) -> DataFrame:
    """Add ``merged``: the template, with one name for all similar branches with the same most frequent child.

    Last segments have nothing below them to compare and keep their names.
    """
    steps = templates.select("host", "template", "n", F.posexplode("template").alias("depth", "segment"))
    # A node of the tree is known by the hashes of all segments down to it.
    down = Window.partitionBy("host", "template").orderBy("depth")
    step = F.xxhash64("depth", "segment")
    places = steps.withColumn("node", F.bit_xor(step).over(down)).withColumn("parent", F.col("node").bitwiseXOR(step))
    places = written(places.withColumn("child", F.lead("segment").over(down)), "url-nodes")
    names = similar_branches(places).select("host", "node", F.concat(F.lit("**/"), "main").alias("name"))
    inner = places.where(F.col("child").isNotNull()).select("host", "template", "depth", "node")
    return renamed_segments(templates, "template", names, ("host", "node"), inner).withColumnRenamed("renamed", "merged")


def judge_templates(tree: DataFrame, least_labelled: int = 3, least_purity: float = 0.7) -> DataFrame:
    """The leaves (host, shapes) that are rejected since their smoothed share of bad labels reaches the purity.

    The share of all templates merged into one is (bad + 1) / (labelled + 2). It
    counts as one more label for the branch that a template ends, and that branch's
    share as one more for the template. So the closest labels weigh most, and
    templates without any follow those built like them. With fewer than
    ``least_labelled`` labels in branch and merged template nothing is rejected.
    """
    # Written, since later steps read the generalised leaves several times.
    leaves = written(generalise_values(tree), "url-leaves")
    merged = written(merge_branches(leaves.groupBy("host", "template").agg(*summed())), "url-templates")
    merged = merged.withColumn("branch", F.slice("template", F.lit(1), F.greatest(F.size("template") - 1, F.lit(0))))
    kin = merged.groupBy("host", "merged").agg(((F.sum("bad") + 1) / (F.sum("labelled") + 2)).alias("share"), F.sum("labelled").alias("kin_labelled"))
    branches = merged.groupBy("host", "branch").agg(F.sum("bad").alias("branch_bad"), F.sum("labelled").alias("branch_labelled"))
    branch_share = (F.col("branch_bad") + F.col("share")) / (F.col("branch_labelled") + 1)
    purity = (F.col("bad") + branch_share) / (F.col("labelled") + 1)
    enough = F.greatest("kin_labelled", "branch_labelled") >= least_labelled
    rejected = merged.join(kin, ["host", "merged"]).join(branches, ["host", "branch"]).where(enough & (purity >= least_purity))
    return leaves.join(rejected.select("host", "template"), ["host", "template"]).select("host", "shapes")


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Judge every url (page_id, url): by the longest fitting rule, else by its path template.

    The urls that rules decide are the labelled examples for the templates, so a
    rule that blocks one section of a host also speaks against sections built
    like it; a rule that allows them settles it. Null urls and such without
    ``://`` have empty host and path, which no rule fits. Repeated rows are judged alike.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    tree = written(path_tree(urls.select("host", "path", (F.col("match.verdict") == "block").alias("bad"))), "url-paths")
    rejected = judge_templates(tree).withColumn("rejected", F.lit(True))
    judged = urls.withColumn("shapes", segment_shapes(F.col("path"))).join(rejected, ["host", "shapes"], "left")
    return judged.select(
        "page_id",
        "host",
        "path",
        F.col("match.rule").alias("rule"),
        F.coalesce(F.col("match.verdict"), F.when(F.col("rejected"), "block").otherwise("allow")).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages' urls to allow and which to block."""
    return filter_urls(read_table(spark, data_dir, "pages"))
