"""Reports for travellers and travel agencies: where to go next, who travels where, what people talk about.

All of them start from posts counted once. Accounts can be very active, so their
posts are reduced to one row per country, or cut by time, before they meet.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodgrid.functions.geo import approx_location
from moodgrid.functions.time import HOUR_MS
from moodgrid.operators.medians import grouped_median
from moodgrid.operators.posts import attach_iso3, bounded_broadcast, delivery_order, first_delivery
from moodgrid.operators.text_model import tokenize
from moodgrid.operators.weather import GRID_KEYS, add_grid_keys, distinct_grid
from moodgrid.plans.posts import SQL_FIRST_TEXTS, SQL_RING_MEAN, labelled_country_posts, sql_travel_posts, travel_posts
from moodgrid.session import work_path
from moodgrid.sources.sinks import write_table
from moodgrid.sources.tables import country_codes, posts, weather_grid

MINUTE_MS = 60_000


def account_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, country_code, likes) for each country an account has a labelled travel post in; likes if one is positive."""
    known = labelled_country_posts(spark, data_dir).where(F.col("country_code") != "")
    return known.groupBy("user_id", "country_code").agg((F.max("label") == 1.0).alias("likes"))


def country_similarities(likes: DataFrame) -> DataFrame:
    """(country_code, other, similarity) from (user_id, country_code): accounts liking both, over the root of the product of each one's."""
    liked_by = likes.groupBy("country_code").agg(F.count(F.lit(1)).alias("accounts"))
    # An account has at most one row for each country, so its pairs are few however much it posts.
    per_account = likes.groupBy("user_id").agg(F.collect_list("country_code").alias("liked"))
    firsts = per_account.select("liked", F.explode("liked").alias("country_code"))
    pairs = firsts.select("country_code", F.explode("liked").alias("other")).where(F.col("country_code") != F.col("other"))
    both = pairs.groupBy("country_code", "other").agg(F.count(F.lit(1)).alias("both"))
    sized = both.join(liked_by, "country_code").join(liked_by.select(F.col("country_code").alias("other"), F.col("accounts").alias("other_accounts")), "other")
    similarity = F.col("both") / F.sqrt(F.col("accounts").cast("double") * F.col("other_accounts"))
    return sized.select("country_code", "other", similarity.alias("similarity"))


def recommend_countries(countries: DataFrame, k: int) -> DataFrame:
    """Up to ``k`` new countries for each account, from (user_id, country_code, likes): the countries that accounts know."""
    likes = countries.where("likes").select("user_id", "country_code")
    # At most one row for each pair of countries in the lookup.
    similar = bounded_broadcast(country_similarities(likes))
    offered = likes.join(similar, "country_code").groupBy("user_id", F.col("other").alias("country_code")).agg(F.round(F.sum("similarity"), 9).alias("score"))
    new = offered.where(F.col("score") > 0).join(countries, ["user_id", "country_code"], "left_anti")
    best = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "country_code")
    return new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("user_id", "rank", "country_code", "score")


def recommend_destinations(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Up to ``k`` countries for each account that likes one, scored by what accounts of similar taste like.

    An account likes a country if one of its labelled travel posts there is
    positive, and knows it by any labelled post. A country's score is the sum of its
    similarities to those the account likes. Known countries are never recommended.
    """
    return recommend_countries(account_countries(spark, data_dir), k)


def evaluate_recommendations(spark: SparkSession, data_dir: str, k: int = 3, cutoff_ms: int = 1_774_396_800_000) -> DataFrame:
    """How often one of ``k`` recommended countries is one that the account later finds and likes.

    Recommendations come from posts before the cutoff (2026-03-25 00:00 UTC) alone. ``taste`` are those of
    :func:`recommend_destinations`, ``popular`` the countries that most accounts like. Accounts count that
    liked a country before the cutoff and were positive about a new one after it.
    """
    known = labelled_country_posts(spark, data_dir).where(F.col("country_code") != "")
    early, positive = F.col("created_at_ms") < cutoff_ms, F.col("label") == 1.0
    flags = [F.bool_or(early).alias("known"), F.bool_or(early & positive).alias("likes"), F.bool_or(~early & positive).alias("enjoyed")]
    path = work_path(spark, "tables", "countries_before_and_after", data_dir)
    write_table(known.groupBy("user_id", "country_code").agg(*flags), path)
    stays = spark.read.parquet(path)
    before = stays.where("known").select("user_id", "country_code", "likes")
    # One row for each country of the lookup.
    popular = [r.country_code for r in before.where("likes").groupBy("country_code").count().orderBy(F.desc("count"), "country_code").collect()]
    found = F.collect_set(F.when(~F.col("known") & F.col("enjoyed"), F.col("country_code")))
    accounts = stays.groupBy("user_id").agg(F.bool_or("likes").alias("likes"), F.collect_set(F.when(F.col("known"), F.col("country_code"))).alias("known"), found.alias("finds"))
    tested = accounts.where(F.col("likes") & (F.size("finds") > 0))
    by_taste = recommend_countries(before, k).groupBy("user_id").agg(F.collect_list("country_code").alias("taste"))
    most_liked = F.slice(F.array_except(F.lit(popular).cast("array<string>"), "known"), 1, k)
    hits = [F.count_if(F.arrays_overlap(offer, "finds")) for offer in (F.col("taste"), most_liked)]
    totals = tested.join(by_taste, "user_id", "left").agg(F.count(F.lit(1)).alias("accounts"), *[h.alias(name) for h, name in zip(hits, ("taste", "popular"), strict=True)])
    rows = totals.select("accounts", F.explode(F.create_map(F.lit("taste"), "taste", F.lit("popular"), "popular")).alias("method", "hits"))
    return rows.select("method", "accounts", "hits", F.try_divide("hits", "accounts").alias("hit_rate"))


def country_moves(visits: DataFrame, slice_ms: int = HOUR_MS) -> DataFrame:
    """(user_id, from_country, to_country, gap_ms) between neighbouring posts of an account in different countries.

    ``visits`` has user_id, created_at_ms, post_id and country_code. An account's
    posts are put in order within slices of time, and then the slices by their first
    and last post, so even an account with a large part of all posts is shared out.
    """
    post = F.struct("created_at_ms", "post_id", "country_code")
    sliced = visits.select("user_id", F.floor(F.col("created_at_ms") / slice_ms).alias("slice"), post.alias("post"))
    inside = sliced.select("user_id", F.lag("post").over(Window.partitionBy("user_id", "slice").orderBy("post")).alias("before"), "post")
    ends = sliced.groupBy("user_id", "slice").agg(F.min("post").alias("post"), F.max("post").alias("last"))
    between = ends.select("user_id", F.lag("last").over(Window.partitionBy("user_id").orderBy("slice")).alias("before"), "post")
    steps = inside.unionByName(between).where(F.col("before.country_code") != F.col("post.country_code"))
    return steps.select(
        "user_id", F.col("before.country_code").alias("from_country"), F.col("post.country_code").alias("to_country"),
        (F.col("post.created_at_ms") - F.col("before.created_at_ms")).alias("gap_ms"),
    )


def country_travel_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves of accounts from one country to the next: how many, by how many travellers, and the median hours between the posts."""
    src = posts(spark, data_dir).select("post_id", delivery_order(by_text=True), "user_id", "created_at_ms", F.col("place.country_code").alias("iso2"))
    once = attach_iso3(first_delivery(src, ["user_id", "created_at_ms", "iso2"]), country_codes(spark, data_dir), "iso2", "country_code")
    moves = country_moves(once.where(F.col("country_code") != ""))
    pair = ["from_country", "to_country"]
    per_account = moves.groupBy(*pair, "user_id").agg(F.count(F.lit(1)).alias("n"))
    counts = per_account.groupBy(*pair).agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("travellers"))
    usual = grouped_median(moves, pair, "gap_ms", MINUTE_MS)
    return counts.join(usual, pair).select(*pair, "moves", "travellers", (F.col("median") / HOUR_MS).alias("median_hours"))


def distinctive_terms(texts: DataFrame, k: int) -> DataFrame:
    """The ``k`` terms of each country that its texts have more often than others, by log-likelihood.

    ``texts`` has country_code and terms, one row per text; a term counts once in a text.
    """
    sizes = texts.groupBy("country_code").agg(F.count(F.lit(1)).alias("size"))
    # One row per country, so one task can add them up.
    sizes = bounded_broadcast(sizes.withColumn("all_texts", F.sum("size").over(Window.partitionBy())))
    terms = texts.select("country_code", F.explode(F.array_distinct("terms")).alias("term")).where(F.col("term") != "")
    counts = terms.groupBy("country_code", "term").agg(F.count(F.lit(1)).alias("texts"))
    counts = counts.withColumn("everywhere", F.sum("texts").over(Window.partitionBy("term"))).join(sizes, "country_code")
    here, elsewhere = F.col("texts"), F.col("everywhere") - F.col("texts")
    expected = F.col("everywhere").cast("double") * F.col("size") / F.col("all_texts")
    rest = F.when(elsewhere > 0, elsewhere * F.log(elsewhere / (F.col("everywhere") - expected))).otherwise(F.lit(0.0))
    scored = counts.where(here > expected).withColumn("score", F.round(2 * (here * F.log(here / expected) + rest), 6)).where(F.col("score") > 0)
    best = Window.partitionBy("country_code").orderBy(F.col("score").desc(), "term")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("country_code", "rank", "term", "texts", "score")


def country_talking_points(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` terms that set the travel posts of each country apart; a text repeated within a country counts once."""
    written_there = travel_posts(spark, data_dir).where(F.col("country_code") != "").select("country_code", "raw_text").distinct()
    return distinctive_terms(tokenize(written_there, "raw_text"), k)


def promotional_accounts(spark: SparkSession, data_dir: str, max_share: float) -> DataFrame:
    """(user_id) of accounts that wrote more than ``max_share`` of all posts, of any language and topic."""
    src = posts(spark, data_dir).select("post_id", delivery_order(by_text=True), "user_id")
    per_account = first_delivery(src, ["user_id"]).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    total = per_account.agg(F.sum("n")).first()[0] or 0
    return per_account.where(F.col("n") > int(Decimal(str(max_share)) * total)).select("user_id")


def promo_free_country_share(spark: SparkSession, data_dir: str, max_share: float = 0.05) -> DataFrame:
    """The country sentiment share with and without accounts that write more than ``max_share`` of all posts.

    A text counts once in a country, and stays as long as one other account wrote it there.
    """
    if not 0 < max_share <= 1:
        raise ValueError("max_share must be in (0, 1]")
    # Fewer than 1 / max_share accounts can exceed the share.
    loud = bounded_broadcast(promotional_accounts(spark, data_dir, max_share)).withColumn("promotional", F.lit(True))
    labelled = labelled_country_posts(spark, data_dir).join(loud, "user_id", "left")
    texts = labelled.groupBy("country_code", "raw_text").agg(F.max("label").alias("label"), F.bool_or(F.col("promotional").isNull()).alias("kept"))
    positive = F.col("label") == 1.0
    counts = texts.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("labelled"), F.count_if(positive).alias("positive"),
        F.count_if("kept").alias("kept_labelled"), F.count_if(F.col("kept") & positive).alias("kept_positive"),
    )
    shares = counts.withColumns({"share": F.col("positive") / F.col("labelled"), "kept_share": F.try_divide("kept_positive", "kept_labelled")})
    return shares.select(
        "country_code", "labelled", "positive", "share", "kept_labelled", "kept_positive", "kept_share", (F.col("kept_share") - F.col("share")).alias("shift")
    )


def weather_adjusted_country_sentiment(spark: SparkSession, data_dir: str, band_k: float = 2.0) -> DataFrame:
    """Each country's positive share next to the share that its temperatures alone suggest.

    Every temperature band has one share over all countries. A country is expected
    to have the mean of its posts' bands; ``adjusted`` is what it has beyond that.
    Posts are counted per grid node and country before they meet the grid.
    """
    located = labelled_country_posts(spark, data_dir, location=approx_location("geo", "place")).where((F.col("country_code") != "") & F.col("location").isNotNull())
    keyed = add_grid_keys(located.withColumns({"lat": F.col("location.lat"), "lon": F.col("location.lon")}))
    counted = [F.count(F.lit(1)).alias("labelled"), F.count_if(F.col("label") == 1.0).alias("positive")]
    per_node = keyed.groupBy(*GRID_KEYS, "country_code").agg(*counted)
    grid = distinct_grid(weather_grid(spark, data_dir), ["temperature"]).where(F.col("temperature").isNotNull())
    band = F.floor(F.col("temperature") / band_k).alias("band")
    summed = [F.sum("labelled").alias("labelled"), F.sum("positive").alias("positive")]
    per_band = per_node.join(grid, list(GRID_KEYS)).groupBy("country_code", band).agg(*summed)
    everywhere = Window.partitionBy("band")
    band_share = F.sum("positive").over(everywhere) / F.sum("labelled").over(everywhere)
    totals = per_band.withColumn("suggested", F.col("labelled") * band_share).groupBy("country_code").agg(*summed, F.sum("suggested").alias("suggested"))
    share, expected = F.col("positive") / F.col("labelled"), F.col("suggested") / F.col("labelled")
    return totals.select(
        "country_code", "labelled", "positive", share.alias("share"), expected.alias("expected_share"), F.round(share - expected, 9).alias("adjusted")
    )


# ---------------------------------------------------------------- reference SQL


def sql_destinations(posts_where: str = "true") -> str:
    """SQL for :func:`recommend_destinations` from the labelled posts that meet a condition."""
    return f"""
with countries as (
  select user_id, country_code, max(label) = 1.0 as likes
  from ({sql_travel_posts()}) where label is not null and country_code <> '' and {posts_where} group by all),
likes as (select user_id, country_code from countries where likes),
liked_by as (select country_code, count(*) as n from likes group by all),
alike as (
  select a.country_code, b.country_code as other, count(*) / sqrt(any_value(x.n)::double * any_value(y.n)) as similarity
  from likes a join likes b on a.user_id = b.user_id and a.country_code <> b.country_code
  join liked_by x on x.country_code = a.country_code join liked_by y on y.country_code = b.country_code
  group by a.country_code, b.country_code),
offered as (
  select user_id, other as country_code, round(sum(similarity), 9) as score
  from likes join alike using (country_code)
  where (user_id, other) not in (select (user_id, country_code) from countries)
  group by all)
select user_id, (row_number() over (partition by user_id order by score desc, country_code))::int as rank, country_code, score
from offered where score > 0
qualify rank <= 3
"""


DESTINATIONS_SQL = sql_destinations()

RECOMMENDATION_HITS_SQL = f"""
with stays as (
  select user_id, country_code, bool_or(created_at_ms < 1774396800000) as known,
         bool_or(created_at_ms < 1774396800000 and label = 1.0) as likes, bool_or(created_at_ms >= 1774396800000 and label = 1.0) as enjoyed
  from ({sql_travel_posts()}) where label is not null and country_code <> '' group by all),
finds as (
  select user_id, country_code from stays
  where enjoyed and not known and user_id in (select user_id from stays where likes)),
liked_by as (select country_code, count(*) as n from stays where likes group by all),
popular as (
  select user_id, country_code from (select distinct user_id from finds), liked_by
  where (user_id, country_code) not in (select (user_id, country_code) from stays where known)
  qualify row_number() over (partition by user_id order by n desc, country_code) <= 3),
offers as (
  select 'taste' as method, user_id, country_code from ({sql_destinations("created_at_ms < 1774396800000")})
  union all select 'popular', user_id, country_code from popular),
hits as (select method, count(distinct user_id) as hits from offers join finds using (user_id, country_code) group by all)
select method, (select count(distinct user_id) from finds) as accounts, coalesce(hits, 0) as hits,
       coalesce(hits, 0) / nullif((select count(distinct user_id) from finds), 0) as hit_rate
from (values ('taste'), ('popular')) m(method) left join hits using (method)
"""

TRAVEL_FLOWS_SQL = f"""
with steps as (
  select user_id, c.iso3 as to_country, created_at_ms,
         lag(c.iso3) over journey as from_country, lag(created_at_ms) over journey as before_ms
  from {SQL_FIRST_TEXTS} p join country_codes c on c.iso2 = p.place.country_code
  window journey as (partition by user_id order by created_at_ms, post_id))
select from_country, to_country, count(*) as moves, count(distinct user_id) as travellers,
       median((created_at_ms - before_ms)::double) / 3600000 as median_hours
from steps where from_country <> to_country
group by all
"""

PROMO_FREE_SHARE_SQL = f"""
with loud as (
  select user_id from {SQL_FIRST_TEXTS} group by user_id having count(*) * 20 > (select count(distinct post_id) from post_stream)),
texts as (
  select country_code, raw_text, max(label) as label, bool_or(user_id not in (select user_id from loud)) as kept
  from ({sql_travel_posts()}) where label is not null group by all),
counts as (
  select country_code, count(*) as labelled, count(*) filter (where label = 1.0) as positive,
         count(*) filter (where kept) as kept_labelled, count(*) filter (where kept and label = 1.0) as kept_positive
  from texts group by all)
select country_code, labelled, positive, positive / labelled as share, kept_labelled, kept_positive,
       kept_positive / nullif(kept_labelled, 0) as kept_share, kept_positive / nullif(kept_labelled, 0) - positive / labelled as shift
from counts
"""

WEATHER_ADJUSTED_SQL = f"""
with located as (
  select country_code, label, created_at_ms, {SQL_RING_MEAN.format(c="lat")} as lat, {SQL_RING_MEAN.format(c="lon")} as lon
  from ({sql_travel_posts(", geo, place")}) where label is not null and country_code <> ''),
banded as (
  select country_code, label, 2 * floor(temperature / 2) as band
  from located join (select distinct cycle_ms, y, x, temperature from weather_grid) g
    on g.cycle_ms = created_at_ms - ((created_at_ms % 21600000) + 21600000) % 21600000
   and g.y = floor(lat - 33 + 0.5) and g.x = floor(lon + 27 + 0.5)),
shares as (select band, avg(label) as band_share from banded group by band)
select country_code, count(*) as labelled, count(*) filter (where label = 1.0) as positive, avg(label) as share,
       avg(band_share) as expected_share, round(avg(label) - avg(band_share), 9) as adjusted
from banded join shares using (band)
group by country_code
"""
