"""Reports over landed posts: country sentiment, keywords, markers, locations and arrival.

Deliveries of one post id may differ, so each report takes the earliest delivery
first and filters afterwards. What a report needs of a delivery is computed
before that, so the shuffle carries narrow rows. A promotional account can hold a
tenth of all rows with few distinct texts; groupings aggregate partially before
the shuffle, so such hot keys are collapsed map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgrid.functions.geo import approx_location, location_source, mercator_cell, point_in_box
from moodgrid.functions.lexicons import EUROPE_BOX, NEGATIVE_MARKERS, POSITIVE_MARKERS, TRAVEL_PHRASES
from moodgrid.functions.text import emoticon_label, keyword_tokens, matched_phrases, strip_retweet
from moodgrid.functions.time import HOUR_MS, cycle_text, utc_day, utc_hour
from moodgrid.operators.posts import ORDER_COL, attach_iso3, delivery_order, first_delivery, is_travel_post
from moodgrid.plans.corpora import sql_emoticon_label, sql_strip_retweet
from moodgrid.sources.tables import country_codes, posts, spread_small


def _share(positive: str = "positive", labelled: str = "labelled"):
    return (F.col(positive).cast("double") / F.col(labelled)).alias("share")


def first_posts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Each post once (its earliest delivery), with ``columns`` only."""
    src = posts(spark, data_dir)
    return first_delivery(src.select("post_id", delivery_order("text" in columns), *columns), columns)


def travel_posts(spark: SparkSession, data_dir: str, **extra: Column) -> DataFrame:
    """Each post once; of these, English travel posts with a place: user_id, country_code, raw_text, label and ``extra``.

    The country is alpha-3, '' when unknown; the label is null without a clear
    emoticon. The filters and the label are computed per delivery and only the
    earliest delivery's values are kept.
    """
    src = posts(spark, data_dir).select(
        "post_id", delivery_order(by_text=True), "created_at_ms", "user_id", "lang",
        F.col("place").isNotNull().alias("has_place"), F.col("place.country_code").alias("place_code"), "text",
        *[c.alias(name) for name, c in extra.items()],
    )
    src = spread_small(src)
    candidate = F.col("has_place") & is_travel_post()
    raw_text = strip_retweet("text")
    per_delivery = src.select(
        "post_id", ORDER_COL, "created_at_ms", "user_id",
        candidate.alias("candidate"),
        F.when(candidate, F.col("place_code")).alias("iso2"),
        F.when(candidate, raw_text).alias("raw_text"),
        F.when(candidate, emoticon_label(raw_text)).alias("label"),
        *extra,
    )
    once = first_delivery(per_delivery, ["created_at_ms", "user_id", "candidate", "iso2", "raw_text", "label", *extra])
    return attach_iso3(once.where("candidate"), country_codes(spark, data_dir), "iso2", "country_code")


def labelled_country_posts(spark: SparkSession, data_dir: str, **extra: Column) -> DataFrame:
    """The :func:`travel_posts` whose emoticons give a label."""
    return travel_posts(spark, data_dir, **extra).where(F.col("label").isNotNull())


def country_sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """How positive English travel posts are in each country.

    Each post counts once (its earliest delivery). Labelled posts are English,
    carry a place and match a travel phrase; their retweet-stripped text gets an
    emoticon label, and a text repeated within a country counts once. Per
    country: labelled posts, positive posts and the positive share.
    """
    labelled = labelled_country_posts(spark, data_dir)
    distinct = labelled.select("country_code", "raw_text", "label").dropDuplicates(["country_code", "raw_text"])
    counts = distinct.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("labelled"), F.count_if(F.col("label") == 1.0).alias("positive")
    )
    return counts.select("country_code", "labelled", "positive", _share())


def country_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily positive share of English travel posts per country, by UTC day of creation."""
    labelled = labelled_country_posts(spark, data_dir)
    counts = labelled.groupBy("country_code", utc_day("created_at_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("labelled"), F.count_if(F.col("label") == 1.0).alias("positive")
    )
    return counts.select("country_code", "day", "labelled", "positive", _share())


def hourly_sentiment_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive share of English travel posts per country and UTC hour of day (0-23) of creation.

    Separates the daily rhythm of mood from the weather: the same labelled
    posts as the country share, each post once, grouped by the hour it was
    written.
    """
    labelled = labelled_country_posts(spark, data_dir)
    counts = labelled.groupBy("country_code", utc_hour("created_at_ms").alias("hour")).agg(
        F.count(F.lit(1)).alias("labelled"), F.count_if(F.col("label") == 1.0).alias("positive")
    )
    return counts.select("country_code", "hour", "labelled", "positive", _share())


def keyword_sentiment(spark: SparkSession, data_dir: str, phrases: Sequence[str] = TRAVEL_PHRASES) -> DataFrame:
    """Per travel phrase: English posts matching it, and how many are labelled and positive.

    Matched phrases and the label are computed per delivery; the shuffle that
    keeps each post's earliest delivery carries only those small values.
    """
    src = spread_small(posts(spark, data_dir).select("post_id", delivery_order(by_text=True), "lang", "text"))
    english = F.coalesce(F.col("lang") == "en", F.lit(False))
    per_delivery = src.select(
        "post_id", ORDER_COL,
        F.when(english, matched_phrases(keyword_tokens("text"), phrases)).alias("phrases"),
        F.when(english, emoticon_label(strip_retweet("text"))).alias("label"),
    )
    once = first_delivery(per_delivery, ["phrases", "label"]).where(F.size("phrases") > 0)
    per_phrase = once.select(F.explode("phrases").alias("phrase"), "label").groupBy("phrase").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count("label").alias("labelled"),
        F.count_if(F.col("label") == 1.0).alias("positive"),
    )
    all_phrases = spark.createDataFrame([(p,) for p in phrases], "phrase string")
    joined = all_phrases.join(F.broadcast(per_phrase), "phrase", "left")
    return joined.select(
        "phrase",
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in ("matches", "labelled", "positive")],
    )


def marker_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sentiment marker: posts (earliest delivery of each id) whose text contains it.

    The markers a text holds are found per delivery, so the shuffle that keeps
    each post's earliest delivery carries short marker lists, not texts; the
    118 counts are then one grouped aggregate, with unused markers as 0.
    """
    markers = list(POSITIVE_MARKERS) + list(NEGATIVE_MARKERS)
    marker_array = F.array(*[F.lit(m) for m in markers])
    src = spread_small(posts(spark, data_dir).select("post_id", delivery_order(by_text=True), "text"))
    per_delivery = src.select("post_id", ORDER_COL, F.filter(marker_array, lambda m: F.instr(F.col("text"), m) > 0).alias("found"))
    once = first_delivery(per_delivery, ["found"])
    counts = once.select(F.explode("found").alias("marker")).groupBy("marker").agg(F.count(F.lit(1)).alias("posts"))
    sides = [(m, "positive") for m in POSITIVE_MARKERS] + [(m, "negative") for m in NEGATIVE_MARKERS]
    catalog = spark.createDataFrame(sides, "marker string, side string")
    joined = catalog.join(F.broadcast(counts), "marker", "left")
    return joined.select("marker", "side", F.coalesce("posts", F.lit(0).cast("bigint")).alias("posts"))


def located(df: DataFrame) -> DataFrame:
    """Add lat, lon (approximate location, null when none) and source."""
    loc = approx_location("geo", "place")
    return (
        df.withColumn("_loc", loc)
        .withColumn("lat", F.col("_loc.lat"))
        .withColumn("lon", F.col("_loc.lon"))
        .withColumn("source", location_source("geo", "place"))
        .drop("_loc")
    )


def _first_locations(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Each post once with lat, lon and source; the location is computed per delivery so rings are never shuffled."""
    src = posts(spark, data_dir).select("post_id", delivery_order(), *extra, "geo", "place")
    per_delivery = located(src).drop("geo", "place")
    return first_delivery(per_delivery, [*extra, "lat", "lon", "source"])


def located_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post: approximate location, its source and whether it is in the Europe box."""
    out = _first_locations(spark, data_dir)
    return out.select("post_id", "lat", "lon", "source", point_in_box("lat", "lon", EUROPE_BOX).alias("in_box"))


def located_post_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts with a location, once each: post_id, created_at_ms, lat, lon."""
    out = _first_locations(spark, data_dir, "created_at_ms")
    return out.where(F.col("lat").isNotNull()).select("post_id", "created_at_ms", "lat", "lon")


def grid_cell_post_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located posts per six-hour cycle and map cell (cells off the raster are dropped)."""
    pts = located_post_points(spark, data_dir)
    cy, cx = mercator_cell("lat", "lon")
    cells = pts.select(cycle_text("created_at_ms").alias("cycle"), cy.alias("cell_y"), cx.alias("cell_x"))
    cells = cells.where(F.col("cell_y").isNotNull())
    return cells.groupBy("cycle", "cell_y", "cell_x").agg(F.count(F.lit(1)).alias("posts"))


def account_concentration(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` accounts by posts (earliest delivery of each), with distinct texts and share of all posts.

    One promotional account can hold a large share of all posts with few
    distinct texts; this report sizes that before any sentiment share is read.
    Distinct texts are counted per account by a two-level aggregation keyed by
    (account, text) first, so a hot account is collapsed map-side; the top
    accounts are taken per partition and merged, and the total is one scalar.
    """
    once = first_posts(spark, data_dir, "user_id", "text")
    per_user = once.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("text").alias("distinct_texts")
    )
    total = once.count()
    ranked = per_user.orderBy(F.col("posts").desc(), F.col("user_id").asc()).limit(top)
    return ranked.select(
        "user_id", "posts", "distinct_texts",
        (F.col("posts").cast("double") / F.lit(float(max(total, 1)))).alias("share"),
    )


def late_arrival_report(spark: SparkSession, data_dir: str, late_after_ms: int = HOUR_MS) -> DataFrame:
    """Per UTC day of creation: deliveries, deliveries later than an hour, and the largest delay."""
    src = posts(spark, data_dir).select("created_at_ms", "received_at")
    delay = F.unix_millis("received_at") - F.col("created_at_ms")
    return (
        src.withColumn("delay_ms", delay)
        .groupBy(utc_day("created_at_ms").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_if(F.col("delay_ms") > late_after_ms).alias("late"),
            F.max("delay_ms").alias("max_delay_ms"),
        )
    )


def country_code_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place country code seen, its alpha-3 code ('' when unknown) and the posts delivered with it.

    An id can be delivered with several codes and counts under each, so no code is lost.
    """
    src = posts(spark, data_dir).where(F.col("place").isNotNull())
    seen = src.select("post_id", F.col("place.country_code").alias("country_code")).distinct()
    per_code = seen.groupBy("country_code").agg(F.count(F.lit(1)).alias("posts"))
    mapped = attach_iso3(per_code, country_codes(spark, data_dir), "country_code", "iso3")
    return mapped.select("country_code", "iso3", "posts")


def language_mix_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts with a place (earliest delivery of each) per alpha-3 country and language tag, null tags kept."""
    src = posts(spark, data_dir).select(
        "post_id", delivery_order(), F.col("place").isNotNull().alias("has_place"), F.col("place.country_code").alias("iso2"), "lang"
    )
    once = first_delivery(src, ["has_place", "iso2", "lang"]).where("has_place")
    per_code = once.groupBy("iso2", "lang").agg(F.count(F.lit(1)).alias("posts"))
    mapped = attach_iso3(per_code, country_codes(spark, data_dir), "iso2", "country_code")
    return mapped.groupBy("country_code", "lang").agg(F.sum("posts").alias("posts"))


def tokenize_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct post text: the cleaned text and the model's terms."""
    from moodgrid.operators.text_model import tokenize

    texts = posts(spark, data_dir).select("text").distinct()
    return tokenize(texts, "text").select("text", "clean", "terms")


def hashed_term_frequencies(spark: SparkSession, data_dir: str, num_features: int = 1 << 18) -> DataFrame:
    """Per distinct post text: its terms and their counts hashed into ``num_features`` buckets."""
    from pyspark.ml.feature import HashingTF

    from moodgrid.operators.text_model import tokenize

    texts = tokenize(posts(spark, data_dir).select("text").distinct(), "text")
    tf = HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features)
    return tf.transform(texts).select("text", "terms", F.size("terms").alias("term_count"), "features")


def merge_posts_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed posts into the keyed posts table and return it.

    The landed table is one batch, identified by its path, so running the job
    again on the same input leaves the table as it was.
    """
    from moodgrid.operators.merge import merge_batch
    from moodgrid.session import work_path
    from moodgrid.sources.tables import table_path

    batch = posts(spark, data_dir)
    merged = merge_batch(spark, work_path(spark, "tables", "posts_by_id", data_dir, per_run=False), batch, table_path(data_dir, "post_stream"))
    return merged.select("post_id", "created_at_ms", "received_at", "user_id", "lang", "text", "deliveries")


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements of the same results over the landed tables as views; the
# tests compare each report with its statement.


# Each post once: its earliest delivery, ties broken as in ``delivery_order``, without and with the text.
SQL_FIRST_POSTS = (
    "(select * from post_stream {where} qualify row_number() over (partition by post_id order by "
    "received_at, created_at_ms, user_id, lang nulls first, place is not null, place.country_code nulls first, "
    "geo is not null, geo.lat nulls first, geo.lon nulls first) = 1)"
)

SQL_FIRST_TEXTS = (
    "(select * from post_stream qualify row_number() over (partition by post_id order by "
    "received_at, created_at_ms, user_id, encode(text), lang nulls first, place.country_code nulls first, "
    "geo.lat nulls first, geo.lon nulls first) = 1)"
)


def sql_keyword_match(text_expr: str) -> str:
    """SQL: some travel phrase has all its words among the lowercased letter/digit tokens."""
    tokens = f"regexp_split_to_array(lower({text_expr}), '[^\\p{{L}}\\p{{Nd}}]+')"
    phrases = [" and ".join(f"list_contains({tokens}, '{w}')" for w in p.lower().split()) for p in TRAVEL_PHRASES]
    return "(" + " or ".join(f"({p})" for p in phrases) + ")"


def sql_travel_posts(columns: str = "") -> str:
    """SQL for :func:`travel_posts`, with further ``columns`` of the posts, each after a comma."""
    return f"""
  select post_id, created_at_ms, user_id, coalesce(c.iso3, '') as country_code, raw_text, {sql_emoticon_label("raw_text")} as label{columns}
  from (select *, place.country_code as cc, {sql_strip_retweet("text")} as raw_text
        from {SQL_FIRST_TEXTS}
        where lang = 'en' and place is not null and {sql_keyword_match("text")}) p
  left join country_codes c on c.iso2 = p.cc
"""


COUNTRY_SENTIMENT_SHARE_SQL = f"""
select country_code, count(*) as labelled, count(*) filter (where label = 1.0) as positive,
       (count(*) filter (where label = 1.0))::double / count(*) as share
from (select distinct country_code, raw_text, label from ({sql_travel_posts()}) where label is not null)
group by country_code
"""

COUNTRY_DAILY_SENTIMENT_SQL = f"""
select country_code, day, count(*) as labelled, count(*) filter (where label = 1.0) as positive,
       (count(*) filter (where label = 1.0))::double / count(*) as share
from (select country_code, cast(epoch_ms(created_at_ms) as date) as day, label
      from ({sql_travel_posts()}) where label is not null)
group by country_code, day
"""

LATE_ARRIVALS_SQL = """
select cast(epoch_ms(created_at_ms) as date) as day, count(*) as deliveries,
       count(*) filter (where epoch_ms(received_at) - created_at_ms > 3600000) as late,
       max(epoch_ms(received_at) - created_at_ms) as max_delay_ms
from post_stream
group by 1
"""

COUNTRY_CODE_POSTS_SQL = """
select p.place.country_code as country_code, coalesce(c.iso3, '') as iso3, count(distinct post_id) as posts
from post_stream p
left join country_codes c on c.iso2 = p.place.country_code
where p.place is not null
group by 1, 2
"""

LANGUAGE_MIX_SQL = f"""
select coalesce(c.iso3, '') as country_code, p.lang, count(*) as posts
from {SQL_FIRST_POSTS.format(where="")} p
left join country_codes c on c.iso2 = p.place.country_code
where p.place is not null
group by 1, 2
"""

SQL_RING_MEAN = (
    "(case when geo is not null then geo.{c} when len(place.ring) > 0 then "
    "list_reduce(list_transform(place.ring, lambda p: p.{c}), lambda a, b: a + b) / len(place.ring) end)"
)

LOCATED_POSTS_SQL = f"""
select post_id, lat, lon, source, coalesce(lat between 33 and 73 and lon between -27 and 45, false) as in_box
from (select post_id, {SQL_RING_MEAN.format(c="lat")} as lat, {SQL_RING_MEAN.format(c="lon")} as lon,
             case when geo is not null then 'point' when len(place.ring) > 0 then 'place' else 'none' end as source
      from {SQL_FIRST_POSTS.format(where="")})
"""


def _sql_values(rows) -> str:
    return ", ".join("(" + ", ".join(f"'{v}'" for v in row) + ")" for row in rows)


KEYWORD_SENTIMENT_SQL = f"""
with phrases as (
  select phrase, string_split(lower(phrase), ' ') as words
  from (values {_sql_values([(p,) for p in TRAVEL_PHRASES])}) t(phrase)),
p as (
  select regexp_split_to_array(lower(text), '[^\\p{{L}}\\p{{Nd}}]+') as tokens,
         {sql_emoticon_label(sql_strip_retweet("text"))} as label
  from {SQL_FIRST_TEXTS}
  where lang = 'en')
select phrases.phrase,
       count(p.tokens) as matches,
       count(p.label) as labelled,
       count(*) filter (where p.label = 1.0) as positive
from phrases left join p on list_has_all(p.tokens, phrases.words)
group by phrases.phrase
"""

MARKER_FREQUENCIES_SQL = f"""
with markers as (
  select * from (values {_sql_values([(m, "positive") for m in POSITIVE_MARKERS] + [(m, "negative") for m in NEGATIVE_MARKERS])}) t(marker, side)),
p as (select text from {SQL_FIRST_TEXTS})
select markers.marker, markers.side, count(p.text) as posts
from markers left join p on contains(p.text, markers.marker)
group by markers.marker, markers.side
"""


ACCOUNT_CONCENTRATION_SQL = f"""
select user_id, count(*) as posts, count(distinct text) as distinct_texts,
       count(*)::double / (select count(*) from {SQL_FIRST_TEXTS}) as share
from {SQL_FIRST_TEXTS}
group by user_id
order by posts desc, user_id asc
limit 20
"""

HOURLY_SENTIMENT_SQL = f"""
select country_code, hour, count(*) as labelled, count(*) filter (where label = 1.0) as positive,
       (count(*) filter (where label = 1.0))::double / count(*) as share
from (select country_code, cast(((created_at_ms % 86400000) + 86400000) % 86400000 // 3600000 as integer) as hour, label
      from ({sql_travel_posts()}) where label is not null)
group by country_code, hour
"""
