"""Which accounts others pass on, directly or through others.

A retweet is traced to the first post with the same words. Accounts that retweet
someone's travel posts lend them a share of their own influence.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from moodgrid.functions.text import trim_blanks
from moodgrid.operators.posts import ORDER_COL, delivery_order, first_delivery, is_travel_post
from moodgrid.session import work_path
from moodgrid.sources.sinks import write_table
from moodgrid.sources.tables import posts, spread_small

log = logging.getLogger("moodgrid")

DAMPING = 0.85


def passed_on_text(text: Column | str) -> Column:
    """What a retweet repeats, without ``RT`` and one leading ``@name:``; null for other texts and when nothing is left."""
    trimmed = trim_blanks(text)
    rest = trim_blanks(F.regexp_replace(trimmed, r"\ART[\x00-\x20]+", ""))
    rest = trim_blanks(F.regexp_replace(rest, r"\A@[^\x00-\x20:]+:", ""))
    return F.when(trimmed.rlike(r"\ART[\x00-\x20]") & (rest != ""), rest)


def retweeted_posts(once: DataFrame) -> DataFrame:
    """(fan, user_id, post_id): whose travel posts an account retweeted, its own left out.

    ``once`` has post_id, created_at_ms, user_id, travel, and the digests ``own`` of
    each text and ``passed_on`` of what it repeats. Only the earliest post with a
    text is its source, and only for later retweets. An account's retweets of one
    text are a single row before they meet it.
    """
    post = F.struct("user_id", "post_id", "travel", "created_at_ms")
    sources = once.groupBy("own").agg(F.min_by(post, F.struct("created_at_ms", "post_id")).alias("source")).where("source.travel")
    fans = once.where(F.col("passed_on").isNotNull()).groupBy(F.col("passed_on").alias("own"), F.col("user_id").alias("fan")).agg(F.max("created_at_ms").alias("latest"))
    shared = fans.join(sources, "own").where((F.col("latest") > F.col("source.created_at_ms")) & (F.col("fan") != F.col("source.user_id")))
    return shared.select("fan", "source.user_id", "source.post_id")


def influence(spark: SparkSession, echoes: DataFrame, folder: str, error: float = 5e-4) -> DataFrame:
    """(user_id, influence) of each echoed account, from distinct (fan, user_id).

    Influence is 1 plus ``DAMPING`` times what each fan passes on: its own influence,
    in equal parts to all it echoes. Every step adds what flows one account further.
    It stops when all that can still flow is below ``error``, from either of two
    bounds: the sum of the last gains, which shrinks by ``DAMPING`` each step, or the
    largest factor by which an account's gain still changes. Steps are written in
    turn to two tables in ``folder``.
    """
    shares = echoes.groupBy("fan").agg((DAMPING / F.count(F.lit(1))).alias("part"))
    links_path = f"{folder}/links"
    write_table(echoes.join(shares, "fan"), links_path)
    links = spark.read.parquet(links_path)
    # Every fan starts with 1, and only echoed fans gain more.
    first = links.groupBy("user_id").agg(F.sum("part").alias("gain")).withColumn("influence", 1 + F.col("gain"))
    write_table(first, f"{folder}/step0")
    current, step = spark.read.parquet(f"{folder}/step0"), 0
    inner = links.join(current.select(F.col("user_id").alias("fan")), "fan")
    write_table(inner, f"{folder}/inner_links")
    inner = spark.read.parquet(f"{folder}/inner_links")
    while True:
        step += 1
        gains = inner.join(current.select(F.col("user_id").alias("fan"), F.col("gain").alias("passed")), "fan")
        gains = gains.groupBy("user_id").agg(F.sum(F.col("part") * F.col("passed")).alias("new_gain"))
        grown = current.join(gains, "user_id", "left").withColumn("new_gain", F.coalesce("new_gain", F.lit(0.0)))
        seen = Observation(f"influence_{step}")
        grown = grown.withColumn("influence", F.col("influence") + F.col("new_gain")).observe(
            seen, F.sum("new_gain").alias("total"), F.max(F.col("new_gain") / F.col("influence")).alias("part"),
            F.max(F.when(F.col("new_gain") > 0, F.coalesce(F.try_divide("new_gain", "gain"), F.lit(float("inf"))))).alias("factor"),
        )
        path = f"{folder}/step{step % 2}"
        write_table(grown.select("user_id", F.col("new_gain").alias("gain"), "influence"), path)
        current = spark.read.parquet(path)
        left = seen.get
        total, factor = left["total"] or 0.0, left["factor"] or 0.0
        if total * DAMPING / (1 - DAMPING) <= error or (factor < 1 and left["part"] * factor / (1 - factor) <= error):
            log.info("influence: %s steps", step)
            return current.select("user_id", "influence")


def influential_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose English travel posts others retweet: by how many, how many posts, and their influence.

    Texts are compared by SHA-256 digest, which keeps them off the shuffle.
    """
    src = spread_small(posts(spark, data_dir).select("post_id", delivery_order(by_text=True), "created_at_ms", "user_id", "lang", "text"))
    own, passed_on = (F.unhex(F.sha2(t, 256)) for t in (trim_blanks("text"), passed_on_text("text")))
    per_delivery = src.select("post_id", ORDER_COL, "created_at_ms", "user_id", is_travel_post().alias("travel"), own.alias("own"), passed_on.alias("passed_on"))
    folder = work_path(spark, "tables", "influence", data_dir)
    write_table(first_delivery(per_delivery), f"{folder}/posts")
    write_table(retweeted_posts(spark.read.parquet(f"{folder}/posts")), f"{folder}/retweeted")
    retweeted = spark.read.parquet(f"{folder}/retweeted")
    echoes = retweeted.select("fan", "user_id").distinct()
    counts = echoes.groupBy("user_id").agg(F.count(F.lit(1)).alias("echoed_by"))
    shared = retweeted.select("user_id", "post_id").distinct().groupBy("user_id").agg(F.count(F.lit(1)).alias("posts"))
    return counts.join(shared, "user_id").join(influence(spark, echoes, folder), "user_id")
