"""Streaming jobs over landed posts: filtering, sampling, feed union, de-duplication,
running country sentiment and scoring.

Every job writes through a checkpointed sink and returns what the sink holds
as a batch DataFrame. Stateful jobs keep their state in the checkpoint, so a
restart continues counts without counting a post twice.
"""

from __future__ import annotations

import contextlib
import os
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgrid.functions.lexicons import DEFAULT_LANGUAGES, EUROPE_BOX, TRAVEL_PHRASES, Box
from moodgrid.functions.text import strip_retweet
from moodgrid.operators.posts import is_travel_post, label_country_posts
from moodgrid.session import work_path
from moodgrid.sources.snapshots import newest_snapshot, snapshot_path
from moodgrid.sources.tables import country_codes
from moodgrid.streaming.feeds import landed_posts_stream, post_filter, run_stream, sample_filter, stream_paths, union_feeds

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextlib.contextmanager
def state_store(spark: SparkSession, provider: str | None) -> Iterator[None]:
    """Start queries with the given state store provider; the choice is kept in their checkpoint."""
    if provider is None:
        yield
        return
    old = spark.conf.get(STATE_STORE_CONF, None)
    spark.conf.set(STATE_STORE_CONF, provider)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(STATE_STORE_CONF)
        else:
            spark.conf.set(STATE_STORE_CONF, old)


def _parquet_sink(spark: SparkSession, name: str, data_dir: str, df: DataFrame, timeout_s: float | None, provider: str | None = None) -> DataFrame:
    output, checkpoint = stream_paths(work_path(spark, "streams", name, data_dir, per_run=False))
    with state_store(spark, provider):
        run_stream(df.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint, timeout_s)
    return spark.read.parquet(output)


def stream_filter_posts(
    spark: SparkSession,
    data_dir: str,
    phrases: Sequence[str] | None = TRAVEL_PHRASES,
    languages: Sequence[str] | None = DEFAULT_LANGUAGES,
    box: Box | None = EUROPE_BOX,
    timeout_s: float | None = None,
) -> DataFrame:
    """Landed posts that pass every given filter (phrases, languages, box), rows unchanged."""
    kept = landed_posts_stream(spark, data_dir).where(post_filter(phrases, languages, box))
    out = _parquet_sink(spark, "filtered_posts", data_dir, kept, timeout_s)
    return out.select("post_id", "created_at_ms", "received_at", "user_id", "lang", "text", "geo", "place")


def stream_sample_posts(spark: SparkSession, data_dir: str, rate: float = 0.01, timeout_s: float | None = None) -> DataFrame:
    """An unfiltered sample of posts chosen by post id: the same posts on every replay."""
    kept = landed_posts_stream(spark, data_dir).where(sample_filter(rate))
    tag = f"sampled_posts_{rate:g}".replace(".", "_")
    out = _parquet_sink(spark, tag, data_dir, kept, timeout_s)
    return out.select("post_id", "created_at_ms", "received_at", "user_id", "lang", "text", "geo", "place")


def union_post_feeds(spark: SparkSession, data_dir: str, feeds: int = 2, timeout_s: float | None = None) -> DataFrame:
    """Bag union of ``feeds`` copies of the landed stream (as when several collectors run one query)."""
    merged = union_feeds([landed_posts_stream(spark, data_dir) for _ in range(feeds)])
    out = _parquet_sink(spark, f"union_{feeds}_feeds", data_dir, merged, timeout_s)
    return out.select(F.col("feed").cast("int").alias("feed"), "post_id", "created_at_ms", "text")


def stream_dedupe_posts(spark: SparkSession, data_dir: str, timeout_s: float | None = None, provider: str | None = ROCKSDB_STATE_STORE) -> DataFrame:
    """Each post once over the whole stream, however late a repeat arrives.

    No event-time bound can drop a repeat, so the state holds every post id
    seen; it lives in RocksDB by default so it can outgrow executor memory.
    """
    src = landed_posts_stream(spark, data_dir).select("post_id", "created_at_ms", "user_id", "lang", "text")
    return _parquet_sink(spark, "deduped_posts", data_dir, src.dropDuplicates(["post_id"]), timeout_s, provider)


# What decides between the deliveries of a post, in order: see ``delivery_order``.
ORDER_COLUMNS = ("received_us", "created_at_ms", "user_id", "text", "lang", "iso2", "lat", "lon")
DELIVERY_FIELDS = (
    "received_us: bigint, created_at_ms: bigint, user_id: bigint, text: string, lang: string, iso2: string, "
    "lat: double, lon: double, country_code: string, label: double"
)
FIRST_FIELDS = f"post_id bigint, first struct<{DELIVERY_FIELDS}>, epoch bigint"
CHANGE_FIELDS = "country_code string, labelled bigint, positive bigint"


def counted_deliveries(posts: DataFrame, codes: DataFrame) -> DataFrame:
    """Batch or stream: each delivery with what orders it, its country, and its label if it is an English travel post with a place."""
    counted = F.col("place").isNotNull() & is_travel_post()
    labelled = label_country_posts(posts.withColumn("counted", counted), codes)
    return labelled.select(
        "post_id", F.unix_micros("received_at").alias("received_us"), "created_at_ms", "user_id", "text", "lang",
        F.col("place.country_code").alias("iso2"), F.col("geo.lat").alias("lat"), F.col("geo.lon").alias("lon"),
        "country_code", F.when(F.col("counted"), F.col("label")).alias("label"),
    )


def count_changes(deliveries: DataFrame) -> DataFrame:
    """Batch or stream: per delivery one value that sorts by :data:`ORDER_COLUMNS` and ends with what it adds to the counts.

    The smallest value of a post is its earliest delivery, the only one that counts.
    """
    return deliveries.select("post_id", F.struct(*ORDER_COLUMNS, "country_code", "label").alias("delivery"))


def _counted(delivery: str, sign: int) -> Column:
    """What a delivery adds to the counts, or takes back; zeros if it has no label."""
    label = F.col(f"{delivery}.label")
    return F.struct(
        F.col(f"{delivery}.country_code").alias("country_code"),
        F.when(label.isNotNull(), sign).otherwise(0).cast("bigint").alias("labelled"),
        F.coalesce(sign * label, F.lit(0)).cast("bigint").alias("positive"),
    )


def _first_deliveries(spark: SparkSession, folder: str, epoch: int) -> DataFrame:
    """Posts of a micro-batch with their earliest delivery up to it (``now``) and up to the one before (``before``)."""
    firsts = spark.read.schema(FIRST_FIELDS).parquet(folder)
    batch = firsts.where(F.col("epoch") == epoch)
    if not epoch:
        return batch.select("post_id", F.col("first").alias("now"), F.lit(None).cast(firsts.schema["first"].dataType).alias("before"))
    # Ids grow with time, so their range spares reading the files of most earlier batches.
    low, high = batch.agg(F.min("post_id"), F.max("post_id")).first()
    near = firsts.where((F.col("epoch") <= epoch) & (F.col("post_id").between(low, high) | F.col("post_id").isNull()))
    same_post = F.col("post_id").eqNullSafe(F.col("id"))
    return near.join(batch.select(F.col("post_id").alias("id")), same_post, "left_semi").groupBy("post_id").agg(
        F.min("first").alias("now"), F.min(F.when(F.col("epoch") < epoch, F.col("first"))).alias("before")
    )


def add_changes(output: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that brings the counts of labelled and positive posts per country up to date, as a new snapshot.

    Each micro-batch keeps the earliest delivery of each of its posts under ``posts``.
    An earlier delivery that arrives after a later one takes the later one's label back.
    A replayed batch starts from what the batches before it wrote and rewrites only its
    own files, so nothing counts twice.
    """
    folder = os.path.join(output, "posts")

    def publish(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        batch.groupBy("post_id").agg(F.min("delivery").alias("first")).write.mode("overwrite").parquet(snapshot_path(folder, epoch))
        changed = _first_deliveries(spark, folder, epoch).where(~F.col("now").eqNullSafe(F.col("before")))
        changes = changed.select(F.inline(F.array(_counted("now", 1), _counted("before", -1)))).where(F.col("labelled") != 0)
        if epoch:
            changes = changes.unionByName(spark.read.schema(CHANGE_FIELDS).parquet(snapshot_path(output, epoch - 1)))
        counts = changes.groupBy("country_code").agg(F.sum("labelled").alias("labelled"), F.sum("positive").alias("positive"))
        # One row per country.
        counts.coalesce(1).write.mode("overwrite").parquet(snapshot_path(output, epoch))

    return publish


def current_counts(spark: SparkSession, output: str) -> DataFrame:
    """The newest counts that :func:`add_changes` wrote; countries without a labelled post are left out."""
    newest = newest_snapshot(spark, output)
    if newest is None:
        return spark.createDataFrame([], CHANGE_FIELDS)
    return spark.read.schema(CHANGE_FIELDS).parquet(snapshot_path(output, newest)).where(F.col("labelled") > 0)


def stream_country_sentiment(spark: SparkSession, data_dir: str, timeout_s: float | None = None) -> DataFrame:
    """Running per-country labelled and positive counts of English travel posts, each post by its earliest delivery.

    Counts are corrected when an earlier delivery arrives late, so the order of
    arrival does not matter. Every micro-batch writes a complete snapshot, so
    readers always see a consistent table and a restart resumes from the last one.
    """
    deliveries = counted_deliveries(landed_posts_stream(spark, data_dir), country_codes(spark, data_dir))
    output, checkpoint = stream_paths(work_path(spark, "streams", "country_sentiment", data_dir, per_run=False))
    run_stream(count_changes(deliveries).writeStream.foreachBatch(add_changes(output)), checkpoint, timeout_s)
    return current_counts(spark, output)


def stream_score_posts(spark: SparkSession, data_dir: str, timeout_s: float | None = None) -> DataFrame:
    """Score every streamed delivery with the saved emoticon-trained text model.

    Scoring is stateless, so each delivery gets its post's polarity; downstream
    readers that need one row per post take the first per post_id.
    """
    from moodgrid.operators.text_model import score
    from moodgrid.plans.models import emoticon_model

    model = emoticon_model(spark, data_dir)
    src = landed_posts_stream(spark, data_dir).select(
        "post_id", "created_at_ms", F.coalesce(strip_retweet("text"), F.lit("")).alias("raw_text")
    )
    scored = score(model, src).select("post_id", "created_at_ms", "polarity", "prediction")
    return _parquet_sink(spark, "scored_posts", data_dir, scored, timeout_s)
