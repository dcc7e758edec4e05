"""Streams give the batch result, and restarts neither repeat nor lose rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from moodgrid.plans.posts import labelled_country_posts
from moodgrid.sources.snapshots import newest_snapshot
from moodgrid.sources.tables import country_codes, posts
from moodgrid.streaming.collectors import country_lines, geo_lines, keyword_lines
from moodgrid.streaming.feeds import read_post_stream, run_stream, sample_filter, union_feeds
from moodgrid.streaming.jobs import ROCKSDB_STATE_STORE, add_changes, count_changes, counted_deliveries, current_counts, state_store, stream_country_sentiment, stream_sample_posts


@pytest.fixture(scope="module")
def landing(spark, sf001, tmp_path_factory):
    """The landed posts split over four Parquet files, as a landing folder would hold them."""
    folder = tmp_path_factory.mktemp("landing")
    posts(spark, sf001).repartition(4).write.mode("overwrite").parquet(str(folder / "all"))
    files = sorted(f for f in os.listdir(folder / "all") if f.endswith(".parquet"))
    return folder / "all", files


def _bag(rows):
    out = {}
    for r in rows:
        out[r] = out.get(r, 0) + 1
    return out


def _stream_lines(spark, landing_dir, make_lines, out, ck, files_per_batch=1):
    stream = read_post_stream(spark, str(landing_dir), max_files_per_trigger=files_per_batch)
    run_stream(make_lines(stream).writeStream.format("text").option("path", out), ck)
    return spark.read.text(out)


@pytest.mark.parametrize("kind", ["keyword", "country", "geo"])
def test_collectors_equal_batch_and_restart_adds_nothing(spark, sf001, landing, tmp_path, kind):
    landing_dir, _ = landing
    codes = country_codes(spark, sf001)
    make = {"keyword": keyword_lines, "country": lambda d: country_lines(d, codes), "geo": geo_lines}[kind]
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    first = _bag(r[0] for r in _stream_lines(spark, landing_dir, make, out, ck).collect())
    batch = _bag(r[0] for r in make(spark.read.parquet(str(landing_dir))).collect())
    assert first == batch and sum(batch.values()) > 0
    again = _bag(r[0] for r in _stream_lines(spark, landing_dir, make, out, ck).collect())
    assert again == batch


def test_dedupe_stream_restarts_without_repeats(spark, landing, tmp_path):
    landing_dir, files = landing
    partial = tmp_path / "partial"
    partial.mkdir()
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        src = read_post_stream(spark, str(partial)).select("post_id", "text")
        with state_store(spark, ROCKSDB_STATE_STORE):
            run_stream(src.dropDuplicates(["post_id"]).writeStream.format("parquet").option("path", out), ck)

    for name in files[:2]:
        os.link(os.path.join(landing_dir, name), partial / name)
    run()
    for name in files[2:]:
        os.link(os.path.join(landing_dir, name), partial / name)
    run()
    got = spark.read.parquet(out)
    expected = spark.read.parquet(str(landing_dir)).select("post_id").distinct().count()
    assert got.count() == expected == got.select("post_id").distinct().count()


def _country_counts(rows):
    return {r.country_code: (r.labelled, r.positive) for r in rows.collect()}


def _batch_counts(spark, folder):
    labelled = labelled_country_posts(spark, folder)
    return _country_counts(labelled.groupBy("country_code").agg(F.count("*").alias("labelled"), F.count_if(F.col("label") == 1.0).alias("positive")))


@pytest.mark.parametrize("order", ["received_at", "-received_at", "hash"])
def test_country_counts_do_not_depend_on_arrival(spark, odd, tmp_path, order):
    """Deliveries arrive in three files, over a restart; earlier ones of reused ids may come last."""
    ranks = {"received_at": F.col("received_at"), "-received_at": F.col("received_at").desc(), "hash": F.xxhash64("received_at", "text")}
    parts = posts(spark, odd).withColumn("part", F.ntile(3).over(Window.orderBy(ranks[order])))
    landed, result, codes = tmp_path / "landed", str(tmp_path / "result"), country_codes(spark, odd)
    landed.mkdir()
    for part in (1, 2, 3):
        parts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(str(landed))
        if part == 2:
            continue  # the second and third file arrive while the stream is down
        changes = count_changes(counted_deliveries(read_post_stream(spark, str(landed), max_files_per_trigger=1), codes))
        with state_store(spark, ROCKSDB_STATE_STORE):
            run_stream(changes.writeStream.foreachBatch(add_changes(result)), str(tmp_path / "ck"))
    assert _country_counts(current_counts(spark, result)) == _batch_counts(spark, odd)
    assert newest_snapshot(spark, result) == 2


def test_country_counts_of_the_landed_table(spark, sf001):
    first = _country_counts(stream_country_sentiment(spark, sf001))
    assert first and first == _batch_counts(spark, sf001) == _country_counts(stream_country_sentiment(spark, sf001))


def test_country_counts_need_no_python_per_post(spark, tmp_path):
    """Millions of posts a batch must count in Spark's own operators, with the labels of replaced deliveries taken back."""
    fields = "post_id bigint, received_us bigint, country_code string, label double"
    rest = {"created_at_ms": "bigint", "user_id": "bigint", "text": "string", "lang": "string", "iso2": "string", "lat": "double", "lon": "double"}

    def changes(rows):
        return count_changes(spark.createDataFrame(rows, fields).select("*", *[F.lit(None).cast(t).alias(c) for c, t in rest.items()]))

    first = changes([(1, 10, "FRA", 1.0), (2, 10, "FRA", 0.0), (3, 10, "ESP", 1.0), (None, 5, "ESP", 1.0)])
    later = changes([(1, 5, "DEU", 0.0), (2, 20, "DEU", 1.0), (3, 1, "ESP", None), (4, 1, "DEU", 1.0), (None, 9, "DEU", 1.0)])
    plan = first._jdf.queryExecution().toString()
    assert "Pandas" not in plan and "InArrow" not in plan
    publish = add_changes(str(tmp_path))
    publish(first, 0)
    for _ in range(2):  # a replayed batch counts once
        publish(later, 1)
    assert _country_counts(current_counts(spark, str(tmp_path))) == {"FRA": (1, 0), "ESP": (1, 1), "DEU": (2, 1)}


def test_sampled_rows_are_unchanged(spark, sf0001):
    table = posts(spark, sf0001)
    sample = stream_sample_posts(spark, sf0001, rate=1.0)
    assert sample.columns == table.columns
    assert sample.exceptAll(table).count() == table.exceptAll(sample).count() == 0


def test_sample_is_stable_and_near_rate(spark):
    ids = spark.range(200_000).select(F.col("id").alias("post_id"))
    share = ids.where(sample_filter(0.01)).count() / 200_000
    assert abs(share - 0.01) < 0.002
    a = {r[0] for r in ids.where(sample_filter(0.05)).collect()}
    b = {r[0] for r in ids.repartition(5).where(sample_filter(0.05)).collect()}
    assert a == b
    assert ids.where(sample_filter(1.0)).count() == 200_000


def test_union_keeps_every_row(spark, sf001):
    df = posts(spark, sf001).select("post_id", "text")
    merged = union_feeds([df, df, df])
    assert merged.count() == 3 * df.count()
    assert {r.feed: r.n for r in merged.groupBy("feed").agg(F.count(F.lit(1)).alias("n")).collect()} == {k: df.count() for k in range(3)}


def test_continuous_collector_stops_after_timeout(spark, landing, tmp_path):
    landing_dir, _ = landing
    stream = read_post_stream(spark, str(landing_dir))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    query = run_stream(keyword_lines(stream).writeStream.format("text").option("path", out), ck, timeout_s=8, available_now=False)
    assert not query.isActive
    assert spark.read.text(out).count() > 0


def test_json_landing_folder_streams_like_parquet(spark, sf0001, tmp_path):
    src = posts(spark, sf0001)
    src.write.json(str(tmp_path / "json"))
    stream = read_post_stream(spark, str(tmp_path / "json"), file_glob="*.json", file_format="json")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run_stream(keyword_lines(stream).writeStream.format("text").option("path", out), ck)
    assert _bag(r[0] for r in spark.read.text(out).collect()) == _bag(r[0] for r in keyword_lines(src).collect())


def test_stream_scores_equal_batch_scores(spark, sf0001):
    from moodgrid.plans.models import score_posts
    from moodgrid.streaming.jobs import stream_score_posts

    streamed = stream_score_posts(spark, sf0001)
    batch = score_posts(spark, sf0001).withColumnRenamed("polarity", "batch_polarity").drop("prediction")
    joined = streamed.join(batch, "post_id")
    assert joined.count() == streamed.count() == posts(spark, sf0001).count()
    assert joined.where(F.abs(F.col("polarity") - F.col("batch_polarity")) > 1e-12).count() == 0
