"""The keyed posts table: idempotent merges in any batch order."""

from __future__ import annotations

from pyspark.sql import functions as F

from moodgrid.operators.merge import merge_batch, read_keyed_table
from moodgrid.sources.tables import posts

COLUMNS = ["post_id", "created_at_ms", "received_at", "user_id", "lang", "text", "deliveries"]


def _table(df):
    return sorted(tuple(r) for r in df.select(*COLUMNS).collect())


def test_merge_is_idempotent_and_order_free(spark, sf0001, tmp_path):
    src = posts(spark, sf0001)
    first, second = src.where(F.col("user_id") % 2 == 0), src.where(F.col("user_id") % 2 == 1)

    whole = merge_batch(spark, str(tmp_path / "whole"), src, "all")
    forward_path, backward_path = str(tmp_path / "forward"), str(tmp_path / "backward")
    merge_batch(spark, forward_path, first, "a")
    forward = merge_batch(spark, forward_path, second, "b")
    merge_batch(spark, backward_path, second, "b")
    merge_batch(spark, backward_path, first, "a")
    backward = merge_batch(spark, backward_path, first, "a")

    assert _table(whole) == _table(forward) == _table(backward)
    assert _table(read_keyed_table(spark, backward_path)) == _table(whole)
    assert whole.count() == src.select("post_id").distinct().count()
    assert whole.agg(F.sum("deliveries")).first()[0] == src.count()


def test_merge_keeps_earliest_delivery(spark, tmp_path):
    # Made-up deliveries of one post: the later one differs only in received_at.
    rows = [
        (1, 10, "2026-03-02 00:00:05", 7, "en", "hi", None, None),
        (1, 10, "2026-03-02 00:00:01", 7, "en", "hi", None, None),
        (2, 20, "2026-03-02 00:00:03", 8, None, "yo", None, None),
    ]
    schema = "post_id bigint, created_at_ms bigint, received_at string, user_id bigint, lang string, text string, geo struct<lat:double,lon:double>, place struct<country_code:string,ring:array<struct<lat:double,lon:double>>>"
    df = spark.createDataFrame(rows, schema).withColumn("received_at", F.to_timestamp("received_at"))
    got = {r.post_id: r for r in merge_batch(spark, str(tmp_path / "t"), df, "x").collect()}
    assert str(got[1].received_at).endswith("00:00:01") and got[1].deliveries == 2
    assert got[2].deliveries == 1


def test_equal_receive_times_do_not_depend_on_batch_order(spark, tmp_path):
    # Made-up deliveries of one id that arrived at the same moment with different content.
    schema = "post_id bigint, created_at_ms bigint, received_at string, user_id bigint, lang string, text string, geo struct<lat:double,lon:double>, place struct<country_code:string>"
    at = "2026-03-02 00:00:01"
    a, b, c = (
        spark.createDataFrame([row], schema).withColumn("received_at", F.to_timestamp("received_at"))
        for row in ((1, 10, at, 9, "en", "b", None, None), (1, 10, at, 7, "en", "z", None, None), (1, 10, at, 7, "en", "y", None, None))
    )
    for name, batches in (("one", [a, b, c]), ("two", [c, b, a])):
        for i, batch in enumerate(batches):
            merged = merge_batch(spark, str(tmp_path / name), batch, str(i))
        assert [(r.user_id, r.text, r.deliveries) for r in merged.collect()] == [(7, "y", 3)]


def test_a_small_batch_leaves_other_buckets_alone(spark, sf0001, tmp_path):
    src = posts(spark, sf0001)
    merge_batch(spark, str(tmp_path), src, "all", buckets=16)
    before = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    one = src.where(F.col("post_id") == src.first().post_id)
    merged = merge_batch(spark, str(tmp_path), one, "again", buckets=99)
    assert merged.count() == src.select("post_id").distinct().count()
    assert merged.agg(F.sum("deliveries")).first()[0] == src.count() + one.count()
    assert {p: p.stat().st_mtime_ns for p in before} == before
    new = [p for p in tmp_path.rglob("*.parquet") if p not in before and "data" in p.parts]
    assert {p.parent.name for p in new} == {p.parent.name for p in new[:1]}


def test_empty_batches(spark, sf0001, tmp_path):
    src = posts(spark, sf0001)
    assert merge_batch(spark, str(tmp_path), src.limit(0), "none").count() == 0
    assert merge_batch(spark, str(tmp_path), src.limit(5), "some").agg(F.sum("deliveries")).first()[0] == 5
    assert merge_batch(spark, str(tmp_path), src.limit(0), "none").agg(F.sum("deliveries")).first()[0] == 5
