"""Jobs that outlive one file or one application: streams over part files, and saved models."""

import json
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from moodgrid.plans import weather
from moodgrid.sources.tables import posts
from moodgrid.streaming import collectors
from moodgrid.streaming.feeds import landed_posts_stream

SCORES = """
import json, sys
from pyspark.sql import functions as F
from moodgrid.plans import models
from moodgrid.session import build_session
spark = build_session("local[2]", shuffle_partitions=2)
spark.conf.set("moodgrid.work.dir", sys.argv[1])
trained = []
train = models.train_emoticon_model
models.train_emoticon_model = lambda *a: trained.append(1) or train(*a)
model = models.emoticon_model(spark, sys.argv[2])
text = spark.createDataFrame([("what a lovely sunny day",)], "raw_text string")
row = models.score(model, text).first()
print(json.dumps({"trained": len(trained), "row": str(row)}))
"""


@pytest.mark.parametrize("files", [1, 4])
def test_stream_reads_a_file_or_a_folder(spark, tmp_path, files):
    source = posts(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    target = tmp_path / "post_stream.parquet"
    if files == 1:
        source.coalesce(1).write.parquet(str(tmp_path / "written"))
        next((tmp_path / "written").glob("part-*.parquet")).rename(target)
    else:
        source.repartition(files).write.parquet(str(target))
    query = landed_posts_stream(spark, str(tmp_path)).writeStream.format("memory").queryName(f"landed{files}").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table(f"landed{files}").count() == source.count()
    whole = collectors.keyword_lines(source).count()
    assert collectors.collect_keyword_posts(spark, str(tmp_path)).count() == whole > 0


def test_another_application_finds_the_saved_model(tmp_path):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    answers = []
    for _ in range(2):
        done = subprocess.run([sys.executable, "-c", SCORES, str(tmp_path), data], capture_output=True, text=True, check=True)
        answers.append(json.loads(done.stdout.strip().splitlines()[-1]))
    assert [a["trained"] for a in answers] == [1, 0]
    assert answers[0]["row"] == answers[1]["row"]


def test_correlation_of_billions_of_posts(spark, monkeypatch):
    keys = [f.name for f in weather.distinct_grid(weather.weather_grid(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))).schema][:3]
    nodes = spark.range(4).select(*[F.lit(1).cast("bigint").alias(k) for k in keys[:-1]], F.col("id").alias(keys[-1]))
    counts = nodes.withColumn("labelled", F.lit(4_000_000_000).cast("bigint")).withColumn("positive", F.col(keys[-1]) * 1_000_000_000)
    grid = nodes
    for metric in weather.WEATHER_METRICS:
        grid = grid.withColumn(metric, F.col(keys[-1]).cast("double"))
    monkeypatch.setattr(weather, "_labelled_per_key", lambda *a: counts)
    monkeypatch.setattr(weather, "weather_grid", lambda *a: grid)
    monkeypatch.setattr(weather, "distinct_grid", lambda g: g)
    for row in weather.emoticon_weather_correlation(spark, "unused").collect():
        # Shares 0, 1/4, 2/4, 3/4 at metric 0 to 3: covariance 0.3125, deviations sqrt(15)/8 and sqrt(5)/2.
        assert row["correlation"] == pytest.approx(0.3125 / ((15**0.5 / 8) * (5**0.5 / 2)))
