"""The raster fold and the weather join."""

from __future__ import annotations

import random

import pytest

from moodgrid.operators.raster import fold_polarity
from moodgrid.operators.weather import attach_weather

GRID = "cycle_ms bigint, y bigint, x bigint, temperature double, pressure double, humidity double"


def _fold(values):
    v = 0.0
    for p in values:
        v = (v + p) / 2
    return v


def test_fold_examples(spark):
    rows = [("c", "f", i, p) for i, p in enumerate([0.8, 0.4, 0.9], start=1)]
    rows += [("d", "f", i, p) for i, p in enumerate([0.9, 0.4, 0.8], start=1)]
    df = spark.createDataFrame(rows, "k string, file string, line_no bigint, polarity double")
    got = {r.k: r for r in fold_polarity(df, ["k"]).collect()}
    assert got["c"].polarity == pytest.approx(0.65) and got["d"].polarity == pytest.approx(0.6125)
    assert got["c"].points == 3 and got["c"].mean_polarity == pytest.approx(0.7)


def test_fold_matches_sequential_over_files(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(400):
        rows.append((rng.choice("abc"), f"part-{rng.randrange(5):02d}", rng.randrange(10_000), rng.random()))
    rows = list({(k, f, n): (k, f, n, p) for k, f, n, p in rows}.values())
    df = spark.createDataFrame(rows, "k string, file string, line_no bigint, polarity double").repartition(7)
    got = {r.k: r.polarity for r in fold_polarity(df, ["k"]).collect()}
    for k in "abc":
        ordered = [p for kk, f, n, p in sorted(rows, key=lambda r: (r[1], r[2])) if kk == k]
        assert got[k] == pytest.approx(_fold(ordered), rel=1e-12, abs=1e-15)


def test_weather_join_keeps_rows(spark):
    grid = spark.createDataFrame(
        [(0, 0, 0, 280.0, 1e5, 50.0), (0, 0, 0, 280.0, 1e5, 50.0), (0, 1, 0, 281.0, 1e5, None)], GRID
    )
    pts = spark.createDataFrame(
        [(33.2, -27.1, 10), (33.6, -26.9, 20), (40.0, 0.0, 30), (None, None, 40), (33.0, -27.0, 21_600_000)],
        "lat double, lon double, created_at_ms bigint",
    )
    out = attach_weather(pts, grid).orderBy("created_at_ms").collect()
    assert len(out) == 5
    assert (out[0].y, out[0].x, out[0].temperature) == (0, 0, 280.0)
    assert (out[1].y, out[1].temperature, out[1].humidity) == (1, 281.0, None)
    assert out[2].temperature is None and out[3].temperature is None and out[4].temperature is None


def test_weather_join_rejects_bad_input(spark):
    grid = spark.createDataFrame([(0, 0, 0, 280.0, 1e5, 50.0)], GRID)
    pts = spark.createDataFrame([(33.0, -27.0, 1, 2.0)], "lat double, lon double, created_at_ms bigint, temperature double")
    with pytest.raises(ValueError):
        attach_weather(pts, grid)
    with pytest.raises(ValueError):
        attach_weather(pts.drop("temperature"), grid, metrics=["wind"])


def test_pipeline_stages_save_and_load(spark, tmp_path):
    from pyspark.ml import Pipeline, PipelineModel

    from moodgrid.operators.text_model import ColumnDropper, FeatureReducer, StringSanitizer
    from moodgrid.operators.weather import ForecastUrlGenerator, WeatherJoiner

    grid_path = str(tmp_path / "grid")
    spark.createDataFrame([(1451606400000, 18, 27, 280.0, 1e5, 50.0)], GRID).write.parquet(grid_path)
    rows = spark.createDataFrame([(51.0, 0.1, 1451606400000, "Sooo GOOD @x http://a.b :)")], "lat double, lon double, created_at_ms bigint, raw_text string")
    pipe = Pipeline(
        stages=[
            FeatureReducer(inputCol="raw_text", outputCol="reduced"),
            StringSanitizer(inputCol="reduced", outputCol="clean"),
            ForecastUrlGenerator(inputCol="created_at_ms", outputCol="url", box=(33.0, -27.9, 73.0, 45.0)),
            WeatherJoiner(gridPath=grid_path),
            ColumnDropper(columns=["reduced"]),
        ]
    ).fit(rows)
    pipe.write().overwrite().save(str(tmp_path / "stages"))
    out = PipelineModel.load(str(tmp_path / "stages")).transform(rows).first()
    assert out.clean == "soo good" and "reduced" not in out.asDict()
    assert "&leftlon=-27&" in out.url and out.url.endswith("dir=%2Fgfs.2016010100")
    assert (out.y, out.x, out.temperature) == (18, 27, 280.0)


def test_correlation_null_for_constant_metric(spark, tmp_path):
    import os

    from moodgrid.plans.weather import emoticon_weather_correlation

    # Made-up geo lines and grid: two nodes with the same pressure everywhere.
    folder = tmp_path / "data"
    lines = [("f", 1, "33.0,-27.0,0,nice :)"), ("f", 2, "34.0,-27.0,0,sad :("), ("f", 3, "34.0,-27.0,0,fine :)")]
    spark.createDataFrame(lines, "file string, line_no bigint, line string").write.parquet(os.path.join(folder, "geo_archive.parquet"))
    grid = [(0, 0, 0, 280.3, 101325.7, 50.0), (0, 1, 0, 281.9, 101325.7, 60.0)]
    spark.createDataFrame(grid, GRID).write.parquet(os.path.join(folder, "weather_grid.parquet"))
    got = {r.metric: (r.rows, r.correlation) for r in emoticon_weather_correlation(spark, str(folder)).collect()}
    assert got["pressure"] == (3, None)
    assert got["temperature"][0] == 3 and got["temperature"][1] == pytest.approx(-0.5)
