"""Chains from landed posts to models and maps: stopped halfway and run again, they repeat nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from moodgrid.plans import corpora, landed
from moodgrid.sources.tables import posts
from moodgrid.streaming.collectors import collect_keyword_posts, geo_lines, keyword_lines


@pytest.fixture
def arriving(spark, sf0001, tmp_path):
    """A data folder whose posts arrive in four files; call it to let more of them in."""
    posts(spark, sf0001).repartition(4, "post_id").write.parquet(str(tmp_path / "all"))
    files = sorted((tmp_path / "all").glob("*.parquet"))
    folder = tmp_path / "data"
    (folder / "post_stream.parquet").mkdir(parents=True)
    os.symlink(os.path.join(sf0001, "text_archive.parquet"), folder / "text_archive.parquet")

    def arrive(number: int) -> str:
        for _ in range(number):
            os.link(files[0], folder / "post_stream.parquet" / files.pop(0).name)
        return str(folder)

    return arrive


def test_training_resumes_after_a_stop(spark, sf0001, arriving):
    folder = arriving(2)
    collect_keyword_posts(spark, folder)  # stopped here, before any training
    arriving(2)
    first, again = (landed.train_from_landed_posts(spark, folder).first() for _ in range(2))
    lines = keyword_lines(posts(spark, sf0001))
    assert first.collected == again.collected == lines.count()
    assert first.corpus_rows == again.corpus_rows == corpora.emoticon_texts(lines).count() == first.train_rows + first.test_rows
    assert all(0 <= first[m] <= 1 for m in ("accuracy", "roc_area", "pr_area"))


def test_map_counts_each_line_once(spark, sf0001, arriving):
    folder = arriving(4)
    cells = landed.happiness_map_from_landed_posts(spark, folder).cache()
    on_map = corpora.geo_posts(geo_lines(posts(spark, sf0001)))
    assert 0 < cells.agg(F.sum("points")).first()[0] <= on_map.count()
    assert cells.where(~F.col("mean_polarity").between(0, 1)).count() == 0
    again = landed.happiness_map_from_landed_posts(spark, folder)
    assert {tuple(r)[:4] for r in again.collect()} == {tuple(r)[:4] for r in cells.collect()}
