"""Reports from saved text models: their counts do not depend on the model, and their means fit."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from moodgrid.plans import model_reports, models
from moodgrid.plans.posts import country_daily_sentiment, travel_posts
from moodgrid.sources.tables import posts


def test_models_are_compared_on_the_same_rows(spark, sf0001):
    rows = {r.model: r for r in model_reports.compare_text_models(spark, sf0001).collect()}
    assert set(rows) == {"polarity", "emoticon", "country"}
    assert len({(r.test_rows, r.tp + r.fn, r.fp + r.tn) for r in rows.values()}) == 1
    for r in rows.values():
        assert r.tp + r.fp + r.tn + r.fn == r.test_rows > 0
        assert r.accuracy == pytest.approx((r.tp + r.tn) / r.test_rows)
    # Training again gives the same model, so its own report of the test rows agrees.
    trained = models.train_polarity_model(spark, sf0001).first()
    assert (trained.test_rows, trained.accuracy, trained.roc_area) == pytest.approx((rows["polarity"].test_rows, rows["polarity"].accuracy, rows["polarity"].roc_area))


def test_country_mood_covers_all_travel_posts(spark, odd):
    rows = model_reports.country_model_polarity(spark, odd).cache()
    assert rows.agg(F.sum("posts")).first()[0] == travel_posts(spark, odd).count()
    assert rows.where(~F.col("mean_polarity").between(0, 1)).count() == 0
    labelled = rows.where("labelled > 0").select("country_code", "day", "labelled", "positive", "share")
    expected = country_daily_sentiment(spark, odd)
    assert sorted(map(tuple, labelled.collect())) == sorted(map(tuple, expected.collect()))
    with pytest.raises(ValueError, match="no text model"):
        model_reports.country_model_polarity(spark, odd, model="weather")


def test_drift_covers_each_post_once(spark, odd):
    rows = model_reports.daily_model_drift(spark, odd).collect()
    assert sum(r.posts for r in rows) == posts(spark, odd).select("post_id").distinct().count()
    assert all(0 <= r.mean_polarity <= 1 and (r.share is None) == (r.labelled_polarity is None) == (r.labelled == 0) for r in rows)
