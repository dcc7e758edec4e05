"""Text model, exact naive Bayes, metrics, splits and the regression network."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from moodgrid.operators.metrics import binary_metrics, rmse
from moodgrid.operators.mlp import (
    RegressionNetwork,
    RegressionNetworkModel,
    apply_network,
    distributed_objective,
    initial_weights,
    loss_and_gradient,
    weight_count,
)
from moodgrid.operators.naive_bayes import term_weights
from moodgrid.operators.split import assign_split, split_frames
from moodgrid.operators.text_model import NUM_FEATURES, fit_sentiment_model, save_model, score, tokenize
from moodgrid.plans.models import changed_scores

# Made-up labelled texts for the model tests.
CORPUS = [
    ("great trip, lovely view", 1.0),
    ("lovely sunny beach", 1.0),
    ("great food great people", 1.0),
    ("awful delayed flight", 0.0),
    ("terrible rain and awful food", 0.0),
    ("cold delayed train", 0.0),
    ("", 1.0),
]


def test_naive_bayes_closed_form_on_vectors(spark):
    from pyspark.ml.classification import NaiveBayes

    df = spark.createDataFrame(
        [(Vectors.dense([2, 0, 1]), 1.0), (Vectors.dense([1, 0, 0]), 1.0), (Vectors.dense([0, 1, 1]), 0.0)], ["features", "label"]
    )
    model = NaiveBayes(smoothing=0.5).fit(df)
    assert np.exp(model.pi.toArray()) == pytest.approx([0.375, 0.625])
    assert np.exp(model.theta.toArray()[0]) == pytest.approx([1 / 7, 3 / 7, 3 / 7])
    assert np.exp(model.theta.toArray()[1]) == pytest.approx([7 / 11, 1 / 11, 3 / 11])
    probs = model.transform(spark.createDataFrame([(Vectors.dense(v),) for v in ([1, 0, 1], [0, 1, 0], [0, 0, 0])], ["features"]))
    got = [r[0] for r in probs.select(vector_to_array("probability")[1]).collect()]
    assert got == pytest.approx([0.8253, 0.2612, 0.625], abs=1e-4)


def test_term_weights_match_brute_force(spark):
    docs = tokenize(spark.createDataFrame(CORPUS, "raw_text string, label double"), "raw_text")
    got = {(r.label, r.term): (r.log_prior, r.log_theta) for r in term_weights(docs).collect()}
    rows = docs.select("label", "terms").collect()
    counts = {0.0: Counter(), 1.0: Counter()}
    for r in rows:
        counts[r.label].update(r.terms)
    vocab = set(counts[0.0]) | set(counts[1.0])
    assert "" in vocab and len(got) == 2 * len(vocab)
    n = len(rows)
    for c in (0.0, 1.0):
        n_c = sum(1 for r in rows if r.label == c)
        total = sum(counts[c].values())
        for t in vocab:
            prior, theta = got[(c, t)]
            assert prior == pytest.approx(math.log((n_c + 0.5) / (n + 1.0)))
            assert theta == pytest.approx(math.log((counts[c][t] + 0.5) / (total + 0.5 * len(vocab))))


def test_text_model_scores_follow_the_closed_form(spark, tmp_path):
    train = spark.createDataFrame(CORPUS, "raw_text string, label double")
    model = fit_sentiment_model(train)
    texts = ["great lovely trip", "awful rain", "unknown words", ""]
    scored = score(model, spark.createDataFrame([(t,) for t in texts], "raw_text string")).collect()
    docs = tokenize(train, "raw_text").collect()
    counts = {0.0: Counter(), 1.0: Counter()}
    for r in docs:
        counts[r.label].update(r.terms)
    n1 = sum(1 for r in docs if r.label == 1.0)
    priors = {0.0: math.log((len(docs) - n1 + 0.5) / (len(docs) + 1)), 1.0: math.log((n1 + 0.5) / (len(docs) + 1))}
    terms = {r.raw_text: r.terms for r in tokenize(spark.createDataFrame([(t,) for t in texts], "raw_text string"), "raw_text").collect()}
    for row in scored:
        s = {}
        for c in (0.0, 1.0):
            total = sum(counts[c].values())
            s[c] = priors[c] + sum(math.log((counts[c][t] + 0.5) / (total + 0.5 * NUM_FEATURES)) for t in terms[row.raw_text])
        expected = 1 / (1 + math.exp(s[0.0] - s[1.0]))
        assert row.polarity == pytest.approx(expected, rel=1e-9)
        assert row.prediction == (1.0 if expected > 0.5 else 0.0)
    reloaded = save_model(model, str(tmp_path / "model"))
    again = score(reloaded, spark.createDataFrame([(t,) for t in texts], "raw_text string")).collect()
    assert [r.polarity for r in again] == [r.polarity for r in scored]


def test_changed_scores_keep_every_difference(spark):
    nan = float("nan")
    rows = [
        (1, 0.3, 0.3), (2, 0.3, 0.3 + 1e-13), (3, 0.3, 0.3 + 1e-11), (4, 0.5, 0.5 + 1e-13),
        (5, None, 0.9), (6, None, 0.1), (7, None, None), (8, nan, nan), (9, 0.9, None),
    ]
    both = spark.createDataFrame(rows, "post_id long, polarity_before double, polarity double")
    for name in ("", "_before"):
        both = both.withColumn(f"prediction{name}", F.when(F.col(f"polarity{name}") > 0.5, 1.0).otherwise(0.0))
    assert sorted(r.post_id for r in changed_scores(both).collect()) == [3, 4, 5, 8, 9]


def test_equal_polarities_are_scored_once(spark):
    again = F.raise_error(F.lit("scored again")).cast("double")
    both = spark.range(3).select(
        F.col("id").alias("post_id"), (F.col("id") / 4).alias("polarity_before"), (F.col("id") / 4).alias("polarity"),
        again.alias("prediction_before"), again.alias("prediction"),
    )
    assert changed_scores(both).count() == 0


def test_text_model_needs_both_labels(spark):
    with pytest.raises(ValueError):
        fit_sentiment_model(spark.createDataFrame([("a", 1.0), ("b", 1.0)], "raw_text string, label double"))


def test_binary_metrics(spark):
    rows = [(1.0, 1.0)] * 3 + [(0.0, 1.0)] + [(1.0, 0.0)] * 2 + [(0.0, 0.0)] * 4
    m = binary_metrics(spark.createDataFrame(rows, "label double, prediction double")).first()
    assert (m.rows, m.accuracy, m.roc_area, m.pr_area) == (10, pytest.approx(0.7), pytest.approx(0.7), pytest.approx(0.7))


def test_split_is_repeatable_disjoint_and_complete(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("raw_text"))
    a = assign_split(df, ["raw_text"]).repartition(3).collect()
    b = assign_split(df.repartition(11), ["raw_text"]).collect()
    assert dict((r.raw_text, r.split) for r in a) == dict((r.raw_text, r.split) for r in b)
    share = sum(r.split == "test" for r in a) / len(a)
    assert abs(share - 0.1) < 0.01
    train, test = split_frames(df, ["raw_text"])
    assert train.count() + test.count() == 20000 and train.join(test, "raw_text").count() == 0


def test_min_max_scaling(spark):
    df = spark.createDataFrame([(270.0, 1e5, 50.0), (290.0, 1e5, 100.0)], "t double, p double, h double")
    pipe = Pipeline(stages=[VectorAssembler(inputCols=["t", "p", "h"], outputCol="v"), MinMaxScaler(inputCol="v", outputCol="s")]).fit(df)
    out = pipe.transform(spark.createDataFrame([(300.0, 9e4, 75.0)], "t double, p double, h double"))
    assert out.select(vector_to_array("s")).first()[0] == pytest.approx([1.5, 0.5, 0.5])


LAYERS = [3, 4, 1]


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    x, y = rng.random((20, 3)), rng.random(20)
    w = initial_weights(LAYERS, 1)
    _, g = loss_and_gradient(LAYERS, w, x, y)
    eps = 1e-6
    for i in range(len(w)):
        d = np.zeros_like(w)
        d[i] = eps
        num = (loss_and_gradient(LAYERS, w + d, x, y)[0] - loss_and_gradient(LAYERS, w - d, x, y)[0]) / (2 * eps)
        assert g[i] == pytest.approx(num, rel=1e-4, abs=1e-8)


def test_network_gradient_independent_of_partitioning(spark):
    rng = np.random.default_rng(1)
    rows = [(rng.random(3).tolist(), float(rng.random())) for _ in range(200)]
    df = spark.createDataFrame(rows, "x array<double>, y double")
    w = initial_weights(LAYERS, 2)
    one = distributed_objective(df.coalesce(1), LAYERS)(w)
    many = distributed_objective(df.repartition(7), LAYERS)(w)
    assert one[0] == pytest.approx(many[0]) and np.allclose(one[1], many[1])


def test_zero_network_gives_one_half(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (None, 0.0, 0.0)], "a double, b double, c double")
    out = apply_network(df, [3, 10, 1], [0.0] * weight_count([3, 10, 1]), [F.col("a"), F.col("b"), F.col("c")], "o").collect()
    assert out[0].o == 0.5 and out[1].o is None


def test_network_learns_a_weather_like_target(spark, tmp_path):
    rng = np.random.default_rng(5)
    x = rng.random((600, 3))
    y = 1 / (1 + np.exp(-(4 * x[:, 0] - 3 * x[:, 1] + 0.5)))
    df = spark.createDataFrame([(Vectors.dense(a), float(b)) for a, b in zip(x, y)], ["input", "label"])
    train, test = df.randomSplit([0.9, 0.1], seed=3)
    model = RegressionNetwork(layers=[3, 5, 1], maxIter=200, tol=1e-6, seed=4).fit(train)
    err = rmse(model.transform(test), "label", "prediction").first()["rmse"]
    mean = train.agg(F.avg("label")).first()[0]
    base = rmse(test.withColumn("m", F.lit(mean)), "label", "m").first()["rmse"]
    assert err < 0.5 * base
    model.write().overwrite().save(str(tmp_path / "net"))
    again = RegressionNetworkModel.load(str(tmp_path / "net"))
    a = [r.prediction for r in model.transform(test).collect()]
    b = [r.prediction for r in again.transform(test).collect()]
    assert a == b


def test_weather_pipeline_round_trip(spark, tmp_path):
    from moodgrid.plans.models import weather_pipeline

    rng = np.random.default_rng(6)
    rows = [(float(280 + 20 * a), float(1e5 + 2000 * b), float(100 * c), float(0.3 + 0.4 * a)) for a, b, c in rng.random((200, 3))]
    df = spark.createDataFrame(rows, "temperature double, pressure double, humidity double, polarity double")
    model = weather_pipeline(max_iter=50).fit(df)
    model.write().overwrite().save(str(tmp_path / "weather"))
    again = PipelineModel.load(str(tmp_path / "weather"))
    assert [r.output for r in model.transform(df).collect()] == [r.output for r in again.transform(df).collect()]


def test_ranking_areas(spark):
    from moodgrid.operators.metrics import ranking_areas

    perfect = spark.createDataFrame([(1.0, 0.9), (1.0, 0.8), (0.0, 0.2), (0.0, 0.1)], "label double, polarity double")
    roc, pr = ranking_areas(perfect)
    assert roc == pytest.approx(1.0) and pr == pytest.approx(1.0)
    reversed_scores = spark.createDataFrame([(1.0, 0.1), (0.0, 0.9)], "label double, polarity double")
    assert ranking_areas(reversed_scores)[0] == pytest.approx(0.0)


def test_hashed_term_frequencies_count_every_term(spark, sf0001):
    """Each text's buckets hold its term counts at the buckets the hashing stage assigns."""
    from pyspark.ml.feature import HashingTF

    from moodgrid.plans.posts import hashed_term_frequencies

    hasher = HashingTF(numFeatures=1 << 18)
    rows = hashed_term_frequencies(spark, sf0001).collect()
    assert rows
    for r in rows:
        assert r.features.size == 1 << 18
        assert r.term_count == len(r.terms) == int(sum(r.features.values))
        expected = Counter(hasher.indexOf(t) for t in r.terms)
        assert dict(zip(r.features.indices.tolist(), r.features.values.tolist())) == {k: float(v) for k, v in expected.items()}


def test_mlp_predict_on_grid(spark, sf0001):
    from moodgrid.plans.models import mlp_predict
    from moodgrid.sources.tables import weather_grid

    keys = weather_grid(spark, sf0001).dropna().select("cycle_ms", "y", "x").distinct().count()
    default = mlp_predict(spark, sf0001)
    stats = default.agg(F.count(F.lit(1)), F.count_distinct("cycle_ms", "y", "x"), F.min("output"), F.max("output")).first()
    assert stats[0] == stats[1] == keys
    assert 0.0 < stats[2] <= stats[3] < 1.0
    zero = mlp_predict(spark, sf0001, [3, 10, 10, 10, 1], [0.0] * 271)
    assert zero.where(F.col("output") != 0.5).count() == 0


def test_weather_polarity_map(spark, sf0001):
    from moodgrid.plans.models import weather_polarity_map
    from moodgrid.sources.tables import weather_grid

    grid = weather_grid(spark, sf0001).dropDuplicates(["cycle_ms", "y", "x"])
    incomplete = grid.where(F.col("humidity").isNull() | F.col("temperature").isNull() | F.col("pressure").isNull())
    out = weather_polarity_map(spark, sf0001)
    stats = out.agg(F.count(F.lit(1)), F.count("polarity"), F.min("polarity"), F.max("polarity")).first()
    assert stats[0] == grid.count()
    assert stats[0] - stats[1] == incomplete.count() > 0
    assert 0.0 <= stats[2] <= stats[3] <= 1.0


def test_score_posts_laws(spark, sf0001):
    from moodgrid.functions.text import strip_retweet
    from moodgrid.plans.models import score_posts
    from moodgrid.sources.tables import posts

    scored = score_posts(spark, sf0001)
    stats = scored.agg(F.count(F.lit(1)), F.count_distinct("post_id"), F.min("polarity"), F.max("polarity")).first()
    assert stats[0] == stats[1] == posts(spark, sf0001).select("post_id").distinct().count()
    assert 0.0 <= stats[2] <= stats[3] <= 1.0
    texts = posts(spark, sf0001).select("post_id", strip_retweet("text").alias("raw_text")).dropDuplicates(["post_id"])
    per_text = scored.join(texts, "post_id").groupBy("raw_text").agg(F.count_distinct("polarity").alias("n"))
    assert per_text.where(F.col("n") > 1).count() == 0
    assert scored.where((F.col("polarity") > 0.5) != (F.col("prediction") == 1.0)).count() == 0
