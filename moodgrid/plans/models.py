"""Training, evaluation and scoring jobs for the text and weather models.

Text models are trained on one of three corpora and saved as a seven-stage
``PipelineModel``; the weather model maps scaled surface weather to the text
model's polarity. Every trainer writes its model under the work folder,
replacing the old one, logs its metrics and returns them as one row.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodgrid.functions.lexicons import WEATHER_METRICS
from moodgrid.functions.text import emoticon_label, strip_retweet
from moodgrid.functions.time import cycle_text
from moodgrid.operators.metrics import binary_metrics, rmse
from moodgrid.operators.naive_bayes import term_weights
from moodgrid.operators.mlp import RegressionNetwork, RegressionNetworkModel, apply_network, initial_weights
from moodgrid.operators.split import DEFAULT_SEED, DEFAULT_TEST_SHARE, assign_split, split_frames
from moodgrid.operators.text_model import fit_sentiment_model, save_model, score, tokenize
from moodgrid.operators.weather import GRID_KEYS, attach_weather, distinct_grid
from moodgrid.plans import corpora
from moodgrid.session import work_path
from moodgrid.sources.sinks import write_csv, write_table
from moodgrid.sources.tables import weather_grid

log = logging.getLogger("moodgrid")

WEATHER_LAYERS = [3, 10, 10, 10, 1]
WEATHER_TOL = 0.01
WEATHER_MAX_ITER = 1000

TEXT_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("train_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("roc_area", T.DoubleType()),
        T.StructField("pr_area", T.DoubleType()),
    ]
)


def _model_path(spark: SparkSession, name: str, data_dir: str) -> str:
    return work_path(spark, "models", name, data_dir)


# ---------------------------------------------------------------- text models


# Models this process saved or loaded, by path. Only the run that owns a path
# replaces the model there, and then this entry too.
_LOADED_MODELS: dict[str, PipelineModel] = {}


def _record_save(spark: SparkSession, name: str, data_dir: str, path: str, model: PipelineModel) -> None:
    """Note a complete save where later applications look for it."""
    _LOADED_MODELS[path] = model
    log_path = work_path(spark, "model_saves", name, data_dir, per_run=False)
    spark.range(1).select(F.lit(path).alias("path"), F.current_timestamp().alias("saved_at")).write.mode("append").parquet(log_path)


def _saved_model(spark: SparkSession, name: str, data_dir: str) -> PipelineModel | None:
    """The newest model any application saved for this input, or None if there is none; other errors are raised."""
    log_path = work_path(spark, "model_saves", name, data_dir, per_run=False)
    try:
        newest = spark.read.parquet(log_path).orderBy(F.desc("saved_at")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    path = newest["path"]
    if path not in _LOADED_MODELS:
        _LOADED_MODELS[path] = PipelineModel.load(path)
    return _LOADED_MODELS[path]


def save_text_model(spark: SparkSession, name: str, data_dir: str, model: PipelineModel) -> None:
    """Save a text model under ``name``, replacing this run's old one."""
    path = _model_path(spark, name, data_dir)
    _record_save(spark, name, data_dir, path, save_model(model, path, reload=False))


def train_text_model(spark: SparkSession, name: str, data_dir: str, train: DataFrame, test: DataFrame) -> DataFrame:
    """Fit on ``train``, save (replacing the old model), evaluate on ``test``; one row of metrics."""
    model = fit_sentiment_model(train)
    save_text_model(spark, name, data_dir, model)
    train_rows = train.count()
    m = binary_metrics(score(model, test)).first()
    log.info("%s model: train %s, test %s, accuracy %s, roc %s, pr %s", name, train_rows, m["rows"], m["accuracy"], m["roc_area"], m["pr_area"])
    return spark.createDataFrame([(train_rows, m["rows"], m["accuracy"], m["roc_area"], m["pr_area"])], TEXT_METRICS_SCHEMA)


def train_polarity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the text model on the hand-labelled train file and evaluate it on the test file."""
    corpus = corpora.polarity_corpus(spark, data_dir)
    return train_text_model(
        spark, "polarity", data_dir, corpus.where(F.col("split") == "train"), corpus.where(F.col("split") == "test")
    )


def _emoticon_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(train, test) of the written emoticon corpus: a repeatable 90/10 split on raw_text."""
    return split_frames(corpora.emoticon_corpus(spark, data_dir), ["raw_text"], DEFAULT_TEST_SHARE, DEFAULT_SEED)


def train_emoticon_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the text model on 90% of the emoticon corpus and evaluate it on the other 10%."""
    train, test = _emoticon_split(spark, data_dir)
    return train_text_model(spark, "emoticon", data_dir, train, test)


def train_country_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the text model on 90% of the country corpus (country and time are not features)."""
    corpus = corpora.country_corpus(spark, data_dir)
    train, test = split_frames(corpus, ["country_code", "time_stamp", "raw_text", "label"], DEFAULT_TEST_SHARE, DEFAULT_SEED)
    return train_text_model(spark, "country", data_dir, train, test)


def text_model(spark: SparkSession, name: str, data_dir: str) -> PipelineModel:
    """The text model ('polarity', 'emoticon' or 'country') saved last, trained first when there is none yet."""
    trainers = {"polarity": train_polarity_model, "emoticon": train_emoticon_model, "country": train_country_model}
    if name not in trainers:
        raise ValueError(f"no text model {name!r}; choose one of {sorted(trainers)}")
    model = _saved_model(spark, name, data_dir)
    if model is None:
        trainers[name](spark, data_dir)
        model = _saved_model(spark, name, data_dir)
    return model


def emoticon_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The :func:`text_model` trained on emoticon labels."""
    return text_model(spark, "emoticon", data_dir)


def split_train_test(spark: SparkSession, data_dir: str, test_share: float = DEFAULT_TEST_SHARE, seed: int = DEFAULT_SEED) -> DataFrame:
    """The emoticon corpus with a repeatable 'train'/'test' side per row (a hash of raw_text and the seed)."""
    return assign_split(corpora.emoticon_labelled(spark, data_dir), ["raw_text"], test_share, seed)


def cross_corpus_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all of the emoticon corpus, evaluate on the hand-labelled test file."""
    model = fit_sentiment_model(corpora.emoticon_labelled(spark, data_dir))
    test = corpora.polarity_labelled(spark, data_dir).where(F.col("split") == "test")
    return binary_metrics(score(model, test)).withColumnRenamed("rows", "test_rows")


def emoticon_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the emoticon rule agrees with the human polarity labels, and how many rows it labels."""
    corpus = corpora.polarity_labelled(spark, data_dir).withColumn("prediction", emoticon_label("raw_text"))
    total = corpus.count()
    scored = binary_metrics(corpus.where(F.col("prediction").isNotNull()))
    return scored.select("rows", F.try_divide(F.col("rows").cast("double"), F.lit(float(total))).alias("coverage"), "accuracy", "roc_area", "pr_area")


def naive_bayes_parameters(spark: SparkSession, data_dir: str, smoothing: float = 0.5) -> DataFrame:
    """Exact multinomial naive Bayes parameters of the emoticon corpus over its full vocabulary."""
    corpus = tokenize(corpora.emoticon_labelled(spark, data_dir), "raw_text").select("label", "terms")
    return term_weights(corpus, "label", "terms", smoothing, work_path(spark, "tables", "term_counts", data_dir))


def _post_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post once (its earliest delivery) with its retweet-stripped text as raw_text."""
    from moodgrid.plans.posts import first_posts

    once = first_posts(spark, data_dir, "text")
    return once.select("post_id", F.coalesce(strip_retweet("text"), F.lit("")).alias("raw_text"))


def score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment polarity and prediction of every post from the saved emoticon-trained model."""
    return score(emoticon_model(spark, data_dir), _post_texts(spark, data_dir)).select("post_id", "polarity", "prediction")


def changed_scores(both: DataFrame) -> DataFrame:
    """Rows whose polarity or prediction differs by more than 1e-12 from its value ``_before``.

    A filter computes a column anew wherever it names one, and scores are costly.
    So rows of equal polarity, and thus equal prediction, are dropped by a first
    comparison that names each polarity once.
    """
    polarity_moves = F.coalesce(F.col("polarity_before") - F.col("polarity"), F.lit(1.0)) != 0
    differs = (F.abs(F.col("polarity_before") - F.col("polarity")) > 1e-12) | (
        F.abs(F.col("prediction_before") - F.col("prediction")) > 1e-12
    )
    return both.where(polarity_moves & differs).select("post_id", "polarity_before", F.col("polarity").alias("polarity_after"))


def model_reload_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose score differs between the model in memory and the same model saved and loaded.

    Both models score the same rows side by side, so no join is needed. The
    correct result is empty.
    """
    model = fit_sentiment_model(_emoticon_split(spark, data_dir)[0])
    reloaded = save_model(model, _model_path(spark, "emoticon_reload", data_dir))
    before = score(model, _post_texts(spark, data_dir))
    before = before.withColumnRenamed("polarity", "polarity_before").withColumnRenamed("prediction", "prediction_before")
    return changed_scores(score(reloaded, before))


# ---------------------------------------------------------------- geo posts with polarity


def scored_geo_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct parsed geo lines with the emoticon-trained model's polarity."""
    geo = corpora.distinct_geo_posts(spark, data_dir)
    return score(emoticon_model(spark, data_dir), geo).drop("prediction")


def weather_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct geo post's polarity next to the weather at its node and cycle; written as a table."""
    rows = attach_weather(scored_geo_posts(spark, data_dir), weather_grid(spark, data_dir))
    rows = rows.select("lat", "lon", "created_at_ms", "polarity", *WEATHER_METRICS)
    path = work_path(spark, "tables", "weather_training", data_dir)
    write_table(rows, path)
    return spark.read.parquet(path)


HAPPINESS_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("cycle", T.StringType()),
        T.StructField("polarity", T.DoubleType()),
    ]
)


def export_happiness(spark: SparkSession, data_dir: str, single_file: bool = False) -> DataFrame:
    """Write each distinct geo post's polarity and six-hour cycle as headerless CSV; return the export."""
    rows = scored_geo_posts(spark, data_dir).select("lat", "lon", cycle_text("created_at_ms").alias("cycle"), "polarity")
    path = work_path(spark, "exports", "happiness", data_dir)
    write_csv(rows, path, single_file)
    return spark.read.schema(HAPPINESS_EXPORT_SCHEMA).csv(path)


# ---------------------------------------------------------------- weather model


def weather_pipeline(seed: int = DEFAULT_SEED, max_iter: int = WEATHER_MAX_ITER, tol: float = WEATHER_TOL) -> Pipeline:
    """Assemble the metrics, scale them by the training min and max, fit the network."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(WEATHER_METRICS), outputCol="_raw_input", handleInvalid="keep"),
            MinMaxScaler(inputCol="_raw_input", outputCol="_input"),
            RegressionNetwork(featuresCol="_input", labelCol="polarity", predictionCol="output",
                              layers=WEATHER_LAYERS, maxIter=max_iter, tol=tol, seed=seed),
        ]
    )


def _weather_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    table = weather_training_table(spark, data_dir)
    return table.dropna(subset=["polarity", *WEATHER_METRICS])


def train_weather_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the 3-10-10-10-1 network from weather to polarity on 90% of rows; rmse on the rest."""
    rows = _weather_rows(spark, data_dir)
    train, test = split_frames(rows, ["lat", "lon", "created_at_ms", "polarity", *WEATHER_METRICS])
    model = weather_pipeline().fit(train)
    path = _model_path(spark, "weather", data_dir)
    model.write().overwrite().save(path)
    _record_save(spark, "weather", data_dir, path, model)
    train_rows = train.count()
    r = rmse(model.transform(test), "polarity", "output").first()
    log.info("weather model: train %s, test %s, rmse %s", train_rows, r["rows"], r["rmse"])
    schema = "train_rows bigint, test_rows bigint, rmse double"
    return spark.createDataFrame([(train_rows, r["rows"], r["rmse"])], schema)


def weather_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The weather model saved last, trained first when there is none yet."""
    model = _saved_model(spark, "weather", data_dir)
    if model is None:
        train_weather_model(spark, data_dir)
        model = _saved_model(spark, "weather", data_dir)
    return model


def weather_polarity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity the weather model predicts at every grid node and cycle (null where a metric is)."""
    grid = distinct_grid(weather_grid(spark, data_dir))
    scored = weather_model(spark, data_dir).transform(grid)
    known = F.col("temperature").isNotNull() & F.col("pressure").isNotNull() & F.col("humidity").isNotNull()
    return scored.select(*GRID_KEYS, F.when(known & ~F.isnan("output"), F.col("output")).alias("polarity"))


def mlp_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the weather network on every complete training row; return its layers, weights and fit summary."""
    rows = _weather_rows(spark, data_dir)
    model = weather_pipeline().fit(rows)
    net: RegressionNetworkModel = model.stages[-1]
    schema = "layers array<int>, weights array<double>, iterations int, train_rows bigint, training_loss double"
    return spark.createDataFrame(
        [(net.getOrDefault(net.layers), net.getOrDefault(net.weights), net.getOrDefault(net.iterations),
          net.getOrDefault(net.trainingRows), net.getOrDefault(net.trainingLoss))],
        schema,
    )


def mlp_predict(spark: SparkSession, data_dir: str, layers: list[int] | None = None, weights: list[float] | None = None) -> DataFrame:
    """Apply a network with given layer sizes and weights to the grid's complete rows.

    Inputs are the three metrics scaled by the grid's own min and max. Without
    weights, the network's repeatable initial weights are used.
    """
    layers = layers or WEATHER_LAYERS
    if weights is None:
        weights = [float(v) for v in initial_weights(layers, DEFAULT_SEED)]
    grid = distinct_grid(weather_grid(spark, data_dir)).dropna(subset=list(WEATHER_METRICS))
    scaler = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(WEATHER_METRICS), outputCol="_raw_input"),
            MinMaxScaler(inputCol="_raw_input", outputCol="_input"),
        ]
    ).fit(grid)
    scaled = scaler.transform(grid)
    arr = vector_to_array(F.col("_input"))
    out = apply_network(scaled, layers, weights, [arr.getItem(i) for i in range(layers[0])], "output")
    return out.select(*GRID_KEYS, "output")
