"""The text sentiment model: cleaning stages, term counts and multinomial naive Bayes.

The model is a saved ``PipelineModel`` of seven stages: feature reduction,
sanitizing, tokenizing, stop-word removal, hashed term counts (2^18 buckets),
naive Bayes with smoothing 0.5, and a dropper for the intermediate columns.
The two cleaning stages and the dropper are Python stages made only of Spark
column expressions, so scoring stays in the JVM on batch and streaming data.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgrid.functions.text import reduce_features, sanitize_text

NUM_FEATURES = 1 << 18
SMOOTHING = 0.5
STOP_WORDS_LOCALE = "en_US"


class FeatureReducer(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Lowercase, turn links and mentions into placeholders, cut letter runs to two. Null becomes ''."""

    urlToken = Param(Params._dummy(), "urlToken", "replacement for links", TypeConverters.toString)
    userToken = Param(Params._dummy(), "userToken", "replacement for mentions", TypeConverters.toString)

    def __init__(self, inputCol: str = "raw_text", outputCol: str = "reduced", urlToken: str = "URL", userToken: str = "USERNAME"):
        super().__init__()
        self._setDefault(urlToken="URL", userToken="USERNAME")
        self._set(inputCol=inputCol, outputCol=outputCol, urlToken=urlToken, userToken=userToken)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        src = F.coalesce(F.col(self.getInputCol()), F.lit(""))
        out = reduce_features(src, self.getOrDefault(self.urlToken), self.getOrDefault(self.userToken))
        return dataset.withColumn(self.getOutputCol(), out)


class StringSanitizer(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Delete all but a-z, 0-9 and whitespace; collapse whitespace; trim."""

    def __init__(self, inputCol: str = "reduced", outputCol: str = "clean"):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), sanitize_text(F.col(self.getInputCol())))


class ColumnDropper(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Remove the named columns (missing names are ignored)."""

    columns = Param(Params._dummy(), "columns", "columns to drop", TypeConverters.toListString)

    def __init__(self, columns: list[str] | None = None):
        super().__init__()
        self._setDefault(columns=[])
        if columns is not None:
            self._set(columns=list(columns))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.drop(*self.getOrDefault(self.columns))


def term_stages(input_col: str = "raw_text", terms_col: str = "_terms") -> list[Transformer]:
    """Cleaning and term stages shared by the model and the term reports."""
    return [
        FeatureReducer(inputCol=input_col, outputCol="_reduced"),
        StringSanitizer(inputCol="_reduced", outputCol="_clean"),
        Tokenizer(inputCol="_clean", outputCol="_raw_words"),
        StopWordsRemover(inputCol="_raw_words", outputCol=terms_col, locale=STOP_WORDS_LOCALE),
    ]


def sentiment_pipeline(
    input_col: str = "raw_text", label_col: str = "label", num_features: int = NUM_FEATURES, smoothing: float = SMOOTHING, idf: bool = False
) -> Pipeline:
    """Unfitted text model of seven stages, or eight when ``idf`` weighs terms by how few texts have them."""
    weighing = [IDF(inputCol="_counts", outputCol="_features")] if idf else []
    stages = term_stages(input_col) + [
        HashingTF(inputCol="_terms", outputCol="_counts" if idf else "_features", numFeatures=num_features),
        *weighing,
        NaiveBayes(
            featuresCol="_features", labelCol=label_col, smoothing=smoothing, modelType="multinomial",
            rawPredictionCol="_raw_pred", probabilityCol="_probability", predictionCol="_nb_prediction",
        ),
        ColumnDropper(columns=["_reduced", "_clean", "_raw_words", "_terms", "_counts", "_features", "_raw_pred", "_nb_prediction"]),
    ]
    return Pipeline(stages=stages)


def require_both_classes(df: DataFrame, label_col: str = "label") -> None:
    """Naive Bayes needs both labels, or its probability vector has one element."""
    seen = {r[0] for r in df.select(label_col).distinct().limit(3).collect()}
    if not {0.0, 1.0} <= seen:
        raise ValueError(f"training data must hold labels 0.0 and 1.0, found {sorted(seen)}")


def fit_sentiment_model(
    train: DataFrame, input_col: str = "raw_text", label_col: str = "label", smoothing: float = SMOOTHING, idf: bool = False
) -> PipelineModel:
    """Fit the :func:`sentiment_pipeline`; the input is persisted while the fit makes its passes over it."""
    cached = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        require_both_classes(cached, label_col)
        return sentiment_pipeline(input_col, label_col, smoothing=smoothing, idf=idf).fit(cached)
    finally:
        cached.unpersist()


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply a text model: adds polarity (probability of label 1) and prediction (polarity > 0.5)."""
    out = model.transform(df)
    polarity = vector_to_array(F.col("_probability")).getItem(1)
    out = out.withColumn("polarity", polarity).drop("_probability")
    return out.withColumn("prediction", F.when(F.col("polarity") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)))


def save_model(model: PipelineModel, path: str, reload: bool = True) -> PipelineModel:
    """Save, replacing any old model at ``path``; return the model loaded back (or as given)."""
    model.write().overwrite().save(path)
    return PipelineModel.load(path) if reload else model


def tokenize(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add clean (the cleaned text) and terms (cleaned words minus stop words)."""
    out = Pipeline(stages=term_stages(text_col)).fit(df).transform(df)
    return out.withColumnRenamed("_clean", "clean").withColumnRenamed("_terms", "terms").drop("_reduced", "_raw_words")
