"""Choose the text model's smoothing and term weighting by cross-validation."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgrid.operators.text_model import fit_sentiment_model, tokenize
from moodgrid.plans.corpora import emoticon_corpus
from moodgrid.plans.models import save_text_model
from moodgrid.session import work_path
from moodgrid.sources.sinks import write_table

log = logging.getLogger("moodgrid")

FOLDS = 5
SMOOTHINGS = (0.1, 0.5, 1.0, 2.0)
# In order of preference when several are equally good.
SETTINGS = tuple((smoothing, idf) for idf in (False, True) for smoothing in SMOOTHINGS)


def correct_by_setting(spark: SparkSession, texts: DataFrame, path: str) -> list[int]:
    """How many texts each of ``SETTINGS`` labels rightly when their own fold is left out of the fit.

    ``texts`` has text_id, fold, label and terms, and every fit must see both labels. All folds and settings share one
    count of the terms, written to ``path``: what a fold's model has seen is the count of the other folds.
    """
    terms = texts.select("text_id", "fold", "label", F.explode_outer("terms").alias("term"))
    write_table(terms.groupBy("text_id", "fold", "label", "term").agg(F.count(F.lit(1)).alias("n")), f"{path}/term_counts")
    counted = spark.read.parquet(f"{path}/term_counts")

    def elsewhere(fold: int):
        fitted = F.col("fold") != fold
        uses = [F.sum(F.when(fitted & (F.col("label") == label), F.col("n")).otherwise(0)).alias(f"c{label}") for label in (0, 1)]
        return F.struct(F.lit(fold).alias("fold"), F.count_if(fitted).alias("texts"), *uses)

    seen = counted.where(F.col("term").isNotNull()).groupBy("term").agg(F.array(*[elsewhere(f) for f in range(FOLDS)]).alias("folds"))
    seen = seen.select("term", F.explode("folds").alias("seen")).select("term", "seen.*").where(F.col("texts") > 0)
    # Two rows for each fold.
    sizes = {(r.fold, int(r.label)): r["count"] for r in texts.groupBy("fold", "label").count().collect()}
    fitted = [[sum(n for (f, c), n in sizes.items() if f != fold and c == label) for label in (0, 1)] for fold in range(FOLDS)]
    rows = F.element_at(F.array(*[F.lit(sum(pair)) for pair in fitted]), F.col("fold") + 1)
    write_table(seen.withColumn("idf", F.log((rows + 1) / (F.col("texts") + 1))), f"{path}/seen_terms")
    seen = spark.read.parquet(f"{path}/seen_terms")
    weighed = [F.sum(F.col(f"c{label}") * w).alias(f"all{label}_{name}") for label in (0, 1) for name, w in (("plain", F.lit(1.0)), ("idf", F.col("idf")))]
    totals = F.broadcast(seen.groupBy("fold").agg(F.count(F.lit(1)).alias("terms"), *weighed))

    votes = []
    for i, (smoothing, idf) in enumerate(SETTINGS):
        weight, name = (F.col("idf"), "idf") if idf else (F.lit(1.0), "plain")
        log_theta = [F.log((weight * F.col(f"c{c}") + smoothing) / (F.col(f"all{c}_{name}") + smoothing * F.col("terms"))) for c in (0, 1)]
        votes.append((weight * (log_theta[1] - log_theta[0])).alias(f"v{i}"))
    votes = seen.join(totals, "fold").select("fold", "term", *votes)
    sums = [F.coalesce(F.sum(F.col("n") * F.col(f"v{i}")), F.lit(0.0)).alias(f"s{i}") for i in range(len(SETTINGS))]
    scored = counted.join(votes, ["fold", "term"], "left").groupBy("text_id", "fold", "label").agg(*sums)
    right = []
    for i, (smoothing, _) in enumerate(SETTINGS):
        priors = F.array(*[F.lit(math.log((positive + smoothing) / (negative + smoothing))) for negative, positive in fitted])
        positive = F.round(F.col(f"s{i}") + F.element_at(priors, F.col("fold") + 1), 9) > 0
        right.append(F.count_if(positive == (F.col("label") == 1.0)))
    return list(scored.agg(*right).first())


def tune_text_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of every smoothing, with and without inverse document frequencies; the best one is fitted on all rows and saved.

    Texts fall into five folds by a checksum, so the result does not depend on how they are stored.
    """
    corpus = emoticon_corpus(spark, data_dir)
    fold = F.pmod(F.crc32(F.encode("raw_text", "UTF-8")), F.lit(FOLDS)).cast("int")
    texts = tokenize(corpus.withColumns({"text_id": F.monotonically_increasing_id(), "fold": fold}), "raw_text")
    correct = correct_by_setting(spark, texts.select("text_id", "fold", "label", "terms"), work_path(spark, "tables", "text_tuning", data_dir))
    rows = corpus.count()
    best = correct.index(max(correct))
    smoothing, idf = SETTINGS[best]
    save_text_model(spark, "tuned", data_dir, fit_sentiment_model(corpus, smoothing=smoothing, idf=idf))
    log.info("tuned text model: smoothing %s, idf %s, %s of %s texts right", smoothing, idf, correct[best], rows)
    table = [(s, w, rows, n, n / rows, i == best) for i, ((s, w), n) in enumerate(zip(SETTINGS, correct, strict=True))]
    return spark.createDataFrame(table, "smoothing double, idf boolean, rows bigint, correct bigint, accuracy double, best boolean")
