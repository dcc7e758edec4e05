"""Exact multinomial naive Bayes parameters over a full term vocabulary.

Spark's ``NaiveBayes`` fits hashed count vectors; this computes the same closed
form over the actual terms, which is what one inspects to audit a corpus:

    prior(c)    = (rows_c + s) / (rows + 2 s)
    theta(c, t) = (count of t in class c + s) / (terms in class c + s D)

with smoothing s and D distinct terms. Term counts per class are one grouped
aggregate (partially aggregated before the shuffle); the class totals and D
are five scalars of a second, tiny aggregate.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def term_weights(docs: DataFrame, label_col: str = "label", terms_col: str = "terms", smoothing: float = 0.5, counts_path: str | None = None) -> DataFrame:
    """One row per (label, term) with log_prior and log_theta; labels are 0.0 and 1.0.

    With ``counts_path`` the per-term counts are written there once (the class
    row counts are observed during that write), and everything else reads the
    small written table, so the documents are processed a single time.
    """
    classes = Observation("naive_bayes_classes")
    observed = docs.observe(
        classes,
        F.count_if(F.col(label_col) == 0.0).alias("r0"),
        F.count_if(F.col(label_col) == 1.0).alias("r1"),
    )
    per_term = (
        observed.select(label_col, F.explode(terms_col).alias("term"))
        .groupBy("term")
        .agg(F.count_if(F.col(label_col) == 0.0).alias("c0"), F.count_if(F.col(label_col) == 1.0).alias("c1"))
    )
    if counts_path is not None:
        per_term.write.mode("overwrite").parquet(counts_path)
        rows = classes.get
        per_term = docs.sparkSession.read.parquet(counts_path)
    else:
        rows = docs.agg(F.count_if(F.col(label_col) == 0.0).alias("r0"), F.count_if(F.col(label_col) == 1.0).alias("r1")).first().asDict()
    totals = per_term.agg(F.count(F.lit(1)).alias("d"), F.sum("c0").alias("t0"), F.sum("c1").alias("t1")).first()
    d, t0, t1 = totals["d"], totals["t0"] or 0, totals["t1"] or 0
    n = rows["r0"] + rows["r1"]
    priors = [math.log((rows[f"r{c}"] + smoothing) / (n + 2 * smoothing)) for c in (0, 1)]
    both = F.explode(
        F.array(
            F.struct(F.lit(0.0).alias("label"), F.col("c0").alias("c"), F.lit(priors[0]).alias("log_prior"), F.lit(float(t0)).alias("t")),
            F.struct(F.lit(1.0).alias("label"), F.col("c1").alias("c"), F.lit(priors[1]).alias("log_prior"), F.lit(float(t1)).alias("t")),
        )
    )
    out = per_term.select("term", both.alias("p")).select("p.label", "term", "p.log_prior", "p.c", "p.t")
    return out.select(
        "label", "term", "log_prior",
        F.log((F.col("c") + smoothing) / (F.col("t") + smoothing * d)).alias("log_theta"),
    )
