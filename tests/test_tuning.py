"""Cross-validation of the text model against a plain version."""

from __future__ import annotations

import math
import zlib
from collections import Counter

from moodgrid.operators.text_model import score, tokenize
from moodgrid.plans.corpora import emoticon_labelled
from moodgrid.plans.models import _saved_model
from moodgrid.plans.tuning import tune_text_model


def plain_hits(texts, smoothing, idf):
    hits = 0
    for fold in range(5):
        train = [t for t in texts if t[0] != fold]
        seen = Counter(term for _, _, terms in train for term in set(terms))
        weight = {t: math.log((len(train) + 1) / (n + 1)) if idf else 1.0 for t, n in seen.items()}
        counts = [Counter(term for _, label, terms in train if label == c for term in terms) for c in (0, 1)]
        totals = [sum(n * weight[t] for t, n in c.items()) for c in counts]
        rows = [sum(label == c for _, label, _ in train) for c in (0, 1)]
        theta = [{t: math.log((weight[t] * counts[c][t] + smoothing) / (totals[c] + smoothing * len(seen))) for t in seen} for c in (0, 1)]
        for _, label, terms in (t for t in texts if t[0] == fold):
            s = math.log((rows[1] + smoothing) / (rows[0] + smoothing)) + sum(weight[t] * (theta[1][t] - theta[0][t]) for t in terms if t in seen)
            hits += (round(s, 9) > 0) == (label == 1.0)
    return hits


def test_settings_equal_a_plain_version(spark, sf0001):
    corpus = tokenize(emoticon_labelled(spark, sf0001), "raw_text")
    texts = [(zlib.crc32(r.raw_text.encode()) % 5, r.label, r.terms) for r in corpus.select("raw_text", "label", "terms").collect()]
    rows = tune_text_model(spark, sf0001).collect()
    assert {(r.smoothing, r.idf): r.correct for r in rows} == {(s, i): plain_hits(texts, s, i) for s in (0.1, 0.5, 1.0, 2.0) for i in (False, True)}
    assert all(r.rows == len(texts) and r.accuracy == r.correct / r.rows for r in rows)
    best = [r for r in rows if r.best]
    assert best == [min(rows, key=lambda r: (-r.correct, r.idf, r.smoothing))]
    model = _saved_model(spark, "tuned", sf0001)
    assert score(model, corpus.select("raw_text")).where("polarity between 0 and 1").count() == len(texts)
