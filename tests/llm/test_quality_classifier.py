from __future__ import annotations

import numpy as np
from corpora import ODD, corpus, prose
from pyspark.sql import functions as F

from revspine.llm import quality_classifier as qc


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(1)
    first, labels = np.array([0, 3, 4, 9]), np.array([1.0, 0.0, 1.0])
    passages = rng.random((9, qc.FEATURES))
    model = {k: v + rng.normal(0, 0.1, v.shape) for k, v in qc.fit([], labels[:0]).items()}

    def loss() -> float:
        score = qc.forward(model, passages, first)[0]
        return float(-np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score)))

    found = qc.gradients(model, passages, first, labels)
    for name, values in model.items():
        at = tuple(rng.integers(0, n) for n in values.shape)
        kept = values[at]
        values[at] = kept + 1e-5
        above = loss()
        values[at] = kept - 1e-5
        assert np.isclose((above - loss()) / 2e-5, found[name][at], atol=1e-6), name
        values[at] = kept


def test_one_bad_passage_spoils_a_document(spark):
    texts = [prose(i, 200) + (" #%$| **&& #%$| **&&" * 12 if i % 3 == 0 else "") + prose(i + 1, 100) for i in range(300)]
    documents = corpus(spark, texts).withColumn("label", F.lit("a column of the caller's"))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = qc.learn_quality(documents, labels)
    rows = documents.where("doc_id >= 200").select("doc_id", qc.quality("text", model).alias("score")).collect()
    assert np.mean([(r["score"] >= 0.5) == (r["doc_id"] % 3 > 0) for r in rows]) > 0.95
    kept = qc.keep_good(documents, labels)
    assert kept.columns == documents.columns and 190 <= kept.count() <= 210


def test_odd_texts_and_no_labels(spark):
    documents = corpus(spark, ODD)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = documents.select(qc.quality("text", qc.learn_quality(documents, labels)).alias("score")).collect()
    assert [r["score"] for r in rows] == [0.5] * len(ODD)
