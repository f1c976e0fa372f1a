from __future__ import annotations

import os

from corpora import prose

import corpus_pipeline


def test_every_stage_takes_effect_and_clean_documents_stay(spark, scratch_dir):
    """Credentials and deliberately spoiled texts are made up for this test."""
    good = [prose(i, 120) + f" closing{i}" for i in range(60)]
    junk = ["#%$| **&& " * 60 for _ in range(30)]
    item = " ".join(f"question{i}" for i in range(15))
    texts = good + junk + [good[3], good[4] + " end", prose(500, 120) + " " + item, good[6][::-1] + " token = abcdefgh1234"]
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        os.path.join(scratch_dir, "documents.parquet"))
    spark.createDataFrame([(i, int(i < 60)) for i in range(85)], "doc_id long, quality int").write.parquet(
        os.path.join(scratch_dir, "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))

    docs = spark.read.parquet(os.path.join(scratch_dir, "documents.parquet"))
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == columns
        left[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert left["quality classifier"] == set(range(len(texts))) - set(range(60, 90))
    assert left["near copies"] == left["quality classifier"] - {90, 91}
    assert left["benchmark decontamination"] == left["near copies"] - {92}
    assert left["secret masking"] == left["benchmark decontamination"]
    last = docs.where("doc_id = 93").first()
    assert last["text"].endswith("[secret]") and last["n_chars"] == len(last["text"])

    result = corpus_pipeline.run(spark, scratch_dir)
    assert {r["doc_id"] for r in result.collect()} == left["secret masking"]
    assert result.where("not exact").count() == 0
