from __future__ import annotations

from corpora import ODD, corpus, prose

from revspine.llm.language_id import language, learn_languages


def test_held_out_texts_get_their_language(spark):
    langs = ["en", "de", "fr"] * 60
    documents = corpus(spark, [prose(i, 40, lang) for i, lang in enumerate(langs)], lang=langs)
    model = learn_languages(documents.where("doc_id < 120"))
    rows = documents.where("doc_id >= 120").select("lang", language("text", model).alias("x")).collect()
    assert all(r["x"]["lang"] == r["lang"] and 0.5 < r["x"]["score"] <= 1 for r in rows)


def test_odd_texts_have_a_defined_result(spark):
    documents = corpus(spark, [*ODD, "12345 !!"], lang=["en", None, *["de"] * 10])
    trained = corpus(spark, [prose(1, 50), None, prose(2, 50, "de"), prose(3, 9)], lang=["en", "en", "de", None])
    found = [r["x"]["lang"] for r in documents.select("doc_id", language("text", learn_languages(trained)).alias("x")).orderBy("doc_id").collect()]
    assert found[:4] == ["und"] * 4 and found[-2:] == ["und"] * 2
    assert set(found[4:-2]) <= {"en", "de"}


def test_nothing_to_learn_from(spark):
    model = learn_languages(corpus(spark, [prose(1, 20)]))
    assert corpus(spark, [prose(1, 20)]).select(language("text", model).alias("x")).first()["x"]["lang"] == "und"
