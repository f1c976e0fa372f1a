"""Small corpora that the tests build; all texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string"
WORDS = {
    "en": "the of and harbour window bright river letter garden winter morning paper street music".split(),
    "de": "der die und hafen fenster hell fluss brief garten winter morgen papier straße musik".split(),
    "fr": "le la et port fenêtre clair rivière lettre jardin hiver matin papier rue musique".split(),
}


def prose(seed: int, n: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "", ",", "."]) for _ in range(n))


def corpus(spark: SparkSession, texts: list[str | None], **columns: list) -> DataFrame:
    """Documents 0, 1, ... with the given texts, plus columns that carry names the operators use inside."""
    rows = [(i, text, *[columns.get(c, [None] * len(texts))[i] for c in ("lang", "source")], -1, "x")
            for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA + ", n_words int, found string")


ODD = [None, "", " ", "\n\t ", "é", "a", "日本語", "x" * 30_000, "word " * 20_000, "tab\there\x0bthere", "😀 😀 😀"]
