from __future__ import annotations

import re

import pytest
from corpora import ODD, corpus, prose

from revspine.llm.decontamination import contamination, drop_contaminated, item_windows


def normal(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_hits_equal_a_word_by_word_search(spark):
    item, short = prose(1, 30), "Only four words, here!"
    texts = [*ODD, prose(2, 40) + " " + item + " end", "x " + " ".join(normal(item)[5:17]).upper() + " y",
             " ".join(normal(item)[:9]), "before; only FOUR words... here after", item + "\n" + item]
    benchmark = spark.createDataFrame([(7, item), (12, item), (3, short), (4, None), (None, item), (5, "..."), (7, item)],
                                      "item_id long, text string")
    windows = item_windows(benchmark)
    rows = {r["doc_id"]: r["x"] for r in corpus(spark, texts).select("doc_id", contamination("text", windows).alias("x")).collect()}
    items = {"7": normal(item), "12": normal(item), "3": normal(short)}
    for i, text in enumerate(texts):
        own, hit, found = normal(text), set(), set()
        for name, words in items.items():
            size = min(10, len(words))
            parts = {tuple(words[k:k + size]) for k in range(len(words) - size + 1)}
            for k in range(len(own) - size + 1):
                if tuple(own[k:k + size]) in parts:
                    hit |= set(range(k, k + size))
                    found.add(name)
        assert (rows[i]["n_words"], rows[i]["n_hit"], rows[i]["items"]) == (len(own), len(hit), sorted(found)), i
        covered = " ".join(text[p["start"]:p["end"]] for p in rows[i]["passages"]) if text else ""
        assert normal(covered) == [own[k] for k in sorted(hit)]


def test_only_contaminated_documents_go(spark):
    item = prose(1, 20)
    documents = corpus(spark, [None, "", prose(5, 50), "so " + item, prose(6, 9)])
    benchmark = spark.createDataFrame([("a", item)], "item_id string, text string")
    kept = drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2, 4]
    assert drop_contaminated(documents, benchmark.limit(0)).count() == 5
    assert drop_contaminated(documents.limit(0), benchmark).count() == 0


def test_a_test_set_beyond_the_shipping_bound_is_refused(spark):
    with pytest.raises(ValueError, match="characters"):
        item_windows(spark.createDataFrame([(1, "x" * 100)], "item_id int, text string"), max_chars=50)
