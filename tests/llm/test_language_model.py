from __future__ import annotations

import itertools
import math
import re
from collections import Counter

import numpy as np
from corpora import ODD, corpus, prose

from revspine.llm import language_model as lm


def test_forward_recursion_equals_the_sum_over_all_state_paths():
    rng = np.random.default_rng(5)
    start, move, emit = rng.random(3), rng.random((3, 3)), rng.random((6, 3))
    model = lm.HiddenMarkovModel(start / start.sum(), move / move.sum(1, keepdims=True), emit)
    texts = [[1, 2, 3, 0], [5], [4, 4, 1, 2, 0], [2, 5]]
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    found = lm.log_likelihood(model, np.concatenate(texts), bounds)
    for text, value in zip(texts, found):
        total = 0.0
        for path in itertools.product(range(3), repeat=len(text)):
            p = model.start[path[0]] * emit[text[0], path[0]]
            for a, b, c in zip(path, path[1:], text[1:]):
                p *= model.move[a, b] * emit[c, b]
            total += p
        assert math.isclose(value, math.log(total), rel_tol=1e-9)


def test_base_scores_equal_plain_counts_and_the_model_beats_them(spark):
    langs = ["en", "de", "fr"]
    texts = [*ODD, *[prose(i, 80, langs[i % 3]) for i in range(150)], "unseen words only"]
    held = [i % 5 == 0 or i == len(texts) - 1 for i in range(len(texts))]
    documents = corpus(spark, texts).join(spark.createDataFrame(list(enumerate(held)), "doc_id long, held_out boolean"), "doc_id")
    rows = lm.score_texts(documents).collect()
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for t in texts]
    counts = Counter(t for own, out in zip(tokens, held) if not out for t in own)
    total = counts.total()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[t] > 0 for t in own), total)
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)
    unseen = [r for r in rows if r["held_out"] and 11 <= r["doc_id"] < len(texts) - 1]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen)


def test_nothing_to_learn_from(spark):
    documents = corpus(spark, ["a b", None]).selectExpr("doc_id", "text", "true as held_out")
    assert sorted((r["n_tokens"], r["n_known"], r["train_tokens"]) for r in lm.score_texts(documents).collect()) == [(1, 0, 0), (3, 0, 0)]
    assert lm.score_texts(documents.limit(0)).count() == 0
