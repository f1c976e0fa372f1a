from __future__ import annotations

import collections
import random

import numpy as np
import pytest
from corpora import ODD, corpus, prose

from revspine.llm import repeated_passages as passages

WIDTH = passages.WIDTH


def covered(texts: list[bytes]) -> list[np.ndarray]:
    """Which bytes a repeated passage covers, by looking at every passage."""
    times = collections.Counter(t[i:i + WIDTH] for t in texts for i in range(len(t) - WIDTH + 1))
    out = []
    for t in texts:
        hit = np.zeros(len(t), bool)
        for i in range(len(t) - WIDTH + 1):
            if times[t[i:i + WIDTH]] > 1:
                hit[i:i + WIDTH] = True
        out.append(hit)
    return out


def samples() -> list[str | None]:
    rng = random.Random(3)
    license_text, base = prose(90, 60), prose(91, 400)
    texts = [*ODD[:7], "é" * 150, "x" * 201, "x" * 200, "ab" * 120, "word " * 900, "word " * 41, ODD[-1]]
    texts += [prose(i, rng.randint(1, 120)) for i in range(60)]
    texts += [prose(i, 30) + " " + license_text[:rng.choice([199, 200, 201, 330])] + prose(200 + i, 30) for i in range(40)]
    for i in range(40):  # near copies: some words replaced
        words = base.split(" ")
        for _ in range(rng.choice([0, 1, 3, 9])):
            words[rng.randrange(len(words))] = rng.choice(["harbours", "x", "é"])
        texts.append(" ".join(words[rng.randint(0, 50):]))
    return texts + [texts[20]] * 3


@pytest.mark.parametrize("crowd", [passages.CROWD, 5])
def test_equals_looking_at_every_passage(spark, monkeypatch, crowd):
    """Also where keys have too many pieces for one task."""
    monkeypatch.setattr(passages, "CROWD", crowd)
    texts = samples()
    rows = passages.remove_repeats(corpus(spark, texts).repartition(5)).collect()
    found, raw = {r["doc_id"]: r for r in rows}, [(t or "").encode() for t in texts]
    assert len(rows) == len(texts)
    for i, (text, hit) in enumerate(zip(raw, covered(raw))):
        starts, n = passages.runs(hit)
        assert [tuple(x) for x in found[i]["removed"]] == list(zip(starts, starts + n)), i
        assert bytes(found[i]["kept"]) == np.frombuffer(text, np.uint8)[~hit].tobytes()


def test_shards_and_parts_of_long_texts_meet(monkeypatch):
    monkeypatch.setattr(passages, "SHARD_BYTES", 700)
    raw = [(t or "").encode() for t in samples() if len(t or "") < 3000]
    for text, flags, hit in zip(raw, passages.repeated(raw), covered(raw)):
        again = np.zeros(len(text), bool)
        for i in np.flatnonzero(flags):
            again[i:i + WIDTH] = True
        assert (again == hit).all()


def test_long_texts_go_through_in_parts(spark, monkeypatch):
    """A passage is found again wherever the parts begin."""
    text = prose(1, 3000)
    monkeypatch.setattr(passages, "SLICE_BYTES", 1000)
    whole = passages.find_pieces(corpus(spark, [text]).selectExpr("text", "1L as row", "1 as check")).toPandas()
    assert sorted(i for a, n in zip(whole["first"], whole["n"]) for i in range(a, a + n)) == list(range(len(text) - WIDTH + 1))


def test_no_documents(spark):
    assert passages.remove_repeats(corpus(spark, ["x"]).limit(0)).count() == 0
