from __future__ import annotations

import random
import re

import pytest
from corpora import ODD, WORDS, corpus, prose

from revspine.llm import jaccard_join
from revspine.llm.jaccard_join import drop_near_copies, link_documents


def grouped(texts: list[str | None], width: int, percent: int) -> list[tuple[int, int]]:
    """Set size and smallest linked id of every text, by comparing all pairs."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    root = list(range(len(texts)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return [(len(s), find(i)) for i, s in enumerate(sets)]


def edited(text: str, rng: random.Random, times: int) -> str:
    words = text.split()
    for _ in range(times):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_a_comparison_of_all_pairs(spark, width, percent):
    rng = random.Random(8)
    rich = [" ".join(rng.choice(WORDS["en"]) + str(rng.randrange(40)) for _ in range(rng.choice([12, 60, 200]))) for _ in range(40)]
    shared = " ".join(f"licence{i}" for i in range(60))
    texts = [*ODD, "", "Two words", "two WORDS", "two", *rich, *[r + " " + shared for r in rich[:15]],
             *[edited(r, rng, n) for r in rich[:25] for n in (1, 1, 2, 3, 5)], *rich[:10], *[shared] * 12]
    chain = [rich[39]]
    for _ in range(12):  # each close to the next, the ends far apart
        chain.append(edited(chain[-1], rng, 1))
    texts += chain
    rows = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in link_documents(corpus(spark, texts), width, percent).collect()}
    assert [rows[i] for i in range(len(texts))] == grouped(texts, width, percent)


def test_copies_linked_only_through_their_original(spark, monkeypatch):
    """Their comparisons grow with the number of copies, not with its square."""
    rng = random.Random(3)
    original = " ".join(f"word{i}" for i in range(400))
    texts = [edited(original, rng, 10) for _ in range(60)]
    texts.insert(40, original)
    texts += [edited(prose(5, 300), rng, 30) for _ in range(12)]  # close, but not close enough
    monkeypatch.setattr(jaccard_join, "ROUND_PIVOTS", 4)
    rounds = []

    def counted(rest, pivots, *others):
        rounds.append((rest.count(), pivots.groupBy("root").count().agg({"count": "max"}).first()[0]))
        return search(rest, pivots, *others)

    search = jaccard_join.pivot_links
    monkeypatch.setattr(jaccard_join, "pivot_links", counted)
    rows = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in link_documents(corpus(spark, texts), 3, 85).collect()}
    expected = grouped(texts, 3, 85)
    assert [rows[i] for i in range(len(texts))] == expected
    assert {root for _, root in expected[:61]} == {0}
    assert rounds[0][0] > 50 and max(n for _, n in rounds) <= 4
    assert all(n < 20 for n, _ in rounds[2:])


def test_one_of_each_group_stays(spark):
    text = prose(1, 80)
    documents = corpus(spark, [None, "", text, text, text.upper(), prose(2, 80), ""])
    kept = drop_near_copies(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2, 5, 6]
    assert drop_near_copies(documents.limit(0)).count() == 0
