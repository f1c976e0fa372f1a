from __future__ import annotations

import re

from corpora import ODD, corpus, prose

from revspine.llm.personal_data import find_identifiers, passes_luhn

# All addresses and numbers below are made up for these tests.
SHAPES = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
          "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def holds(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    return {"email": True, "ip": all(int(p) <= 255 for p in match.split(".")) if kind == "ip" else None,
            "card": 14 <= len(digits) <= 19 and passes_luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def test_fixed_shapes_equal_a_plain_search(spark):
    texts = [*ODD, "é a@b.com.x@y.org a@b.com_foo@x.org @x.y a@b", "1.2.3.4.5 01.002.0255.7 256.1.1.1 1.2.3", "1" * 5000,
             "4111 1111-1111 1111 4111111111111112 4111  111111111111", "+49 (30) 123-4567. +1 2 +123456789012345678",
             "a@a@a.b.c 😀x@y.zz", "no digits @ all", "9.9.9.9.9.9.9.9"]
    for row in find_identifiers(corpus(spark, texts)).collect():
        text = texts[row["doc_id"]] or ""
        expected = sorted((m.start(), rank, m.end(), kind) for rank, (kind, shape) in enumerate(SHAPES.items())
                          for m in re.finditer(shape, text) if holds(kind, m[0]))
        assert [(s["start"], s["end"], s["kind"]) for s in row["identifiers"]] == [(a, b, k) for a, _, b, k in expected], text[:50]


def test_patterns_around_seeds_reveal_unseen_identifiers(spark):
    seeds = [f"{prose(i, 20)} please write to user{i}@mail.example for help {prose(i + 1, 20)}" for i in range(20)]
    hidden = [f"{prose(i, 20)} please write to AB-{48213 + i}-77 for help {prose(i, 9)}" for i in range(3)]
    clean = [f"{prose(i, 20)} sold about {10000 + i} copies of the paper" for i in range(20)]
    texts = seeds + hidden + clean
    rows = {r["doc_id"]: r["identifiers"] for r in find_identifiers(corpus(spark, texts)).collect()}
    for i in range(20, 23):
        assert [(texts[i][s["start"]:s["end"]], s["kind"]) for s in rows[i]] == [(f"AB-{48213 + i - 20}-77", "learned")]
    assert all(not rows[i] for i in range(23, len(texts)))


def test_everyday_words_around_identifiers_reveal_nothing(spark):
    """Uses in texts without any identifier count too, also where a mark touches the words."""
    seeds = [f"{prose(i, 9)} the side of user{i}@mail.example and ({prose(i, 9)} see note (user{i}@post.example) here" for i in range(20)]
    numbers = [f"{prose(i, 9)} the side of {48213 + i} and {prose(i, 9)} see note ({73100 + i}) here" for i in range(3)]
    plain = ["the side of a hill and (so on, see note (below) here"] * 100
    texts = seeds + numbers + plain
    rows = {r["doc_id"]: r["identifiers"] for r in find_identifiers(corpus(spark, texts)).collect()}
    assert all(len(rows[i]) == 2 for i in range(20))
    assert not any(rows[i] for i in range(20, len(texts)))


def test_no_documents(spark):
    assert find_identifiers(corpus(spark, ["x"]).limit(0)).count() == 0
