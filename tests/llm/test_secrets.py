from __future__ import annotations

import hashlib
import random
import re
import string

from corpora import ODD, corpus, prose

from revspine.llm.secrets import find_secrets, mask_secrets

# All credentials below are made up for these tests.
RULES = {"assign": (r"((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|passwd|secret|token|TOKEN|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
         "access": (r"AKIA[A-Z0-9]+", 0, 16), "hex": (r"[0-9a-f]+", 0, 32)}


def fixed(text: str | None) -> list[tuple]:
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, (pattern, group, least)) in enumerate(RULES.items())
             for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return [(a, b, kind) for a, _, b, kind in sorted(found)]


def test_fixed_shapes_equal_a_plain_search(spark):
    key = hashlib.sha1(b"made up").hexdigest()
    texts = [*ODD, f'é token = "{key}" then', "password: short", "passWORD=longenough1;token=secret:abcdefghijk",
             "AKIAABCDEFGHIJKL AKIAABC AKIAAKIA0123456789", f"{key}{key} {key[:31]} 😀{key[:32]}", "token=token=abcdefgh",
             "api_key='a.b.c.d.e' apikey = x secret" + " " * 50 + "=abcdefghi"]
    for row in find_secrets(corpus(spark, texts)).collect():
        base = [(s["start"], s["end"], s["kind"]) for s in row["secrets"] if s["kind"] != "random"]
        assert base == fixed(texts[row["doc_id"]]), texts[row["doc_id"]][:60]


def test_chance_tokens_are_found_and_writing_is_left_alone(spark):
    rng = random.Random(4)
    alphabet = string.ascii_letters + string.digits + "+/"
    keys = ["".join(rng.choices(alphabet, k=40)) for _ in range(40)]
    plain = [f"my_long_identifier_name_{i} src/main/java/org/module{i}/files 2024-01-{i + 10}T12-30-00-nightly-log"
             f" 000000000000000000a{i} averyveryverylongcompoundword{i}" for i in range(20)]
    rows = {r["doc_id"]: r["secrets"] for r in find_secrets(corpus(spark, [f"see {k} there" for k in keys] + plain)).collect()}
    caught = [i for i in range(len(keys)) if [(s["start"], s["end"], s["kind"]) for s in rows[i]] == [(4, 44, "random")]]
    assert len(caught) >= 36
    assert all(not rows[i] for i in range(len(keys), len(keys) + len(plain)))


def test_masking_keeps_every_row_and_column(spark):
    documents = corpus(spark, [None, "", 'x token = "abcdefgh123" y AKIAABCDEFGHIJKLMN', prose(1, 30), "secret=" + "ab12" * 10])
    masked = mask_secrets(documents)
    assert masked.columns == documents.columns
    assert [r["text"] for r in masked.orderBy("doc_id").collect()] == [
        None, "", 'x [secret]" y [secret]', prose(1, 30), "[secret]"]
    assert find_secrets(documents.limit(0)).count() == 0


def test_very_many_secrets_in_one_text(spark):
    """20,000 secrets, some of them overlapping another kind."""
    parts = [f"secret=abcdefg{i:06d} and 😀 " if i % 3 else f"token={i:032x} or " for i in range(20_000)]
    documents = corpus(spark, ["".join(parts), "".join(parts[:10])])
    found = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in find_secrets(documents).collect()}
    assert [f for f in found[0] if f[2] != "random"] == [(a, b, k) for a, b, k in fixed("".join(parts))]
    want = ["[secret] and 😀 " if i % 3 else "[secret] or " for i in range(len(parts))]
    assert [r["text"] for r in mask_secrets(documents).orderBy("doc_id").collect()] == ["".join(want), "".join(want[:10])]
