from __future__ import annotations

import re

from corpora import ODD, corpus, prose

from revspine.llm.quality_rules import apply_rules, thresholds


def counted(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times: dict[tuple, int] = {}
    for w in windows:
        times[w] = times.get(w, 0) + 1
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_a_plain_count(spark):
    texts = [*ODD, prose(1, 60), "a b c d e x a b c d e", "a a a a a a", "a a a a a", "l1\nl1\n\n \nl1 \nl2", "1 2 3 4 5 6 1 2 3 4 5 6 7 2 3 4 5 6",
             "#a* $b% |c| <d>", "\ra\x0bb\x0cc d"]
    for row in apply_rules(corpus(spark, texts)).collect():
        own = tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
        assert own == counted(texts[row["doc_id"]]), row
        assert row["base_failed"] == (own[0] < 10 or 100 * own[4] > 20 * own[0])
        assert not (row["base_failed"] and row["kept"])


def test_thresholds_follow_the_group(spark):
    """Marks are usual in one source and odd in the other; null groups count as groups."""
    marked = " ".join(f"{w} |" for w in prose(3, 40).split())
    n = 250
    texts = [prose(i, 60) for i in range(n)] + [marked] + [marked + " " + prose(i, 3) for i in range(n)]
    sources = ["plain"] * (n + 1) + [None] * n
    rows = {r["doc_id"]: r["kept"] for r in apply_rules(corpus(spark, texts, lang=["en"] * len(texts), source=sources)).collect()}
    assert len(rows) == len(texts)
    assert not rows[n]
    assert sum(rows[i] for i in range(n)) >= 0.98 * n
    assert sum(rows[i] for i in range(n + 1, 2 * n + 1)) >= 0.98 * n


def test_thresholds_move_gradually_with_a_group_size(spark):
    """One document more changes a threshold a little at every size."""
    def limit(n: int) -> float:
        rows = [("en", "wide", 100, 400, 0, 0, 0)] * 2000 + [("en", "own", 100, 900, 0, 0, 0)] * n
        found = thresholds(spark.createDataFrame(rows, "lang string, source string, n_words long, word_chars long, n_symbols long, "
                                                       "n_dup_lines long, n_repeat_words long"))
        return found.where("for_source = 'own'").first()["max_word_length"]

    few, less, more, many = [limit(n) for n in (1, 199, 200, 500)]
    assert 7 < few < less < more < many < 12
    assert more - less < 0.02


def test_no_documents(spark):
    assert apply_rules(corpus(spark, ["x"]).limit(0)).count() == 0
