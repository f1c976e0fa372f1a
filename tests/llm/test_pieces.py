from __future__ import annotations

import os
import random

import sentencepiece
from corpora import ODD, corpus, prose

from revspine.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_the_librarys_and_decode_to_the_text(spark):
    rng = random.Random(3)
    texts = [*ODD, prose(1, 300), "  a", "a  b   c", " " * 70 + "a", "<s> </s>", "a\x00b", "It's,a.test!!  (ok)  ", "ab" * 500,
             *["".join(rng.choice("aeinst th.,  \nérX1") for _ in range(100)) for _ in range(300)]]
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    found = corpus(spark, texts).select("doc_id", pieces.encode("text", MODEL).alias("x")).select("doc_id", "x.*")
    rows = found.withColumn("back", pieces.decode("ids", MODEL)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        assert row["ids"] == library.encode(text or "")
        assert row["exact"] and row["back"] == (text or "")


def test_a_stream_gives_ids_out_early_and_keeps_a_short_window():
    model = pieces.PieceModel(MODEL)
    text = prose(5, 2000).replace(" ", "x")
    seen = []

    def blocks():
        for at in range(0, len(text), 100):
            seen.append(sum(map(len, out)))
            yield text[at:at + 100]

    out: list[list[int]] = []
    for ids in model.stream(blocks()):
        out.append(ids)
    assert seen[len(seen) // 2] > 0
    assert [i for ids in out for i in ids] == [i for ids in model.stream([text]) for i in ids]
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    assert [i for ids in model.stream(["▁" + text]) for i in ids] == library.encode(text)


def test_no_documents(spark):
    assert corpus(spark, ["x"]).limit(0).select(pieces.encode("text", MODEL)).count() == 0
