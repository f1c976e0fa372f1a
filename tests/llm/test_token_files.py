from __future__ import annotations

import os
import random
import zlib

import numpy as np
from corpora import ODD, corpus, prose
from tokenizers import Tokenizer

from revspine.llm import token_files

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_files_hold_the_ids_of_the_tokenizer(spark, scratch_dir):
    rng = random.Random(2)
    texts = [*ODD, prose(1, 500), " a  b\n\n c \n d   e", "it's 's we'll  've　 x", "<|endoftext|>", "one text<|endoftext|>next", " <|endoftext|><|endoftext|> a.<|endoftext|>",
             "ends in <|endo", "ftext|> begins", "a\x1c b \x85 c\xa0 d",
             *["".join(rng.choice("ab th.,'  \néX1　") for _ in range(80)) for _ in range(300)]]
    tokenizer = Tokenizer.from_file(VOCABULARY)
    documents, path = corpus(spark, texts).orderBy("text"), os.path.join(scratch_dir, "ids")
    token_files.write_token_files(documents, path, VOCABULARY, end_id=2)
    rows = token_files.read_token_files(spark, path).orderBy("doc_id").collect()
    sums = {r["doc_id"]: r for r in token_files.token_checksums(spark, path).collect()}
    start = 0
    for i, (row, text) in enumerate(zip(rows, texts, strict=True)):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row["doc_id"], row["start"], row["ids"]) == (i, start, ids)
        assert (sums[i]["start"], sums[i]["n_tokens"], sums[i]["ids_crc32"]) == (
            start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_chunks_can_be_read_on_their_own():
    ids = np.random.default_rng(1).integers(0, 50_000, 3 * token_files.CHUNK_IDS + 5).astype("<u4")
    sizes, payload = token_files.pack(ids)
    assert (token_files.unpack(len(ids), sizes, payload) == ids).all()
    c = token_files.CHUNK_IDS
    assert (token_files.unpack(len(ids), sizes, payload, range(2, 3)) == ids[2 * c:3 * c]).all()
    assert len(token_files.unpack(0, *token_files.pack(ids[:0]))) == 0


def test_no_documents(spark, scratch_dir):
    path = os.path.join(scratch_dir, "none")
    token_files.write_token_files(corpus(spark, ["x"]).limit(0), path, VOCABULARY, end_id=2)
    assert token_files.read_token_files(spark, path).count() == 0
