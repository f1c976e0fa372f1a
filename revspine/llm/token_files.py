"""Token-id files: byte-level BPE ids stored as compressed byte planes.

A file set is a folder of Parquet files, so any store that Spark reaches will
do and a task that is run twice leaves one copy. Rows are in ascending document
order and hold whole documents: their ids and lengths, and one payload of ids.
The ids are cut into chunks of fixed size; each chunk is transposed into byte
planes (all lowest bytes, then all second bytes, ...), each plane is compressed
with zstandard, and ``planes`` is the chunk index: the compressed size of every
plane, plane by plane and chunk by chunk. High planes are nearly constant and
shrink to almost nothing.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revspine.llm.memo import ASCII_LETTER, PUNCTUATION, VISIBLE, IdMemo, encode_column
from revspine.llm.texts import over_texts, slices

CHUNK_IDS = 1 << 16
ROW_IDS = 1 << 20
PLANES = 4

FILE_COLUMNS = "part int, at long, doc_ids array<long>, lengths array<int>, n_ids int, planes array<int>, payload binary"


@functools.cache
def word_memo(tokenizer_file: str) -> tuple[IdMemo, re.Pattern[bytes] | None]:
    """A byte-level BPE tokenizer with what this Python worker has encoded before, and its special tokens."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    special = sorted((x.content.encode() for x in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
    memo = IdMemo(lambda parts: [np.array(x.ids, "<u4") for x in tokenizer.encode_batch_fast(
        [part.decode() for part in parts], add_special_tokens=False)])
    return memo, re.compile(b"|".join(map(re.escape, special))) if special else None


def cuts(data: np.ndarray) -> np.ndarray:
    """Where a pre-token surely begins: at a blank before a visible character, and at a mark after a letter."""
    marked = np.zeros(len(data), bool)
    marked[:-1] = (data[:-1] == 32) & VISIBLE[data[1:]]
    marked[1:] |= PUNCTUATION[data[1:]] & ASCII_LETTER[data[:-1]]
    return marked


def pack(ids: np.ndarray) -> tuple[list[int], bytes]:
    """Compress ids chunk by chunk into byte planes; returns the planes' sizes and the payload."""
    press = zstandard.ZstdCompressor(level=1)
    planes = [press.compress(np.ascontiguousarray(chunk.view(np.uint8).reshape(-1, PLANES)[:, k]).tobytes())
              for at in range(0, len(ids), CHUNK_IDS) for chunk in [ids[at:at + CHUNK_IDS]] for k in range(PLANES)]
    return [len(p) for p in planes], b"".join(planes)


def unpack(n_ids: int, sizes: list[int], payload: bytes, chunks: range | None = None) -> np.ndarray:
    """The ids of all chunks, or of the ``chunks`` asked for."""
    press, ends = zstandard.ZstdDecompressor(), np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]).astype(np.int64)
    parts = [np.zeros(0, "<u4")]
    for c in range(-(-n_ids // CHUNK_IDS)) if chunks is None else chunks:
        planes = [np.frombuffer(press.decompress(payload[ends[i]:ends[i + 1]]), np.uint8)
                  for i in range(c * PLANES, (c + 1) * PLANES)]
        parts.append(np.stack(planes, 1).reshape(-1).view("<u4"))
    return np.concatenate(parts)


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode ``text`` of every document and write the ids to ``path`` in ascending ``doc_id`` order.

    Special tokens of the vocabulary that stand in a text get their own ids.
    A null text is empty and gives the end id alone. Rows without a ``doc_id``
    come first, repeated ids one after another. The folder must not exist.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (memo, special), end = word_memo(tokenizer_file), np.array([end_id], "<u4")
        part, at, ids, held, size = TaskContext.get().partitionId(), 0, [], [], 0

        def made() -> pa.RecordBatch:
            planes, payload = pack(np.concatenate(held))
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "at": pa.array([at], pa.int64()),
                "doc_ids": pa.array([ids], pa.list_(pa.int64())),
                "lengths": pa.array([[len(x) for x in held]], pa.list_(pa.int32())),
                "n_ids": pa.array([size], pa.int32()), "planes": pa.array([planes], pa.list_(pa.int32())),
                "payload": pa.array([payload], pa.binary())})

        for batch in batches:
            names = iter(batch["doc_id"].to_pylist())
            for texts in slices(batch["text"]):
                found, bounds = encode_column(texts, memo, cuts, special)
                for a, b in zip(bounds[:-1], bounds[1:]):
                    if held and size + b - a >= ROW_IDS:
                        yield made()
                        at, ids, held, size = at + size, [], [], 0
                    ids.append(next(names)), held.append(np.concatenate([found[a:b], end]))
                    size += int(b - a) + 1
        if held:
            yield made()

    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id")
    over_texts(ordered, rows, FILE_COLUMNS).write.option("compression", "none").parquet(path)


def read_rows(spark: SparkSession, path: str, columns: Callable[[pa.ListArray], dict[str, pa.Array]], kinds: str) -> DataFrame:
    """``doc_id, start`` and what ``columns`` makes of each document's ids, decoded and used in one task."""
    files = spark.read.parquet(path)
    # One row per part, which is one writing task: small whatever the number of ids.
    totals = files.groupBy("part").agg(F.sum("n_ids").alias("total"))
    before = totals.select(F.col("part"), (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = unpack(row["n_ids"], row["planes"], row["payload"]).view("<i4")
                bounds = np.concatenate([[0], np.cumsum(row["lengths"], dtype=np.int64)])
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array(row["doc_ids"], pa.int64()), "start": pa.array(
                    row["start"] + bounds[:-1], pa.int64()), **columns(lists)})

    return files.join(F.broadcast(before), "part").select(
        "doc_ids", "lengths", "n_ids", "planes", "payload", (F.col("before") + F.col("at")).alias("start")).mapInArrow(
        documents, f"doc_id long, start long, {kinds}")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a file set: ``doc_id, start, ids``; ``start`` counts the ids of all documents before it."""
    return read_rows(spark, path, lambda ids: {"ids": ids}, "ids array<int>")


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` per document, the crc32 over its ids as little-endian 32-bit integers."""
    def summary(ids: pa.ListArray) -> dict[str, pa.Array]:
        values, bounds = ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_numpy()
        return {"n_tokens": pa.array(np.diff(bounds), pa.int64()), "ids_crc32": pa.array(
            [zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.int64())}

    return read_rows(spark, path, summary, "n_tokens long, ids_crc32 long")
