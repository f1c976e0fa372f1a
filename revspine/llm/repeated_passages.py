"""Passages that occur more than once anywhere in a corpus, to the byte.

A passage of ``WIDTH`` bytes is filed under the rarest-looking of its shorter
strings of ``GRAM`` bytes (the one with the least hash), so equal passages meet under
one key wherever they stand. Neighbouring passages with the same such string
form a piece of text. Pieces with a key of their own hold nothing repeated, and
where all pieces of a key are equal everything is. Only the others are compared.

They are compared as merged Burrows-Wheeler transforms. Each shard of pieces has
for every position the symbol before it. All positions at which a passage ends
start out in one block. Every round puts them in the order of the symbol before
them, without disturbing the order that they have, and moves on to the position
before it: the interleaving is now sorted by one symbol more, and
blocks with a longer common prefix split off. Blocks of one position are
done. What is still in company after ``WIDTH`` bytes is repeated. Shards are
refined on their own first and send one position per distinct passage to the merge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspine.llm.storage import stored
from revspine.llm.texts import SLICE_BYTES, flat, over_texts, slices, span_hashes

WIDTH, GRAM = 200, 80
SYMBOL = 4
# Bytes of text per shard, and of pieces merged at a time; keys with more pieces than this are counted passage by passage.
SHARD_BYTES, MERGE_BYTES = 1 << 18, 2 << 20
CROWD = 1 << 14
HOT = 10_000

POSITION_BITS = 21
# A document is told by two hashes of its id and text, so ids may be null or repeated.
ROW = ["row", "check"]


def pieces(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """First passage, number of passages, key and digest of every piece of the texts in ``data``.

    A digest is a polynomial modulo 2**64. Different strings as short as a
    piece cannot be made to agree in it on purpose.
    """
    starts, last = bounds[:-1], bounds[1:] - WIDTH
    starts, last = starts[last >= starts], last[last >= starts]
    if not len(starts):
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.uint64, np.uint64))
    at = np.arange(len(data) - GRAM + 1)
    grams = span_hashes(data, at, at + GRAM)
    place = (1 << POSITION_BITS) - 1
    least = grams & ~np.uint64(place) | at.astype(np.uint64)
    width, size = WIDTH - GRAM + 1, 1
    while size < width:
        step = min(size, width - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    whole = np.zeros(len(least) + 1, np.int8)  # passages that cross from one text into the next are left out
    np.add.at(whole, starts, 1), np.add.at(whole, last + 1, -1)
    whole = np.cumsum(whole[:-1]).astype(bool)
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (whole[1:] != whole[:-1])
    new[starts] = True
    first = np.flatnonzero(new)
    count = np.diff(first, append=len(least))
    first, count = first[whole[first]], count[whole[first]]
    return first, count, grams[(least[first] & np.uint64(place)).astype(np.int64)], span_hashes(
        data, first, first + count - 1 + WIDTH)


def refined(symbols: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entries of ``ends`` before which ``WIDTH`` equal bytes stand as before another one, and their blocks.

    ``symbols`` has the bytes before every position.
    """
    member, at, block = np.arange(len(ends)), ends, np.zeros(len(ends), np.int64)
    for size in [SYMBOL] * (WIDTH // SYMBOL) + [WIDTH % SYMBOL] * (WIDTH % SYMBOL > 0):
        symbol = symbols[at] & np.uint32((1 << 8 * size) - 1)
        order = np.sort(symbol.astype(np.uint64) << np.uint64(32) | np.arange(len(at), dtype=np.uint64))
        symbol, order = order >> np.uint64(32), (order & np.uint64(0xFFFFFFFF)).astype(np.int64)
        block = block[order]
        new = np.ones(len(at) + 1, bool)
        new[1:-1] = (symbol[1:] != symbol[:-1]) | (block[1:] != block[:-1])
        company = ~(new[:-1] & new[1:])
        order, block = order[company], np.cumsum(new[:-1])[company]
        member, at = member[order], at[order] - size
    return member, block


def repeated(texts: list[bytes]) -> list[np.ndarray]:
    """For every passage of every text, whether it occurs elsewhere in the texts."""
    data = np.frombuffer(b"".join([b"\0" * SYMBOL, *texts]), np.uint8).astype(np.uint32)
    symbols = np.zeros(len(data) + 1, np.uint32)
    symbols[SYMBOL:] = sum(data[SYMBOL - 1 - i:len(data) - i] << np.uint32(8 * i) for i in range(SYMBOL))
    sizes = np.array([len(t) for t in texts])
    counts, begins = np.maximum(sizes - WIDTH + 1, 0), SYMBOL + np.cumsum(sizes) - sizes
    ends = np.repeat(begins + WIDTH - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    found, sent = np.zeros(len(ends), bool), []
    for shard in np.split(np.arange(len(ends)), np.searchsorted(ends, np.arange(SHARD_BYTES, len(data), SHARD_BYTES))):
        member, block = refined(symbols, ends[shard])
        found[shard[member]] = True
        others = np.ones(len(shard), bool)
        others[member[1:][block[1:] == block[:-1]]] = False
        sent.append(shard[others])
    merged = np.concatenate(sent)
    found[merged[refined(symbols, ends[merged])[0]]] = True
    return np.split(found, np.cumsum(counts)[:-1])


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of true flags."""
    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2] - edges[::2]


def find_pieces(documents: DataFrame) -> DataFrame:
    """``row, check, first, n, key, digest`` of every piece; very long texts go through in overlapping parts."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in slices(batch["text"]):
                data, bounds = flat(texts)
                for at in range(0, len(data) if len(texts) == 1 else 1, SLICE_BYTES):
                    part = data[at:at + SLICE_BYTES + WIDTH - 1] if len(texts) == 1 else data
                    first, n, key, digest = pieces(part, np.array([0, len(part)]) if len(texts) == 1 else bounds)
                    text = np.searchsorted(bounds, first + at, "right") - 1
                    owner = pa.array(done + text)
                    yield pa.RecordBatch.from_arrays([
                        batch["row"].take(owner), batch["check"].take(owner), pa.array(first + at - bounds[text]),
                        pa.array(n, pa.int32()), pa.array(key.view(np.int64)), pa.array(digest.view(np.int64))],
                        names=["row", "check", "first", "n", "key", "digest"])
                done += len(texts)

    return over_texts(documents, find, "row long, check int, first long, n int, key long, digest long")


def cut_out(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` pieces (``row, check, first, n, key``) with their bytes as ``piece``."""
    listed = wanted.groupBy(ROW).agg(F.collect_list(F.struct("first", "n", "key")).alias("pieces"))
    found = documents.withColumn("bytes", F.encode("text", "UTF-8")).join(listed, ROW)
    return found.select(*ROW, "bytes", F.explode("pieces").alias("x")).select(
        *ROW, "x.*", F.substring("bytes", (F.col("x.first") + 1).cast("int"), F.col("x.n") + WIDTH - 1).alias("piece"))


def compare(found: DataFrame) -> DataFrame:
    """``row, check, first, n`` of the repeated passages in pieces; pieces of one key meet in one task."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def done() -> pa.RecordBatch:
            rows, checks, firsts, texts = (sum((b[i].to_pylist() for b in held), []) for i in range(4))
            found = [runs(flags) for flags in repeated(texts)]
            owner = np.repeat(np.arange(len(rows)), [len(starts) for starts, _ in found])
            starts, n = (np.concatenate([x[i] for x in found]) for i in range(2))
            return pa.RecordBatch.from_arrays([
                pa.array(rows).take(pa.array(owner)), pa.array(checks, pa.int32()).take(pa.array(owner)),
                pa.array(np.array(firsts)[owner] + starts), pa.array(n, pa.int32())], names=["row", "check", "first", "n"])

        for batch in batches:
            keys = batch["key"].to_numpy()
            cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            if held and keys[0] != last:
                cuts = np.append(0, cuts)
            at = 0
            for cut in [*cuts, len(keys)]:
                if cut < len(keys) and size + batch["piece"].slice(at, cut - at).nbytes < MERGE_BYTES:
                    continue
                part = batch.slice(at, cut - at)
                if len(part):
                    held.append([part[c] for c in ("row", "check", "first", "piece")])
                size, at = size + part["piece"].nbytes, cut
                if cut < len(keys) and held:
                    yield done()
                    held, size = [], 0
            last = keys[-1]
        if held:
            yield done()

    ordered = found.repartition("key").sortWithinPartitions("key").select("key", *ROW, "first", "piece")
    return over_texts(ordered, merge, "row long, check int, first long, n int")


def with_counts(rows: DataFrame, counts: DataFrame, on: list[str]) -> DataFrame:
    """``rows`` joined with ``counts`` (one row per key, with ``times``), hot keys spread over all tasks.

    A key with over a ``HOT``th of all rows is hot. There are fewer than ``HOT`` of them, so they can be broadcast.
    """
    hot = F.col("times") > max(rows.count() // HOT, 1)
    known = F.broadcast(counts.where(hot))
    return rows.join(known, on).unionByName(rows.join(known, on, "left_anti").join(counts.where(~hot), on))


def count_passages(found: DataFrame) -> DataFrame:
    """``row, check, first, n`` of the repeated passages in pieces, by counting every passage's hashes.

    Counts are summed in every task first, so a key may have any number of pieces.
    """
    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, piece in enumerate(batch["piece"]):
                data, one = np.frombuffer(piece.as_buffer(), np.uint8), np.zeros(len(piece.as_buffer()) - WIDTH + 1, np.int64)
                at = np.arange(len(one))
                yield pa.RecordBatch.from_arrays([
                    *[batch[c].take(pa.array(one + i)) for c in ("key", *ROW)], pa.array(at + batch["first"][i].as_py()),
                    pa.array(span_hashes(data, at, at + WIDTH).view(np.int64))], names=["key", *ROW, "first", "passage"])

    each = stored(over_texts(found.select("key", *ROW, "first", "piece"), passages,
                             "key long, row long, check int, first long, passage long"), "passages")
    known = each.groupBy("key", "passage").agg(F.count("*").alias("times")).where("times > 1")
    return with_counts(each, known, ["key", "passage"]).select(*ROW, "first", F.lit(1).alias("n"))


def find_repeats(documents: DataFrame) -> DataFrame:
    """``row, check, repeats`` of the documents with passages that occur again; ``repeats`` lists runs of their starts."""
    found = stored(find_pieces(documents), "pieces")
    keys = found.groupBy("key").agg(F.count("*").alias("times"), F.min("digest").alias("low"), F.max("digest").alias("high"))
    kind = F.when(F.col("low") == F.col("high"), "equal").when(F.col("times") <= CROWD, "mixed").otherwise("crowded")
    keys = stored(keys.where("times > 1").select("key", "times", kind.alias("kind")), "keys")
    shared = stored(with_counts(found.drop("digest"), keys, ["key"]), "shared")
    mixed, crowded = (cut_out(documents, shared.where(F.col("kind") == k)) for k in ("mixed", "crowded"))
    starts = shared.where("kind = 'equal'").select(*ROW, "first", "n").unionByName(compare(mixed)).unionByName(
        count_passages(crowded))
    return starts.groupBy(ROW).agg(F.collect_list(F.struct("first", "n")).alias("repeats"))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id, text, kept, removed``: the bytes of each text that no repeated passage covers, and the spans it loses.

    A passage is any string of ``WIDTH`` bytes of a text in UTF-8. It is repeated if it
    starts anywhere else too, in the same document or another, overlaps included; all
    copies go. ``removed`` holds maximal spans as ``start, end`` in bytes. A null text
    is empty, and texts shorter than a passage stay whole. Repeated rows are
    copies of each other, whatever their ids.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", F.xxhash64("doc_id", "text").alias("row"), F.hash("doc_id", "text").alias("check"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for text, repeats in zip(batch["text"], batch["repeats"]):
                data, spans = text.as_buffer(), []
                if repeats.is_valid:
                    starts, n = (repeats.values.field(i).to_numpy() for i in range(2))
                    order = np.argsort(starts)
                    starts, ends = starts[order], np.maximum.accumulate((starts + n + WIDTH - 1)[order])
                    new = np.append(True, starts[1:] > ends[:-1])
                    spans = list(zip(starts[new].tolist(), ends[np.append(new[1:], True)].tolist()))
                borders = [0, *(x for span in spans for x in span), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(borders[::2], borders[1::2])))
                removed.append([{"start": a, "end": b} for a, b in spans])
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["text"], pa.array(kept, pa.binary()),
                pa.array(removed, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})))],
                names=["doc_id", "text", "kept", "removed"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return over_texts(texts.join(find_repeats(texts.drop("doc_id")), ROW, "left").select("doc_id", "text", "repeats"), cut,
                      f"doc_id {kind}, text string, kept binary, removed array<struct<start: long, end: long>>")
