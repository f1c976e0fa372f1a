"""Benchmark decontamination: find passages of test items inside a corpus.

All windows of ``width`` consecutive words of the test items (questions and
answers alike) go into one Aho-Corasick automaton over normalised text:
A-Z lower-cased, every run of ASCII characters other than letters and digits
one space. Each document is normalised the same way and scanned once; byte
positions survive normalisation, so hits are mapped back to the original text.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revspine.llm.texts import struct, text_udf

# The windows travel to every Python worker, whose automaton takes some 400 MB for
# a million characters of test items. A larger set is refused instead of shipped.
MAX_BENCHMARK_CHARS = 4_000_000

NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
               for b in range(256))

HITS = "struct<n_words int, n_hit int, items array<string>, passages array<struct<start:int,end:int>>>"


def item_windows(benchmark: DataFrame, width: int = 10, max_chars: int = MAX_BENCHMARK_CHARS) -> dict[str, list[str]]:
    """Every normalised window of the test items, with the ids of the items that hold it.

    An item of fewer than ``width`` words is one window; without words, or
    without an id, it has none. Repeated items count once.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna().distinct()
    chars = items.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    if chars > max_chars:
        raise ValueError(f"the test items hold {chars} characters; at most {max_chars} are shipped to the executors")
    found: dict[str, set[str]] = {}
    for item_id, text in items.toLocalIterator():
        own = text.encode().translate(NORMAL).split()
        for i in range(max(1, len(own) - width + 1) if own else 0):
            found.setdefault(b" ".join(own[i:i + width]).decode("latin-1"), set()).add(item_id)
    return {window: sorted(ids) for window, ids in found.items()}


def passages(raw: bytes, hit: np.ndarray) -> list[dict]:
    """Runs of hit words as ``[start, end)`` code points of the original text."""
    inside = np.frombuffer(b" " + raw.translate(NORMAL) + b" ", np.uint8) != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    points = np.concatenate([[0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)])
    steps = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    return [{"start": int(points[starts[a]]), "end": int(points[ends[b - 1]])}
            for a, b in zip(steps[::2], steps[1::2])]


def contamination(text: str | Column, windows: dict[str, list[str]]) -> Column:
    """What a text shares with the test items: ``n_words``, ``n_hit`` (words inside any
    occurrence of a window), the ``items`` concerned, and the hit ``passages``.

    Null and empty texts have no words and no hits.
    """
    automata: list[ahocorasick.Automaton] = []

    def scan(texts: pa.Array) -> pa.Array:
        if not automata:
            automaton = ahocorasick.Automaton()
            for window, ids in windows.items():
                automaton.add_word(f" {window} ", (window.count(" ") + 1, ids))
            if windows:
                automaton.make_automaton()
            automata.append(automaton)
        n_words, n_hit, items, found = [], [], [], []
        for raw in texts.cast(pa.binary()).to_pylist():
            own = (raw or b"").translate(NORMAL).split()
            line = b" " + b" ".join(own) + b" "
            hits = list(automata[0].iter(line.decode("latin-1"))) if windows else []
            n_words.append(len(own))
            if not hits:
                n_hit.append(0), items.append([]), found.append([])
                continue
            spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
            change = np.zeros(len(own) + 1, np.int64)
            for end, (length, _) in hits:
                k = int(np.searchsorted(spaces, end))
                change[k - length] += 1
                change[k] -= 1
            hit = np.cumsum(change[:-1]) > 0
            n_hit.append(int(hit.sum()))
            items.append(sorted({item for _, (_, ids) in hits for item in ids}))
            found.append(passages(raw, hit))
        return struct({
            "n_words": pa.array(n_words, pa.int32()), "n_hit": pa.array(n_hit, pa.int32()),
            "items": pa.array(items, pa.list_(pa.string())),
            "passages": pa.array(found, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))})

    return text_udf(scan, HITS)(text)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """The documents that hold no window of any test item, with all their columns."""
    return documents.where(contamination("text", item_windows(benchmark, width))["n_hit"] == 0)
