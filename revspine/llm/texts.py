"""Texts of an Arrow column as flat byte arrays, for vectorised work inside tasks.

UTF-8 keeps ASCII bytes and non-ASCII characters apart, so ASCII-defined word
rules can be applied to bytes. Work goes through slices of a few megabytes, so
memory stays flat whatever the batch size; only a single longer text makes a
longer slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20

WHITESPACE = b" \t\n\x0b\x0c\r"
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[list(WHITESPACE)] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_FACTOR = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_FACTOR, -1, 1 << 64)


# Spark hands texts to Python in batches of rows; with long texts their bytes must be the limit.
BATCH_BYTES = 8 << 20


def over_texts(df: DataFrame, fn: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow`` with batches limited by size."""
    limit_batches(df.sparkSession)
    return df.mapInArrow(fn, schema)


def limit_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of a column with at most ``limit`` bytes of text each (one text at least)."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield texts.slice(at, to - at)
        at = to


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and where each text starts (one more at the end); null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def words(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray = NOT_SPACE):
    """Start and end of every maximal run of word bytes, and each text's first word number (one more at the end)."""
    inside = is_word[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    before[cuts], after[cuts - 1] = False, False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits (one to one)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the power 0 to ``n`` modulo 2**64, kept for the next slice."""
    have = _powers.get(base)
    if have is None or len(have) <= n:
        steps = np.full(max(n, SLICE_BYTES) + 1, base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n + 1]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, from prefix sums of one polynomial over all bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_FACTOR, len(data))[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(data))[starts])


def text_udf(fn: Callable[[pa.Array], pa.Array], returns: str):
    """A column function from a function on a slice of texts; nulls reach it as they are."""
    kind = pa.Array
    limit_batches(SparkSession.getActiveSession())

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [fn(part) for part in slices(texts)]
            yield pa.concat_arrays(parts) if parts else fn(texts)

    run.__annotations__ = {"batches": Iterator[kind], "return": Iterator[kind]}
    return F.arrow_udf(run, returns)


def struct(columns: dict[str, pa.Array]) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
