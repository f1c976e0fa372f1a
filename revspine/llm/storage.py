"""Intermediate tables that several steps read, and arrays that all tasks add up."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from revspine.session import new_output_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then read a few columns from files that outlive any executor,
    instead of computing the rows again. Each call makes a new folder.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(values: np.ndarray) -> bytes:
    """An array as compressed bytes, for ``summed``."""
    return zstandard.ZstdCompressor(level=1).compress(values.tobytes())


def summed(rows: DataFrame, columns: list[str], kind: str) -> list[np.ndarray]:
    """Element-wise sums of packed arrays of equal length over all rows; 0 without any.

    The rows are dealt to many tasks and their sums to eight, so the driver gets
    eight arrays per column whatever the number of rows.
    """
    def total(values: list[bytes]) -> np.ndarray | int:
        return sum(np.frombuffer(zstandard.ZstdDecompressor().decompress(x), kind) for x in values)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {c: 0 for c in columns}
        for batch in batches:
            for c in columns:
                sums[c] = sums[c] + total(batch[c].to_pylist())
        if np.ndim(sums[columns[0]]):
            yield pa.RecordBatch.from_pydict({c: pa.array([packed(x)], pa.binary()) for c, x in sums.items()})

    schema = ", ".join(f"{c} binary" for c in columns)
    sums = rows.select(*columns).dropna().repartition(64).mapInArrow(add, schema)
    found = sums.repartition(8).mapInArrow(add, schema).collect()
    return [total([r[c] for r in found]) for c in columns]
