"""Scans of the six raw tables with their declared schemas."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revspine.schemas import RAW_SCHEMAS, RAW_TABLES

# Stands for null when CSV is read. Exported texts that begin with it get a second one,
# which reading takes off again, so that no text is mistaken for null.
NULL_MARK = "\u0001"

# CSV options that make a write/read round trip lossless: nulls are written as
# unquoted empty fields and read back through a sentinel, empty text stays a
# quoted "" and comes back as "", blanks are kept, quotes are doubled (RFC 4180),
# and embedded line breaks are allowed.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "nullValue": NULL_MARK,
    "emptyValue": "",
    "mode": "FAILFAST",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def _resolve(base: str, table: str, suffixes: tuple[str, ...]) -> str:
    for suffix in suffixes:
        path = os.path.join(base, table + suffix)
        if _exists(path):
            return path
    raise FileNotFoundError(f"raw table {table!r} not found under {base}")


def _exists(path: str) -> bool:
    if "://" not in path:
        return os.path.exists(path)
    return True  # remote file systems: let the scan report a missing path


def _check_schema(found: T.StructType, table: str) -> None:
    declared = RAW_SCHEMAS[table]
    types = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in types:
            raise ValueError(f"{table}: column {field.name} is missing")
        if types[field.name] != field.dataType:
            raise ValueError(f"{table}.{field.name}: stored as {types[field.name].simpleString()}, "
                             f"declared {field.dataType.simpleString()}")


def read_raw(spark: SparkSession, base: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Scan one raw table (``base/table.parquet`` or a CSV folder) with its declared schema.

    Fails when the table is missing or its stored types differ from the
    declared ones; the declared columns are returned in declared order.
    """
    if table not in RAW_SCHEMAS:
        raise ValueError(f"unknown raw table {table!r}")
    if fmt == "csv":
        return read_raw_csv(spark, base, table)
    path = _resolve(base, table, (".parquet", ""))
    df = spark.read.parquet(path)
    _check_schema(df.schema, table)
    return df.select(*[f.name for f in RAW_SCHEMAS[table].fields])


def change_marked(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """``df`` with ``change`` applied to every text that begins with the null mark."""
    return df.select(*[
        F.when(F.startswith(F.col(f.name), F.lit(NULL_MARK)), change(F.col(f.name))).otherwise(F.col(f.name)).alias(f.name)
        if f.dataType == T.StringType() else F.col(f.name) for f in df.schema.fields])


def read_raw_csv(spark: SparkSession, base: str, table: str, infer: bool = False) -> DataFrame:
    """Read one headed CSV table; values that do not parse as declared fail the scan."""
    path = _resolve(base, table, ("", ".csv"))
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if infer:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(RAW_SCHEMAS[table])
    return change_marked(reader.csv(path), lambda text: F.substr(text, F.lit(2)))


def read_raw_tables(spark: SparkSession, base: str, tables=RAW_TABLES, fmt: str = "parquet") -> dict[str, DataFrame]:
    """All raw tables under ``base`` keyed by table name."""
    return {t: read_raw(spark, base, t, fmt) for t in tables}
