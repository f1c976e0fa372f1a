"""Writers: raw-table refresh, CSV export and publication of models."""

from __future__ import annotations

import os
import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revspine.sources.raw import CSV_WRITE_OPTIONS, NULL_MARK, change_marked


class Version(NamedTuple):
    """One written version of a table: its folder, its columns, and those of them that name subfolders."""

    path: str
    schema: T.StructType
    folders: tuple[str, ...]

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path)


def write_version(df: DataFrame, location: str, folders: tuple[str, ...] = (), options: dict[str, str] | None = None) -> Version:
    """Write a new version of a table to a folder of its own under ``location``."""
    path = os.path.join(location, f"version-{uuid.uuid4().hex[:12]}")
    df.write.options(**options or {}).partitionBy(*folders).parquet(path)
    fields = sorted(df.schema.fields, key=lambda f: f.name in folders)
    return Version(path, T.StructType([T.StructField(f.name, f.dataType) for f in fields]), folders)


def switch_table(spark: SparkSession, name: str, version: Version, comments: dict[str, str] | None = None) -> None:
    """Let readers of the table ``name`` read ``version`` from now on.

    A table with the same columns only gets another location, in one step of the
    catalogue: it is never missing, and queries under way finish on the version
    they started with. A new table, or one with other columns or descriptions, is created.
    """
    texts = comments or {}
    columns = [(f.name, f.dataType.simpleString(), texts.get(f.name)) for f in version.schema]
    if spark.catalog.tableExists(name):
        if [(f.name, f.dataType.simpleString(), f.metadata.get("comment")) for f in spark.table(name).schema] == columns:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{version.path}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    quoted = [f"`{c}` {kind}" + (" COMMENT '" + text.replace("\\", "\\\\").replace("'", "\\'") + "'" if text else "")
              for c, kind, text in columns]
    parts = f"PARTITIONED BY ({', '.join(version.folders)})" if version.folders else ""
    # Partitions are found in the folder itself, so that a change of location is a change of all of them.
    setting = "spark.sql.hive.manageFilesourcePartitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        spark.sql(f"CREATE TABLE {name} ({', '.join(quoted)}) USING parquet {parts} LOCATION '{version.path}'")
    finally:
        spark.conf.set(setting, before)


def refresh_raw_tables(spark: SparkSession, tables: dict[str, DataFrame], namespace: str, location: str) -> dict[str, str]:
    """Create ``namespace`` if absent and replace each raw table in it.

    All new versions are written before any table is switched to its own, so a
    job that fails on the way leaves every table as it was. Returns the
    qualified table names.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{location}'")
    written = {table: write_version(df, os.path.join(location, table)) for table, df in tables.items()}
    for table, version in written.items():
        switch_table(spark, f"{namespace}.{table}", version)
    return {table: f"{namespace}.{table}" for table in tables}


def export_csv(tables: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each table as headed CSV, one folder per table, replacing the folder."""
    paths = {}
    for table, df in tables.items():
        path = os.path.join(out_dir, table)
        marked = change_marked(df, lambda text: F.concat(F.lit(NULL_MARK), text))
        marked.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
        paths[table] = path
    return paths


def store(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate table to a new folder and read it back, columns and filters pushed down."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_if_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored table, or an empty one if nothing was stored under ``path`` yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# The daily fact's folders: months, each divided by subscription.
FACT_FOLDERS = ("month", "part")
# Every file holds customers, plans and statuses of all kinds. Their least and greatest values let no reader
# skip a file, and comparing them took a tenth of the time of writing.
FACT_OPTIONS = {"parquet.size.statistics.enabled": "false"} | {
    f"parquet.column.statistics.enabled#{c}": "false" for c in ("customer_id", "plan_id", "daily_status")}


def by_month(df: DataFrame, date_col: str = "date_day") -> DataFrame:
    """``df`` with the month of ``date_col``, which names the folders of a store divided by months, unless it has it."""
    return df if "month" in df.columns else df.withColumn("month", F.date_format(F.col(date_col), "yyyy-MM"))


def store_fact(df: DataFrame, path: str) -> None:
    """Store the daily fact in ``path``, replacing it.

    The ``month`` and ``part`` columns only name the folders; readers that filter on
    them read only the folders they need. Every task writes a file per folder it
    holds, so deal the rows out that way first (see ``revenue.fact_by_month``).
    """
    by_month(df).write.mode("overwrite").options(**FACT_OPTIONS).partitionBy(*FACT_FOLDERS).parquet(path)


def publish_layers(spark: SparkSession, models: dict[str, tuple[str, DataFrame]], out_dir: str,
                   namespace: str = "warehouse") -> dict[str, str]:
    """Expose staging and intermediate models as views and store marts as tables.

    ``models`` maps a model name to ``(layer, frame)``. Views are temporary
    views (re-created on rerun). Marts are written under ``out_dir``, and once all are written
    their tables in ``namespace`` are switched to the new versions.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{out_dir}'")
    marts = {name: write_mart(df, name, out_dir) for name, (layer, df) in models.items() if layer == "marts"}
    for name, (_, df) in models.items():
        if name in marts:
            switch_table(spark, f"{namespace}.{name}", marts[name])
        else:
            df.createOrReplaceTempView(name)
    return {name: f"{namespace}.{name}" if name in marts else name for name in models}


def write_mart(df: DataFrame, name: str, out_dir: str) -> Version:
    """Write a new version of a mart under ``out_dir``; the daily fact is divided by months and parts."""
    daily = "part" in df.columns
    path = os.path.join(out_dir, name)
    return write_version(by_month(df), path, FACT_FOLDERS, FACT_OPTIONS) if daily else write_version(df, path)
