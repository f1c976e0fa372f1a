"""Streaming ingest of lifecycle events and a continuously updated current state.

Both jobs read the event feed as a stream of arriving Parquet files, record
progress in a checkpoint folder (so a restart resumes where it stopped) and
write through ``foreachBatch`` in a way that a replayed micro-batch rewrites
the same output instead of adding to it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspine.operators.billing import current_state
from revspine.operators.staging import stage_events
from revspine.schemas import RAW_SCHEMAS
from revspine.sources.sinks import read_if_stored

EVENT_SCHEMA = RAW_SCHEMAS["raw_subscription_events"]
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_SCHEMA = ("subscription_id string, status string, plan_id string, started_at timestamp_ntz, "
                "canceled_at timestamp_ntz")


def _event_stream(spark: SparkSession, source: str, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def _use_rocksdb_state(spark: SparkSession) -> None:
    # State (seen event ids, per-subscription aggregates) grows with the feed;
    # RocksDB keeps it on local disk instead of executor heap.
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None):
        spark.conf.set(key, ROCKSDB)


def stream_event_ingest(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Append staged events from arriving files to a stored table, each event id once.

    Re-deliveries are dropped by streaming de-duplication on ``event_id`` (no
    watermark, so late events are never dropped for lateness). Each
    micro-batch is written to its own ``batch=<id>`` folder with overwrite, so
    a batch replayed after a failure replaces its own output. Runs until the
    files present are consumed, then returns the stored table.
    """
    _use_rocksdb_state(spark)
    events = _event_stream(spark, source, files_per_trigger).dropDuplicates(["event_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        staged = stage_events(batch)
        staged.write.mode("overwrite").parquet(os.path.join(table_path, f"batch={batch_id}"))

    query = (events.writeStream.foreachBatch(write_batch).outputMode("append")
                   .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_event_table(spark, table_path)


def read_event_table(spark: SparkSession, table_path: str) -> DataFrame:
    cols = ["event_id", "occurred_at", "effective_date", "subscription_id", "customer_id", "event_type",
            "old_plan_id", "new_plan_id", "reason", "is_plan_change", "is_churn_event", "is_activation_event"]
    return spark.read.parquet(table_path).select(*cols)


def stream_current_state(spark: SparkSession, source: str, table_path: str, checkpoint: str, as_of,
                         files_per_trigger: int | None = None, merge_every: int = 20) -> DataFrame:
    """Keep one row per subscription with its current status and plan.

    A streaming aggregation per subscription keeps, for each kind of event,
    the latest by (day, occurrence time, event id), so arrival order and
    re-deliveries do not change the result. Each micro-batch writes the rows it
    changed to a folder of its own. After ``merge_every`` batches, and when
    the run ends, they are merged into the stored table, which has one row per subscription.
    """
    _use_rocksdb_state(spark)
    events = _event_stream(spark, source, files_per_trigger)
    staged = events.select(
        "event_id", F.col("occurred_at").cast("timestamp_ntz").alias("occurred_at"), "effective_date",
        "subscription_id", "event_type", "new_plan_id")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(table_path, "changes", f"batch={batch_id}"))
        if (batch_id + 1) % merge_every == 0:
            merge_changes(batch.sparkSession, table_path)

    query = (current_state(staged, as_of).writeStream.foreachBatch(write_batch).outputMode("update")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    merge_changes(spark, table_path)
    return stored_state(spark, table_path)


def _last_merge(spark: SparkSession, table_path: str) -> int:
    """The last micro-batch in the stored table, -1 before the first merge; unfinished merges don't count."""
    done = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(table_path, "state", "upto=*", "_SUCCESS"))
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done)
    return max((int(f.getPath().getParent().getName().removeprefix("upto=")) for f in found), default=-1)


def _state_upto(spark: SparkSession, table_path: str, batch: int) -> DataFrame:
    if batch < 0:
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA).parquet(os.path.join(table_path, "state", f"upto={batch}"))


def merge_changes(spark: SparkSession, table_path: str) -> None:
    """Merge the change sets written since the last merge into a new version of the stored table.

    A version is named for its last micro-batch and written whole, so a merge that is
    cut off or repeated does no harm; readers use the last finished one. Earlier versions stay.
    """
    last = _last_merge(spark, table_path)
    new = read_if_stored(spark, os.path.join(table_path, "changes"), f"{STATE_SCHEMA}, batch long").where(F.col("batch") > last)
    upto = new.agg(F.max("batch")).first()[0]
    if upto is None:
        return
    row = F.struct("subscription_id", "status", "plan_id", "started_at", "canceled_at")
    latest = _state_upto(spark, table_path, last).withColumn("batch", F.lit(last).cast("long")).unionByName(new).groupBy(
        "subscription_id").agg(F.max_by(row, "batch").alias("row")).select("row.*")
    latest.write.mode("overwrite").parquet(os.path.join(table_path, "state", f"upto={upto}"))


def stored_state(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored table: one row per subscription, empty before the first event arrives."""
    return _state_upto(spark, table_path, _last_merge(spark, table_path))
