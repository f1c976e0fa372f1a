"""Streaming jobs: re-deliveries across batches, restarts and arrival order."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from revspine.operators.billing import current_state
from revspine.operators.staging import stage_events
from revspine.sources.raw import read_raw
from revspine.streaming import stream_current_state, stream_event_ingest


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "_stage", name))
    part = [f for f in os.listdir(os.path.join(folder, "_stage", name)) if f.endswith(".parquet")][0]
    os.replace(os.path.join(folder, "_stage", name, part), os.path.join(folder, "landing", name + ".parquet"))


def test_event_ingest_drops_redeliveries_across_restarts(spark, data_root, scratch_dir):
    ev = read_raw(spark, os.path.join(data_root, "odd"), "raw_subscription_events")
    os.makedirs(os.path.join(scratch_dir, "landing"))
    newest_first = ev.orderBy(F.col("occurred_at").desc_nulls_first())
    a, b = newest_first.randomSplit([0.5, 0.5], seed=7)
    _land(a, scratch_dir, "f1")
    table, ckpt = os.path.join(scratch_dir, "events"), os.path.join(scratch_dir, "ckpt")
    first = stream_event_ingest(spark, os.path.join(scratch_dir, "landing"), table, ckpt)
    assert first.count() == a.select("event_id").distinct().count()
    # Restart: the rest arrives, together with a re-delivered copy of the first file.
    _land(b, scratch_dir, "f2")
    _land(a.limit(50), scratch_dir, "f3")
    final = stream_event_ingest(spark, os.path.join(scratch_dir, "landing"), table, ckpt)
    expected = Counter(tuple(r) for r in stage_events(ev).collect())
    assert Counter(tuple(r) for r in final.collect()) == expected


def test_current_state_stream_is_order_free_and_restartable(spark, data_root, scratch_dir):
    ev = read_raw(spark, os.path.join(data_root, "odd"), "raw_subscription_events")
    os.makedirs(os.path.join(scratch_dir, "landing"))
    late, early = ev.where("occurred_at >= '2025-06-01'"), ev.where("occurred_at < '2025-06-01' or occurred_at is null")
    _land(late, scratch_dir, "f1")
    table, ckpt = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "ckpt")
    stream_current_state(spark, os.path.join(scratch_dir, "landing"), table, ckpt, "2025-12-31")
    _land(early, scratch_dir, "f2")
    _land(late.limit(100), scratch_dir, "f3")
    final = stream_current_state(spark, os.path.join(scratch_dir, "landing"), table, ckpt, "2025-12-31")
    staged = ev.select("event_id", F.col("occurred_at").cast("timestamp_ntz").alias("occurred_at"), "effective_date",
                       "subscription_id", "event_type", "new_plan_id")
    expected = Counter(tuple(r) for r in current_state(staged, "2025-12-31").collect())
    got = Counter(tuple(r) for r in final.collect())
    assert got == expected and max(got.values()) == 1


def test_stored_state_has_one_row_per_subscription_after_replays(spark, data_root, scratch_dir):
    """Many small batches with merges between; the last batch is then forgotten, so that it runs again."""
    ev = read_raw(spark, os.path.join(data_root, "odd"), "raw_subscription_events")
    landing, table, ckpt = (os.path.join(scratch_dir, d) for d in ("landing", "state", "ckpt"))
    os.makedirs(landing)
    for i, part in enumerate(ev.randomSplit([1.0] * 5, seed=3)):
        _land(part, scratch_dir, f"f{i}")

    def run():
        rows = stream_current_state(spark, landing, table, ckpt, "2025-12-31", files_per_trigger=1, merge_every=2).collect()
        assert len(rows) == len({r.subscription_id for r in rows})
        return sorted(map(repr, rows))

    staged = ev.withColumn("occurred_at", F.col("occurred_at").cast("timestamp_ntz"))
    want = sorted(map(repr, current_state(staged, "2025-12-31").collect()))
    assert run() == want
    versions = sorted(os.listdir(os.path.join(table, "state")))
    assert versions == ["upto=1", "upto=3", "upto=4"]
    os.remove(os.path.join(ckpt, "commits", "4"))  # files that this test's own run wrote
    os.remove(os.path.join(ckpt, "commits", ".4.crc"))
    assert run() == want
    os.remove(os.path.join(table, "state", "upto=4", "_SUCCESS"))  # as if the last merge had been cut off
    assert run() == want
