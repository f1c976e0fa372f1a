"""Hard negatives for contrastive training.

An anchor's positives are its best-scoring rows of the same label. A hard
negative is a row of another label that scores nearly as high as a positive, so
every positive opens a window of scores below its own. The windows of one
anchor overlap. Their upper limits cut the scores into disjoint slots instead:
every task keeps the best few rows per anchor and slot, the tasks' rows are
merged, and a window takes the first rows of its own slot and all lower ones.

Anchors are compared with all rows in groups of limited size. A group travels to
every task; the rows are read where they lie and never shuffled, so no label
can overload a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revspine.llm.storage import stored
from revspine.llm.texts import limit_batches

# Bytes of anchor vectors sent to every task at once, and how many rows and anchors are multiplied at a time.
GROUP_BYTES = 32 << 20
ROWS, ANCHORS = 1024, 2048
# Larger scores count as this, so that percentages of them stay within 64 bits.
LARGEST = 1 << 56

FOUND = "anchor_id long, slot int, score long, vec_id long"


def quantised(table: pa.Table | pa.RecordBatch, width: int, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and integer vectors of the rows that have a label and only finite components.

    Vectors are cut or filled with zeros to ``width``.
    """
    lists, labels = table["embedding"], table["label"]
    if isinstance(lists, pa.ChunkedArray):
        lists, labels = lists.combine_chunks(), labels.combine_chunks()
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    values = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    good = ~(lists.is_null().to_numpy(zero_copy_only=False) | labels.is_null().to_numpy(zero_copy_only=False))
    good[row[~np.isfinite(values)]] = False
    vectors = np.zeros((len(sizes), width))
    inside = column < width
    vectors[row[inside], column[inside]] = values[inside]
    ids = np.asarray(table["vec_id"], np.int64)
    return ids[good], labels.fill_null(0).to_numpy(zero_copy_only=False)[good], vectors[good]


def products(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors, in floating point where that is exact."""
    largest = np.abs(rows).max(initial=0) * np.abs(anchors).max(initial=0) * rows.shape[1]
    if largest < 2.0 ** 53:
        return rows @ anchors.T
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(rows) @ whole(anchors).T, -LARGEST, LARGEST).astype(np.int64)


def first_in_groups(found: np.ndarray, keep: int) -> np.ndarray:
    """The first ``keep`` columns of every (anchor, slot), by falling score, then id; rows are anchor, slot, score, id."""
    found = found[:, np.lexsort((found[3], -found[2], found[1], found[0]))]
    new = np.ones(found.shape[1], bool)
    new[1:] = (found[0, 1:] != found[0, :-1]) | (found[1, 1:] != found[1, :-1])
    starts = np.flatnonzero(new)
    return found[:, np.arange(len(new)) - starts[np.cumsum(new) - 1] < keep]


def best_rows(vectors: DataFrame, group: pa.Table, width: int, scale: int, keep: int, same_label: bool,
              percent: int) -> DataFrame:
    """Per anchor of ``group`` and slot, each task's ``keep`` best rows of the same label or of other labels.

    ``limits`` of the group holds the slots' upper limits, highest first; a row
    below ``percent`` of its slot's limit lies in no window.
    """
    spark = vectors.sparkSession
    sent = spark.sparkContext.broadcast(group)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_ids, anchor_labels, anchors = quantised(sent.value, width, scale)
        if not len(anchor_ids):
            return
        limits = np.array(sent.value["limits"].to_pylist(), np.int64).reshape(len(sent.value), -1)
        lowest = -(-np.where(limits >= 0, limits, LARGEST).min(1) * percent // 100)
        if same_label:
            lowest[:] = -LARGEST
        held = np.zeros((4, 0), np.int64)
        for batch in batches:
            all_ids, all_labels, all_rows = quantised(batch, width, scale)
            for r in range(0, len(all_ids), ROWS):
                ids, labels, rows = all_ids[r:r + ROWS], all_labels[r:r + ROWS], all_rows[r:r + ROWS]
                parts = [held]
                for a in range(0, len(anchor_ids), ANCHORS):
                    part = slice(a, a + ANCHORS)
                    scores = products(rows, anchors[part])
                    fits = (scores >= lowest[part]) & (scores <= limits[part, 0])
                    fits &= (labels[:, None] == anchor_labels[part]) == same_label
                    if same_label:
                        fits &= ids[:, None] != anchor_ids[part]
                    i, j = np.nonzero(fits)
                    score = scores[i, j].astype(np.int64)
                    slot = (limits[a + j] >= score[:, None]).sum(1) - 1
                    if not same_label:
                        limit = limits[a + j, slot]
                        near = (limit >= 0) & (100 * score >= percent * limit)
                        i, j, score, slot = i[near], j[near], score[near], slot[near]
                    parts.append(np.stack([a + j, slot, score, ids[i]]))
                held = first_in_groups(np.concatenate(parts, 1), keep)
                if same_label:  # an anchor that has enough positives only takes better ones from now on
                    full = np.bincount(held[0], minlength=len(anchor_ids)) == keep
                    worst = np.full(len(anchor_ids), LARGEST)
                    np.minimum.at(worst, held[0], held[2])
                    lowest[full] = worst[full]
        yield pa.RecordBatch.from_arrays([
            pa.array(anchor_ids[held[0]], pa.int64()), pa.array(held[1], pa.int32()), pa.array(held[2]),
            pa.array(held[3])], names=["anchor_id", "slot", "score", "vec_id"])

    limit_batches(spark)
    return vectors.mapInArrow(best, FOUND)


def ranked(found: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` best rows per anchor and slot of all tasks, with their rank."""
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                        percent: int = 80, scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, embedding, label``; ``anchors`` tells which rows are
    anchors. Components are scaled, rounded down and multiplied as integers; an
    anchor's positives are its ``positives`` best rows of the same label, and each
    positive gets the ``negatives`` best rows of other labels that score between
    ``percent`` of its score and its score. Equal scores go by ``vec_id``.

    Rows without an id or a label, without a vector, or with a component that is
    null or not finite take no part. Shorter vectors count as filled with zeros. A repeated row
    is ranked as often as it occurs, but never as a positive of its own id; of an
    anchor that occurs repeatedly, one row is used. An anchor without positives or negatives gives no rows.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", F.col("label").cast("long")).where("vec_id is not null")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    asked = rows.where(anchors & F.col("label").isNotNull() & finite)
    size = asked.agg(F.count("*").alias("n"), F.max(F.size("embedding")).alias("width")).first()
    width = max(size["width"] or 0, 1)
    groups = max(1, -(-size["n"] * width * 8 // GROUP_BYTES))
    asked = stored(asked.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select(
        "vec_id", "row.*", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias("part")), "anchors")

    def search(anchors: DataFrame, keep: int, same_label: bool) -> DataFrame:
        found = None
        for part in range(groups):
            best = best_rows(rows, anchors.where(F.col("part") == part).drop("part").toArrow(), width, scale, keep,
                             same_label, percent)
            best = stored(best, "scored-anchors")
            found = best if found is None else found.unionByName(best)
        return ranked(found, keep)

    best = stored(search(asked.withColumn("limits", F.array(F.lit(LARGEST))), positives, True).groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positives")), "positives")
    limits = F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.coalesce(
        F.get("positives.score", i), F.lit(-LARGEST - 1)))
    near = search(asked.join(best, asked["vec_id"] == best["anchor_id"]).select(asked["*"], limits.alias("limits")),
                  negatives, False)
    slots = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("score")).alias("below"), "vec_id", "slot", "score"))).alias("slots"))
    windows = best.join(slots, "anchor_id").select("anchor_id", "slots", F.posexplode("positives").alias("slot", "positive"))
    inside = F.slice(F.filter("slots", lambda x: (x["slot"] >= F.col("slot")) & (
        100 * x["score"] >= percent * F.col("positive.score"))), 1, negatives)
    return windows.select("anchor_id", "positive", F.posexplode(inside).alias("at", "negative")).select(
        "anchor_id", F.col("positive.vec_id").alias("positive_id"), (F.col("at") + 1).alias("rank"),
        F.col("negative.vec_id").alias("negative_id"), F.col("positive.score").alias("positive_score"),
        F.col("negative.score").alias("negative_score"))
