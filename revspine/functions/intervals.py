"""Interval helpers: change points to type-2 segments, and closed runs to days.

Histories are kept as intervals and turned into day rows only once, at the
end, so joins and overlaps are computed on a few rows per subscription
instead of one row per subscription and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revspine.functions.sizing import explode_partitions


def explode_runs(runs: DataFrame, lo: str = "run_from", hi: str = "run_to", day: str = "date_day",
                 key: str = "subscription_id", partitions: int | None = None) -> DataFrame:
    """One row per day of each closed run ``[lo, hi]``; empty runs give none.

    Runs are spread over the cluster's full shuffle parallelism first, since
    the output is much larger than the input. The spread is keyed on the run
    (key and start), not the key alone: an exchange on the key alone would be
    dropped as redundant after a join on it, leaving the explode to whatever
    few partitions adaptive execution coalesced the small run table into.
    """
    n = partitions or explode_partitions(runs)
    return (runs.where(F.col(lo) <= F.col(hi))
                .repartition(n, key, lo)
                .withColumn(day, F.explode(F.sequence(F.col(lo), F.col(hi))))
                .drop(lo, hi))


def merge_adjacent(runs: DataFrame, key: str, lo: str, hi: str) -> DataFrame:
    """Merge closed date runs of each key that overlap or touch into maximal runs.

    Gaps-and-islands over the runs of one key: a run opens a new island when it
    starts after the greatest end seen so far plus one day.
    """
    w = Window.partitionBy(key).orderBy(lo, hi)
    prev_max = F.max(hi).over(w.rowsBetween(Window.unboundedPreceding, -1))
    islands = (runs.select(key, lo, hi)
                   .withColumn("_new", F.when(prev_max.isNull() | (F.col(lo) > F.date_add(prev_max, 1)), 1).otherwise(0))
                   .withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return islands.groupBy(key, "_island").agg(F.min(lo).alias(lo), F.max(hi).alias(hi)).drop("_island")


FAR_FUTURE = "9999-12-31"


def overlaps(left: DataFrame, right: DataFrame, key: str, left_bounds: tuple[str, str],
             right_bounds: tuple[str, str], left_cols: list[str], right_cols: list[str]) -> DataFrame:
    """Intersections of two sets of closed date intervals per key, without pairing.

    Within a key, the left intervals must not overlap each other (the right
    ones may only repeat when they are single days). Instead of joining every
    left interval to every right one, all interval starts of both sides are
    sorted per key in one window: each start sees the latest interval of the
    other side that began on or before it, and an overlap begins exactly at
    the later of two starts. So every overlapping pair is found once, in
    O(n log n) per key, whatever the number of intervals.

    Returns ``key, piece_from, piece_to`` plus the requested columns of both
    sides (named as given; they must not collide). A null upper bound means
    open-ended; a piece open on both sides ends on 9999-12-31.
    """
    far = F.lit(FAR_FUTURE).cast("date")
    (llo, lhi), (rlo, rhi) = left_bounds, right_bounds
    lval = F.struct(F.col(llo).alias("_from"), F.coalesce(F.col(lhi), far).alias("_to"), *[F.col(c) for c in left_cols])
    rval = F.struct(F.col(rlo).alias("_from"), F.coalesce(F.col(rhi), far).alias("_to"), *[F.col(c) for c in right_cols])
    null_l = F.lit(None).cast(left.select(lval.alias("v")).schema["v"].dataType)
    null_r = F.lit(None).cast(right.select(rval.alias("v")).schema["v"].dataType)
    starts = left.select(F.col(key), F.col(llo).alias("_day"), F.lit(0).alias("_side"), lval.alias("_l"),
                         null_r.alias("_r")).unionByName(
        right.select(F.col(key), F.col(rlo).alias("_day"), F.lit(1).alias("_side"), null_l.alias("_l"),
                     rval.alias("_r"))).where(F.col("_day").isNotNull())
    w = Window.partitionBy(key).orderBy("_day", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = starts.select(key, "_day", "_side",
                          F.last("_l", ignorenulls=True).over(w).alias("_cl"),
                          F.last("_r", ignorenulls=True).over(w).alias("_cr"))
    hit = swept.where(F.col("_cl").isNotNull() & F.col("_cr").isNotNull()
                      & (F.col("_cl._to") >= F.col("_day")) & (F.col("_cr._to") >= F.col("_day"))
                      & (((F.col("_side") == 0) & (F.col("_cl._from") == F.col("_day")))
                         | ((F.col("_side") == 1) & (F.col("_cr._from") == F.col("_day")))))
    return hit.select(
        key, F.col("_day").alias("piece_from"), F.least("_cl._to", "_cr._to").alias("piece_to"),
        *[F.col(f"_cl.{c}").alias(c) for c in left_cols], *[F.col(f"_cr.{c}").alias(c) for c in right_cols])


def lookup_containing(intervals: DataFrame, points: DataFrame, key: str, bounds: tuple[str, str], day_col: str,
                      interval_cols: list[str]) -> DataFrame:
    """Every row of ``points`` with the columns of its key's interval containing ``day_col``.

    Intervals must not overlap within a key. The lookup is the same sort
    sweep as ``overlaps``: each point sees the latest interval of its key
    that started on or before its day, and keeps it if it has not ended yet.
    All point rows come back, with nulls when no interval contains the day,
    so callers need no join back to their own rows.
    """
    far = F.lit(FAR_FUTURE).cast("date")
    lo, hi = bounds
    ival = F.struct(F.col(lo).alias("_from"), F.coalesce(F.col(hi), far).alias("_to"),
                    *[F.col(c) for c in interval_cols])
    pval = F.struct(*[F.col(c) for c in points.columns])
    null_i = F.lit(None).cast(intervals.select(ival.alias("v")).schema["v"].dataType)
    null_p = F.lit(None).cast(points.select(pval.alias("v")).schema["v"].dataType)
    starts = intervals.select(F.col(key).alias("_key"), F.col(lo).alias("_day"), F.lit(0).alias("_side"),
                              ival.alias("_i"), null_p.alias("_p")).unionByName(
        points.select(F.col(key).alias("_key"), F.col(day_col).alias("_day"), F.lit(1).alias("_side"),
                      null_i.alias("_i"), pval.alias("_p")))
    w = Window.partitionBy("_key").orderBy("_day", "_side").rowsBetween(Window.unboundedPreceding,
                                                                         Window.currentRow)
    cur = F.last("_i", ignorenulls=True).over(w)
    swept = starts.select("_side", "_day", "_p", cur.alias("_cur")).where(F.col("_side") == 1)
    hit = F.col("_cur").isNotNull() & F.col("_day").isNotNull() & (F.col("_cur._to") >= F.col("_day"))
    return swept.select(*[F.col(f"_p.{c}").alias(c) for c in points.columns],
                        *[F.when(hit, F.col(f"_cur.{c}")).alias(c) for c in interval_cols])
