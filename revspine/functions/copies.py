"""Dropping re-delivered copies of rows without moving the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One bit per slot: 8 MB in all, as at most a million rows of 64 slots.
SLOTS = 1 << 26


def slots_of(hashes: DataFrame) -> DataFrame:
    """``word, bits``: the slots, 64 to a word, that hold a ``hash``. However many there are, the result fits into a broadcast."""
    slot = F.pmod("hash", F.lit(SLOTS))
    return hashes.select(F.shiftright(slot, 6).alias("word"), (slot % 64).cast("int").alias("bit")).groupBy("word").agg(
        F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))


def in_slots(df: DataFrame, hashed: Column, slots: DataFrame, name: str) -> DataFrame:
    """``df`` with a flag ``name``: whether the row's hash falls into one of ``slots``. No row is moved."""
    known = F.broadcast(slots.withColumnRenamed("word", "_word").withColumnRenamed("bits", "_bits"))
    marked = df.withColumn("_slot", F.pmod(hashed, F.lit(SLOTS))).join(known, F.shiftright("_slot", 6) == F.col("_word"), "left")
    return marked.select(*df.columns, (F.coalesce(F.getbit("_bits", F.col("_slot") % 64), F.lit(0)) == 1).alias(name))


def repeated_slots(df: DataFrame, key: str) -> DataFrame:
    """The slots of repeated keys. Only hashes are shuffled, and nothing repeated gives no rows."""
    return slots_of(df.select(F.xxhash64(key).alias("hash")).groupBy("hash").agg(F.count("*").alias("n")).where("n > 1"))


def mark_repeats(df: DataFrame, key: list[str], name: str = "_again") -> DataFrame:
    """``df`` with a flag that every row of a repeated key has, and few others.

    With a date in the key, the rest of the key has one entry per month: its number of rows
    and the days seen. Days of one month mostly lie together, so few entries are moved.
    """
    days = [c for c in key if df.schema[c].dataType.typeName() == "date"][:1]
    day = F.dayofmonth(days[0]) if days else F.lit(0)
    hashed = F.xxhash64(*[c for c in key if c not in days], *[F.trunc(c, "month") for c in days])
    groups = df.select(hashed.alias("hash"), day.alias("day")).groupBy("hash").agg(
        F.count("*").alias("n"), F.bit_or(F.expr("shiftleft(1L, day)")).alias("days"))
    return in_slots(df, hashed, slots_of(groups.where("n > coalesce(bit_count(days), 0)")), name)


def drop_copies(df: DataFrame, key: str) -> DataFrame:
    """``df`` with each row once, where rows equal in ``key`` are exact copies.

    Rows whose slot holds no repeated key pass where they lie. The others are shuffled
    and compared whole: every repeated row, and the few that share its slot.
    """
    marked = in_slots(df, F.xxhash64(key), repeated_slots(df, key), "_again")
    return marked.where("not _again").drop("_again").unionByName(marked.where("_again").drop("_again").distinct())
