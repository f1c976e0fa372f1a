"""N-gram Jaccard join: documents whose word shingles overlap enough, found exactly.

The Jaccard distance is a metric, and the join works by pivots and the triangle
inequality, on three levels:

1. Single shingles are the first pivots, the rarest nearest. A document belongs
   to the regions of its nearest pivots, just so many that two linked documents
   must meet in one region (a link leaves no room for more differences).
2. Inside a region documents are pivots in turn. Fixed blocks of the shingle
   space give every document coordinates; how far two documents differ in them
   is a lower bound of their distance (triangle inequality in each block), so
   only documents inside a pivot's window can be linked to it. The region is
   peeled pivot by pivot, each taking over what its window reaches.
3. What remains is compared shingle by shingle. Where a comparison failed, the
   documents that windows tie together are searched in rounds: a limited number
   of them, those with most links first, is compared with all that are still in
   other groups, until one group or no untried pair is left. So nothing is lost,
   and an original soon gathers copies that are too far from each other.

Equal sets are one item from the start, so copies cost nothing after the first scan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revspine.llm.storage import packed, stored, summed
from revspine.llm.texts import LOWER, flat, mix, over_texts, slices, span_hashes, words

# Shingle frequencies are kept in this many buckets. They only order the
# pivots: collisions cost time, never results.
ORDER_BITS = 18
BLOCKS = 128
# So many documents of a doubtful group are compared with all others in one round.
ROUND_PIVOTS = 256


def shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct word shingles as sorted 64-bit hashes.

    A text of fewer than ``width`` words has one shingle, a text without words none.
    """
    data, bounds = flat(texts)
    data = LOWER[data]
    starts, ends, first = words(data, bounds)
    hashes = span_hashes(data, starts, ends)
    rolled = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for i in range(width):
        rolled = mix(rolled + hashes[i:i + len(rolled)]) if len(rolled) else rolled
    found = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= width:
            found.append(np.unique(rolled[a:b - width + 1]))
        else:
            whole = np.array([b - a], np.uint64)[:int(b > a)]
            for h in hashes[a:b]:
                whole = mix(whole + h)
            found.append(whole)
    return found


def identity(found: np.ndarray) -> tuple[int, int]:
    """128 bits that stand for a set of shingles."""
    return tuple(int(x.sum(dtype=np.uint64).astype(np.int64)) for x in (mix(found), mix(found ^ np.uint64(0x5DEECE66D1CE4E5B))))


def coordinates(found: np.ndarray) -> np.ndarray:
    """How many shingles of a set lie in each block."""
    return np.minimum(np.bincount((found % np.uint64(BLOCKS)).astype(np.int64), minlength=BLOCKS), 255).astype(np.uint8)


def profiles(documents: DataFrame, width: int) -> DataFrame:
    """Per document its set's size, identity and coordinates; one more row per task counts its shingles."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << ORDER_BITS, np.int64)
        for batch in batches:
            at = 0
            for texts in slices(batch["text"]):
                sets = shingles(texts, width)
                keys = [identity(s) for s in sets]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(at, len(texts)), "n_shingles": pa.array([len(s) for s in sets], pa.int32()),
                    "high": pa.array([k[0] for k in keys], pa.int64()), "low": pa.array([k[1] for k in keys], pa.int64()),
                    "place": pa.array([coordinates(s).tobytes() for s in sets], pa.binary()),
                    "counts": pa.nulls(len(sets), pa.binary())})
                seen += np.bincount((np.concatenate(sets) >> np.uint64(64 - ORDER_BITS)).astype(np.int64), minlength=len(seen))
                at += len(texts)
        none = pa.nulls(1, pa.int64())
        yield pa.RecordBatch.from_pydict({"doc_id": none, "n_shingles": pa.nulls(1, pa.int32()), "high": none, "low": none,
                                          "place": pa.nulls(1, pa.binary()), "counts": [packed(seen)]})

    return over_texts(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), scan,
                      "doc_id long, n_shingles int, high long, low long, place binary, counts binary")


def nearest_pivots(documents: DataFrame, width: int, percent: int, common: np.ndarray) -> DataFrame:
    """The regions of every set: its rarest shingles, with the place of each among all of the set's.

    A linked set shares ``percent`` of the shingles at least, so one of the
    first ``n - needed + 1`` must be common. Copies in one task count once.
    """
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        for batch in batches:
            for texts in slices(batch["text"]):
                pivots, owners, keys, sizes = [], [], [], []
                for s in shingles(texts, width):
                    key = identity(s)
                    if not len(s) or key in seen:
                        continue
                    seen.add(key)
                    take = len(s) + (-percent * len(s)) // 100 + 1
                    order = np.argsort(common[(s >> np.uint64(64 - ORDER_BITS)).astype(np.int64)], kind="stable")[:take]
                    pivots.append(s[order].view(np.int64)), keys.append(key), sizes.append(take)
                owners = np.repeat(np.arange(len(keys)), sizes)
                keys = np.array(keys, np.int64).reshape(-1, 2)[owners]
                yield pa.RecordBatch.from_pydict({
                    "pivot": np.concatenate([np.zeros(0, np.int64), *pivots]), "high": keys[:, 0], "low": keys[:, 1],
                    "at": np.concatenate([np.zeros(0, np.int32), *[np.arange(n, dtype=np.int32) for n in sizes]])})

    return over_texts(documents.select("text"), choose, "pivot long, high long, low long, at int")


def windows(percent: int, n: np.ndarray, at: np.ndarray, place: np.ndarray, i: int, others: np.ndarray) -> np.ndarray:
    """Which of the ``others`` may be linked to document ``i``, by size, place of the pivot and coordinates."""
    both = n[i] + n[others]
    apart = np.abs(place[others] - place[i]).sum(1, dtype=np.int64)
    return ((100 * np.minimum(n[i], n[others]) >= percent * np.maximum(n[i], n[others]))
            & ((100 + percent) * np.minimum(n[i] - at[i], n[others] - at[others]) >= percent * both)
            & ((100 + percent) * apart <= (100 - percent) * both))


def region_links(regions: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets ``(a, b)`` that may be linked, from ``pivot, item, n, at, place``.

    A region is peeled: each pivot gives its window away as links and its
    members go on as pivots for the rest. So two sets in one window are always
    tied, directly or through others.
    """
    def pairs(items: np.ndarray, *measures: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rest = np.argsort(items, kind="stable")
        waiting: list[int] = []
        while len(rest):
            if waiting:
                i = waiting.pop()
            else:
                i, rest = int(rest[0]), rest[1:]
            near = windows(percent, *measures, i, rest)
            waiting += rest[near].tolist()
            linked, rest = rest[near], rest[~near]
            if len(linked):
                yield np.full(len(linked), items[i]), items[linked]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[np.ndarray] = []

        def regions_of(table: pa.Table) -> None:
            column = {c: table[c].to_numpy() for c in ("pivot", "item", "n", "at")}
            edges = np.flatnonzero(np.diff(column["pivot"])) + 1
            starts, ends = np.concatenate([[0], edges]), np.concatenate([edges, [len(table)]])
            place = np.frombuffer(b"".join(table["place"].to_pylist()), np.uint8).reshape(-1, BLOCKS).astype(np.int16)
            for a, b in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
                items, once = np.unique(column["item"][a:b], return_index=True)
                own = a + once
                for left, right in pairs(items, column["n"][own].astype(np.int64), column["at"][own].astype(np.int64), place[own]):
                    found.append(np.stack([np.minimum(left, right), np.maximum(left, right)], 1))

        def out() -> pa.RecordBatch:
            distinct = np.unique(np.concatenate([np.zeros((0, 2), np.int64), *found]), axis=0)
            found.clear()
            return pa.RecordBatch.from_pydict({"a": np.ascontiguousarray(distinct[:, 0]), "b": np.ascontiguousarray(distinct[:, 1])})

        held: pa.Table | None = None
        for batch in batches:
            own = pa.Table.from_batches([batch])
            held = own if held is None else pa.concat_tables([held, own])
            pivots = held["pivot"].to_numpy()
            whole = int(np.searchsorted(pivots, pivots[-1]))  # the last region may go on
            if whole >= 20_000:
                regions_of(held.slice(0, whole))
                held = held.slice(whole)
            if len(found) > 100_000:
                yield out()
        if held is not None and len(held):
            regions_of(held)
        yield out()

    return regions.repartition("pivot").sortWithinPartitions("pivot").mapInArrow(scan, "a long, b long").distinct()


def spelled_sets(links: DataFrame, documents: DataFrame, sets: DataFrame, width: int) -> DataFrame:
    """``item, own``: all shingles of every set that has links."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch["text"]):
                found = shingles(texts, width)
                own = batch.slice(at, len(texts))
                same = [identity(s) == key for s, key in zip(found, zip(own["high"].to_pylist(), own["low"].to_pylist()))]
                yield pa.RecordBatch.from_pydict({
                    "item": own["item"].filter(pa.array(same)),
                    "own": pa.array([s.view(np.int64) for s, ok in zip(found, same) if ok], pa.list_(pa.int64()))})
                at += len(texts)

    wanted = links.select(F.explode(F.array("a", "b")).alias("item")).distinct().join(sets, "item").select("item", "high", "low")
    texts = wanted.join(documents.select(F.col("doc_id").cast("long").alias("item"), "text"), "item")
    return stored(texts.select("item", "high", "low", "text").mapInArrow(spell, "item long, own array<long>"), "shingle-sets")


def compared(links: DataFrame, spelled: DataFrame, percent: int) -> DataFrame:
    """The links whose sets really overlap enough, by comparing all their shingles."""
    left, right = [spelled.select(F.col("item").alias(k), F.col("own").alias(f"set_{k}")) for k in ("a", "b")]
    common = F.size(F.array_intersect("set_a", "set_b"))
    return links.join(left, "a").join(right, "b").where(
        100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)).select("a", "b").distinct()


def pivot_links(rest: DataFrame, pivots: DataFrame, spelled: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between ``pivots`` and the items of ``rest`` with the same ``root`` and another ``part``.

    Both have ``root, item, part``. A root's items are dealt to several tasks,
    each of which gets the pivots first. An item is linked with one pivot of each part.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, held, known = None, [], None
        for batch in batches:
            found: list[tuple[int, int]] = []
            bounds = batch["own"].offsets.to_numpy()
            shared = batch["own"].values.to_numpy().view(np.uint64)
            columns = [batch[c].to_pylist() for c in ("root", "share", "is_item", "item", "part")]
            for root, share, is_item, item, part, a, b in zip(*columns, bounds[:-1], bounds[1:]):
                if here != (root, share):
                    here, held, known = (root, share), [], None
                own = shared[a:b]
                if not is_item:
                    held.append((item, part, own.copy()))
                    continue
                if known is None:
                    parts = np.array([x[1] for x in held], np.int64)
                    sizes = np.array([len(x[2]) for x in held] + [0], np.int64)
                    place = np.array([coordinates(x[2]) for x in held] + [np.zeros(BLOCKS)], np.int16)
                    known = np.arange(len(held))
                sizes[-1], place[-1] = len(own), coordinates(own)
                near = known[parts != part]
                joined = set()
                for i in near[windows(percent, sizes, np.zeros_like(sizes), place, len(held), near)].tolist():
                    pivot, group, other = held[i]
                    if group in joined:
                        continue
                    common = int((other[np.minimum(np.searchsorted(other, own), len(other) - 1)] == own).sum())
                    if 100 * common >= percent * (len(own) + len(other) - common):
                        joined.add(group)
                        found.append((min(pivot, item), max(pivot, item)))
            pairs = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_pydict({"a": np.ascontiguousarray(pairs[:, 0]), "b": np.ascontiguousarray(pairs[:, 1])})

    shares = rest.groupBy("root").agg(F.ceil(F.count("*") / ROUND_PIVOTS).cast("int").alias("shares"))
    items = rest.join(shares, "root").select(
        "root", F.pmod(F.xxhash64("item"), "shares").cast("int").alias("share"), F.lit(True).alias("is_item"), "item", "part")
    copies = pivots.join(shares, "root").select(
        "root", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), F.lit(False).alias("is_item"), "item", "part")
    dealt = items.union(copies).join(spelled, "item").repartition("root", "share").sortWithinPartitions("root", "share", "is_item")
    return over_texts(dealt, scan, "a long, b long").distinct()


def joined_groups(doubtful: DataFrame, links: DataFrame, spelled: DataFrame, percent: int) -> DataFrame:
    """``components`` of all links, from those known so far and the ``doubtful`` items (``item, root``).

    Only items with the same root can be linked. In each round some of them are
    compared with all others and need no further look, those with most links
    first: whatever is linked to many is linked to some of the earlier pivots.
    """
    groups, rest = components(links), doubtful
    while True:
        rest = rest.select("root", "item").join(groups.select("item", F.col("root").alias("part")), "item", "left").select(
            "root", "item", F.coalesce("part", "item").alias("part"))
        apart = rest.groupBy("root").agg(F.min("part").alias("x"), F.max("part").alias("y")).where("x <> y").select("root")
        rest = stored(rest.join(apart, "root", "left_semi"), "doubtful")
        if rest.isEmpty():
            return groups
        known = links.select(F.explode(F.array("a", "b")).alias("item")).groupBy("item").agg(F.count("*").alias("links"))
        order = Window.partitionBy("root").orderBy(F.col("links").desc_nulls_last(), F.xxhash64("item"), "item")
        pivots = stored(rest.join(known, "item", "left").withColumn("rank", F.row_number().over(order))
                        .where(F.col("rank") <= ROUND_PIVOTS).select("root", "item", "part"), "pivots")
        links = stored(links.union(pivot_links(rest, pivots, spelled, percent)), "sure-links")
        groups, rest = components(links), rest.join(pivots, "item", "left_anti")


def components(links: DataFrame) -> DataFrame:
    """``item, root`` for every item with links; the root is the smallest item that links reach.

    Large-star and small-star steps in turn: every item's neighbours are tied
    to the smallest one around, until nothing moves.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))

    def total(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before = total(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        large = both.join(smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b").distinct()
        tied = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        low = tied.join(smallest(tied), "a")
        edges = stored(low.select(F.explode(F.array(F.struct("b", "root"), F.struct(F.col("a").alias("b"), "root"))).alias("x"))
                       .select(F.col("x.b").alias("a"), F.col("x.root").alias("b")).where("a <> b").distinct(), "links")
        now = total(edges)
        if now == before:
            return edges.select(F.col("a").alias("item"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        before = now


def link_documents(documents: DataFrame, width: int = 3, percent: int = 90) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Two documents are linked when ``100 * shared >= percent * all`` of their
    distinct ``width``-word shingles; ``component_id`` is the smallest
    ``doc_id`` that links reach. Texts without words, null included, are linked
    with nothing. Rows without a ``doc_id`` have no component.
    """
    scanned = stored(profiles(documents, width), "shingle-profiles")
    common = np.zeros(1 << ORDER_BITS, np.int64) + summed(scanned, ["counts"], "<i8")[0]
    own = scanned.where("counts is null").select("doc_id", "n_shingles", "high", "low", "place")
    sets = own.where("n_shingles > 0").groupBy("high", "low").agg(
        F.min("doc_id").alias("item"), F.first("n_shingles").alias("n"), F.first("place").alias("place"))

    pivots = nearest_pivots(documents, width, percent, common)
    shared = pivots.groupBy("pivot").agg(F.count("*").alias("members"), F.min("low").alias("x"), F.max("low").alias("y")).where(
        "members > 1 and x <> y").select("pivot")
    regions = stored(pivots.join(shared, "pivot", "left_semi").distinct().join(sets, ["high", "low"]).select(
        "pivot", "item", "n", "at", "place"), "regions")

    tried = stored(region_links(regions, percent), "candidates")
    spelled = spelled_sets(tried, documents, sets, width)
    sure = stored(compared(tried, spelled, percent), "sure-links")
    # Where every attempt held, the groups are whole; the others are searched again across groups.
    open_items = tried.join(sure, ["a", "b"], "left_anti").select(F.explode(F.array("a", "b")).alias("item")).distinct()
    tied = components(tried)
    doubtful = tied.join(tied.join(open_items, "item", "left_semi").select("root").distinct(), "root", "left_semi")
    groups = joined_groups(doubtful, sure, spelled, percent)

    named = sets.join(groups, "item", "left").select(
        F.col("high").alias("of_high"), F.col("low").alias("of_low"), F.coalesce("root", "item").alias("component"))
    same = (own["n_shingles"] > 0) & (own["high"] == named["of_high"]) & (own["low"] == named["of_low"])
    return own.join(named, same, "left").select(
        "doc_id", F.col("n_shingles").cast("long").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def drop_near_copies(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of linked ones, with all columns: the one with the smallest ``doc_id``."""
    groups = link_documents(documents, width, percent)
    surplus = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_surplus_id"))
    return documents.join(surplus, documents["doc_id"] == surplus["_surplus_id"], "left_anti")
