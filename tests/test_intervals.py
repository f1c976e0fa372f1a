"""Interval helpers against brute force on random made-up intervals."""

from __future__ import annotations

import datetime as dt
import random

from revspine.functions.intervals import FAR_FUTURE, merge_adjacent, overlaps

BASE = dt.date(2025, 1, 1)


def disjoint(rng: random.Random, n: int, allow_open: bool):
    """Random non-overlapping closed intervals (some adjacent, maybe one open at the end)."""
    out, day = [], rng.randint(0, 5)
    for i in range(n):
        length = rng.randint(0, 6)
        hi = day + length
        is_open = allow_open and i == n - 1 and rng.random() < 0.5
        out.append((BASE + dt.timedelta(day), None if is_open else BASE + dt.timedelta(hi)))
        day = hi + rng.choice([1, 1, 2, 4])
    return out


def test_overlaps_matches_brute_force(spark):
    rng = random.Random(11)
    left, right = [], []
    for k in range(40):
        key = f"K{k}"
        left += [(key, lo, hi, f"L{k}-{i}") for i, (lo, hi) in enumerate(disjoint(rng, rng.randint(0, 6), True))]
        right += [(key, lo, hi, f"R{k}-{i}") for i, (lo, hi) in enumerate(disjoint(rng, rng.randint(0, 6), True))]
    ldf = spark.createDataFrame(left, "k string, lo date, hi date, ltag string")
    rdf = spark.createDataFrame(right, "k string, a date, b date, rtag string")
    got = sorted(tuple(r) for r in overlaps(ldf, rdf, "k", ("lo", "hi"), ("a", "b"), ["ltag"], ["rtag"]).collect())
    far = dt.date.fromisoformat(FAR_FUTURE)
    want = []
    for k1, lo, hi, lt in left:
        for k2, a, b, rt in right:
            if k1 != k2:
                continue
            s, e = max(lo, a), min(hi or far, b or far)
            if s <= e:
                want.append((k1, s, e, lt, rt))
    assert got == sorted(want)


def test_point_lookup_with_repeated_days(spark):
    terms = spark.createDataFrame([("S", BASE, BASE + dt.timedelta(29)), ("S", BASE + dt.timedelta(30), None)],
                                  "k string, lo date, hi date")
    points = spark.createDataFrame([("S", BASE + dt.timedelta(29), "p1"), ("S", BASE + dt.timedelta(29), "p2"),
                                    ("S", BASE + dt.timedelta(30), "p3"), ("S", BASE - dt.timedelta(1), "p0")],
                                   "k string, d date, tag string")
    got = sorted((r.tag, r.lo) for r in overlaps(terms, points, "k", ("lo", "hi"), ("d", "d"), ["lo"], ["tag"]).collect())
    assert got == [("p1", BASE), ("p2", BASE), ("p3", BASE + dt.timedelta(30))]


def test_merge_adjacent_matches_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for k in range(30):
        for _ in range(rng.randint(1, 8)):
            lo = rng.randint(0, 40)
            rows.append((f"K{k}", BASE + dt.timedelta(lo), BASE + dt.timedelta(lo + rng.randint(0, 5))))
    df = spark.createDataFrame(rows, "k string, lo date, hi date")
    got = sorted(tuple(r) for r in merge_adjacent(df, "k", "lo", "hi").collect())
    want = []
    for k in sorted({r[0] for r in rows}):
        days = sorted({r[1] + dt.timedelta(i) for r in rows if r[0] == k for i in range((r[2] - r[1]).days + 1)})
        start = prev = days[0]
        for d in days[1:]:
            if d != prev + dt.timedelta(1):
                want.append((k, start, prev))
                start = d
            prev = d
        want.append((k, start, prev))
    assert got == sorted(want)


def test_lookup_containing_keeps_every_point(spark):
    from revspine.functions.intervals import lookup_containing
    rng = random.Random(9)
    ivals, points = [], []
    for k in range(25):
        key = f"K{k}"
        for i, (lo, hi) in enumerate(disjoint(rng, rng.randint(0, 5), True)):
            ivals.append((key, lo, hi, f"T{k}-{i}"))
        for j in range(rng.randint(0, 6)):
            day = None if rng.random() < 0.1 else BASE + dt.timedelta(rng.randint(-3, 45))
            points.append((key, day, f"P{k}-{j}"))
    idf = spark.createDataFrame(ivals, "k string, lo date, hi date, tag string")
    pdf = spark.createDataFrame(points, "k string, d date, pid string")
    order = (lambda r: (r[0], r[1] or dt.date.min, r[2], r[3] or ""))
    got = sorted((tuple(r) for r in lookup_containing(idf, pdf, "k", ("lo", "hi"), "d", ["tag"]).collect()), key=order)
    far = dt.date.fromisoformat(FAR_FUTURE)
    want = []
    for k, day, pid in points:
        hit = [t for kk, lo, hi, t in ivals if kk == k and day is not None and lo <= day <= (hi or far)]
        want.append((k, day, pid, hit[0] if hit else None))
    assert got == sorted(want, key=order)
