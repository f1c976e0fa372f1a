from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from revspine.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, slot int"


def expected(rows: list[tuple], positives: int, negatives: int, percent: int) -> list[tuple]:
    """Every anchor against every row, one by one."""
    good = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
            if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, vector, label in sorted(good):
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, vector)), i, other) for i, v, other in good if i != a)
        for p, positive, _ in [x for x in scored if x[2] == label][:positives]:
            near = [x for x in scored if x[2] != label and percent * -p <= 100 * -x[0] <= 100 * -p][:negatives]
            out += [(a, positive, r, i, -p, -n) for r, (n, i, _) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("groups", [1, 4])
def test_equals_comparing_all_rows(spark, monkeypatch, groups):
    rng = random.Random(groups)
    rows = [(i, [rng.choice([-0.5, 0.1, 0.25, 0.3, 1.0]) for _ in range(6)], rng.choice([0, 0, 1, 2]), "x", 1)
            for i in range(300)]
    rows += [(300, None, 1, None, None), (310, [0.5] * 6, None, None, None), (320, [0.5, None] * 3, 1, None, None),
             (330, [float("nan")] * 6, 1, None, None), (340, [float("inf")] * 6, 1, None, None), (350, [0.0] * 6, 0, "", 0)]
    monkeypatch.setattr(hard_negatives, "GROUP_BYTES", 36 * 6 * 8 // groups)
    monkeypatch.setattr(hard_negatives, "ROWS", 16)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 10 == 0,
                                               positives=4, negatives=3)
    want = expected(rows, 4, 3, 80)
    assert len(want) > 100
    assert sorted(map(tuple, found.collect())) == want


def test_very_large_components_are_multiplied_exactly(spark):
    rows = [(i, [3e9 + 1000 * i, 1.0 * i], i % 2, None, None) for i in range(12)]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0)
    assert found.count() > 0
    assert all(r["negative_score"] <= r["positive_score"] for r in found.collect())


def test_no_rows_and_no_partners(spark):
    for rows in ([], [(0, [1.0], 1, None, None)], [(0, [1.0], 1, None, None), (1, [], 1, None, None)]):
        assert hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).count() == 0
