"""Every job gives the same rows when no join may be broadcast, as with large tables."""

from __future__ import annotations

import inspect
import os
from collections import Counter

import pytest

from revspine.plans import jobs

NAMES = sorted(name for name, job in vars(jobs).items()
               if inspect.isfunction(job) and job.__module__ == jobs.__name__ and not name.startswith("_"))
THRESHOLDS = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("name", NAMES)
def test_rows_do_not_depend_on_broadcasts(spark, data_root, name):
    path = os.path.join(data_root, "sf0.001")

    def rows() -> Counter:
        return Counter(tuple(r) for r in getattr(jobs, name)(spark, path).collect())

    want = rows()
    try:
        for key in THRESHOLDS:
            spark.conf.set(key, "-1")
        assert rows() == want
    finally:
        for key in THRESHOLDS:
            spark.conf.unset(key)
