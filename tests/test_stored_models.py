"""Models that others build on are computed once and read from where they are stored."""

from __future__ import annotations

import os

from revspine.plans import catalog
from revspine.plans.warehouse import Warehouse
from revspine.sources.sinks import write_version


def test_published_marts_read_stored_models_and_no_raw_table(spark, data_root, scratch_dir, monkeypatch):
    read = {}

    def write(df, path):
        read[os.path.basename(path)] = df.inputFiles()
        return write_version(df, path)

    monkeypatch.setattr(catalog, "write_version", write)
    catalog.publish_catalog(Warehouse.from_path(spark, os.path.join(data_root, "sf0.001"), checkpoint_runs=True), scratch_dir)
    assert read["fct_invoice_lines"] and read["dim_customer"]
    assert not [f for files in read.values() for f in files if "raw_" in f]
