"""Reading and writing the raw billing tables and published models."""

from revspine.sources.raw import read_raw, read_raw_csv, read_raw_tables
from revspine.sources.sinks import export_csv, publish_layers, refresh_raw_tables, store_fact

__all__ = [
    "read_raw", "read_raw_csv", "read_raw_tables",
    "export_csv", "publish_layers", "refresh_raw_tables", "store_fact",
]
