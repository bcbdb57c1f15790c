"""Reading the raw feeds and writing views, tables and audit tables."""

from bullpen.sources.raw import RawSources, load_sources, read_source, trim_text
from bullpen.sources.csv import load_csv, load_game_lines_csv
from bullpen.sources.sinks import Warehouse, publish_view, target_schema

__all__ = [
    "RawSources", "load_sources", "read_source", "trim_text",
    "load_csv", "load_game_lines_csv",
    "Warehouse", "publish_view", "target_schema",
]
