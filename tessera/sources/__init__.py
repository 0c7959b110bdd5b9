"""Readers and writers: Parquet tables with file positions, CSV exports, sinks."""

from tessera.sources.position import POSITION, with_source_position
from tessera.sources.tables import read_table, read_raw

__all__ = ["POSITION", "with_source_position", "read_table", "read_raw"]
