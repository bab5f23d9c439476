"""Readers and writers of the layers: landed tables, bronze JSON files, silver and gold Parquet."""

from seriesforge.sources.tables import read_table
from seriesforge.sources.layers import read_layer, write_layer

__all__ = [ "read_layer", "read_table", "write_layer"]
