"""Readers: Parquet tables with declared schemas, '::'-delimited text, zip archives."""

from halfstar.sources.tables import read_table

__all__ = ["read_table"]
