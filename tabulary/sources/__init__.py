"""Table sources: parquet tables by name and delimited text exports."""

from tabulary.sources.delimited import read_delimited, write_delimited
from tabulary.sources.tables import as_text, read_table

__all__ = ["as_text", "read_delimited", "read_table", "write_delimited"]
