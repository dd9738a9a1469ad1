"""Helpers for formatting record ids and quoting SQL identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_id(prefix: str, number: Column, width: int) -> Column:
    """Zero-pad the number to ``width`` and prepend ``prefix``. Longer numbers are not truncated; nulls stay null."""
    return F.when(number.isNotNull(), F.format_string(f"{prefix}%0{width}d", number))


def quoted(name: str) -> str:
    """Quote a column name for SQL. Names derived from data may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"
