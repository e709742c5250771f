"""Safely reference externally supplied column names, which may contain dots, spaces or backticks."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col


def quoted(name: str) -> str:
    """Quote ``name`` as a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: Column | str) -> Column:
    """Return the column with this exact name, or the given expression unchanged."""
    return col(quoted(column)) if isinstance(column, str) else column


def deduplicate_column_names(names: Iterable[str]) -> list[str]:
    """Make column names unique and non-empty by appending ``_``. Comparison is case-insensitive, as in Spark."""
    unique_names: dict[str, str] = {}
    for name in names:
        while not name or name.lower() in unique_names:
            name += "_"
        unique_names[name.lower()] = name
    return list(unique_names.values())
