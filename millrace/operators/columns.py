"""Column operations for DataFrames whose schema is only known at runtime.

Spark silently ignores dropping or renaming a missing column. These helpers raise an error instead,
since a misspelled name could otherwise publish a column that should have been removed.
"""

import re
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from millrace.functions.names import as_column, quoted
from millrace.functions.text import mask


def require_columns(frame: DataFrame, names: Iterable[str]) -> list[str]:
    """Resolve names to the DataFrame's columns, ignoring case as Spark does. Raise if any are missing."""
    columns_by_lower = {column.lower(): column for column in frame.columns}
    names = list(names)
    missing = [name for name in names if name.lower() not in columns_by_lower]
    if missing:
        raise ValueError(f"Missing columns {missing}; the table has {frame.columns}")
    return [columns_by_lower[name.lower()] for name in names]


def other_columns(frame: DataFrame, names: Iterable[str]) -> list[str]:
    """Return all column names except ``names``, which must exist."""
    excluded = require_columns(frame, names)
    return [column for column in frame.columns if column not in excluded]


def select_columns(frame: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by their literal names."""
    return frame.select(*map(quoted, names))


def drop_columns(frame: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns by name."""
    return select_columns(frame, other_columns(frame, names))


def drop_matching(frame: DataFrame, pattern: str) -> DataFrame:
    """Drop every column whose name contains a match for the regex ``pattern``."""
    return select_columns(
        frame, (name for name in frame.columns if not re.search(pattern, name))
    )


def rename_columns(frame: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns in a single step, which allows two columns to swap names."""
    resolved_renames = dict(zip(require_columns(frame, renames), renames.values()))
    names = [resolved_renames.get(name, name) for name in frame.columns]
    if len({name.lower() for name in names}) < len(names):
        raise ValueError(f"Renaming would give two columns one name: {names}")
    return frame.toDF(*names)


def fill_by_type(frame: DataFrame, fills: Mapping[str, object]) -> DataFrame:
    """Fill nulls in all columns of the given types, e.g. ``{"double": 0, "boolean": False}``."""
    fill_exprs = {
        name: coalesce(as_column(name), lit(fills[data_type]).cast(data_type))
        for name, data_type in frame.dtypes
        if data_type in fills
    }
    return frame.withColumns(fill_exprs)


def mask_columns(frame: DataFrame, names: Iterable[str]) -> DataFrame:
    """Mask the given columns by replacing each value with a string of asterisks of the same length."""
    return frame.withColumns(
        {name: mask(name) for name in require_columns(frame, names)}
    )


def conform_to_schema(frame: DataFrame, schema: StructType) -> DataFrame:
    """Conform a DataFrame to ``schema``: cast existing columns, add missing ones as null and drop the rest."""
    existing_cols = {name.lower() for name in frame.columns}
    values = [
        as_column(field.name) if field.name.lower() in existing_cols else lit(None)
        for field in schema
    ]
    return frame.select(
        *(
            value.cast(field.dataType).alias(field.name)
            for value, field in zip(values, schema)
        )
    )


def union_by_name(*frames: DataFrame | None) -> DataFrame:
    """Union DataFrames by column name, skipping ``None`` inputs and filling missing columns with null."""
    dfs = (frame for frame in frames if frame is not None)
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
