"""Data profiling and row-level provenance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    count,
    expr,
    lit,
    posexplode,
    sha2,
    struct,
    to_json,
)
from pyspark.sql.types import AtomicType, StructField

from millrace.frames import create_literal_df
from millrace.functions.names import as_column, quoted
from millrace.operators.columns import require_columns, union_by_name
from millrace.storage.formats import FORMATS

_JSON_WRITE_OPTIONS = FORMATS["jsonl"].write_options


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its type and exact null, distinct and length statistics, but no data values.

    All columns are profiled in a single scan. Equal values are aggregated before the shuffle, so
    mostly null or constant columns add very little cost.
    """
    unpivoted_df = df.select(
        posexplode(array(*map(_as_text, df.schema))).alias("place", "value")
    )
    value_counts = unpivoted_df.groupBy("place", "value").agg(
        count("*").alias("copies")
    )
    column_stats = value_counts.groupBy("place").agg(
        expr("sum(copies) AS row_count"),
        expr("sum(copies) FILTER (WHERE value IS NULL) AS null_count"),
        expr("count(value) AS distinct_count"),
        expr("sum(copies) FILTER (WHERE value = '') AS empty_count"),
        expr("max(length(value)) AS max_length"),
    )
    schema_rows = (
        (index, name, data_type) for index, (name, data_type) in enumerate(df.dtypes)
    )
    schema_df = create_literal_df(
        df.sparkSession, schema_rows, "place int, column_name string, data_type string"
    )
    return schema_df.join(column_stats, "place", "left").selectExpr(
        "column_name",
        "place + 1 AS column_no",
        "data_type",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("row_count", "null_count", "distinct_count")
        ),
        "IF(data_type = 'string', coalesce(empty_count, 0), NULL) AS empty_count",
        "IF(data_type = 'string', bigint(max_length), NULL) AS max_length",
    )


def compare_counts(current_df: DataFrame, previous_df: DataFrame | None) -> DataFrame:
    """Return one row with ``current_count``, ``previous_count`` and ``count_difference``. ``None`` counts as 0 rows."""
    previous_flags = (
        None if previous_df is None else previous_df.selectExpr("false AS is_current")
    )
    combined_df = union_by_name(
        current_df.selectExpr("true AS is_current"), previous_flags
    )
    counts = combined_df.selectExpr(
        "count_if(is_current) AS current_count",
        "count_if(NOT is_current) AS previous_count",
    )
    return counts.selectExpr("*", "current_count - previous_count AS count_difference")


def with_provenance(df: DataFrame, keys: Sequence[str], source: str) -> DataFrame:
    """Prepend ``row_identity`` and ``row_source`` columns.

    The identity is a SHA-256 digest of the source name and key values, so it is stable across
    runs. Values are serialized as JSON, which distinguishes nulls from empty strings and preserves
    field boundaries and timestamp precision.
    """
    key = struct(*map(quoted, require_columns(df, keys)))
    identity = sha2(
        to_json(
            struct(lit(source).alias("source"), key.alias("key")), _JSON_WRITE_OPTIONS
        ),
        256,
    )
    return df.select(
        identity.alias("row_identity"), lit(source).alias("row_source"), "*"
    )


def _as_text(field: StructField) -> Column:
    value = as_column(field.name)
    return (
        value.cast("string")
        if isinstance(field.dataType, AtomicType)
        else to_json(value, _JSON_WRITE_OPTIONS)
    )
