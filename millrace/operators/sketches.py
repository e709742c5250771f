"""Approximate aggregations using sketches, whose size is independent of row count and cardinality."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from millrace.functions.names import as_column

# 2^14 registers give a relative standard error below 1 percent.
_REGISTER_BITS = 14
# Partial sketches are first merged into this many groups, so no single task has to read all of them.
_MERGE_GROUPS = 256
# The error bound of a frequent-items sketch is this factor * row count / number of tracked items.
_FREQUENT_ITEMS_ERROR = 3.5


def rolling_distinct(
    df: DataFrame, day: Column, value: Column | str, days: int
) -> DataFrame:
    """Estimate daily and rolling distinct counts for each ``day`` that has data.

    Returns ``row_count`` and the distinct counts ``on_day`` and ``in_period`` (a trailing window of ``days``).
    The input is scanned once to build one HyperLogLog sketch per day. Each window is a union of those sketches.
    """
    value = as_column(value)
    # Hash values first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _REGISTER_BITS)
    daily_df = df.groupBy(day.alias("day")).agg(
        count("*").alias("row_count"), sketch.alias("sketch")
    )
    exploded_df = daily_df.selectExpr("*", f"explode(sequence(0, {days - 1})) AS age")
    rolling_df = exploded_df.groupBy(expr("date_add(day, age) AS day")).agg(
        expr("sum(row_count) FILTER (WHERE age = 0) AS row_count"),
        expr("max(hll_sketch_estimate(sketch)) FILTER (WHERE age = 0) AS on_day"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS in_period"),
    )
    return rolling_df.dropna(subset="row_count")


def frequent_values(
    df: DataFrame, value: Column | str, min_support: float, max_error: float
) -> DataFrame:
    """Return each non-null ``value`` with a relative frequency of at least ``min_support``, and its count ``estimate``.

    Estimates are accurate to ``max_error`` times the non-null count, and no value below ``min_support - max_error``
    is reported. Only sketches are shuffled, never the long tail of rare values.
    """
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / (max_error / 2))
    top_k = math.ceil(1 / (min_support - max_error))
    values_df = df.select(as_column(value).alias("value")).dropna()
    grouped = values_df.withColumn(
        "merge_group", spark_partition_id() % _MERGE_GROUPS
    ).groupBy("merge_group")
    sketches_df = grouped.agg(
        expr(f"approx_top_k_accumulate(value, {max_items_tracked}) AS sketch"),
        expr("count(*) AS n"),
    )
    # Combining sketches fails on empty input. Grouping by a constant returns no rows instead.
    merged_df = sketches_df.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        expr("sum(n) AS total"),
    )
    top_k_df = merged_df.selectExpr(
        "total", f"inline(approx_top_k_estimate(sketch, {top_k}))"
    )
    return top_k_df.filter(
        f"count >= {min_support - max_error / 2} * total"
    ).selectExpr("item AS value", "count AS estimate")
