"""Order-dependent operations that avoid moving all rows into a single partition.

Rows are range-partitioned by sort key into ranges of roughly equal size. Each range is processed
independently, then adjusted with aggregates of the preceding ranges. Only these per-range aggregates are
sent to a single task or broadcast. The number of ranges is at most the session's shuffle partition count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    format_string,
    greatest,
    length,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from millrace.functions.names import as_column, quoted
from millrace.operators.joins import null_safe_join
from millrace.operators.skew import SkewedKeys
from millrace.storage.scratch import materialize

FILE_GROUP = "file_group"
# Spark pads part file numbers to five digits, so file names only sort correctly within a group of this size.
FILES_PER_GROUP = 100_000


def with_preceding_max(
    df: DataFrame,
    skewed_keys: SkewedKeys,
    order_by: Sequence[str],
    value_col: str,
    name: str,
) -> DataFrame:
    """Add the maximum of ``value_col`` over the preceding rows with the same key, or null for the first row.

    Most keys use a plain window. ``skewed_keys`` are range-partitioned instead, even if
    all of their rows are identical.
    """
    keys = skewed_keys.columns

    def add_window_max(
        input_df: DataFrame,
        group: Sequence[str],
        sort_cols: Sequence[str],
        output_col: str,
    ) -> DataFrame:
        preceding_window = (
            Window.partitionBy(*group)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return input_df.withColumn(output_col, F.max(value_col).over(preceding_window))

    if not skewed_keys.pieces:
        return add_window_max(df, keys, order_by, name)

    partitioned_df = _partition_by_range(
        df.filter(skewed_keys.holds()), [*keys, *order_by]
    )
    range_keys = [*keys, "_range"]
    range_max_df = partitioned_df.groupBy(*range_keys).agg(
        F.max(value_col).alias(value_col)
    )
    preceding_max_df = add_window_max(range_max_df, keys, ["_range"], "_carried").drop(
        value_col
    )
    # Safe to broadcast: one row per range, plus one for each skewed key that starts within a range.
    skewed_df = null_safe_join(
        add_window_max(partitioned_df, range_keys, order_by, name),
        broadcast(preceding_max_df),
        range_keys,
    )
    skewed_df = skewed_df.withColumn(name, greatest(name, "_carried")).drop(
        "_range", "_carried"
    )
    return add_window_max(
        df.filter(~skewed_keys.holds()), keys, order_by, name
    ).unionByName(skewed_df)


def running_total(
    df: DataFrame, group: Sequence[str], order_by: Sequence[str], **sums: Column
) -> DataFrame:
    """Add a cumulative sum per ``group`` for each named expression in ``sums``, including the current row.

    A group may span any number of partitions. ``df`` should be cheap to read twice.
    """
    partitioned_df = _partition_by_range(df, [*group, *order_by])
    range_keys = [*group, "_range"]
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_totals = partitioned_df.groupBy(*range_keys).agg(
        *(F.sum(value).alias(name) for name, value in sums.items())
    )
    preceding_totals = struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in sums)
    )
    offsets = range_totals.select(
        *range_keys,
        when(F.count("*").over(preceding_window) > 0, preceding_totals).alias(
            "_carried"
        ),
    )
    # Safe to broadcast: at most one group per range continues from the preceding ranges.
    joined_df = null_safe_join(
        partitioned_df, broadcast(offsets.filter("_carried IS NOT NULL")), range_keys
    )
    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(value).over(running_window) + zeroifnull(col("_carried")[name])
        for name, value in sums.items()
    }
    return joined_df.withColumns(totals).drop("_range", "_carried")


def sort_for_write(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort for a write partitioned by the added ``FILE_GROUP`` column, so that file path order matches row order."""
    order_by = [as_column(column) for column in order_by]
    file_group = format_string("%05d", floor(spark_partition_id() / FILES_PER_GROUP))
    partitioned_df = (
        _with_tiebreaker(df).repartitionByRange(*order_by, "_origin").drop("_origin")
    )
    return partitioned_df.withColumn(FILE_GROUP, file_group).sortWithinPartitions(
        FILE_GROUP, *order_by
    )


def number_stored_rows(stored_df: DataFrame, name: str = "row_no") -> DataFrame:
    """Prepend a 1-based row number. ``stored_df`` must be a scan of sorted Parquet data with one file per range."""
    indexed_df = stored_df.selectExpr(
        f"_metadata.row_index + 1 AS {quoted(name)}",
        "*",
        "_metadata.file_name AS _file",
    )
    preceding_window = Window.orderBy(length("_file"), "_file").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        indexed_df.groupBy("_file")
        .count()
        .select(
            "_file", zeroifnull(F.sum("count").over(preceding_window)).alias("_offset")
        )
    )
    numbered_df = indexed_df.join(broadcast(offsets), "_file").withColumn(
        name, as_column(name) + col("_offset")
    )
    return numbered_df.drop("_file", "_offset")


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], name: str = "row_no"
) -> DataFrame:
    """Assign global row numbers 1..N in sort order, using a single shuffle."""
    sorted_df = (
        _with_tiebreaker(df)
        .orderBy(*map(as_column, order_by), "_origin")
        .drop("_origin")
    )
    return number_stored_rows(materialize(sorted_df), name)


def top_rows(
    df: DataFrame, order_by: Sequence[Column | str], count: int, name: str = "row_no"
) -> DataFrame:
    """Return the top ``count`` rows, numbered from 1. Each task emits only its local top rows."""
    order_by = [as_column(column) for column in order_by]
    top_df = df.orderBy(*order_by).limit(count)
    return top_df.select(row_number().over(Window.orderBy(*order_by)).alias(name), "*")


def _partition_by_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and add a ``_range`` ID. Bounds are sampled, so the result is materialized to keep rereads consistent."""
    partitioned_df = (
        _with_tiebreaker(df).repartitionByRange(*order_by, "_origin").drop("_origin")
    )
    return materialize(partitioned_df.withColumn("_range", spark_partition_id()))


def _with_tiebreaker(df: DataFrame) -> DataFrame:
    """Add a final sort key that lets duplicate rows span multiple ranges and is stable across retries."""
    return df.withColumn("_origin", spark_partition_id())
