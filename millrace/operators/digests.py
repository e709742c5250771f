"""Locate differences between two large tables using key-range digests, before comparing any rows.

A range's digest is derived from the sums of two 64-bit row hashes. Sums are order-independent and are
partially aggregated in each task, so computing digests shuffles no input rows. The hashes protect against
accidental collisions, not deliberately crafted ones.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    expr,
    isnull,
    lit,
    map_entries,
    md5,
    pmod,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import AtomicType, MapType, StructField

from millrace.functions.names import as_column, quoted
from millrace.operators.changes import (
    DELETE,
    INSERT,
    OPERATION,
    UPDATE,
    accepted_rows,
    is_filled,
    snapshot_diff,
)
from millrace.operators.columns import drop_columns, select_columns, union_by_name
from millrace.operators.merge import filter_by_keys
from millrace.storage.formats import FORMATS
from millrace.storage.scratch import materialize

RANGE_NO, IS_NEW = "range_no", "_is_new"


class DigestDiff(NamedTuple):
    """The ``changes`` from ``snapshot_diff`` and the new snapshot's ``digests``, to persist for the next comparison.

    ``digests`` covers every ``range_no`` with rows in either snapshot. ``row_count`` and ``digest`` describe its accepted
    rows, and ``changed`` flags whether those changed. ``raw_digest`` also covers duplicate and conflicting rows.
    """

    changes: DataFrame
    digests: DataFrame


def key_ranges(key: str, width: int) -> Column:
    """Bucket an integer key into ranges using floor division by ``width``."""
    if width < 1:
        raise ValueError("A range must be at least one key wide")
    return expr(
        f"{quoted(key)} div {width:d} - IF({quoted(key)} % {width:d} < 0, 1, 0)"
    )


def hash_ranges(keys: Sequence[str], count: int) -> Column:
    """Hash keys of any type into ``count`` buckets."""
    return pmod(xxhash64(*map(quoted, keys)), lit(count))


def range_digests(rows: DataFrame, ranges: Column) -> DataFrame:
    """Compute ``row_count`` and ``digest`` per ``range_no``. Digests are null-safe and identify columns by name."""
    return rows.groupBy(ranges.alias(RANGE_NO)).agg(
        F.count("*").alias("row_count"), _digest(rows)
    )


def filter_changed_ranges(snapshots: DataFrame, time: str, ranges: Column) -> DataFrame:
    """Return the rows in ranges that are not identical across all snapshots. The ``time`` column identifies a snapshot."""
    digests = snapshots.groupBy(ranges.alias(RANGE_NO), quoted(time)).agg(
        _digest(drop_columns(snapshots, [time]))
    )
    has_changed = expr(
        f"count(*) < {select_columns(snapshots, [time]).distinct().count()} OR min(digest) < max(digest) AS differs"
    )
    return _filter_to_ranges(
        snapshots,
        materialize(digests.groupBy(RANGE_NO).agg(has_changed).filter("differs")),
        ranges,
    )


def changed_keys(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the populated keys whose row values or row counts differ. Only keys and hashes are shuffled."""

    def compute_signed_hashes(rows: DataFrame, sign: int) -> DataFrame:
        hashes = (
            (row_hash * sign).alias(f"_hash{index}")
            for index, row_hash in enumerate(_row_hashes(rows))
        )
        return rows.filter(is_filled(keys)).select(*map(quoted, keys), *hashes)

    by_key = union_by_name(
        compute_signed_hashes(old_df, -1), compute_signed_hashes(new_df, 1)
    ).groupBy(*map(quoted, keys))
    return select_columns(
        by_key.agg(expr("sum(_hash0) != 0 OR sum(_hash1) != 0 AS _differs")).filter(
            "_differs"
        ),
        keys,
    )


def changed_groups(
    old_df: DataFrame | None, new_df: DataFrame, keys: Sequence[str], ranges: Column
) -> DataFrame:
    """Return all rows from both tables for the ``changed_keys``, flagged with ``IS_NEW``. Duplicate keys are allowed.

    ``ranges`` must be derived from the keys, and only keys in changed ranges are shuffled. The tables are
    read a second time only if a range changed. Columns missing from one table are filled with null.
    """

    def filter_changed_rows(rows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        return filter_by_keys(
            rows,
            materialize(changed_keys(*split_old_and_new(rows), group_cols)),
            group_cols,
        )

    combined_df = union_by_name(
        new_df.withColumn(IS_NEW, lit(True)),
        old_df and old_df.withColumn(IS_NEW, lit(False)),
    )
    combined_df = combined_df.filter(is_filled(keys))
    if old_df is None:
        return combined_df
    return filter_changed_rows(
        materialize(
            filter_changed_rows(
                combined_df.withColumn("_range", ranges), ["_range"]
            ).drop("_range")
        ),
        keys,
    )


def split_old_and_new(groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``changed_groups`` into its old and new rows."""
    return groups.filter(~col(IS_NEW)).drop(IS_NEW), groups.filter(IS_NEW).drop(IS_NEW)


def diff_by_digests(
    old_df: DataFrame | None,
    new_df: DataFrame,
    keys: Sequence[str],
    ranges: Column,
    old_digests: DataFrame | None = None,
) -> DigestDiff:
    """Run ``snapshot_diff``, shuffling only the rows in ranges whose digests differ.

    ``ranges`` must be derived from the keys. ``old_digests`` comes from an earlier call with the same ranges;
    if omitted, it is computed from all of ``old_df``. Both snapshots should be cheap to read twice.
    """
    filter_to_ranges = partial(_filter_to_ranges, ranges=ranges)
    raw_digests = range_digests(new_df.filter(is_filled(keys)), ranges).withColumn(
        "raw_digest", col("digest")
    )
    if old_digests is None:
        old_digests = (
            raw_digests.limit(0)
            if old_df is None
            else diff_by_digests(None, old_df, keys, ranges).digests
        )
    baseline_digests = old_digests.dropna(subset="raw_digest").select(
        RANGE_NO, struct("*").alias("before")
    )
    joined_digests = raw_digests.select(RANGE_NO, "raw_digest").join(
        baseline_digests, RANGE_NO, "full"
    )
    joined_digests = materialize(
        joined_digests.withColumn("is_same", expr("raw_digest <=> before.raw_digest"))
    )

    accepted_df = materialize(
        accepted_rows(
            filter_to_ranges(new_df, joined_digests.filter("NOT is_same")), keys
        )
    )
    digests = joined_digests.join(
        range_digests(accepted_df, ranges), RANGE_NO, "left"
    ).selectExpr(
        RANGE_NO,
        "IF(is_same, before.row_count, zeroifnull(row_count)) AS row_count",
        "IF(is_same, before.digest, digest) AS digest",
        "NOT is_same AND NOT digest <=> before.digest AS changed",
        "raw_digest",
    )
    digests = materialize(digests)
    changed_ranges = digests.filter("changed")
    return DigestDiff(
        snapshot_diff(
            old_df and filter_to_ranges(old_df, changed_ranges),
            filter_to_ranges(accepted_df, changed_ranges),
            keys,
        ),
        digests,
    )


def with_change_counts(
    digests: DataFrame, changes: DataFrame, ranges: Column
) -> DataFrame:
    """Add ``inserts``, ``updates`` and ``deletes`` counts to each range."""
    operations = {"inserts": INSERT, "updates": UPDATE, "deletes": DELETE}
    counts = (
        count_if(col(OPERATION) == operation).alias(name)
        for name, operation in operations.items()
    )
    return digests.join(
        changes.groupBy(ranges.alias(RANGE_NO)).agg(*counts), RANGE_NO, "left"
    ).fillna(0, list(operations))


def _filter_to_ranges(rows: DataFrame, chosen: DataFrame, ranges: Column) -> DataFrame:
    range_keys = chosen.select(col(RANGE_NO).alias("_range"))
    return filter_by_keys(
        rows.withColumn("_range", ranges), range_keys, ["_range"]
    ).drop("_range")


def _digest(rows: DataFrame) -> Column:
    return md5(concat_ws(":", *map(F.sum, _row_hashes(rows)))).alias("digest")


def _row_hashes(rows: DataFrame) -> list[Column]:
    fields = sorted(rows.schema, key=lambda field: field.name.lower())
    schema_ddl = ",".join(
        f"{quoted(field.name.lower())} {field.dataType.simpleString()}"
        for field in fields
    )
    # xxhash64 skips nulls, so prefix each value with a null indicator.
    hash_inputs = [
        part
        for field in fields
        for part in (isnull(quoted(field.name)), _hashable(field))
    ]
    return [
        xxhash64(lit(f"{seed} {schema_ddl}"), *hash_inputs).cast("decimal(19)")
        for seed in range(2)
    ]


def _hashable(field: StructField) -> Column:
    """Return a field's hash input, serializing nested values as JSON to preserve null positions."""
    value = as_column(field.name)
    if isinstance(field.dataType, AtomicType):
        return value
    normalized = (
        sort_array(map_entries(value)) if isinstance(field.dataType, MapType) else value
    )
    return to_json(array(normalized), FORMATS["jsonl"].write_options)
