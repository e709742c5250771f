"""Detect hot keys and salt them to distribute their rows across tasks.

Adaptive query execution also handles skew, but only in joins, and it measures compressed bytes,
which hides hot keys made up of duplicate rows. This module counts rows in a sample instead.
Sampling affects only how the work is distributed, never the results.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from millrace.functions.names import quoted
from millrace.operators.columns import select_columns

logger = logging.getLogger(__name__)

SAMPLED_SHARE = 0.01
MIN_CROWDED_ROWS = 10_000
# Hot keys are inlined as literals in the query plan. Any key beyond this limit has under 0.1 percent of the rows.
MAX_HOT_KEYS = 1_000
SALT_COLUMN = "_salt"
# Other join types would emit the replicated right-side rows as unmatched.
_SALTABLE_JOINS = ("inner", "left", "left_semi", "left_anti")


@dataclass(frozen=True)
class SkewedKeys:
    """Hot keys found in ``columns``. ``pieces`` maps each hot key's hash to its number of salt buckets."""

    columns: Sequence[str]
    pieces: Mapping[int, int]

    def holds(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return _key_hash(self.columns).isin(*self.pieces)

    def salt(self, df: DataFrame) -> DataFrame:
        """Assign the rows of each hot key to salt buckets, deterministically across task retries.

        The salt hashes column values to distribute distinct rows, and the partition ID to distribute duplicates.
        """
        atomic_cols = [
            quoted(field.name)
            for field in df.schema
            if isinstance(field.dataType, AtomicType)
        ]
        bucket = pmod(xxhash64(spark_partition_id(), *atomic_cols), self._piece_count())
        return (
            df.withColumn(
                SALT_COLUMN, when(self.holds(), bucket.cast("int")).otherwise(0)
            )
            if self.pieces
            else df
        )

    def join(
        self, salted_df: DataFrame, right_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Inner- or left-join the output of ``salt``, replicating hot-key rows of ``right_df`` for each salt bucket."""
        if not self.pieces:
            return salted_df.join(right_df, list(self.columns), how)
        max_salt = when(self.holds(), self._piece_count() - 1).otherwise(0)
        replicated_df = right_df.withColumn(
            SALT_COLUMN, explode(sequence(lit(0), max_salt))
        )
        return salted_df.join(replicated_df, [*self.columns, SALT_COLUMN], how).drop(
            SALT_COLUMN
        )

    def _piece_count(self) -> Column:
        map_entries = ", ".join(
            f"{key}L, {count}" for key, count in self.pieces.items()
        )
        return try_element_at(expr(f"map({map_entries})"), _key_hash(self.columns))


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> SkewedKeys:
    """Find keys that would each fill at least half an average shuffle partition. Scans the key columns once."""
    if df.isStreaming or is_small(df):
        return SkewedKeys(keys, {})
    # The rollup's grand total is the largest count, so it sorts first.
    counts_df = (
        df.sample(SAMPLED_SHARE, seed=0)
        .select(_key_hash(keys).alias("key"))
        .rollup("key")
        .count()
    )
    (_, total), *top_keys = counts_df.orderBy(desc("count"), "key").take(
        MAX_HOT_KEYS + 1
    ) or [(None, 0)]
    half_partition_rows = total / (
        2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    skew_threshold = max(half_partition_rows, MIN_CROWDED_ROWS * SAMPLED_SHARE)
    # Salt buckets are hash-partitioned, so keep them small enough for several to share a partition.
    bucket_counts = {
        key: math.ceil(4 * count / half_partition_rows)
        for key, count in top_keys
        if count >= skew_threshold
    }
    logger.info(
        "Cutting %s crowded keys of %s into %s pieces",
        len(bucket_counts),
        keys,
        sum(bucket_counts.values()),
    )
    return SkewedKeys(keys, bucket_counts)


def salted_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform ``left_df.join(right_df, keys, how)``, salting the left side's hot keys to distribute them across tasks.

    ``left_df`` should be cheap to scan twice. Salting is skipped if Spark will broadcast ``right_df``.
    """
    if (
        how not in _SALTABLE_JOINS
        or not _key_types_match(left_df, right_df, keys)
        or is_small(right_df)
    ):
        return left_df.join(right_df, list(keys), how)
    hot_keys = find_skewed_keys(left_df, keys)
    return hot_keys.join(hot_keys.salt(left_df), right_df, how)


def two_sided_salted_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a ``salted_join`` where ``right_df`` has non-unique join keys and may also be skewed.

    Right-side hot keys always have a match, so for them a left join equals an inner join and the sides can be swapped.
    """
    can_swap_sides = how in ("inner", "left") and _key_types_match(
        left_df, right_df, keys
    )
    hot_keys = (
        find_skewed_keys(right_df, keys) if can_swap_sides else SkewedKeys(keys, {})
    )
    if not hot_keys.pieces:
        return salted_join(left_df, right_df, keys, how)
    hot_right_df = right_df.filter(hot_keys.holds())
    hot_joined_df = hot_keys.join(
        hot_keys.salt(hot_right_df), left_df.filter(hot_keys.holds())
    )
    # Safe to broadcast: there are at most MAX_HOT_KEYS distinct keys.
    remaining_left_df = left_df.join(
        broadcast(select_columns(hot_right_df, keys).distinct()),
        list(keys),
        "left_anti",
    )
    return salted_join(
        remaining_left_df, right_df.filter(~hot_keys.holds()), keys, how
    ).unionByName(hot_joined_df)


def is_small(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _key_types_match(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> bool:
    """Return whether the join key types match. An int and a bigint of equal value have different hashes."""
    left_types, right_types = (
        [data_type for _, data_type in select_columns(df, keys).dtypes]
        for df in (left_df, right_df)
    )
    return left_types == right_types


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*map(quoted, keys))
