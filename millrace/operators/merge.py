"""Merge incoming rows into a target table using null-safe key equality.

Matching target rows are found by scanning the target through a Bloom filter of the incoming keys.
Shuffle size therefore scales with the incoming rows, even when there are too many to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import IntegralType, StringType

from millrace.functions.names import as_column
from millrace.operators.bloom import BloomFilter
from millrace.operators.columns import select_columns
from millrace.operators.joins import null_safe_join
from millrace.operators.skew import is_small, salted_join
from millrace.storage.scratch import materialize

LISTED_KEYS = 500


def upsert(
    target_df: DataFrame | None,
    incoming_df: DataFrame,
    keys: Sequence[str],
    deleted: Column | None = None,
) -> DataFrame:
    """Insert incoming rows, replacing all target rows with the same key.

    An incoming row that matches the ``deleted`` condition deletes its key and is not inserted.
    """
    upserts_df = (
        incoming_df
        if deleted is None
        else incoming_df.filter(~deleted.eqNullSafe(True))
    )
    if target_df is None:
        return upserts_df
    return null_safe_join(
        target_df, select_columns(incoming_df, keys), keys, "left_anti"
    ).unionByName(upserts_df)


def filter_by_incoming_keys(
    target_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target rows whose key appears in ``incoming_df``, which should be cheap to read twice."""
    return null_safe_join(
        prefilter_by_incoming_keys(target_df, incoming_df, keys),
        select_columns(incoming_df, keys).distinct(),
        keys,
        "left_semi",
    )


def filter_by_keys(
    target_df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows matching ``keys_df``, which must be distinct, non-null and materialized. A key may match any number of rows.

    Small sets of string or integer keys are pushed down as an IN filter, which skips most of a table sorted by them.
    If the keys are too large to broadcast, only the Bloom filter's false positives are anti-joined to the rows.
    These are about 1% of the non-matching keys, and as long as Spark broadcasts them, no rows are shuffled.
    """
    first_key_df = select_columns(keys_df, keys[:1])
    supports_pushdown = isinstance(
        first_key_df.schema[0].dataType, StringType | IntegralType
    )
    if (
        supports_pushdown
        and len(key_rows := first_key_df.take(LISTED_KEYS + 1)) <= LISTED_KEYS
    ):
        candidates = target_df.filter(
            as_column(keys[0]).isin([row[0] for row in key_rows])
        )
    else:
        candidates = prefilter_by_incoming_keys(target_df, keys_df, keys)
        if not is_small(keys_df):
            false_positives = materialize(
                select_columns(candidates, keys)
                .distinct()
                .join(keys_df, list(keys), "left_anti")
            )
            if is_small(false_positives):
                return null_safe_join(candidates, false_positives, keys, "left_anti")
    return select_columns(
        salted_join(candidates, keys_df, keys, "left_semi"), target_df.columns
    )


def find_new_rows(
    incoming_df: DataFrame, target_df: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in the target. The target may contain duplicate keys."""
    if target_df is None:
        return incoming_df
    return null_safe_join(
        incoming_df,
        prefilter_by_incoming_keys(
            select_columns(target_df, keys), incoming_df, keys
        ).distinct(),
        keys,
        "left_anti",
    )


def prefilter_by_incoming_keys(
    target_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``filter_by_incoming_keys`` plus some false positives, without shuffling the target."""
    return build_key_bloom_filter(target_df, incoming_df, keys).possible(
        target_df, keys
    )


def build_key_bloom_filter(
    target_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> BloomFilter:
    """Build a Bloom filter of the incoming keys, cast to the target's key types."""
    return BloomFilter.of(
        incoming_df,
        [
            as_column(key.name).try_cast(key.dataType)
            for key in select_columns(target_df, keys).schema
        ],
    )
