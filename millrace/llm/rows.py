"""Join per-document decisions back to the source rows.

Decisions are computed on narrow key tables. Small tables are broadcast to avoid shuffling document
text. Above ``BROADCAST_ROWS``, a Bloom filter of the keys is broadcast instead, and only the rows
that pass it are shuffled. Both strategies return the same rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, shiftrightunsigned, xxhash64

from millrace.functions.names import as_column
from millrace.operators.bloom import BloomFilter
from millrace.operators.skew import salted_join
from millrace.storage.scratch import materialize

# A hash table with this many rows and a few numeric columns takes tens of megabytes.
BROADCAST_ROWS = 1_000_000


def row_key(*columns: Column | str) -> Column:
    """Hash columns into a 64-bit row key. Passing both id and text distinguishes rows with null or duplicate ids."""
    return xxhash64(*map(as_column, columns))


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``id``, ``doc_key`` (the ``row_key``) and ``text``, dropping other columns to avoid name collisions."""
    return docs.select(
        as_column(id_col), row_key(id_col, text_col), as_column(text_col)
    ).toDF("id", "doc_key", "text")


def deterministic_uniform(key: Column, seed: int) -> Column:
    """Map a key to a pseudo-random number in the open interval (0, 1) that is stable across runs and retries."""
    return (shiftrightunsigned(xxhash64(lit(seed), key), 12) + 0.5) / float(2**52)


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize and count a table of bounded-width rows, adding a broadcast hint if it is small enough."""
    lookup = materialize(df)
    return broadcast(lookup) if lookup.count() <= BROADCAST_ROWS else lookup


def broadcast_or_salted_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Join a narrow, materialized lookup table, broadcasting it if small and salting hot keys otherwise."""
    return (
        df.join(broadcast(lookup), key)
        if lookup.count() <= BROADCAST_ROWS
        else salted_join(df, lookup, [key])
    )


def rows_with(docs: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``key`` is in the single-column table ``keys`` (semi join)."""
    return _join_decisions(docs, key, keys.distinct(), "left_semi")


def rows_without(docs: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``key`` is null or not in the single-column table ``keys`` (anti join)."""
    return _join_decisions(docs, key, keys.distinct(), "left_anti")


def with_decisions(docs: DataFrame, key: Column, decisions: DataFrame) -> DataFrame:
    """Left join on ``key`` and the first column of ``decisions``, adding its other columns (null if unmatched)."""
    return _join_decisions(docs, key, decisions, "left")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def _join_decisions(
    docs: DataFrame, key: Column, decisions: DataFrame, how: str
) -> DataFrame:
    join_col = unique_column_name(docs, "listed")
    key_type = docs.select(key).schema[0].dataType
    decision_key, *value_cols = map(as_column, decisions.columns)
    lookup = materialize(
        decisions.select(decision_key.try_cast(key_type).alias(join_col), *value_cols)
    )
    join_condition = key == col(join_col)
    if lookup.count() <= BROADCAST_ROWS:
        return docs.join(broadcast(lookup), join_condition, how).drop(join_col)
    bloom = BloomFilter.of(lookup, [join_col])
    joined = (
        bloom.possible(docs, [key]).join(lookup, join_condition, how).drop(join_col)
    )
    return (
        joined
        if how == "left_semi"
        else joined.unionByName(bloom.impossible(docs, [key]), allowMissingColumns=True)
    )
