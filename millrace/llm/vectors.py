"""Cogroup integer-valued queries and vectors into tiles of bounded size for exact search."""

from collections.abc import Callable, Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from millrace.functions.names import as_column

INT64_INFO = np.iinfo(np.int64)


class VectorBatch(NamedTuple):
    """A subset of a tile's ``rows``, with their vectors stacked row-wise in ``matrix``."""

    rows: pa.Table
    matrix: np.ndarray


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``. Results stay doubles to avoid integer overflow."""
    return transform(vector, lambda component: _floor(component.cast("double") * scale))


def select_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, **extra_cols: str
) -> DataFrame:
    """Select ``id``, the floored ``vector`` and ``extra_cols``, dropping rows with nulls or non-finite components."""
    vector = as_column(vector_col)
    is_finite = forall(
        vector, lambda component: F.abs(component.cast("double")) < float("inf")
    )
    if isinstance(df.select(vector).schema[0].dataType.elementType, IntegralType):
        floored = vector.cast("array<long>")
    else:
        floored = transform(vector.cast("array<double>"), _floor)
    finite_df = df.filter(is_finite).select(
        as_column(id_col).cast("long"), floored, *map(as_column, extra_cols.values())
    )
    return finite_df.toDF("id", "vector", *extra_cols).dropna()


def search_in_tiles(
    vectors: DataFrame,
    queries: DataFrame,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    shard_rows: int,
    block_rows: int,
) -> DataFrame:
    """Apply ``search(shard, block)`` to every combination of a ``vectors`` shard and a ``queries`` block.

    Both inputs must be file-backed. Rows are hash-partitioned by file path and row index, so duplicates cause no skew.
    """
    if min(shard_rows, block_rows) < 1:
        raise ValueError("Shards and blocks must hold at least one row")
    n_shards = max(
        ceil(vectors.count() / shard_rows),
        vectors.sparkSession.sparkContext.defaultParallelism,
    )
    n_blocks = max(ceil(queries.count() / block_rows), 1)

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        row_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
        bucketed_df = df.withColumn(
            bucket_col, pmod(row_hash, lit(n_buckets)).cast("int")
        )
        replicated_df = bucketed_df.withColumn(
            replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
        )
        return replicated_df.select("shard", "block", *df.columns).groupBy(
            "shard", "block"
        )

    tiles = group_by_tile(vectors, "shard", n_shards, "block", n_blocks).cogroup(
        group_by_tile(queries, "block", n_blocks, "shard", n_shards)
    )
    return tiles.applyInArrow(lambda shard, block: search(shard, block), schema)


def iter_matrix_pairs(
    shard: pa.Table, block: pa.Table
) -> Iterator[tuple[VectorBatch, VectorBatch]]:
    """Yield all (vector batch, query batch) pairs of a tile, with a common width and dtype for exact inner products.

    Vectors are batched by length so that a very long one does not force padding on the others. Values are int64
    if no inner product can overflow, and Python ints otherwise. Row order is preserved within each batch.
    """
    query_batches = list(_parts(block))
    for vectors in _parts(shard):
        for queries in query_batches:
            width = min(vectors.matrix.shape[1], queries.matrix.shape[1])
            dtype = np.result_type(vectors.matrix, queries.matrix)
            yield tuple(
                VectorBatch(rows, matrix[:, :width].astype(dtype, copy=False))
                for rows, matrix in (vectors, queries)
            )


def _parts(table: pa.Table) -> Iterator[VectorBatch]:
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    parent_indices = pc.list_parent_indices(vectors).to_numpy()
    length_bits = np.frexp(lengths)[1]
    may_overflow = np.zeros(len(lengths), bool)
    limits = np.repeat(2.0 ** ((62 - length_bits) // 2), lengths)
    may_overflow[parent_indices[(values > limits) | (values < -limits)]] = True
    buckets = 2 * length_bits + may_overflow
    for bucket in np.unique(buckets):
        mask = buckets == bucket
        matrix = np.zeros((mask.sum(), lengths[mask].max()), values.dtype)
        matrix[np.arange(matrix.shape[1]) < lengths[mask, None]] = values[
            mask[parent_indices]
        ]
        int_matrix = (
            np.frompyfunc(int, 1, 1)(matrix)
            if bucket % 2
            else matrix.astype(np.int64, copy=False)
        )
        yield VectorBatch(table.drop_columns("vector").filter(mask), int_matrix)


def _floor(number: Column) -> Column:
    # Doubles of magnitude 2**52 or more are already integers, and Spark's floor would clamp them to 64 bits.
    return when(F.abs(number) < 2.0**52, floor(number).cast("double")).otherwise(number)
