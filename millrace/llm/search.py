"""Exact top-k inner product search using MaxScore (Turtle and Flood, "Query evaluation", 1995).

Each component of an integer vector is a term, with a per-shard upper bound on its score contribution.
Once a query has k results, the lowest-bound terms whose combined bounds cannot beat the k-th score
become non-essential, and only the postings of essential terms are traversed. Candidates are then scored
on the non-essential terms, largest bound first, and pruned once they can no longer reach the top k.

Each pair of query block and shard runs in a task of bounded size, and Spark merges the per-shard results.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    format_string,
    raise_error,
    row_number,
    when,
)

from millrace.llm.vectors import (
    INT64_INFO,
    search_in_tiles,
    iter_matrix_pairs,
    select_valid_vectors,
)
from millrace.storage.scratch import materialize

# Initial size and growth factor of the posting chunks. Essential terms are recomputed after each chunk.
FIRST_STRETCH, GROWTH = 256, 8
# Scores are clipped to the int64 range, and ``overflow`` holds the sign of the excess.
_RESULT_COLUMNS = ["query_id", "id", "score", "overflow"]


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    shard_rows: int = 32_768,
    block_rows: int = 8_192,
    id_col: str = "vec_id",
    vector_col: str = "vector",
) -> DataFrame:
    """Return the 1-based ``rank``, id and ``score`` of up to ``k`` top-scoring vectors for each ``query_id``.

    Both inputs have an integer id and an integer array of any length and magnitude. Ties go to the
    smaller id, and a query never matches its own id. Shorter vectors are zero-padded. Scores are exact,
    and an error is raised only if a returned score overflows 64 bits. Rows are skipped if the id, the
    vector or any component is null or non-finite. Duplicate vectors are ranked separately. Queries are
    deduplicated by id, keeping the smallest vector. Other columns are ignored and cannot cause name
    collisions. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    valid_vectors = materialize(select_valid_vectors(vectors, id_col, vector_col))
    unique_queries = materialize(
        select_valid_vectors(queries, id_col, vector_col)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    schema = ", ".join(f"{name} long" for name in _RESULT_COLUMNS)
    candidates = search_in_tiles(
        valid_vectors,
        unique_queries,
        partial(_search_shard, k=k),
        schema,
        shard_rows,
        block_rows,
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("overflow"), desc("score"), "id")
    )
    overflow_error = raise_error(
        format_string(
            "The score of query %d and vector %d exceeds 64 bits", "query_id", "id"
        )
    )
    score = when(col("overflow") == 0, col("score")).otherwise(overflow_error)
    top_matches = candidates.withColumn("rank", rank).filter(col("rank") <= k)
    return top_matches.select(
        "query_id", "rank", col("id").alias(id_col), score.alias("score")
    )


def max_score(
    postings: np.ndarray,
    weights: np.ndarray,
    bounds: np.ndarray,
    allowed: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of a query's top ``k`` ``allowed`` vectors. ``postings`` has one row per term."""
    terms = np.flatnonzero(weights)
    terms = terms[np.argsort(bounds[terms])]
    # cum_bounds[n] is the maximum total contribution of the first n terms.
    cum_bounds = np.cumsum(np.append(0, bounds[terms]))
    indices = np.empty(0, np.int64)
    scores = np.empty(0, postings.dtype)
    start, stop = 0, FIRST_STRETCH
    while start < len(allowed):
        # Later indices lose ties, so a candidate must strictly exceed the threshold.
        threshold = scores[-1] if len(scores) == k else -np.inf
        num_nonessential = np.count_nonzero(cum_bounds[1:] <= threshold)
        essential = terms[num_nonessential:]
        chunk = postings[:, start:stop]
        partial_scores = np.einsum("t,tv->v", weights[essential], chunk[essential])
        candidates = np.flatnonzero(
            allowed[start:stop]
            & (partial_scores + cum_bounds[num_nonessential] > threshold)
        )
        partial_scores = partial_scores[candidates]
        while num_nonessential and len(candidates):
            num_nonessential -= 1
            partial_scores += weights[terms[num_nonessential]] * chunk[
                terms[num_nonessential]
            ].take(candidates)
            competitive = np.flatnonzero(
                partial_scores + cum_bounds[num_nonessential] > threshold
            )
            candidates = candidates[competitive]
            partial_scores = partial_scores[competitive]
        indices = np.append(indices, candidates + start)
        scores = np.append(scores, partial_scores)
        top_idx = np.argsort(-scores, kind="stable")[:k]
        indices = indices[top_idx]
        scores = scores[top_idx]
        start, stop = stop, stop * GROWTH
    return indices, scores


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    results = [np.empty((len(_RESULT_COLUMNS), 0), np.int64)]
    for vectors, queries in iter_matrix_pairs(shard.sort_by("id"), block):
        ids = vectors.rows["id"].to_numpy()
        postings = np.ascontiguousarray(vectors.matrix.T)
        term_min = postings.min(axis=1, initial=0)
        term_max = postings.max(axis=1, initial=0)
        for query_id, weights in zip(queries.rows["id"].to_numpy(), queries.matrix):
            bounds = np.maximum(weights * term_min, weights * term_max)
            indices, scores = max_score(postings, weights, bounds, ids != query_id, k)
            clipped = scores.clip(INT64_INFO.min, INT64_INFO.max)
            results.append(
                np.array(
                    [
                        np.full(len(indices), query_id),
                        ids[indices],
                        clipped,
                        np.sign(scores - clipped),
                    ],
                    np.int64,
                )
            )
    return pa.table(list(np.concatenate(results, axis=1)), _RESULT_COLUMNS)
