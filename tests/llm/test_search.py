"""Test MaxScore search against brute-force scoring."""

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from millrace.llm.search import max_score, top_k
from millrace.llm.vectors import quantize
from tests.comparing import assert_rows


@pytest.mark.parametrize(
    ("low", "high", "filled"),
    [(-1, 2, 1.0), (-99, 99, 1.0), (0, 50, 0.1), (-9, 0, 1.0)],
)
def test_pruning_keeps_top_scores_and_breaks_ties_by_index(low, high, filled):
    random = np.random.default_rng(0)
    postings = random.integers(low, high, (12, 3000)) * (
        random.random((12, 3000)) < filled
    )
    for weights in (
        *random.integers(-9, 10, (30, 12)),
        *random.integers(0, 4, (30, 12)),
        np.zeros(12, int),
    ):
        allowed, scores = random.random(3000) < 0.9, weights @ postings
        top_indices = [
            index for index in np.argsort(-scores, kind="stable") if allowed[index]
        ][:5]
        upper_bounds = (weights[:, None] * postings).max(axis=1, initial=0)
        actual = max_score(postings, weights, upper_bounds, allowed, 5)
        assert [values.tolist() for values in actual] == [
            top_indices,
            scores[top_indices].tolist(),
        ]


def test_top_k_is_exact_across_shards_and_blocks(table):
    values = np.random.default_rng(1).integers(-2, 3, (120, 4))
    vectors = table("vec_id int, vector array<int>", *enumerate(values.tolist()))
    expected = []
    for query_id in range(0, 120, 10):
        ranked = sorted(
            (-int(values[query_id] @ values[vec_id]), vec_id)
            for vec_id in range(120)
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:5], 1)
        ]
    assert_rows(
        top_k(vectors, vectors.filter("vec_id % 10 = 0"), shard_rows=20, block_rows=5),
        expected,
    )


def test_edge_case_vectors_and_empty_input(table):
    invalid = [
        (5, None),
        (6, [1.0, None]),
        (7, [float("nan")]),
        (8, [float("-inf")]),
        (None, [1.0]),
    ]
    rows = [
        (0, [1.0, -0.001]),
        (0, [1.0, -0.001]),
        (1, [2.0**20, 1.0]),
        (2, [-1.0]),
        (2, [-1.0]),
        (3, []),
        *invalid,
    ]
    vectors = table("vec_id bigint, raw array<float>", *rows)
    vectors = vectors.withColumns(
        {"vector": quantize(col("raw")), "id": lit("x"), "score": lit("x")}
    )
    expected = [
        (0, 1, 1, 2**36 - 256),
        (0, 2, 3, 0),
        (0, 3, 2, -(2**16)),
        (0, 4, 2, -(2**16)),
    ]
    assert_rows(top_k(vectors, vectors.filter("vec_id NOT IN (1, 2, 3)")), expected)
    assert (
        top_k(vectors.limit(0), vectors).isEmpty()
        and top_k(vectors, vectors.limit(0)).isEmpty()
    )


def test_large_components_are_scored_exactly(table):
    rows = [
        (0, [1.0, 0.0]),
        (1, [1e7, 0.0]),
        (2, [0.5, 0.0]),
        (3, [2.0**100, -(2.0**100)]),
        (50, [0.0, 1e7]),
    ]
    vectors = table("vec_id bigint, raw array<float>", *rows, (100, [1.0, 1.0]))
    vectors = vectors.withColumn("vector", quantize(col("raw")))
    score = 256 * 256 * 10**7
    expected = [
        (50, 1, 100, score),
        (50, 2, 0, 0),
        (50, 3, 1, 0),
        (100, 1, 1, score),
        (100, 2, 50, score),
    ]
    assert_rows(
        top_k(vectors, vectors.filter("vec_id >= 50"), k=3),
        [*expected, (100, 3, 0, 2**16)],
    )
    with pytest.raises(PySparkException, match="query 0 and vector 3 exceeds 64 bits"):
        top_k(vectors, vectors.filter("vec_id = 0")).collect()


def test_vectors_are_not_padded_to_longest_vector(spark):
    vector_expr = "IF(id = 7, array_repeat(1L, 3000000), array(id % 100, 1L)) AS vector"
    vectors = spark.range(20_000).selectExpr("id AS vec_id", vector_expr)
    expected = [(0, 1, 1, 1), (0, 2, 2, 1), (1, 1, 99, 100), (1, 2, 199, 100)]
    assert_rows(top_k(vectors, vectors.filter("vec_id < 2"), k=2), expected)
