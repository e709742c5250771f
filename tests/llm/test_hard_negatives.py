"""Test hard negative mining and its underlying threshold join against brute-force pairwise scoring."""

from operator import mul

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from millrace.llm.hard_negatives import mine_hard_negatives
from millrace.llm.threshold_join import Normed, SuffixNormIndex
from millrace.llm.vectors import quantize
from tests.comparing import assert_rows

VECTOR_SCHEMA = "vec_id bigint, label string, vector array<bigint>"


def reference_hard_negatives(
    rows: list[tuple],
    anchors: list[tuple],
    count: int = 5,
    low: int = 80,
    high: int = 100,
):
    for anchor_id, anchor_label, query in anchors:
        ranked = sorted(
            (-sum(map(mul, query, vector)), vec_id, label == anchor_label)
            for vec_id, label, vector in rows
            if vec_id != anchor_id
        )
        for pos_score, pos_id in [
            (-score, vec_id) for score, vec_id, is_positive in ranked if is_positive
        ][:count]:
            negatives = [
                (-score, vec_id)
                for score, vec_id, is_positive in ranked
                if not is_positive
            ]
            hard_negatives = [
                (score, vec_id)
                for score, vec_id in negatives
                if low * pos_score <= 100 * score <= high * pos_score
            ]
            for rank, (score, vec_id) in enumerate(hard_negatives[:count], 1):
                yield anchor_id, pos_id, rank, vec_id, pos_score, score


@pytest.mark.parametrize(
    ("filled", "share"), [(1.0, 0.0), (1.0, 0.4), (1.0, 0.7), (0.2, 0.5)]
)
def test_index_prunes_dimensions_without_false_negatives(filled, share):
    rng = np.random.default_rng(0)
    matrix = rng.integers(-30, 60, (3000, 21)) * (rng.random((3000, 21)) < filled)
    vectors, queries = Normed.pair(matrix, matrix[:40])
    norm_threshold = share * np.median(vectors.norms)
    low = np.ceil(norm_threshold * queries.norms)
    high = np.ceil(0.9 * queries.norms**2)
    index = SuffixNormIndex(vectors, norm_threshold)
    scores = matrix[:40] @ matrix.T
    actual = {pair for batch in index.join(queries, low, high) for pair in zip(*batch)}
    expected = np.argwhere((low[:, None] <= scores) & (scores <= high[:, None]))
    assert len(expected) > 100 and actual == {
        (query, vector, scores[query, vector]) for query, vector in expected
    }
    assert (sum(postings.size for *_, postings in index.runs) < 0.9 * matrix.size) == (
        share > 0
    )


@pytest.mark.parametrize(("spread", "low", "high"), [(2, 80, 100), (40, 50, 95)])
def test_merged_shards_and_blocks_match_reference(table, spread, low, high):
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread + 1, (600, 10))
    vectors[1::3] = vectors[1]
    labels = rng.choice(list("abcdef"), 600, p=[0.5, 0.3, 0.16, 0.02, 0.01, 0.01])
    rows = list(zip(range(600), labels.tolist(), vectors.tolist()))
    anchors = [row for row in rows if row[0] % 25 == 0 or row[1] > "d"]
    options = {
        "shard_rows": 100,
        "block_rows": 16,
        "low_percent": low,
        "high_percent": high,
    }
    expected = list(reference_hard_negatives(rows, anchors, 5, low, high))
    assert len(expected) > 300
    assert_rows(
        mine_hard_negatives(
            table(VECTOR_SCHEMA, *rows), table(VECTOR_SCHEMA, *anchors), **options
        ),
        expected,
    )


def test_handles_score_bounds_zero_scores_long_vectors_and_overflow(table):
    large = 2**40
    rows = [
        *[(0, "a", [1]), (1, "a", [100]), (2, "a", [0]), (3, "a", [-100])],
        *[
            (10 + index, "b", [score])
            for index, score in enumerate((101, 100, 100, 80, 79, 0, -90, -100))
        ],
        *[
            (20, "b", []),
            (21, "b", [90] + [1] * 200_000),
            (30, "c", [0]),
            (31, "c", [5]),
        ],
        *[
            (40, "d", [0, large, large]),
            (41, "d", [0, large + 9, -large]),
            (42, "b", [0, large + 8, -large]),
        ],
        (43, "b", [0, large, large]),
    ]
    anchors = [row for row in rows if row[0] in (0, 30, 40)]
    expected = list(reference_hard_negatives(rows, anchors))
    assert {
        (0, 1, 4, 13, 100, 80),
        (0, 2, 1, 15, 0, 0),
        (40, 41, 1, 42, 9 * large, 8 * large),
    } < set(expected)
    assert_rows(
        mine_hard_negatives(
            table(VECTOR_SCHEMA, *rows), table(VECTOR_SCHEMA, *anchors)
        ),
        expected,
    )
    overflow_df = table(VECTOR_SCHEMA, (0, "a", [large]), (1, "a", [large]))
    with pytest.raises(PySparkException, match="anchor 0 and row 1 exceeds 64 bits"):
        mine_hard_negatives(overflow_df, overflow_df.filter("vec_id = 0")).collect()


def test_handles_edge_case_rows_and_empty_inputs(table):
    invalid_rows = [
        (5, 2, None),
        (6, 2, [1.0, None]),
        (7, 2, [float("nan")]),
        (8, None, [1.0]),
        (None, 2, [1.0]),
    ]
    rows = [*[(0, 1, [1.0]), (1, 1, [1.0]), (2, 2, [0.9])] * 2, *invalid_rows]
    rows = table("vec_id bigint, label int, raw array<float>", *rows).withColumn(
        "vector", quantize(col("raw"))
    )
    rows = rows.withColumns(
        dict.fromkeys(["id", "score", "windows", "rank", "shard"], lit("x"))
    )
    result_df = mine_hard_negatives(rows, rows.filter("vec_id NOT IN (1, 2)"))
    assert_rows(
        result_df, [(0, 1, rank, 2, 256 * 256, 256 * 230) for rank in (1, 2)] * 2
    )
    assert (
        mine_hard_negatives(rows.limit(0), rows).isEmpty()
        and mine_hard_negatives(rows, rows.limit(0)).isEmpty()
    )
