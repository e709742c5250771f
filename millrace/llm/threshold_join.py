"""Find the pairs in a tile whose inner product lies between two thresholds, using L2AP pruning bounds
(Anastasiu and Karypis, "L2AP: fast cosine similarity search with prefix L-2 norm bounds", 2014).

By the Cauchy-Schwarz inequality, a subset of dimensions contributes at most the product of the two vectors'
norms over that subset. The index therefore omits each vector's longest suffix that cannot reach a threshold
on its own. Scores are accumulated over the postings, and a pair is pruned as soon as its suffix norms show
that the final score cannot fall between its thresholds.

Bounds are computed in floating point with a tolerance for rounding error. The returned scores are exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Dimensions are split into this many segments, the unit for omitting suffixes and checking bounds.
NUM_SEGMENTS = 8
# Postings are read for this many vectors at a time.
VECTORS_PER_RUN = 1024
ROUNDING_TOLERANCE = 1e-9
# Sums of integer products below this limit are exact in floating point.
EXACT_FLOAT_LIMIT = 2.0**52

Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Normed:
    """Integer vectors (``whole``), their segmented float ``values``, and each segment's suffix norm (``remains``)."""

    whole: np.ndarray
    values: np.ndarray
    remains: np.ndarray

    @classmethod
    def pair(
        cls, vectors: np.ndarray, queries: np.ndarray
    ) -> tuple["Normed", "Normed"]:
        """Prepare both sides of a join. Low-magnitude dimensions are sorted last so longer suffixes can be omitted."""
        dim_order = np.argsort(
            -np.abs(vectors).sum(axis=0).astype(float), kind="stable"
        )
        return cls._of(vectors, dim_order), cls._of(queries, dim_order)

    @classmethod
    def _of(cls, matrix: np.ndarray, dim_order: np.ndarray) -> "Normed":
        values = np.zeros(
            (len(matrix), NUM_SEGMENTS, -(-len(dim_order) // NUM_SEGMENTS))
        )
        values.reshape(len(matrix), -1)[:, : len(dim_order)] = matrix[:, dim_order]
        squared_norms = np.pad(
            np.einsum("vsd,vsd->vs", values, values), [(0, 0), (0, 1)]
        )
        return cls(
            matrix, values, np.sqrt(np.cumsum(squared_norms[:, ::-1], axis=1)[:, ::-1])
        )

    @property
    def norms(self) -> np.ndarray:
        """The L2 norm of each vector."""
        return self.remains[:, 0]

    def __getitem__(self, rows: np.ndarray) -> "Normed":
        return Normed(self.whole[rows], self.values[rows], self.remains[rows])


class SuffixNormIndex:
    """Inverted index by dimension, for queries whose lower threshold is at least ``min_ratio`` times their norm.

    Vectors that omit the same suffix are grouped into runs. Each run stores its postings as a dense matrix with
    one row per indexed dimension, so scores are accumulated with a matrix multiplication.
    """

    def __init__(self, vectors: Normed, min_ratio: float):
        self.vectors = vectors
        prefix_lens = NUM_SEGMENTS - (
            vectors.remains[:, :-1] * (1 + ROUNDING_TOLERANCE) < min_ratio
        ).sum(axis=1)
        self.runs: list[tuple[int, np.ndarray, np.ndarray]] = []
        for prefix_len in np.unique(prefix_lens[prefix_lens > 0]):
            group = np.flatnonzero(prefix_lens == prefix_len)
            for rows in np.split(
                group, range(VECTORS_PER_RUN, len(group), VECTORS_PER_RUN)
            ):
                self.runs.append(
                    (
                        prefix_len,
                        rows,
                        vectors.values[rows, :prefix_len].reshape(len(rows), -1).T,
                    )
                )

    def join(
        self, queries: Normed, low: np.ndarray, high: np.ndarray
    ) -> Iterator[Pairs]:
        """Yield bounded batches of (query index, vector index, score) for all pairs scoring in ``[low, high]``.

        A few pairs outside that range may also be included.
        """
        for prefix_len, rows, postings in self.runs:
            vectors = self.vectors[rows]
            tolerance = ROUNDING_TOLERANCE * queries.norms * vectors.norms.max()
            min_score = low - tolerance
            max_score = high + tolerance
            scores = queries.values[:, :prefix_len].reshape(len(low), -1) @ postings
            suffix_bound = np.outer(
                queries.remains[:, prefix_len], vectors.remains[:, prefix_len]
            )
            q_idx, v_idx = np.nonzero(~(scores + suffix_bound < min_score[:, None]))
            scores = scores[q_idx, v_idx]
            for segment in range(prefix_len, NUM_SEGMENTS + 1):
                suffix_bound = (
                    queries.remains[q_idx, segment] * vectors.remains[v_idx, segment]
                )
                keep_mask = ~(
                    (scores + suffix_bound < min_score[q_idx])
                    | (scores - suffix_bound > max_score[q_idx])
                )
                q_idx, v_idx, scores = (
                    q_idx[keep_mask],
                    v_idx[keep_mask],
                    scores[keep_mask],
                )
                if segment < NUM_SEGMENTS:
                    scores += np.einsum(
                        "pd,pd->p",
                        queries.values[q_idx, segment],
                        vectors.values[v_idx, segment],
                    )
            if queries.norms.max() * vectors.norms.max() < EXACT_FLOAT_LIMIT:
                yield q_idx, rows[v_idx], scores.astype(np.int64)
            else:
                exact_scores = [
                    int(queries.whole[i] @ vectors.whole[j])
                    for i, j in zip(q_idx, v_idx)
                ]
                yield q_idx, rows[v_idx], np.array(exact_scores, object)
