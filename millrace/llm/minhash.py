"""Near-duplicate detection steps that run on Arrow batches: MinHash signatures and exact Jaccard verification.

Signatures use circulant MinHash (Li and Li, "C-MinHash: improving minwise hashing with circulant
permutation", 2022). An initial permutation randomizes shingle positions. A second one, circularly shifted by one
position per coordinate, ranks them. All coordinates of a shingle are therefore a contiguous slice of one table.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from millrace.llm.words import Tokens, hashed_ngrams, rebatch_by_text_size
from millrace.operators.local_components import label_components

# Shingles per chunk, chosen so that the arrays fit in the CPU cache.
_CHUNK_SIZE = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. Two texts match if the Jaccard similarity of their word shingles reaches ``threshold``.

    Signatures have ``coordinates`` values from permutations of size ``universe``. Bands are as long as possible
    while keeping the false negative probability for a pair exactly at the threshold at most ``miss_chance``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 192
    miss_chance: float = 1e-6
    universe: int = 1 << 20
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a shingle must have a word"
            )
        if not self.band_length:
            raise ValueError(
                "So low a threshold needs more coordinates, or a larger chance of a miss"
            )

    @property
    def least(self) -> Fraction:
        """The threshold as an integer ratio, for exact comparisons."""
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def band_length(self) -> int:
        """The number of signature coordinates per LSH band."""
        lengths = range(1, self.coordinates + 1)
        false_negative_rates = {
            length: (1 - self.threshold**length) ** (self.coordinates // length)
            for length in lengths
        }
        return max(
            (
                length
                for length in lengths
                if false_negative_rates[length] <= self.miss_chance
            ),
            default=0,
        )


class CirculantMinHash:
    """C-MinHash hasher. Every task generates the same two permutations from a shared seed."""

    def __init__(self, config: SimilarityConfig):
        rng = np.random.default_rng(config.seed)
        self._scatter = rng.permutation(config.universe).astype(np.uint32)
        ranks = rng.permutation(config.universe).astype(np.uint32)
        wrapped_ranks = np.append(ranks, ranks[: config.coordinates - 1])
        self._shifts = np.lib.stride_tricks.sliding_window_view(
            wrapped_ranks, config.coordinates
        )
        shape = (config.coordinates // config.band_length, config.band_length)
        self._band_factors = rng.integers(2**64, size=shape, dtype=np.uint64)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature (the minimum rank per shift) of a non-empty set of shingle hashes."""
        positions = self._scatter[shingles % np.uint64(len(self._scatter))]
        chunk_minima = [
            self._shifts[positions[start : start + _CHUNK_SIZE]].min(axis=0)
            for start in range(0, len(positions), _CHUNK_SIZE)
        ]
        return np.minimum.reduce(chunk_minima)

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Hash each band of the set's signature to an LSH bucket."""
        bands = self.signature(shingles)[: self._band_factors.size].reshape(
            self._band_factors.shape
        )
        return (bands * self._band_factors).sum(axis=1).view(np.int64)


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text after ASCII lowercasing."""
    tokens = Tokens.of(pc.ascii_lower(texts))
    shingles, text_indices = hashed_ngrams(
        tokens.hashes(), tokens.text_of, shingle_size
    )
    hashes_per_text = map(
        np.sort,
        np.split(shingles, np.searchsorted(text_indices, np.arange(1, len(texts)))),
    )
    return [
        np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
        for hashes in hashes_per_text
    ]


def sign(
    batches: Iterator[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Replace the ``text`` column with the ``size``, ``digest`` and LSH ``buckets`` of its shingle set."""
    hasher = CirculantMinHash(config)
    for batch in rebatch_by_text_size(batches):
        sets = shingle_sets(batch["text"], config.shingle_words)
        buckets = [
            hasher.buckets(shingles) if len(shingles) else [] for shingles in sets
        ]
        yield (
            batch.drop_columns("text")
            .append_column("size", pa.array(map(len, sets), pa.int64()))
            .append_column("digest", pa.array(map(xxh3_128_digest, sets), pa.binary()))
            .append_column("buckets", pa.array(buckets, pa.list_(pa.int64())))
        )


def to_shingle_sets(
    batches: Iterator[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Replace the ``text`` column with a ``shingles`` column of distinct shingle hashes."""
    for batch in rebatch_by_text_size(batches):
        sets = [
            shingles.view(np.int64)
            for shingles in shingle_sets(batch["text"], config.shingle_words)
        ]
        yield batch.drop_columns("text").append_column(
            "shingles", pa.array(sets, pa.list_(pa.int64()))
        )


def find_spanning_edges(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Compare a bounded number of texts by exact Jaccard similarity and return a spanning forest of the matches."""
    shingle_size = config.shingle_words
    threshold = config.least
    sets = [
        shingles
        for batch in rebatch_by_text_size(tile.to_batches())
        for shingles in shingle_sets(batch["text"], shingle_size)
    ]
    sizes = np.array([len(shingles) for shingles in sets])
    intersection_sizes = _intersection_sizes(
        np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), len(sets)
    )
    union_sizes = sizes[:, None] + sizes - intersection_sizes
    left, right = np.nonzero(
        np.triu(
            threshold.denominator * intersection_sizes
            >= threshold.numerator * union_sizes,
            1,
        )
    )
    nodes, node_indices = np.unique(tile["node"].to_numpy(), return_inverse=True)
    roots = nodes[label_components(len(nodes), node_indices[left], node_indices[right])]
    return pa.table({"a": nodes[roots != nodes], "b": roots[roots != nodes]})


def _intersection_sizes(
    shingles: np.ndarray, set_indices: np.ndarray, n_sets: int
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying a binary incidence matrix by its transpose.

    Only shared shingles get a column, so only the off-diagonal entries are valid.
    """
    order = np.argsort(shingles)
    is_duplicate = np.diff(shingles[order]) == 0
    is_shared = np.append(is_duplicate, False) | np.append(False, is_duplicate)
    set_indices = set_indices[order[is_shared]]
    col_indices = np.cumsum(np.append(True, ~is_duplicate)[is_shared]) - 1
    sizes = np.zeros((n_sets, n_sets))
    for start in range(0, col_indices.max(initial=-1) + 1, _CHUNK_SIZE):
        chunk = slice(*np.searchsorted(col_indices, [start, start + _CHUNK_SIZE]))
        incidence = np.zeros((n_sets, _CHUNK_SIZE), np.float32)
        incidence[set_indices[chunk], col_indices[chunk] - start] = 1
        sizes += incidence @ incidence.T
    return sizes.astype(np.int64)
