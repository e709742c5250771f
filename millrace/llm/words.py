"""Vectorized word tokenization and n-gram hashing for Arrow batches of text."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Intermediate arrays are many times larger than the input text, so this limit bounds task memory.
SLICE_BYTES = 1 << 19
_SHORT_BYTES = 24
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield all rows in batches of about ``size`` bytes of text. An oversized text is never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(sizes) - sizes) // size
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(sizes)]
        ):
            yield batch.slice(start, stop - start)


@dataclass(frozen=True)
class Tokens:
    """Tokens split on ASCII whitespace, with their byte offsets into the UTF-8 ``data`` and source text indices."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text_of: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize the texts, treating nulls as empty strings."""
        encoded = (
            texts.fill_null("").cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        )
        data = np.frombuffer(b" ".join([b"", *encoded, b" " * _SHORT_BYTES]), np.uint8)
        start, end = runs(
            (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        )
        token_offsets = np.searchsorted(
            start, np.cumsum([1, *(len(text) + 1 for text in encoded)])
        )
        return cls(
            data, start, end, np.repeat(np.arange(len(texts)), np.diff(token_offsets))
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token. Hashing of short tokens is vectorized, eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        length = self.end - self.start
        hashes = mix64(length.astype(np.uint64))
        for pos in range(0, _SHORT_BYTES, 8):
            hashes = mix64(
                hashes
                + (
                    uint64_view[self.start + pos]
                    & _LOW_BYTE_MASKS.take(length - pos, mode="clip")
                )
            )
        for token_idx in np.flatnonzero(length > _SHORT_BYTES):
            hashes[token_idx] = xxh3_64_intdigest(
                self.data[self.start[token_idx] : self.end[token_idx]]
            )
        return hashes


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of True values. The mask must begin and end with False."""
    boundaries = np.flatnonzero(mask[1:] != mask[:-1])
    return boundaries[::2] + 1, boundaries[1::2] + 1


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers."""
    values = (values ^ values >> np.uint64(32)) * _HASH_MULTIPLIER
    return values ^ values >> np.uint64(29)


def hashed_ngrams(
    word_hashes: np.ndarray, text_idx: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each n-gram of ``width`` words. A shorter non-empty text forms one n-gram."""
    ngram_hashes = word_hashes.copy()
    is_complete = np.ones(len(word_hashes), bool)
    for offset in range(1, width):
        is_complete[-offset:] = False
        is_complete[:-offset] = text_idx[offset:] == text_idx[:-offset]
        ngram_hashes = mix64(ngram_hashes)
        ngram_hashes[:-offset] += word_hashes[offset:] * is_complete[:-offset]
    keep_mask = is_complete | (np.diff(text_idx, prepend=-1) > 0)
    return ngram_hashes[keep_mask], text_idx[keep_mask]
