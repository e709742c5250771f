"""A Bloom filter of bounded size, used to drop rows that cannot match before a join's shuffle.

The filter is a table of blocks of 64-bit words. A key's hash selects one word and three bits within it. The filter
is built with an aggregation and probed with a broadcast join, so rows are filtered map-side.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    expr,
    floor,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from millrace.functions.names import as_column

# This many keys per word gives a false positive rate of about 1 percent.
KEYS_PER_WORD = 4
# Maximum filter size in words (128 MB). At 500 million keys, the false positive rate is nearly 50 percent.
FILTER_WORDS = 1 << 24
_LEAST_WORDS, _BLOCK_WORDS = 1 << 16, 8

Key = Sequence[Column | str]


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of ``words`` 64-bit words, stored as its non-empty ``blocks``.

    Keys must be probed with the same data types they were inserted with. Nulls compare equal.
    """

    blocks: DataFrame
    words: int

    @classmethod
    def of(cls, df: DataFrame, key: Key) -> "BloomFilter":
        """Build a filter containing every row's key. Triggers a count to size the filter."""
        n_words = min(max(df.count() // KEYS_PER_WORD, _LEAST_WORDS), FILTER_WORDS)
        block, word, mask = _place(key, n_words)
        word_aggs = (
            bit_or(when(word == i, mask).otherwise(0)) for i in range(_BLOCK_WORDS)
        )
        return cls(
            df.groupBy(block.alias("_block")).agg(array(*word_aggs).alias("_bits")),
            n_words,
        )

    def possible(self, df: DataFrame, key: Key) -> DataFrame:
        """Return the rows whose key may be in the filter, including false positives."""
        return self._sifted(df, key, "left_semi")

    def impossible(self, df: DataFrame, key: Key) -> DataFrame:
        """Return the rows whose key is definitely not in the filter (the complement of ``possible``)."""
        return self._sifted(df, key, "left_anti")

    def _sifted(self, df: DataFrame, key: Key, how: str) -> DataFrame:
        (block, word, mask), blocks = _place(key, self.words), broadcast(self.blocks)
        return df.join(
            blocks,
            (blocks["_block"] == block)
            & (blocks["_bits"][word].bitwiseAND(mask) == mask),
            how,
        )


def _place(key: Key, n_words: int) -> tuple[Column, Column, Column]:
    """Return the key's block index, word index within that block, and bit mask."""
    key_hash = xxhash64(*map(as_column, key))
    one = expr("1L")
    bits = (
        call_function("shiftleft", one, shiftright(key_hash, shift).bitwiseAND(63))
        for shift in (40, 46, 52)
    )
    word = pmod(key_hash, lit(n_words))
    return (
        floor(word / _BLOCK_WORDS),
        word % _BLOCK_WORDS,
        reduce(lambda acc, bit: acc.bitwiseOR(bit), bits),
    )
