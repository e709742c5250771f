"""Compute exact token counts per document without materializing each document's token ids.

1. Deduplicate the pre-tokens of the corpus and tokenize each one once.
2. Count the frequency of each pre-token in each document.
3. Join the two and sum frequency times token count per document.

A few pre-tokens make up most of any corpus and would be hot keys in the join. They are broadcast in a
lookup table of bounded size and joined map-side, so only the rare pre-tokens are shuffled.
"""

import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    inline,
    length,
    log2,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from millrace.functions.names import as_column
from millrace.llm.pretokens import TOKENIZERS_BY_SUFFIX, PreTokenizer
from millrace.llm.words import rebatch_by_text_size
from millrace.operators.skew import salted_join
from millrace.storage.scratch import materialize

DEFAULT_TOKENIZER = "piece_bpe_32k.model"
# Broadcast table limits: maximum number of pre-tokens and maximum bytes per pre-token.
COMMON_PRETOKENS, COMMON_BYTES = 1 << 18, 32
# Larger batches deduplicate more pre-tokens but use more memory.
SLICE_BYTES = 1 << 21

Batches = Iterator[pa.RecordBatch]


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, UTF-8 text size (``n_bytes``) and token count (``n_tokens``).

    The tokenizer is a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file, by default ``DEFAULT_TOKENIZER``
    in ``$TOKENIZER_DIR``. Only the driver needs access to it. Counts match the tokenizer's library, without
    BOS/EOS tokens, truncation or padding. Special tokens in the text follow that library's default handling.

    Null text is treated as empty, with zero bytes and tokens. A very long text is processed whole by a single task.
    Each row is counted separately, even if its id is null or duplicated. Other columns are ignored
    regardless of their names, and empty input produces empty output.
    """
    path = Path(
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    if path.suffix not in TOKENIZERS_BY_SUFFIX:
        raise ValueError(
            f"A tokenizer's file must end in one of {list(TOKENIZERS_BY_SUFFIX)}, unlike {path.name}"
        )
    sc = docs.sparkSession.sparkContext
    tokenizer_factory = TOKENIZERS_BY_SUFFIX[path.suffix]
    model_broadcast = sc.broadcast(path.read_bytes())

    def load() -> PreTokenizer:
        return tokenizer_factory(model_broadcast.value)

    # Fail fast on the driver if the tokenizer is unusable, rather than in every task.
    load()
    texts = docs.select(
        as_column(id_col).alias("id"),
        as_column(text_col).cast("string").cast("binary").alias("text"),
    )
    common_df, rare_df = _split_by_frequency(
        _build_vocabulary(texts.select("text"), load)
    )
    join_common = partial(
        _join_common, load, sc.broadcast(common_df.toArrow().combine_chunks())
    )
    schema = f"id {texts.dtypes[0][1]}, n_bytes long, counted long, rest array<struct<pretoken: binary, times: int>>"
    partial_df = materialize(
        texts.mapInArrow(join_common, schema).withColumn(
            "row", monotonically_increasing_id()
        )
    )

    rare_matches_df = salted_join(
        partial_df.select("row", inline("rest")), rare_df, ["pretoken"]
    )
    rare_counts_df = rare_matches_df.groupBy("row").agg(
        expr("sum(times * pieces) AS remainder")
    )
    n_tokens = (col("counted") + zeroifnull("remainder")).alias("n_tokens")
    return partial_df.join(rare_counts_df, "row", "left").select(
        col("id").alias(id_col), "n_bytes", n_tokens
    )


def _build_vocabulary(texts: DataFrame, load: Callable[[], PreTokenizer]) -> DataFrame:
    """Return each distinct ``pretoken`` with its corpus frequency (``times``) and token count (``pieces``)."""

    def count_pretokens(batches: Batches) -> Batches:
        tokenizer = load()
        for batch in rebatch_by_text_size(batches, size=SLICE_BYTES):
            pretokens, freqs = (
                tokenizer.split(batch["text"].fill_null(b"").to_pylist())[0]
                .value_counts()
                .flatten()
            )
            yield pa.record_batch(
                {"pretoken": pretokens.cast(pa.binary()), "times": freqs}
            )

    def tokenize(batches: Batches) -> Batches:
        tokenizer = load()
        for batch in rebatch_by_text_size(batches, "pretoken"):
            yield batch.append_column(
                "pieces",
                pa.array(tokenizer.count(batch["pretoken"].to_pylist()), pa.int64()),
            )

    schema = "pretoken binary, times long"
    frequencies_df = (
        texts.mapInArrow(count_pretokens, schema)
        .groupBy("pretoken")
        .agg(F.sum("times").alias("times"))
    )
    return materialize(frequencies_df.mapInArrow(tokenize, f"{schema}, pieces long"))


def _split_by_frequency(vocabulary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the vocabulary into the most frequent short pre-tokens (at most ``COMMON_PRETOKENS``) and the rest."""
    bucket = when(
        length("pretoken") <= COMMON_BYTES, floor(4 * log2("times"))
    ).otherwise(-1)
    # There are only four buckets per bit of the count, so the histogram is safe to collect.
    histogram = sorted(
        vocabulary.filter(bucket >= 0).groupBy(bucket).count().collect(), reverse=True
    )
    cumulative = accumulate(count for _, count in histogram)
    cutoff = min(
        (
            key
            for (key, _), total in zip(histogram, cumulative)
            if total <= COMMON_PRETOKENS
        ),
        default=4 * 64,
    )
    return tuple(
        vocabulary.filter(condition).drop("times")
        for condition in (bucket >= cutoff, bucket < cutoff)
    )


def _join_common(
    load: Callable[[], PreTokenizer], common: Broadcast, batches: Batches
) -> Batches:
    """Yield each text's token count from common pre-tokens (``counted``) and rare pre-token frequencies (``rest``)."""
    tokenizer = load()
    common_keys = common.value["pretoken"].cast(pa.large_binary())
    common_counts = common.value["pieces"].to_numpy()
    for batch in rebatch_by_text_size(batches, size=SLICE_BYTES):
        texts = batch["text"].fill_null(b"")
        pretokens, pretokens_per_text = tokenizer.split(texts.to_pylist())
        encoded = pretokens.dictionary_encode()
        parent_indices = np.repeat(np.arange(len(texts)), pretokens_per_text)
        packed_keys, freqs = np.unique(
            parent_indices << 32 | encoded.indices.to_numpy(), return_counts=True
        )
        text_idx = packed_keys >> 32
        code = packed_keys & 0xFFFFFFFF

        # The extra last slot absorbs writes for common pre-tokens that are absent from this batch.
        n_tokens = np.full(len(encoded.dictionary) + 1, -1)
        n_tokens[
            pc.index_in(common_keys, encoded.dictionary).fill_null(-1).to_numpy()
        ] = common_counts
        is_rare = n_tokens[code] < 0
        subtotals = np.bincount(
            text_idx, np.where(is_rare, 0, freqs * n_tokens[code]), len(texts)
        ).astype(np.int64)
        rare = {
            "pretoken": encoded.dictionary.take(code[is_rare]).cast(pa.binary()),
            "times": np.int32(freqs[is_rare]),
        }
        offsets = np.int32(text_idx[is_rare].searchsorted(np.arange(len(texts) + 1)))
        rare_per_text = pa.ListArray.from_arrays(
            offsets, pa.record_batch(rare).to_struct_array()
        )
        n_bytes = pc.binary_length(texts).cast(pa.int64())
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_bytes": n_bytes,
                "counted": subtotals,
                "rest": rare_per_text,
            }
        )
