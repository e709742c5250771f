"""Select documents similar to a target set using importance resampling (Xie, Santurkar, Ma and Liang,
"Data selection for language models via importance resampling", 2023).

Two generative bag-of-hashed-n-grams models are fitted: one on the target texts and one on the full raw
corpus. The features are word unigrams, word bigrams and word-shape bigrams, which remain informative
for rare words. A document's importance weight is the ratio of its probabilities under the two models.
Adding Gumbel noise to the log weights and taking the top k gives a weighted sample without replacement.

Counting, scoring and filtering run within each partition, so no text is shuffled. Only the
fixed-size models are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import inf
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, log, struct

from millrace.functions.names import as_column
from millrace.llm.rows import row_key, rows_with, deterministic_uniform
from millrace.llm.words import Tokens, hashed_ngrams, rebatch_by_text_size
from millrace.operators.ordering import running_total
from millrace.operators.skew import salted_join
from millrace.storage.scratch import materialize

# Sentinel for a word that repeats the previous one, which a hashed-word model could not otherwise detect.
_REPEAT_HASH = np.uint64(0x5DEECE66D1234567)
# A word's shape is its first and last byte, with digits, uppercase letters and other letters each mapped to one class.
_BYTE_SHAPES = np.arange(256, dtype=np.uint64)
_BYTE_SHAPES[[*digits.encode()]] = ord("0")
_BYTE_SHAPES[[*ascii_uppercase.encode()]] = ord("A")
_BYTE_SHAPES[[*ascii_lowercase.encode(), *range(128, 256)]] = ord("a")


@dataclass(frozen=True)
class ResamplingConfig:
    """Importance resampling settings. ``buckets`` is the number of n-gram hash buckets and ``seed`` seeds the noise.

    ``smoothing`` is added to both a bucket's observed target count and its expected count under the corpus
    distribution, which dampens sparse buckets. If more than ``max_examples`` ids are labelled as good,
    the target is downsampled by hash to approximately that many.
    """

    buckets: int = 1 << 16
    smoothing: float = 30.0
    max_examples: int = 500_000
    seed: int = 0

    def __post_init__(self):
        if min(self.buckets, self.smoothing, self.max_examples) <= 0:
            raise ValueError("Buckets, smoothing and examples must be positive")


def importance_sample(
    docs: DataFrame,
    target: DataFrame,
    share: float,
    config: ResamplingConfig = ResamplingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``log_weight``, ``sampling_key`` and ``keep`` flag.

    ``share`` is the fraction to keep of the rows that contain words. Rows tied at the cutoff, such as
    duplicates, are all kept.

    Texts that are null or have no words get null scores and are never kept. Long texts are scored in full.
    Null ids are allowed. An empty target gives equal weights. Results are deterministic. Other columns
    are ignored and cannot cause name collisions. Empty input returns an empty result.
    """
    if not 0 <= share <= 1:
        raise ValueError("The share must be from 0 to 1")
    scores, _ = _score_documents(docs, target, config, id_col, text_col)
    return _with_keep_flag(scores, _find_top_k_threshold(scores, share), id_col)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    config: ResamplingConfig = ResamplingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score documents as in ``importance_sample``, targeting those with ``quality`` 1 in ``labels``.

    The top k sampling keys are kept, where k maximizes label accuracy and ties go to the largest k.
    The class balance of the labels therefore need not match the corpus. An id with multiple labels takes
    the minimum. Labels that are null or match no text with words are ignored. With no negative labels,
    all texts with words are kept; with only negative labels, none are.
    """
    scores, _, threshold = _fit_classifier(docs, labels, config, id_col, text_col)
    return _with_keep_flag(scores, threshold, id_col)


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    config: ResamplingConfig = ResamplingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Filter to the rows that ``classify_quality`` keeps, preserving all columns and duplicates."""
    _, sampling_key, threshold = _fit_classifier(docs, labels, config, id_col, text_col)
    # Recompute the scores, because joining to the decisions would shuffle the text.
    return docs.filter(sampling_key >= threshold)


def _fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    config: ResamplingConfig,
    id_col: str,
    text_col: str,
) -> tuple[DataFrame, Column, float]:
    """Return the ``_score_documents`` result with the good documents as the target, plus the keep threshold."""
    doc_id = as_column(id_col)
    doc_labels = materialize(
        labels.groupBy(doc_id.alias("id"))
        .agg((F.min("quality") == 1).alias("is_good"))
        .dropna()
    )
    good_ids = doc_labels.filter("is_good").select("id")
    sampled_ids = good_ids.filter(
        deterministic_uniform(col("id"), config.seed) * good_ids.count()
        < config.max_examples
    )
    target = rows_with(docs.select(doc_id, as_column(text_col)), doc_id, sampled_ids)
    scores, sampling_key = _score_documents(docs, target, config, id_col, text_col)
    return scores, sampling_key, _find_best_threshold(scores, doc_labels)


def _score_documents(
    docs: DataFrame,
    target: DataFrame,
    config: ResamplingConfig,
    id_col: str,
    text_col: str,
) -> tuple[DataFrame, Column]:
    """Return materialized ``id``, ``log_weight`` and ``sampling_key`` rows, plus the key expression over ``docs``."""
    text = as_column(text_col)
    raw_counts, target_counts = (
        _count_ngrams(df.select(text.alias("text")), config.buckets)
        for df in (docs, target)
    )
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    weight = _log_weight(
        text,
        np.log(target_counts + config.smoothing)
        - np.log(expected_counts + config.smoothing),
    )
    key = weight - log(
        -log(deterministic_uniform(row_key(id_col, text_col), config.seed))
    )
    return (
        materialize(
            docs.select(as_column(id_col), weight, key).toDF(
                "id", "log_weight", "sampling_key"
            )
        ),
        key,
    )


def _with_keep_flag(scores: DataFrame, threshold: float, id_col: str) -> DataFrame:
    keep = coalesce(col("sampling_key") >= threshold, lit(False))
    return scores.select(
        col("id").alias(id_col), "log_weight", "sampling_key", keep.alias("keep")
    )


def _find_best_threshold(scores: DataFrame, doc_labels: DataFrame) -> float:
    """Find the threshold that maximizes good minus bad labels above it, midway between two labelled documents."""
    labelled = salted_join(scores.dropna(), doc_labels, ["id"])
    votes = materialize(
        labelled.selectExpr(
            "-sampling_key AS negated", "IF(is_good, 1, -1) AS vote"
        ).distinct()
    )
    (best,) = (
        running_total(votes, [], ["negated"], lead=col("vote"))
        .agg(F.max(struct("lead", "negated")))
        .first()
    )
    if best is None:
        return -inf
    if best.lead < 0:
        return inf
    (next_negated,) = (
        votes.filter(col("negated") > best.negated).agg(F.min("negated")).first()
    )
    return -inf if next_negated is None else -(best.negated + next_negated) / 2


def _find_top_k_threshold(scores: DataFrame, share: float) -> float:
    """Find the k-th highest sampling key. Avoids a single-partition sort because k grows with the corpus."""
    keys = scores.select((-col("sampling_key")).alias("negated")).dropna()
    ranked = running_total(keys, [], ["negated"], rank=lit(1))
    cutoff_rows = ranked.filter(col("rank") == round(share * keys.count())).collect()
    return -cutoff_rows[0].negated if cutoff_rows else inf


def _count_ngrams(texts: DataFrame, num_buckets: int) -> np.ndarray:
    partials = texts.mapInArrow(
        lambda batches: _count_partition_ngrams(batches, num_buckets),
        "bucket long, ngrams long",
    )
    totals = partials.groupBy("bucket").agg(F.sum("ngrams").alias("ngrams")).toArrow()
    counts = np.zeros(num_buckets)
    counts[totals["bucket"].to_numpy()] = totals["ngrams"].to_numpy()
    return counts


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch], num_buckets: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(num_buckets, np.int64)
    for batch in rebatch_by_text_size(batches):
        counts += np.bincount(
            _extract_features(batch["text"], num_buckets)[0], minlength=num_buckets
        )
    nonempty_buckets = np.flatnonzero(counts)
    yield pa.record_batch(
        {"bucket": nonempty_buckets, "ngrams": counts[nonempty_buckets]}
    )


def _log_weight(text: Column, log_ratios: np.ndarray) -> Column:
    @arrow_udf("double")
    def compute_log_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rebatch_by_text_size(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            bucket_idx, text_idx = _extract_features(batch["text"], len(log_ratios))
            weights = np.bincount(
                text_idx, log_ratios[bucket_idx], minlength=len(batch)
            )
            yield pa.array(
                weights,
                pa.float64(),
                mask=np.bincount(text_idx, minlength=len(batch)) == 0,
            )

    return compute_log_weights(text)


def _extract_features(
    texts: pa.Array, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of each unigram, bigram and word-shape bigram.

    Case and punctuation are preserved because they help identify low-quality text.
    """
    tokens = Tokens.of(texts)
    words, text_idx = tokens.hashes(), tokens.text_of
    shapes = _BYTE_SHAPES.take(tokens.data[tokens.start]) << np.uint64(
        8
    ) | _BYTE_SHAPES.take(tokens.data[tokens.end - 1])
    repeat_idx = 1 + np.flatnonzero(
        (words[1:] == words[:-1]) & (text_idx[1:] == text_idx[:-1])
    )
    words[repeat_idx] = shapes[repeat_idx] = _REPEAT_HASH
    feature_groups = (
        (words, text_idx),
        hashed_ngrams(words, text_idx, 2),
        hashed_ngrams(shapes, text_idx, 2),
    )
    ngrams, text_idx = map(np.concatenate, zip(*feature_groups))
    return (ngrams % np.uint64(num_buckets)).view(np.int64), text_idx
