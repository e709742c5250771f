"""Test importance resampling against held-out labels and expected sampling probabilities."""

import math
from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from millrace.llm.quality import (
    ResamplingConfig,
    classify_quality,
    drop_low_quality,
    importance_sample,
)
from millrace.sources.tables import load_table
from tests.comparing import assert_rows

LABEL_SCHEMA = "doc_id bigint, quality int"


@pytest.mark.parametrize(
    ("known", "resampling"),
    [
        ("true", ResamplingConfig()),
        ("quality = 0 OR doc_id % 5 = 0", ResamplingConfig()),
        ("true", ResamplingConfig(max_examples=1_000)),
    ],
    ids=["fair labels", "half of the labels bad", "sampled target"],
)
def test_predictions_match_held_out_labels(spark, large_data, known, resampling):
    docs, labels = (
        load_table(spark, large_data, name) for name in ("documents", "labels")
    )
    predictions = classify_quality(
        docs, labels.filter("doc_id % 4 > 0").filter(known), resampling
    )
    predictions = predictions.join(labels.filter("doc_id % 4 = 0"), "doc_id")
    keep_rates = dict(
        predictions.selectExpr("quality", "int(keep) AS keep")
        .groupBy("quality")
        .avg("keep")
        .collect()
    )
    assert keep_rates[1] > 0.995 and keep_rates[0] < 0.03


def test_filter_keeps_top_sampling_keys_without_shuffling_text(
    spark, sample_data, nothing_broadcast, capsys
):
    docs, labels = (
        load_table(spark, sample_data, name) for name in ("documents", "labels")
    )
    ranked = (
        classify_quality(docs, labels)
        .orderBy("sampling_key", ascending=False)
        .collect()
    )
    top_rows = ranked[: sum(row.keep for row in ranked)]
    assert 0 < len(top_rows) < len(ranked) and all(row.keep for row in top_rows)
    filtered_df = drop_low_quality(docs, labels)
    assert_rows(filtered_df.select("doc_id"), [(row.doc_id,) for row in top_rows])
    filtered_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_top_sampling_keys_form_weighted_sample(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "IF(id % 2 = 0, 'one', 'two') AS text"
    )
    rows = importance_sample(
        docs, docs.filter("doc_id % 10 NOT IN (1, 3)"), share=0.05
    ).collect()
    assert sorted(rows, key=lambda row: -row.sampling_key)[:1000] == sorted(
        (row for row in rows if row.keep), key=lambda row: -row.sampling_key
    )
    weights = {row.doc_id % 2: math.exp(row.log_weight) for row in rows}
    # A single-word text counts as both a unigram and a bigram.
    assert weights[0] / weights[1] == pytest.approx((5 / 3) ** 2, rel=0.02)
    even_count = sum(row.keep for row in rows if row.doc_id % 2 == 0)
    assert even_count / (1000 - even_count) == pytest.approx(
        weights[0] / weights[1], rel=0.2
    )


def test_weights_match_reference_ngram_ratios(table):
    def extract_ngrams(text: str) -> list[tuple]:
        words = text.split()
        words = [
            "ditto" if word == previous else word
            for previous, word in zip([None, *words], words)
        ]
        word_shapes = [
            word if word == "ditto" else (word[0].isupper(), word[-1] == "!")
            for word in words
        ]
        return [*zip(words), *pairwise(words), *pairwise(word_shapes)]

    random = Random(0)
    texts = [
        " ".join(random.choices(["one", "Two", "six!", "ten"], [1, 1, 1, doc_id], k=30))
        for doc_id in range(40)
    ]
    raw, target = (
        Counter(ngram for text in corpus for ngram in extract_ngrams(text))
        for corpus in (texts, texts[:8])
    )
    ratios = {
        ngram: (target[ngram] + 30) / (count * target.total() / raw.total() + 30)
        for ngram, count in raw.items()
    }
    docs = table("doc_id int, text string", *enumerate(texts))
    weights_df = importance_sample(docs, docs.filter("doc_id < 8"), 0.5).select(
        "doc_id", "log_weight"
    )
    assert_rows(
        weights_df,
        enumerate(
            sum(math.log(ratios[ngram]) for ngram in extract_ngrams(text))
            for text in texts
        ),
    )


def test_keeps_all_rows_tied_at_threshold(table):
    docs = table("doc_id int, text string", *[(1, "one"), (2, "two")] * 3)
    assert importance_sample(docs, docs, share=1 / 6).filter("keep").count() == 3


@pytest.mark.parametrize(
    "labels", [[], [(1, 1), (1, 1), (5, None), (None, 0), (77, 0)]]
)
def test_drops_only_blank_texts_without_negative_labels(table, odd_docs, labels):
    non_blank_rows = [row for row in odd_docs.collect() if (row.text or "").strip()]
    assert_rows(
        drop_low_quality(odd_docs, table(LABEL_SCHEMA, *labels)), non_blank_rows
    )


def test_drops_all_documents_without_positive_labels(table, odd_docs):
    assert drop_low_quality(
        odd_docs, table(LABEL_SCHEMA, (1, 1), (1, 0), (5, 0))
    ).isEmpty()


def test_empty_input(table, no_docs):
    assert classify_quality(no_docs, table(LABEL_SCHEMA, (1, 1))).isEmpty()
