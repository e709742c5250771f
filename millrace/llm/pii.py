"""Detect PII with a conditional random field (CRF) over word shapes, combined with validated regex patterns.

The tagger runs on every line of every text and detects what the patterns cannot: names, street addresses,
and numbers in other formats or with an invalid check digit. Validated pattern matches are always reported.
No shuffle is needed: the model is only a few kilobytes and is serialized with the task closure.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from millrace.functions.names import as_column
from millrace.llm import crf
from millrace.llm.spans import redacted
from millrace.llm.word_shapes import feature_count, extract_words
from millrace.llm.words import rebatch_by_text_size

Span = tuple[int, int, str]

_SPAN_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "kind": pa.string(), "checked": pa.bool_()}
)


def _digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_valid_ipv4(match: re.Match) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match[0].split(".")
    )


def _is_valid_card_number(match: re.Match) -> bool:
    digits = _digits(match[0])[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


# The regex and match validator for each PII kind. The first two patterns scan a long run of
# letters or digits only once, avoiding a quadratic rescan from each of its characters.
PATTERNS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda match: match[1],
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"), _is_valid_ipv4),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_valid_card_number),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 10 <= len(_digits(match[0])) <= 15,
    ),
}


@dataclass(frozen=True)
class Tagger:
    """A trained PII tagger. ``tags`` holds (kind, is_continuation) pairs; the first tag marks non-PII words."""

    tags: Sequence[tuple[str, bool]]
    known: dict[str, np.ndarray]
    model: crf.LinearChainCRF

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the predicted (start, end, kind) spans for each text."""
        words = extract_words(texts)
        tag_ids = self.model.decode(words.features(self.known), words.line_lengths())
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        for index in np.flatnonzero(tag_ids):
            (kind, is_continuation), spans = (
                self.tags[tag_ids[index]],
                spans_by_text[words.text[index]],
            )
            follows_same_kind = (
                spans
                and words.line[index - 1] == words.line[index]
                and self.tags[tag_ids[index - 1]][0] == kind
            )
            start = (
                spans.pop()[0]
                if is_continuation and follows_same_kind
                else int(words.start[index])
            )
            spans.append((start, int(words.end[index]), kind))
        return spans_by_text


def train_tagger(
    examples: DataFrame, max_examples: int = 5_000, min_count: int = 3
) -> Tagger:
    """Train a tagger on rows of short ``text`` with labeled ``spans`` (``start``, ``end``, ``kind``).

    At most ``max_examples`` rows, sampled by hash, are collected to the driver for training. Attribute values
    that occur fewer than ``min_count`` times in the sample count as unknown. Null texts and spans are treated
    as empty, and training data without spans produces a tagger that detects nothing.
    """
    sample = (
        examples.select("text", "spans")
        .orderBy(xxhash64("text", "spans"))
        .take(max_examples)
    )
    words = extract_words([row.text or "" for row in sample])
    word_offsets = np.searchsorted(words.text, np.arange(len(sample) + 1))
    tag_to_id = {("", False): 0}
    tag_ids = np.zeros(len(words.text), np.int64)
    for row, start, stop in zip(sample, word_offsets, word_offsets[1:]):
        for span in (span for span in row.spans or [] if span and None not in span):
            word_indices = start + np.flatnonzero(
                (words.end[start:stop] > span.start)
                & (words.start[start:stop] < span.end)
            )
            tag_ids[word_indices] = [
                tag_to_id.setdefault((span.kind, position > 0), len(tag_to_id))
                for position in range(len(word_indices))
            ]
    value_counts = {
        name: np.unique(values, return_counts=True)
        for name, values in words.attributes.items()
    }
    vocabulary = {
        name: values[counts >= min_count]
        for name, (values, counts) in value_counts.items()
    }
    model = crf.fit(
        words.features(vocabulary),
        words.line_lengths(),
        tag_ids,
        feature_count(vocabulary),
    )
    return Tagger(list(tag_to_id), vocabulary, model)


def scan_personal_data(
    docs: DataFrame, tagger: Tagger, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the id, PII ``spans`` and ``redacted`` text of every row.

    A span has a ``start`` and an exclusive ``end`` in code points, a ``kind``, and a ``checked`` flag that marks
    validated matches of ``PATTERNS``. Tagger spans are added only if they overlap no such match. Spans are
    sorted by start, then by pattern order.

    Null texts are treated as empty and have no spans, and very long texts are scanned in full. Rows are scanned
    independently, even if their ids are null or duplicated. Other columns are ignored regardless of their names,
    and empty input produces empty output.
    """
    texts_df = docs.select(
        as_column(id_col).alias("id"),
        coalesce(as_column(text_col), lit("")).alias("text"),
    )
    spans_type = "array<struct<start: int, end: int, kind: string, checked: boolean>>"
    schema = f"id {texts_df.dtypes[0][1]}, text string, spans {spans_type}"
    scanned_df = texts_df.mapInArrow(lambda batches: _scan(batches, tagger), schema)
    return scanned_df.select(
        col("id").alias(id_col),
        "spans",
        redacted(col("text"), col("spans")).alias("redacted"),
    )


def _scan(
    batches: Iterator[pa.RecordBatch], tagger: Tagger
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        texts = [
            text.decode(errors="replace")
            for text in batch["text"].cast(pa.large_binary()).to_pylist()
        ]
        candidate_mask = pc.match_substring_regex(batch["text"], "[0-9@]").to_pylist()
        matches = (
            _find_pattern_spans(text) if is_candidate else []
            for text, is_candidate in zip(texts, candidate_mask)
        )
        yield batch.append_column(
            "spans",
            pa.array(
                map(_merge_spans, matches, tagger.spans(texts)), pa.list_(_SPAN_TYPE)
            ),
        )


def _find_pattern_spans(text: str) -> list[Span]:
    matches_by_kind = (
        (kind, filter(validator, pattern.finditer(text)))
        for kind, (pattern, validator) in PATTERNS.items()
    )
    return sorted(
        (
            (*match.span(), kind)
            for kind, matches in matches_by_kind
            for match in matches
        ),
        key=lambda span: span[0],
    )


def _merge_spans(matches: list[Span], tagged: list[Span]) -> list[tuple]:
    starts = [span[0] for span in matches]
    max_ends = list(accumulate((span[1] for span in matches), max, initial=0))
    non_overlapping = [
        (start, end, kind, False)
        for start, end, kind in tagged
        if max_ends[bisect_left(starts, end)] <= start
    ]
    return sorted(
        [*((*span, True) for span in matches), *non_overlapping],
        key=lambda span: span[0],
    )
