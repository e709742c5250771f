"""Tokenize texts into words and extract word-shape features, vectorized over all characters."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from millrace.llm.words import runs

# Punctuation allowed inside a word. Each group gets its own character class bit, after the three below.
INNER_PUNCTUATION = (".", "-", "@", "+", "(", ")", "/", "_%'")
LOWER, UPPER, DIGIT = 1, 2, 4
_PUNCTUATION_CLASS = {
    char: 8 << i for i, chars in enumerate(INNER_PUNCTUATION) for char in chars
}
_SOLID = LOWER | UPPER | DIGIT
_OPENING = _PUNCTUATION_CLASS["+"] | _PUNCTUATION_CLASS["("]
_CLASS_BITS = 3 + len(INNER_PUNCTUATION)
# The first kana. Higher code points are clipped to it, so they are treated as caseless letters.
_MAX_TABLE_CODE_POINT = 0x3041

# Model features for each word, as (attribute, offset from the current word).
FEATURES = (
    *(("classes", offset) for offset in (-1, 0, 1)),
    *(("shape", offset) for offset in (-1, 0, 1, 2)),
    *(("spelling", offset) for offset in (-2, -1, 0, 1, 2)),
    *(("next_character", offset) for offset in (-1, 0)),
)


def _classify_char(character: str) -> int:
    if character.isalpha():
        return UPPER if character.isupper() else LOWER
    return DIGIT if character.isdecimal() else _PUNCTUATION_CLASS.get(character, 0)


_CHAR_CLASSES = np.array(
    [_classify_char(chr(code)) for code in range(_MAX_TABLE_CODE_POINT + 1)], np.uint16
)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, in order, with each word's text index, span, line index and attributes."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    line: np.ndarray
    attributes: dict[str, np.ndarray]

    def line_lengths(self) -> np.ndarray:
        """Return the word count of each line that contains words."""
        return np.bincount(self.line)

    def features(self, vocab: dict[str, np.ndarray]) -> np.ndarray:
        """Return one row of feature ids per ``FEATURES`` entry. ``vocab`` maps each attribute to its sorted values."""
        # Two padding slots on either side of a line represent its boundaries.
        pos = np.arange(len(self.line)) + 2 * (self.line + 1)
        padded = {}
        for name, values in self.attributes.items():
            vocab_idx = np.searchsorted(vocab[name], values)
            padded[name] = np.zeros(pos.max(initial=0) + 3, np.int32)
            padded[name][pos] = np.where(
                np.append(vocab[name], -1)[vocab_idx] == values, vocab_idx + 2, 1
            )
        base_ids = np.cumsum([0, *(len(vocab[name]) + 2 for name, _ in FEATURES)])
        return np.stack(
            [
                padded[name].take(pos + offset) + base
                for (name, offset), base in zip(FEATURES, base_ids)
            ]
        )


def feature_count(vocab: dict[str, np.ndarray]) -> int:
    """Count the feature ids: each ``FEATURES`` entry has its vocabulary, an unknown id and a line-boundary id."""
    return sum(len(vocab[name]) + 2 for name, _ in FEATURES)


def extract_words(texts: Sequence[str]) -> Words:
    """Split texts into words, which are runs of letters, digits and inner punctuation.

    Leading and trailing punctuation is stripped, except for a leading ``+`` or ``(`` directly before a digit.
    """
    code_points = np.frombuffer(
        "\n".join(["", *texts, ""]).encode("utf-32-le", "replace"), np.uint32
    )
    classes = _CHAR_CLASSES.take(code_points, mode="clip")
    untrimmed_start, _ = runs(classes != 0)
    alnum_start, alnum_end = runs(classes & _SOLID != 0)
    first_run = np.searchsorted(alnum_start, untrimmed_start)
    n_runs = np.diff(first_run, append=len(alnum_start))
    first_run = first_run[n_runs > 0]
    n_runs = n_runs[n_runs > 0]
    start = alnum_start[first_run]
    end = alnum_end[first_run + n_runs - 1]
    start -= (classes[start - 1] & _OPENING != 0) & (classes[start] == DIGIT)

    class_mask = np.bitwise_or.reduceat(
        classes, np.stack([start, end], axis=1).ravel()
    )[::2].astype(np.int64)
    digit_positions = np.flatnonzero(classes == DIGIT)
    n_digits = np.diff(
        np.searchsorted(digit_positions, start), append=len(digit_positions)
    )
    packed_counts = np.minimum(n_digits, 31) * 8 + np.minimum(n_runs, 7)
    spelling_hash = end - start
    for pos in (start, start + 1, start + 2, start + 3, end):
        spelling_hash = spelling_hash * 509 + (
            code_points[np.minimum(pos, end - 1)] | 0x20
        )
    attributes = {
        "classes": class_mask,
        "shape": (packed_counts << _CLASS_BITS | classes[start]) << _CLASS_BITS
        | class_mask,
        "spelling": spelling_hash,
        "next_character": code_points[end].astype(np.int64),
    }
    text_start = np.cumsum([1, *(len(text) + 1 for text in texts)])
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(start, text_start))
    )
    words_per_line = np.diff(
        np.searchsorted(start, np.flatnonzero(code_points == ord("\n")))
    )
    line_idx = np.repeat(
        np.arange(np.count_nonzero(words_per_line)), words_per_line[words_per_line > 0]
    )
    return Words(
        text_idx,
        start - text_start[text_idx],
        end - text_start[text_idx],
        line_idx,
        attributes,
    )
