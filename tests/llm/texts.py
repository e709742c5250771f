"""Synthetic documents and reference text-processing helpers shared across tests."""

import re
from random import Random

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words deterministically from the seed."""
    random = Random(seed)
    return " ".join(
        "".join(random.choices("ghijklmnopqrstuvw", k=random.randint(2, 8)))
        for _ in range(num_words)
    )


def replace_words(text: str, indices: list[int], marker: object = "") -> str:
    """Replace the words at the given indices with placeholder tokens."""
    return " ".join(
        f"x{marker}x{index}" if index in indices else word
        for index, word in enumerate(text.split())
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(words: list[str], width: int) -> set[tuple]:
    """Return the distinct shingles of ``width`` words. Shorter non-empty input yields a single shingle."""
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


LONG_TEXT = generate_text(0, 40_000)
EDGE_CASE_ROWS = [
    (1, generate_text(1, 40), "a"),
    (1, generate_text(1, 40), "a"),
    (2, None, "a"),
    (3, "", None),
    (4, " \t\n", "b"),
    (5, LONG_TEXT, "b"),
    (None, generate_text(2, 30), None),
    (None, None, None),
    (6, generate_text(3, 25), "b"),
    (6, "Straße \N{GRINNING FACE} İ", "é"),
]
