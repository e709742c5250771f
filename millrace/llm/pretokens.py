"""Split texts into pre-tokens: substrings that tokenize to the same pieces regardless of context.

A text's token count is the sum over its pre-tokens, so each distinct pre-token only needs to be tokenized once.
"""

import json
import re
from collections.abc import Sequence
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

# Unicode private-use code points, which normalization leaves unchanged.
_PRIVATE_USE = range(0xF0000, 0xFFFFE)


class PreTokenizer(Protocol):
    """Tokenizer interface for token counting. Texts and pre-tokens are UTF-8 bytes."""

    def split(self, texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all pre-tokens and the number of pre-tokens in each text."""

    def count(self, pretokens: Sequence[bytes]) -> list[int]:
        """Return the number of tokens in each pre-token."""


class SentencePieceTokenizer:
    """Pre-tokenizer for ``.model`` files. SentencePiece has no native pre-tokens, so they come from its vocabulary.

    Text is split between any two characters that are never adjacent in a piece, so no piece can span a split.
    """

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        if not any(map(processor.is_byte, ids)):
            raise ValueError(
                "Without byte fallback, unknown characters fuse and cannot be counted apart"
            )
        special_checks = (processor.is_byte, processor.is_control, processor.is_unknown)
        pieces = [
            processor.id_to_piece(i)
            for i in ids
            if not any(check(i) for check in special_checks)
        ]
        # Indexed by the last byte of one character and the first of the next. Multi-byte characters are never split.
        self._joins = np.zeros((256, 256), bool)
        self._joins[:, 0x80:0xC0] = True
        for left, right in {pair for piece in pieces for pair in pairwise(piece)}:
            self._joins[left.encode()[-1], right.encode()[0]] = True
        vocab_chars = set("".join(pieces))
        self._fence = next(
            chr(codepoint)
            for codepoint in _PRIVATE_USE
            if chr(codepoint) not in vocab_chars
        ).encode()
        self._fence_pieces = len(processor.encode(2 * self._fence))

    def split(self, texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
        normalized = [self._processor.normalize(text) for text in texts]
        data = np.frombuffer(b"".join(normalized), np.uint8)
        text_offsets = np.cumsum([0, *map(len, normalized)])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joins.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ), np.diff(offsets.searchsorted(text_offsets))

    def count(self, pretokens: Sequence[bytes]) -> list[int]:
        # Wrap in out-of-vocabulary sentinels so encoding neither adds a leading space nor strips a trailing one.
        wrapped = [self._fence + pretoken + self._fence for pretoken in pretokens]
        return [
            len(pieces) - self._fence_pieces
            for pieces in self._processor.encode(wrapped, num_threads=1)
        ]


class JsonTokenizer:
    """Wraps the normalizer and pre-tokenizer defined in a ``.json`` file. Added tokens become empty pre-tokens."""

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        added_tokens = json.loads(definition).get("added_tokens", [])
        if any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError(
                "Added tokens must match their exact text, whatever stands around it"
            )
        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._added = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    def split(self, texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
        lists = pa.array(
            [self._pretokens(text.decode(errors="replace")) for text in texts],
            pa.list_(pa.string()),
        )
        return lists.flatten().cast(pa.large_binary()), lists.value_lengths().to_numpy()

    def count(self, pretokens: Sequence[bytes]) -> list[int]:
        model = self._tokenizer.model
        return [
            len(model.tokenize(pretoken.decode())) if pretoken else 1
            for pretoken in pretokens
        ]

    def _pretokens(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        segments = self._added.split(text)
        words = map(normalizer.normalize_str, segments) if normalizer else segments
        if pre_tokenizer:
            words = (
                word
                for segment in words
                if segment
                for word, _ in pre_tokenizer.pre_tokenize_str(segment)
            )
        return [*filter(None, words), *[""] * (len(segments) - 1)]


# Tokenizer class for each file suffix.
TOKENIZERS_BY_SUFFIX = {".model": SentencePieceTokenizer, ".json": JsonTokenizer}
