"""Split texts into pre-tokens, the substrings that a tokenizer encodes independently.

A small number of distinct pre-tokens make up most of any corpus, so each is encoded once and then cached.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from functools import cache
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import tiktoken

from lendscope.llm.blocks import TextBlock

T = TypeVar("T")

# The regex that GPT-2-style byte-level vocabularies are trained with, and the contractions it matches separately.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))


def byte_level_cuts(block: TextBlock) -> np.ndarray:
    """Return a mask of the boundaries between ``BYTE_LEVEL_PATTERN`` matches, without running the regex."""
    data = block.data
    char_classes = _classify_bytes(block)
    is_boundary = block.cuts_where(char_classes[1:] != char_classes[:-1])

    # The last whitespace character before other text is its own pre-token, unless it is a plain space,
    # which is prepended to that text.
    follows_space = np.zeros(len(is_boundary), bool)
    follows_space[1:] = is_boundary[1:] & (char_classes == _SPACE)
    follows_space[block.bounds] = False
    after_space = np.flatnonzero(follows_space)
    last_space = after_space - 1
    is_boundary[after_space] = data[last_space] != ord(" ")
    for _ in range(2):
        last_space -= data[last_space] & 0xC0 == 0x80
    is_boundary[last_space] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    remaining_bytes = (
        block.bounds[np.searchsorted(block.bounds, apostrophes, "right")] - apostrophes
    )
    for suffix in _CONTRACTIONS:
        leading_bytes = block.lanes[apostrophes] & np.uint64(256 ** len(suffix) - 1)
        starts = apostrophes[
            (leading_bytes == int.from_bytes(suffix, "little"))
            & (remaining_bytes >= len(suffix))
        ]
        is_boundary[starts + 1] = False
        is_boundary[starts + len(suffix)] = True
    return is_boundary


def word_cuts(block: TextBlock) -> np.ndarray:
    """Return a mask of word ends: before whitespace, and between an ASCII letter and sentence punctuation."""
    data, is_space = block.data, block.is_space()
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    return block.cuts_where(
        (is_space[1:] & ~is_space[:-1]) | (_IS_PUNCTUATION[data[1:]] & is_letter[:-1])
    )


def encode_pieces(
    block: TextBlock,
    is_boundary: np.ndarray,
    encode_distinct: Callable[[pa.Array], pa.Array],
) -> pa.ListArray:
    """Return each text's token ids. ``encode_distinct`` maps distinct pre-tokens to ids as little-endian int32 bytes."""
    boundaries = np.flatnonzero(is_boundary)
    pre_tokens = block.pieces(boundaries).dictionary_encode()
    ids = TextBlock.of(encode_distinct(pre_tokens.dictionary).take(pre_tokens.indices))
    offsets = ids.bounds[np.searchsorted(boundaries, block.bounds)] // 4
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids.data.view("<i4"))


class PreTokenCache(Generic[T]):
    """A per-worker cache of values computed for short pre-tokens. ``capacity`` is a soft limit on its entry count."""

    _LONGEST = 64

    def __init__(
        self, compute: Callable[[list[bytes]], Sequence[T]], capacity: int = 300_000
    ) -> None:
        self._compute = compute
        self._capacity = capacity
        self._known: dict[bytes, T] = {}

    def __len__(self) -> int:
        return len(self._known)

    def get(self, distinct_pre_tokens: pa.Array) -> list[T]:
        """Return the value for each pre-token, computing all cache misses in one call."""
        entries = self._known
        if len(entries) > self._capacity:
            # Frequent pre-tokens are seen early, so evict the newest entries first.
            while len(entries) > self._capacity * 0.8:
                entries.popitem()
        pre_tokens = distinct_pre_tokens.to_numpy(zero_copy_only=False).tolist()
        values = list(map(entries.get, pre_tokens))
        misses = [i for i, value in enumerate(values) if value is None]
        for i, value in zip(
            misses, self._compute([pre_tokens[i] for i in misses]), strict=True
        ):
            values[i] = value
            if len(pre_tokens[i]) <= self._LONGEST:
                entries[pre_tokens[i]] = value
        return values


def _classify_bytes(block: TextBlock) -> np.ndarray:
    """For each byte, return the class of the UTF-8 character it belongs to."""
    padded = block.padded
    class_lookup = _classify_code_points()
    char_classes = np.frombuffer(
        bytearray(padded).translate(class_lookup[:256].tobytes()), np.uint8
    )
    lead_offsets = np.flatnonzero(padded >= 0xC0)
    widths = 2 + (padded[lead_offsets] >= 0xE0) + (padded[lead_offsets] >= 0xF0)
    for width in (2, 3, 4):
        starts = lead_offsets[widths == width]
        code_points = (padded[starts] & (0x7F >> width)).astype(np.int64)
        for offset in range(1, width):
            code_points = code_points << 6 | padded[starts + offset] & 0x3F
        code_point_classes = class_lookup.take(code_points, mode="clip")
        for offset in range(width):
            char_classes[starts + offset] = code_point_classes
    return char_classes[: len(block.data)]


@cache
def _classify_code_points() -> np.ndarray:
    """Classify all code points with tiktoken's regex engine, since Python's may use a different Unicode version."""
    code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}",
        _NUMBER: r"\p{N}",
        _SPACE: r"\s",
    }.items():
        matcher = tiktoken.Encoding(
            "kinds", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        matched = bytes(matcher.encode_ordinary(all_chars)).decode()
        char_classes[np.frombuffer(matched.encode("utf-32-le"), "<u4")] = char_class
    return char_classes
