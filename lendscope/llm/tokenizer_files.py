"""Tokenizers stored in the JSON format of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import struct
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lendscope.llm.blocks import TextBlock
from lendscope.llm.pre_tokens import (
    PreTokenCache,
    byte_level_cuts,
    encode_pieces,
    word_cuts,
)

# The split pattern of tokenizers that drop whitespace, and the normalizers that are safe to apply word by word.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_PIECES_PER_CALL = 4096

# Byte-level vocabularies map printable bytes to their Latin-1 characters, and the rest to code points from 256 up.
_UNPRINTABLE = [
    byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
]
_BYTE_TO_UNICODE = {byte: 256 + index for index, byte in enumerate(_UNPRINTABLE)}


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to the ``TOKENIZER_DIR`` env variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)


def read_definition(path: str | Path) -> str:
    """Read and validate a tokenizer's JSON definition. It is shipped with the job, so executors do not need the file.

    Raises:
        ValueError: If the tokenizer type does not support encoding pre-tokens independently.
    """
    definition = Path(path).read_text("utf-8")
    _drops_whitespace(definition)
    return definition


@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> PiecewiseTokenizer:
    """Load the tokenizer once per process, so that a worker reuses its pre-token caches across tasks."""
    return PiecewiseTokenizer(definition)


class PiecewiseTokenizer:
    """Caching wrapper that calls the ``tokenizers`` library only for uncached pre-tokens.

    Produces the same token ids as the library with ``add_special_tokens=False``.
    """

    def __init__(self, definition: str) -> None:
        self._library = Tokenizer.from_str(definition)
        self._library.no_padding()
        self._library.no_truncation()
        self._specials = [
            token.content.encode()
            for token in self._library.get_added_tokens_decoder().values()
        ]
        is_word_level = _drops_whitespace(definition)
        self._cuts, encode = (
            (word_cuts, self._encode_texts)
            if is_word_level
            else (byte_level_cuts, self._encode_pre_tokens)
        )
        self._ids = PreTokenCache(encode)
        self._lengths = PreTokenCache(
            lambda pre_tokens: [len(ids) // 4 for ids in encode(pre_tokens)]
        )

    def cuts(self, block: TextBlock) -> np.ndarray:
        """Return a mask of pre-token boundaries. Texts that contain a special token are not split."""
        is_boundary = self._cuts(block)
        data = block.data.tobytes()
        for special_token in self._specials:
            end = 0
            while (position := data.find(special_token, end)) >= 0:
                row = np.searchsorted(block.bounds, position, "right")
                start = block.bounds[row - 1]
                end = block.bounds[row]
                is_boundary[start + 1 : end] = False
        return is_boundary

    def lengths(self, unique_pre_tokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token."""
        return np.array(self._lengths.get(unique_pre_tokens), np.int64)

    def encode(self, block: TextBlock) -> pa.ListArray:
        """Return the token ids of each text."""
        return encode_pieces(
            block,
            self.cuts(block),
            lambda pre_tokens: pa.array(self._ids.get(pre_tokens), pa.large_binary()),
        )

    def _encode_pre_tokens(self, pre_tokens: list[bytes]) -> list[bytes]:
        """Encode byte-level pre-tokens as packed token ids.

        They need no further splitting, so they are passed directly to the library's model, which halves the cost.
        """
        tokenize = self._library.model.tokenize
        packed_ids = []
        unsplit_texts = {
            pre_token
            for special in self._specials
            for pre_token in pre_tokens
            if special in pre_token
        }
        for pre_token in pre_tokens:
            if pre_token in unsplit_texts:
                packed_ids += self._encode_texts([pre_token])
            else:
                ids = [
                    token.id
                    for token in tokenize(
                        pre_token.decode("latin-1").translate(_BYTE_TO_UNICODE)
                    )
                ]
                packed_ids.append(struct.pack(f"<{len(ids)}I", *ids))
        return packed_ids

    def _encode_texts(self, texts: list[bytes]) -> list[bytes]:
        packed_ids = []
        for batch_start in range(0, len(texts), _PIECES_PER_CALL):
            words = [
                text.decode(errors="replace")
                for text in texts[batch_start : batch_start + _PIECES_PER_CALL]
            ]
            encoding = self._library.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, "<u4").tobytes()
            offsets = 4 * np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            packed_ids += [ids[start:end] for start, end in pairwise(offsets.tolist())]
        return packed_ids


def _drops_whitespace(definition: str) -> bool:
    """Return True for word-level tokenizers and False for byte-level ones. Raise ValueError for any other type."""
    config = json.loads(definition)
    normalizers = _get_component_steps(config["normalizer"], "normalizers")
    *splits, last_step = _get_component_steps(
        config["pre_tokenizer"], "pretokenizers"
    ) or [{"type": None}]
    no_normalized_tokens = not any(
        token["normalized"] for token in config["added_tokens"]
    )
    if last_step["type"] == "ByteLevel" and not last_step["add_prefix_space"]:
        if last_step.get("use_regex", True) and not splits and not normalizers:
            return False
        if (
            splits == [_WORD_SPLIT]
            and no_normalized_tokens
            and all(step in _WORD_NORMALIZERS for step in normalizers)
        ):
            return True
    raise ValueError(
        "Only byte-level tokenizers like GPT-2's and word-level ones like CLIP's are supported"
    )


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []
