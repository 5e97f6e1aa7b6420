"""Byte-level BPE encoding and decoding as map-only transformations (no shuffle).

Encoding has two paths. A pre-token that is already in the vocabulary is looked up with a minimal perfect hash.
All others go through BPE merging, using a linked list of bytes and a heap of candidate merges.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Mapping
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.arrays import to_binary_array, sizes_to_offsets
from lendscope.llm.blocks import TextBlock, map_blocks
from lendscope.llm.corpus import text_or_empty
from lendscope.llm.expressions import with_struct_fields
from lendscope.llm.perfect_hash import PerfectHash
from lendscope.llm.pre_tokens import PreTokenCache, byte_level_cuts, encode_pieces
from lendscope.llm.runtime import prepare_workers


def encode(docs: DataFrame, ranks_path: str | Path) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full text, matching ``tiktoken`` with ``BYTE_LEVEL_PATTERN``.

    No special tokens are used. Every row is encoded regardless of its id; null or empty text yields no tokens.

    Args:
        docs: DataFrame with a ``text`` column.
        ranks_path: Path to a ``.tiktoken`` file with one base64-encoded token and its rank per line.
    """
    ranks_broadcast = _broadcast_ranks(docs, ranks_path)

    @F.arrow_udf("array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return map_blocks(texts, load_vocabulary(ranks_broadcast.value).encode)

    return with_struct_fields(docs, F.struct(encode_udf(text_or_empty()).alias("ids")))


def decode(encoded_docs: DataFrame, ranks_path: str | Path) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column. Null ``ids`` yield empty bytes; an unknown id raises."""
    ranks_broadcast = _broadcast_ranks(encoded_docs, ranks_path)

    @F.arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return load_vocabulary(ranks_broadcast.value).decode(ids)

    return encoded_docs.withColumn("decoded", decode_udf("ids"))


def round_trip(docs: DataFrame, ranks_path: str | Path) -> DataFrame:
    """Encode and decode in the same worker, to validate a vocabulary against a corpus with half the memory.

    Adds ``packed_ids`` (the token ids as little-endian unsigned 32-bit integers) and ``decoded``.
    """
    ranks_broadcast = _broadcast_ranks(docs, ranks_path)

    def round_trip_block(block: TextBlock) -> pa.Array:
        vocabulary = load_vocabulary(ranks_broadcast.value)
        ids = vocabulary.encode(block)
        packed = to_binary_array(
            ids.flatten().to_numpy().astype("<u4"), _list_offsets(ids)
        ).cast(pa.binary())
        return pa.StructArray.from_arrays(
            [packed, vocabulary.decode(ids)], ["packed_ids", "decoded"]
        )

    @F.arrow_udf("packed_ids binary, decoded binary")
    def round_trip_udf(texts: pa.Array) -> pa.Array:
        return map_blocks(texts, round_trip_block)

    return with_struct_fields(docs, round_trip_udf(text_or_empty()))


@lru_cache(maxsize=1)
def load_vocabulary(rank_lines: bytes) -> Vocabulary:
    """Parse the vocabulary once per process, so that a worker reuses its pre-token cache across tasks."""
    lines = (line.split() for line in rank_lines.splitlines() if line.strip())
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in lines})


class Vocabulary:
    """A mapping from byte strings to ranks, which serve as both token ids and merge priorities."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold every single byte")
        tokens = pa.array(list(ranks), pa.large_binary())
        ids = np.array(list(ranks.values()), "<u4")
        self._hash = PerfectHash.of(_hash_pieces(tokens))
        slot_order = np.argsort(self._hash.slots(_hash_pieces(tokens)))
        self._tokens = tokens.take(slot_order)
        self._packed_ids = (
            pa.array(ids[slot_order]).view(pa.binary(4)).cast(pa.large_binary())
        )
        self._slot_of_id = np.full(ids.max() + 1, -1)
        self._slot_of_id[ids[slot_order]] = np.arange(len(ids))
        self._merged = PreTokenCache(
            lambda pieces: [merge_bytes(piece, ranks) for piece in pieces]
        )

    def encode(self, block: TextBlock) -> pa.ListArray:
        """Return the token ids of each text in the block."""
        return encode_pieces(block, byte_level_cuts(block), self._encode_distinct)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = id_lists.flatten().to_numpy()
        slots = self._slot_of_id.take(ids, mode="clip")
        if len(
            unknown_ids := ids[(ids < 0) | (ids >= len(self._slot_of_id)) | (slots < 0)]
        ):
            raise ValueError(f"The vocabulary has no token {unknown_ids[0]}")
        tokens = TextBlock.of(self._tokens.take(slots))
        return tokens.pieces(tokens.bounds[_list_offsets(id_lists)]).cast(pa.binary())

    def _encode_distinct(self, pieces: pa.Array) -> pa.Array:
        slots = self._hash.slots(_hash_pieces(pieces))
        needs_merge = pc.not_equal(self._tokens.take(slots), pieces)
        merged_ids = pa.array(
            self._merged.get(pieces.filter(needs_merge)), pa.large_binary()
        )
        return pc.replace_with_mask(
            self._packed_ids.take(slots), needs_merge, merged_ids
        )


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> bytes:
    """Merge adjacent tokens by lowest rank, leftmost on ties, in O(n log n). Return little-endian 32-bit ids.

    Tokens are indexed by start offset in a doubly linked list: ``ends`` points forward and ``prev_starts`` back.
    The heap uses lazy deletion: an entry remains when one of its tokens changes, and its end offset shows it is stale.
    """
    size, get_rank = len(piece), ranks.get
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heappush(heap, (rank, start, ends[end]))
    ids = [ranks[piece[start:end]] for start, end in enumerate(ends[:size]) if end]
    return struct.pack(f"<{len(ids)}I", *ids)


def _broadcast_ranks(df: DataFrame, ranks_path: str | Path) -> Broadcast:
    prepare_workers(df.sparkSession)
    rank_lines = Path(ranks_path).read_bytes()
    load_vocabulary(rank_lines)
    return df.sparkSession.sparkContext.broadcast(rank_lines)


def _hash_pieces(pieces: pa.Array) -> np.ndarray:
    block = TextBlock.of(pieces)
    return block.hashes(block.bounds[:-1], block.bounds[1:])


def _list_offsets(lists: pa.ListArray) -> np.ndarray:
    return sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
