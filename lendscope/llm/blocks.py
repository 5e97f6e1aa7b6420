"""Store a task's texts in a contiguous byte array for vectorized word splitting and hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendscope.llm.arrays import (
    to_binary_array,
    mix64,
    sizes_to_offsets,
    ragged_range,
    run_starts,
)

BLOCK_BYTES = 4 * 1024**2

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class TextBlock:
    """Concatenated byte strings. String ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    padded: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBlock:
        """Build a block from an Arrow string or binary array, treating nulls as empty strings."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        if not len(texts):
            return cls(np.zeros(8, np.uint8), np.zeros(1, np.int64))
        _, offsets, values = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
        data = np.frombuffer(values or b"", np.uint8)[bounds[0] : bounds[-1]]
        return cls(np.concatenate([data, np.zeros(8, np.uint8)]), bounds - bounds[0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def data(self) -> np.ndarray:
        """The bytes of all texts, without padding."""
        return self.padded[:-8]

    @property
    def lanes(self) -> np.ndarray:
        """A strided view of the eight bytes starting at each position, as little-endian uint64 values."""
        return np.ndarray(len(self.padded) - 7, "<u8", self.padded, strides=(1,))

    def lower(self) -> TextBlock:
        """Return a copy with ASCII letters lowercased."""
        is_upper = self.padded - np.uint8(ord("A")) < 26
        return TextBlock(
            self.padded + is_upper.view(np.uint8) * np.uint8(32), self.bounds
        )

    def is_space(self) -> np.ndarray:
        """Return a mask of the ASCII whitespace bytes."""
        return (self.data == 0x20) | (self.data - np.uint8(0x09) <= 4)

    def cuts_where(self, split_after: np.ndarray) -> np.ndarray:
        """Return a boundary mask over all byte positions plus the end position.

        The mask is set at text boundaries, and before byte ``i + 1`` if ``split_after[i]`` is true.
        """
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[1:-1] = split_after
        is_boundary[self.bounds] = True
        return is_boundary

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of words delimited by ASCII whitespace."""
        is_space = self.is_space()
        boundaries = np.flatnonzero(self.cuts_where(is_space[1:] != is_space[:-1]))
        word_indices = np.flatnonzero(~is_space[boundaries[:-1]])
        return boundaries[word_indices], boundaries[word_indices + 1]

    def word_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return an ASCII case-insensitive hash of each word, and the word count of each text."""
        starts, ends = self.words()
        return self.lower().hashes(starts, ends), np.diff(
            np.searchsorted(starts, self.bounds)
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range."""
        lengths, lanes = ends - starts, self.lanes
        sums = mix64(lanes[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_indices = np.flatnonzero(lengths > 8)
        if len(long_indices):
            n_extra_lanes = (lengths[long_indices] - 1) // 8
            offsets = (ragged_range(n_extra_lanes) + 1) * 8
            lane_lengths = np.minimum(
                np.repeat(lengths[long_indices], n_extra_lanes) - offsets, 8
            )
            values = (
                lanes[np.repeat(starts[long_indices], n_extra_lanes) + offsets]
                & _LOW_BYTE_MASKS[lane_lengths]
            )
            sums[long_indices] += np.add.reduceat(
                mix64(values + mix64(offsets)), sizes_to_offsets(n_extra_lanes)[:-1]
            )
        return mix64(sums + lengths.view(np.uint64))

    def pieces(self, offsets: np.ndarray) -> pa.Array:
        """Return the byte strings between ascending offsets, without copying."""
        return to_binary_array(self.padded, offsets)


def iter_block_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices containing about ``BLOCK_BYTES`` of text each."""
    byte_offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    start_rows = np.flatnonzero(run_starts(byte_offsets // BLOCK_BYTES)).tolist()
    return (slice(*row_range) for row_range in pairwise([*start_rows, len(texts)]))


def map_blocks(texts: pa.Array, function: Callable[[TextBlock], pa.Array]) -> pa.Array:
    """Apply a function to each block and concatenate the results. The function must return one value per text."""
    return pa.concat_arrays(
        [function(TextBlock.of(texts[rows])) for rows in iter_block_slices(texts)]
    )


def iter_document_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, TextBlock]]:
    """Yield a partition's ``doc_id`` and ``text`` columns one block at a time."""
    for batch in batches:
        for rows in iter_block_slices(batch["text"]):
            yield batch["doc_id"][rows].to_numpy(), TextBlock.of(batch["text"][rows])
