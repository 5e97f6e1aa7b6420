"""Prefilter a corpus to candidate passages that may appear in another document, with no false negatives.

Every window of ``size`` bytes selects an anchor position based only on its own bytes: a minimizer (Roberts et
al., 2004). Identical windows therefore select the same anchor, and adjacent windows usually share one.
A window can appear in two documents only if the prefix at its anchor does, which is cheap to check by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.arrays import sizes_to_group_ids, run_starts, runs
from lendscope.llm.blocks import TextBlock, iter_document_blocks
from lendscope.llm.corpus import Corpus, join_on_doc_id
from lendscope.llm.packets import (
    PACKET_SCHEMA,
    RecordLayout,
    shuffle_and_apply,
    partition_for_document,
    partition_for_hash,
    truncate_hashes,
)

SPANS = RecordLayout("spans", doc_id=np.int64, start=np.int64, length=np.uint32)
SPAN_ARRAY_TYPE = "array<struct<start: long, end: long>>"

_PREFIXES = RecordLayout(
    "leads", key=np.uint64, doc_id=np.int64, position=np.int64, shared=np.bool_
)
# Long enough that chance matches in prose are rare, and short enough to leave many candidate anchors per window.
_MAX_PREFIX_BYTES = 24
_WINDOW_BATCH_SIZE = 1 << 15


class Anchors(NamedTuple):
    """Each anchor's row index, position in the block, and offsets from the starts of its last and first windows."""

    rows: np.ndarray
    places: np.ndarray
    least_shift: np.ndarray
    most_shift: np.ndarray


@dataclass(frozen=True)
class SlidingWindows:
    """Sliding windows of ``size`` bytes over a text, with a stride of one byte."""

    size: int

    @property
    def lead(self) -> int:
        """The length in bytes of the prefix at an anchor, which fits inside each of the anchor's windows."""
        return min(_MAX_PREFIX_BYTES, (self.size + 1) // 2)

    @property
    def reach(self) -> int:
        """The maximum offset of an anchor from the start of its window."""
        return self.size - self.lead

    def anchors(self, block: TextBlock) -> Anchors:
        """Return the anchors of all windows that do not cross a text boundary."""
        minimizers = np.empty(max(len(block.data) - self.size + 1, 0), np.uint32)
        for start in range(0, len(minimizers), _WINDOW_BATCH_SIZE):
            end = min(start + _WINDOW_BATCH_SIZE, len(minimizers))
            minimizers[start:end] = self._choose(block, start, end)
        first_windows, window_counts = runs(minimizers)
        positions = minimizers[first_windows].astype(np.int64)
        rows = np.searchsorted(block.bounds, positions, "right") - 1
        max_offset = positions - np.maximum(first_windows, block.bounds[rows])
        min_offset = positions - np.minimum(
            first_windows + window_counts - 1, block.bounds[rows + 1] - self.size
        )
        in_bounds = min_offset <= max_offset
        return Anchors(
            rows[in_bounds],
            positions[in_bounds],
            min_offset[in_bounds],
            max_offset[in_bounds],
        )

    def _choose(self, block: TextBlock, start: int, end: int) -> np.ndarray:
        """Return each window's leftmost minimizer position, computed as a sliding minimum of (hash, position)."""
        keys = block.lanes[start : end + self.reach] << np.uint64(
            8 * max(8 - self.lead, 0)
        )
        keys *= np.uint64(0x9E3779B97F4A7C15)
        keys &= np.uint64(0xFFFFFFFF00000000)
        keys |= np.arange(start, end + self.reach, dtype=np.uint64)
        width = 1
        while width <= self.reach:
            step = min(width, self.reach + 1 - width)
            keys = np.minimum(keys[:-step], keys[step:])
            width = width + step
        return keys.astype(np.uint32)


def find_shared_passages(
    corpus: Corpus, windows: SlidingWindows, n_partitions: int
) -> DataFrame:
    """Return (doc_id, start, binary text) for passages covering every window found in more than one document."""

    def emit_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_doc_ids, block in iter_document_blocks(batches):
            rows, positions, _, _ = windows.anchors(block)
            hashes = block.hashes(positions, positions + windows.lead)
            doc_ids = block_doc_ids[rows]
            # Only one representative document per prefix in the block is partitioned by hash. The others are
            # already known to share the prefix, so they can go to any partition.
            min_ids, max_ids = _min_max_doc_id_by_key(hashes, doc_ids)
            partitions = np.where(
                doc_ids == min_ids,
                partition_for_hash(hashes, n_partitions),
                partition_for_document(doc_ids, n_partitions),
            )
            yield _PREFIXES.scatter(
                partitions,
                truncate_hashes(hashes),
                doc_ids,
                positions - block.bounds[rows],
                min_ids != max_ids,
            )

    def emit_candidate_spans(_: int, packets: pa.Table) -> Iterator[pa.RecordBatch]:
        keys, doc_ids, positions, is_shared = _PREFIXES.read(packets)
        is_shared = is_shared | np.not_equal(*_min_max_doc_id_by_key(keys, doc_ids))
        positions = positions[is_shared]
        yield send_spans(
            doc_ids[is_shared],
            np.maximum(positions - windows.reach, 0),
            positions + windows.size,
            n_partitions,
        )

    def extract_passage(span: Column) -> Column:
        text = F.substring("text", span["start"] + 1, span["end"] - span["start"])
        return F.struct(span["start"].alias("start"), text.alias("text"))

    spans_df = merge_spans_by_document(
        shuffle_and_apply(
            corpus.texts.mapInArrow(emit_prefixes, PACKET_SCHEMA), emit_candidate_spans
        )
    )
    texts_df = corpus.texts.withColumn("text", F.col("text").cast("binary"))
    return join_on_doc_id(texts_df, spans_df, "inner").select(
        "doc_id", F.inline(F.transform("spans", extract_passage))
    )


def send_spans(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_partitions: int
) -> pa.RecordBatch:
    """Merge byte ranges and serialize them into shuffle packets partitioned by document."""
    doc_ids, starts, ends = _merge_spans(doc_ids, starts, ends)
    return SPANS.scatter(
        partition_for_document(doc_ids, n_partitions), doc_ids, starts, ends - starts
    )


def merge_spans_by_document(packets_df: DataFrame) -> DataFrame:
    """Merge ``send_spans`` output into (doc_id, spans) rows of sorted, non-overlapping, non-adjacent ranges."""

    def merge_partition(_: int, packets: pa.Table) -> Iterator[pa.RecordBatch]:
        doc_ids, starts, lengths = SPANS.read(packets)
        doc_ids, starts, ends = _merge_spans(doc_ids, starts, starts + lengths)
        group_starts, _ = runs(doc_ids)
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        offsets = pa.array(np.append(group_starts, len(spans)), pa.int32())
        yield pa.record_batch(
            {
                "doc_id": doc_ids[group_starts],
                "spans": pa.ListArray.from_arrays(offsets, spans),
            }
        )

    return shuffle_and_apply(
        packets_df, merge_partition, f"doc_id long, spans {SPAN_ARRAY_TYPE}"
    )


def _merge_spans(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    # Offset each document into a disjoint range so that a single running maximum works across all documents.
    doc_offsets = np.unique(doc_ids, return_inverse=True)[1] << 32
    order = np.argsort(doc_offsets + starts)
    doc_ids = doc_ids[order]
    doc_offsets = doc_offsets[order]
    starts = starts[order]
    ends = ends[order]
    is_new_span = run_starts(doc_ids)
    is_new_span[1:] |= (doc_offsets + starts)[1:] > np.maximum.accumulate(
        doc_offsets + ends
    )[:-1]
    return (
        doc_ids[is_new_span],
        starts[is_new_span],
        np.maximum.reduceat(ends, np.flatnonzero(is_new_span)),
    )


def _min_max_doc_id_by_key(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row, return the minimum and maximum document id among rows with the same key."""
    order = np.argsort(keys)
    group_starts, sizes = runs(keys[order])
    group_ids = np.empty(len(keys), np.int64)
    group_ids[order] = sizes_to_group_ids(sizes)
    sorted_ids = doc_ids[order]
    return (
        np.minimum.reduceat(sorted_ids, group_starts)[group_ids],
        np.maximum.reduceat(sorted_ids, group_starts)[group_ids],
    )
