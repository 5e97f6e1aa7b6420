"""Byte-exact substring deduplication: use a suffix array to remove passages that occur in an earlier document.

The suffix array is sparse: it only indexes suffixes that start at anchors within potentially shared passages
(see ``anchors``). This finds every match without sorting a suffix for every byte of the corpus.

1. Sample splitters from the suffixes and use them to range-partition the suffixes by prefix.
2. Sort each bucket with multikey quicksort so that equal strings are adjacent, then remove all occurrences
   except those in the earliest document.
3. Deduplicate the remaining occurrences across bucket boundaries. Suffixes that share a splitter's prefix fall
   on both sides of it, which spreads a very common passage over many buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.anchors import (
    SPAN_ARRAY_TYPE,
    SPANS,
    SlidingWindows,
    send_spans,
    find_shared_passages,
    merge_spans_by_document,
)
from lendscope.llm.arrays import mix64, sizes_to_group_ids, runs
from lendscope.llm.blocks import TextBlock, iter_block_slices
from lendscope.llm.corpus import (
    Corpus,
    join_on_doc_id,
    text_or_empty,
    unique_column_name,
)
from lendscope.llm.multikey_sort import multikey_ranks
from lendscope.llm.packets import (
    PACKET_SCHEMA,
    PART_BYTES,
    RecordLayout,
    shuffle_and_apply,
    only,
    partition_for_hash,
)
from lendscope.llm.runtime import Workspace, prepare_workers, store

_SAMPLES_PER_BUCKET = 16
# Caps the collected sample at 134 MB and the broadcast splitters at 8 MB. Past this limit, buckets grow in size.
_MAX_BUCKETS = 1 << 18
# Suffix records are about five times the size of their source text, so a bucket covers less text than other partitions.
_BUCKETS_PER_PART = 4


def find_repeated_spans(
    docs: DataFrame, *, min_bytes: int = 50, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Return (doc_id, spans) for each document with repeats. Spans are maximal (start, end) UTF-8 byte ranges.

    A byte is repeated if it is in a substring of ``min_bytes`` bytes that also occurs in a document with a smaller id.
    Repeats within one document are ignored, and matches never cross document boundaries.

    Args:
        docs: Input documents. Rows with a null id are dropped, and the rest are deduplicated by id.
        min_bytes: Minimum match length. Shorter texts and null texts have no repeats.
        part_bytes: Target bytes of input text per partition. Does not affect the result.
    """
    return _find_repeated_spans(Corpus.of(docs), min_bytes, part_bytes)


def remove_repeats(
    docs: DataFrame,
    *,
    min_bytes: int = 50,
    part_bytes: int = PART_BYTES,
    details: bool = True,
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans``, returning one row per id even if its text ends up empty.

    ``details`` adds the columns ``removed_spans`` and ``kept_bytes``, the exact bytes outside those spans. ``text`` is
    replaced by those bytes, minus any character split by a span boundary. A null text becomes an empty string.
    """
    corpus = Corpus.of(docs)
    spans_col = unique_column_name(docs, "spans")
    spans_df = _find_repeated_spans(corpus, min_bytes, part_bytes).toDF(
        "doc_id", spans_col
    )
    removed_spans = F.coalesce(spans_col, F.array().cast(SPAN_ARRAY_TYPE))
    columns = {
        "text": F.arrow_udf(_remove_spans_as_text, "string")(
            text_or_empty(), removed_spans
        )
    }
    if details:
        kept_bytes = F.arrow_udf(_remove_spans_as_bytes, "binary")(
            text_or_empty(), removed_spans
        )
        columns |= {"removed_spans": removed_spans, "kept_bytes": kept_bytes}
    return join_on_doc_id(corpus.docs, spans_df).withColumns(columns).drop(spans_col)


def _find_repeated_spans(corpus: Corpus, min_bytes: int, part_bytes: int) -> DataFrame:
    if not 1 <= min_bytes < 1 << 16:
        raise ValueError("min_bytes must be from 1 to 65535")
    spark = corpus.docs.sparkSession
    prepare_workers(spark)
    search = _SuffixSearch(SlidingWindows(min_bytes), corpus.n_parts(part_bytes))
    with Workspace(spark) as workspace:
        passages_df = workspace.store(
            find_shared_passages(corpus, search.windows, search.n_parts)
        )
        splitters = spark.sparkContext.broadcast(
            search.sample_splitters(passages_df, part_bytes / _BUCKETS_PER_PART)
        )
        suffixes_df = passages_df.mapInArrow(
            partial(search.send_suffixes, splitters), PACKET_SCHEMA
        )
        bucket_results_df = workspace.store(
            shuffle_and_apply(suffixes_df, partial(search.search_bucket, splitters)),
            "kind",
        )
        boundary_spans_df = shuffle_and_apply(
            only(bucket_results_df, search.boundary_windows),
            search.compare_across_boundaries,
        )
        return store(
            merge_spans_by_document(
                only(bucket_results_df, SPANS).unionByName(boundary_spans_df)
            )
        )


@dataclass(frozen=True)
class _SuffixSearch:
    """Stages of the suffix search. Each suffix is shuffled with its context: the bytes of all its anchor's windows."""

    windows: SlidingWindows
    n_parts: int

    @property
    def suffixes(self) -> RecordLayout:
        context_dtype = f"S{self.windows.reach + self.windows.size}"
        return RecordLayout(
            "suffixes",
            doc_id=np.int64,
            position=np.int64,
            least=np.uint16,
            most=np.uint16,
            context=context_dtype,
        )

    @property
    def boundary_windows(self) -> RecordLayout:
        return RecordLayout(
            "boundary_windows",
            doc_id=np.int64,
            start=np.int64,
            window=f"S{self.windows.size}",
        )

    def sample_splitters(
        self, passages_df: DataFrame, bucket_bytes: float
    ) -> np.ndarray:
        """Return sorted keys that range-partition the suffixes into buckets of roughly equal size."""
        [(n_bytes,)] = passages_df.agg(F.sum(F.octet_length("text"))).collect()
        bucket_bytes = max(bucket_bytes, (n_bytes or 0) / _MAX_BUCKETS)
        bytes_per_anchor = self.windows.reach / 2 + 1
        fraction = _SAMPLES_PER_BUCKET * bytes_per_anchor / bucket_bytes

        def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for doc_ids, _, _, _, contexts in self._suffixes_of(batches, fraction):
                yield pa.record_batch(
                    {
                        "key": pa.array(
                            self._keys(doc_ids, contexts).tolist(), pa.binary()
                        )
                    }
                )

        keys = (
            passages_df.mapInArrow(sample_keys, "key binary")
            .toArrow()["key"]
            .to_numpy()
        )
        return np.unique(
            np.sort(keys.astype(f"S{self.windows.lead + 8}"))[
                _SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET
            ]
        )

    def send_suffixes(
        self, splitters: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, positions, min_shift, max_shift, contexts in self._suffixes_of(
            batches
        ):
            buckets = np.searchsorted(
                splitters.value, self._keys(doc_ids, contexts), "right"
            )
            yield self.suffixes.scatter(
                buckets, doc_ids, positions, min_shift, max_shift, _as_strings(contexts)
            )

    def search_bucket(
        self, splitters: Broadcast, bucket: int, packets: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        size = self.windows.size
        prefix_len = self.windows.lead
        reach = self.windows.reach
        doc_ids, positions, min_shift, max_shift, contexts = self.suffixes.read(packets)
        contexts = _as_matrix(contexts)

        # Suffixes with identical contexts and shift ranges match on all of their windows.
        from_anchor = contexts[:, reach:]
        before_anchor = contexts[:, :reach]
        ranks = multikey_ranks(
            np.hstack(
                [
                    from_anchor,
                    before_anchor,
                    _as_matrix(min_shift),
                    _as_matrix(max_shift),
                ]
            )
        )
        is_dup = _is_later_duplicate(ranks, doc_ids)
        dup_spans = [
            (
                doc_ids[is_dup],
                (positions - max_shift)[is_dup],
                (positions - min_shift + size)[is_dup],
            )
        ]

        # Among the rest, adjacent suffixes with the same prefix may still match on some windows.
        rows = np.flatnonzero(~is_dup)
        rows = rows[np.argsort(ranks[rows])]
        prefixes = _as_strings(contexts[rows, reach:size])
        group_starts, group_sizes = runs(prefixes)
        at_boundary = np.isin(
            prefixes[group_starts],
            splitters.value[max(bucket - 1, 0) : bucket + 1].astype(prefixes.dtype),
        )
        is_multi_doc = np.minimum.reduceat(
            doc_ids[rows], group_starts
        ) != np.maximum.reduceat(doc_ids[rows], group_starts)
        is_candidate = np.repeat(is_multi_doc | at_boundary, group_sizes)
        rows = rows[is_candidate]
        groups = sizes_to_group_ids(group_sizes)[is_candidate]

        boundary_candidates = []
        for shift in range(reach + 1):
            has_window = (min_shift[rows] <= shift) & (shift <= max_shift[rows])
            window_rows = rows[has_window]
            window_groups = groups[has_window]
            window_doc_ids = doc_ids[window_rows]
            starts = positions[window_rows] - shift
            windows = contexts[window_rows, reach - shift : reach - shift + size]
            non_prefix_bytes = np.hstack(
                [windows[:, shift + prefix_len :], windows[:, :shift]]
            )
            is_dup = _is_later_duplicate(
                multikey_ranks(non_prefix_bytes, runs(window_groups)[1]), window_doc_ids
            )
            dup_spans.append(
                (window_doc_ids[is_dup], starts[is_dup], starts[is_dup] + size)
            )
            is_pending = at_boundary[window_groups] & ~is_dup
            boundary_candidates.append(
                (window_doc_ids[is_pending], starts[is_pending], windows[is_pending])
            )

        yield send_spans(*map(np.concatenate, zip(*dup_spans)), self.n_parts)
        window_doc_ids, starts, windows = map(np.concatenate, zip(*boundary_candidates))
        partition_ids = partition_for_hash(
            mix64(np.einsum("ij,j", windows, mix64(np.arange(size)))), self.n_parts
        )
        yield self.boundary_windows.scatter(
            partition_ids, window_doc_ids, starts, _as_strings(windows)
        )

    def compare_across_boundaries(
        self, _: int, packets: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        """Emit spans for windows duplicated across buckets. Each bucket contributes at most one document per window."""
        doc_ids, starts, windows = self.boundary_windows.read(packets)
        is_dup = _is_later_duplicate(multikey_ranks(_as_matrix(windows)), doc_ids)
        yield send_spans(
            doc_ids[is_dup],
            starts[is_dup],
            starts[is_dup] + self.windows.size,
            self.n_parts,
        )

    def _suffixes_of(
        self, batches: Iterator[pa.RecordBatch], fraction: float = 1.0
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the suffix fields of the passages, optionally sampled. Context bytes outside the windows are zeroed."""
        size = self.windows.size
        reach = self.windows.reach
        offsets = np.arange(-reach, size, dtype=np.int32)
        for batch in batches:
            for passages in (batch[rows] for rows in iter_block_slices(batch["text"])):
                block = TextBlock.of(passages["text"])
                rows, anchor_offsets, min_shift, max_shift = self.windows.anchors(block)
                doc_ids = passages["doc_id"].to_numpy()[rows]
                positions = (
                    passages["start"].to_numpy()[rows]
                    + anchor_offsets
                    - block.bounds[rows]
                )
                is_sampled = (
                    mix64(mix64(doc_ids) + positions.view(np.uint64))
                    <= fraction * 2.0**64
                )
                min_shift = min_shift[is_sampled].astype(np.int32)
                max_shift = max_shift[is_sampled].astype(np.int32)
                contexts = sliding_window_view(
                    np.pad(block.data, (reach, size)), reach + size
                )[anchor_offsets[is_sampled]]
                contexts *= offsets >= -max_shift[:, np.newaxis]
                contexts *= offsets < size - min_shift[:, np.newaxis]
                yield doc_ids[is_sampled], positions[
                    is_sampled
                ], min_shift, max_shift, contexts

    def _keys(self, doc_ids: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Build range partition keys: the suffix prefix, followed by a hash of the document id as a tiebreaker."""
        return _as_strings(
            np.hstack(
                [
                    contexts[:, self.windows.reach : self.windows.size],
                    _as_matrix(mix64(doc_ids)),
                ]
            )
        )


def _is_later_duplicate(ranks: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that have the same rank as a row with a smaller document id."""
    min_doc_id_by_rank = np.full(len(ranks), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_id_by_rank, ranks, doc_ids)
    return doc_ids > min_doc_id_by_rank[ranks]


def _as_strings(matrix: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()


def _as_matrix(values: np.ndarray) -> np.ndarray:
    return values.view(np.uint8).reshape(-1, values.itemsize)


def _remove_spans_as_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return _remove_spans(texts, spans, bytes)


def _remove_spans_as_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return _remove_spans(
        texts, spans, lambda segment: segment.decode(errors="ignore").encode()
    ).view(pa.string())


def _remove_spans(
    texts: pa.Array, spans: pa.Array, sanitize: Callable[[bytes], bytes]
) -> pa.Array:
    result = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    for row in np.flatnonzero(spans.value_lengths()):
        starts, ends = (
            field.to_numpy().tolist() for field in spans[row].values.flatten()
        )
        result[row] = b"".join(
            sanitize(result[row][start:end])
            for start, end in zip([0, *ends], [*starts, None])
        )
    return pa.array(result, pa.binary())
