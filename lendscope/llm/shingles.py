"""TF-IDF document vectors over word shingles, with document frequencies computed over the whole corpus.

A shingle that occurs ``tf`` times in a document, and in ``df`` of ``N`` documents, has the weight::

    (1 + ln tf) * (idf_floor + (1 - idf_floor) * ln(N / df) / ln N)

The IDF floor matters for large duplicate clusters. Without it, the more often a text is duplicated, the lower its
shingle weights are relative to those of a small edit, until the most duplicated texts are no longer detected.

Shingles unique to one document cannot match anything, so only their total weight (``private_weight``) is stored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.arrays import (
    to_binary_array,
    find,
    mix64,
    sizes_to_offsets,
    sizes_to_group_ids,
    ragged_range,
    runs,
)
from lendscope.llm.blocks import TextBlock, iter_document_blocks
from lendscope.llm.corpus import Corpus
from lendscope.llm.packets import (
    PACKET_SCHEMA,
    RecordLayout,
    shuffle_and_apply,
    partition_for_document,
    partition_for_hash,
    truncate_hashes,
)

_OCCURRENCES = RecordLayout("occurrences", key=np.uint64, doc_id=np.int64)
_SHARED = RecordLayout("shared", doc_id=np.int64, entry=np.uint64)
_PRIVATE = RecordLayout("private", doc_id=np.int64, weight=np.uint64)

# An entry packs the shingle key into the high bits and its weight into the low bits.
# Weights are fixed-point, so their sums are order-independent.
_WEIGHT_BITS = np.uint64(24)
_WEIGHT_SCALE = 1 << 19

_HOT_SHINGLE_SAMPLE_HITS = 20
_MAX_HOT_SHINGLES = 1 << 20


@dataclass(frozen=True)
class ShingleVectors:
    """Task-local rows of ``tf_idf_vectors``: each document's shared shingles, in compressed sparse row layout."""

    keys: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, vectors: pa.Array) -> ShingleVectors:
        """Decode the ``vector`` column."""
        block = TextBlock.of(vectors)
        entries = block.data.view(np.uint64)
        keys = entries >> _WEIGHT_BITS
        return cls(
            keys, (entries - (keys << _WEIGHT_BITS)).view(np.int64), block.bounds // 8
        )

    def overlaps(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the weighted intersection (sum of minimum shingle weights) of ``row`` with each of ``other_rows``."""
        row_slice = slice(self.offsets[row], self.offsets[row + 1])
        sizes = self.offsets[other_rows + 1] - self.offsets[other_rows]
        entry_idx = ragged_range(sizes, self.offsets[other_rows])
        matched, match_idx = find(self.keys[row_slice], self.keys[entry_idx])
        min_weights = np.zeros(len(entry_idx), np.int64)
        min_weights[matched] = np.minimum(
            self.weights[row_slice][match_idx], self.weights[entry_idx[matched]]
        )
        return np.add.reduceat(min_weights, sizes_to_offsets(sizes)[:-1])


def tf_idf_vectors(
    corpus: Corpus,
    n_words: int,
    idf_floor: float,
    min_shared_ratio: float,
    part_bytes: int,
) -> DataFrame:
    """Return (doc_id, vector, shared_weight, private_weight) for documents that meet ``min_shared_ratio``.

    Args:
        corpus: Input documents. A document with fewer than ``n_words`` words yields one shingle of all its words.
        n_words: Number of words per shingle. Words are split on ASCII whitespace, and ASCII case is ignored.
        idf_floor: IDF of a shingle that occurs in every document. A shingle unique to one document has an IDF of 1.
        min_shared_ratio: Minimum fraction of a document's weight that must come from shingles shared with others.
        part_bytes: Target bytes of input text per partition.
    """
    n_parts = corpus.n_parts(part_bytes)
    log_n = math.log(max(corpus.n_documents, 2))
    hot_shingles = corpus.docs.sparkSession.sparkContext.broadcast(
        _find_hot_shingles(corpus, n_words, part_bytes / 128)
    )

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_doc_ids, block in iter_document_blocks(batches):
            rows, hashes = _hash_shingles(block, n_words)
            keys = truncate_hashes(hashes)
            doc_ids = block_doc_ids[rows]
            partition_ids = partition_for_hash(hashes, n_parts)
            is_hot, _ = find(hot_shingles.value[0], keys)
            partition_ids[is_hot] = partition_for_document(doc_ids[is_hot], n_parts)
            yield _OCCURRENCES.scatter(partition_ids, keys, doc_ids)

    def compute_weights(_: int, packets: pa.Table) -> Iterator[pa.RecordBatch]:
        keys, doc_ids, term_freq, doc_freq = _compute_frequencies(
            *_OCCURRENCES.read(packets)
        )
        is_hot, hot_idx = find(hot_shingles.value[0], keys)
        doc_freq[is_hot] = hot_shingles.value[1][hot_idx]
        weights = np.rint(
            (1 + np.log(term_freq))
            * (1 - (1 - idf_floor) * np.log(doc_freq) / log_n)
            * _WEIGHT_SCALE
        ).clip(1)

        is_shared = doc_freq > 1
        entries = keys[is_shared] << _WEIGHT_BITS | weights[is_shared].astype(np.uint64)
        yield _SHARED.scatter(
            partition_for_document(doc_ids[is_shared], n_parts),
            doc_ids[is_shared],
            entries,
        )
        doc_starts, _ = runs(doc_ids[~is_shared])
        private_doc_ids = doc_ids[~is_shared][doc_starts]
        yield _PRIVATE.scatter(
            partition_for_document(private_doc_ids, n_parts),
            private_doc_ids,
            np.add.reduceat(weights[~is_shared], doc_starts),
        )

    def assemble_vectors(_: int, packets: pa.Table) -> Iterator[pa.RecordBatch]:
        doc_ids, entries = _SHARED.read(packets)
        order = np.lexsort((entries, doc_ids))
        doc_starts, sizes = runs(doc_ids[order])
        doc_ids = doc_ids[order[doc_starts]]
        vectors = to_binary_array(entries[order], sizes_to_offsets(sizes)).cast(
            pa.binary()
        )
        shared_weight = np.add.reduceat(ShingleVectors.of(vectors).weights, doc_starts)

        private_doc_ids, weights = _PRIVATE.read(packets)
        matched, rows = find(doc_ids, private_doc_ids)
        private_weight = np.bincount(rows, weights[matched], len(doc_ids)).astype(
            np.int64
        )
        columns = {
            "doc_id": doc_ids,
            "vector": vectors,
            "shared_weight": shared_weight,
            "private_weight": private_weight,
        }
        yield pa.record_batch(columns).filter(
            shared_weight / (shared_weight + private_weight) >= min_shared_ratio
        )

    weights_df = shuffle_and_apply(
        corpus.texts.mapInArrow(emit_occurrences, PACKET_SCHEMA), compute_weights
    )
    return shuffle_and_apply(
        weights_df,
        assemble_vectors,
        "doc_id long, vector binary, shared_weight long, private_weight long",
    )


def _hash_shingles(block: TextBlock, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every shingle in the block."""
    word_hashes, word_counts = block.word_hashes()
    offsets = sizes_to_offsets(word_counts + n_words)
    padded_hashes = np.zeros(offsets[-1], np.uint64)
    padded_hashes[ragged_range(word_counts, offsets[:-1])] = word_hashes
    hashes = np.zeros(len(padded_hashes) - n_words + 1, np.uint64)
    for i in range(n_words):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += padded_hashes[i : i + len(hashes)]
    n_shingles = np.maximum(word_counts - n_words + 1, 1)
    return sizes_to_group_ids(n_shingles), mix64(
        hashes[ragged_range(n_shingles, offsets[:-1])]
    )


def _compute_frequencies(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the key, document id, term frequency and document frequency of each distinct (key, doc_id) pair.

    Input order is preserved. Each document's rows must be contiguous.
    """
    order = np.argsort(keys, kind="stable")
    pair_idx, pair_counts = runs(keys[order], doc_ids[order])
    pair_idx = order[pair_idx]
    _, n_documents = runs(keys[pair_idx])
    term_freq, doc_freq = np.zeros((2, len(keys)), np.int64)
    term_freq[pair_idx], doc_freq[pair_idx] = pair_counts, np.repeat(
        n_documents, n_documents
    )
    is_first = term_freq > 0
    return keys[is_first], doc_ids[is_first], term_freq[is_first], doc_freq[is_first]


def _find_hot_shingles(
    corpus: Corpus, n_words: int, min_doc_freq: float
) -> tuple[np.ndarray, np.ndarray]:
    """Detect hot keys from a sample and return them with their document frequencies in the whole corpus.

    Their occurrences are spread over all partitions to avoid skew. The choice of hot keys does not affect the weights.
    """

    def compute_doc_freqs(
        texts: DataFrame, filter_keys: np.ndarray | None = None
    ) -> DataFrame:
        def count_per_block(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, block in iter_document_blocks(batches):
                rows, hashes = _hash_shingles(block, n_words)
                keys = truncate_hashes(hashes)
                selected = (
                    slice(None) if filter_keys is None else find(filter_keys, keys)[0]
                )
                keys, n_documents = np.unique(
                    _compute_frequencies(keys[selected], rows[selected])[0],
                    return_counts=True,
                )
                yield pa.record_batch({"key": keys.view(np.int64), "df": n_documents})

        return (
            texts.mapInArrow(count_per_block, "key long, df long")
            .groupBy("key")
            .agg(F.sum("df").alias("df"))
        )

    hot_keys = np.empty(0, np.uint64)
    if corpus.n_documents >= min_doc_freq:
        sample_df = corpus.texts.sample(
            min(1.0, _HOT_SHINGLE_SAMPLE_HITS / min_doc_freq), seed=0
        )
        frequent_df = compute_doc_freqs(sample_df).filter(
            F.col("df") >= _HOT_SHINGLE_SAMPLE_HITS / 2
        )
        hot_keys = (
            frequent_df.orderBy(F.desc("df"))
            .limit(_MAX_HOT_SHINGLES)
            .toArrow()["key"]
            .to_numpy()
            .view(np.uint64)
        )
    if not len(hot_keys):
        return hot_keys, np.empty(0, np.int64)
    doc_freqs = compute_doc_freqs(corpus.texts, hot_keys).toArrow()
    return doc_freqs["key"].to_numpy().view(np.uint64), doc_freqs["df"].to_numpy()
