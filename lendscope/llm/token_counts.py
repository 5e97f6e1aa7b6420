"""Count tokens per document without materializing them.

Counting is a map-only step with a two-tier lookup. A broadcast hash table holds the token counts of frequent
pre-tokens. Misses fall back to the tokenizer library through a per-worker cache. Pre-tokens are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.arrays import sizes_to_offsets
from lendscope.llm.blocks import TextBlock, iter_block_slices, map_blocks
from lendscope.llm.corpus import text_or_empty
from lendscope.llm.runtime import prepare_workers
from lendscope.llm.tokenizer_files import (
    PiecewiseTokenizer,
    load_tokenizer,
    read_definition,
)

# Each sampling task emits at most ``table_entries`` candidates, which bounds the data collected to the driver.
_SAMPLE_TASKS = 4
_UNKNOWN_COUNT = 255


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | Path,
    *,
    table_entries: int = 200_000,
    sample_documents: int = 20_000,
) -> DataFrame:
    """Add an ``n_tokens`` column with the token count of each full text, without adding special tokens.

    Every row is counted regardless of its id. A null or empty text has no tokens. ``table_entries`` and
    ``sample_documents`` only affect performance; the counts do not depend on the lookup table's contents.

    Args:
        docs: DataFrame with a ``text`` column.
        tokenizer_path: Path to a JSON file in the ``tokenizers`` library format.
        table_entries: Maximum number of pre-tokens in the broadcast table, at up to 36 bytes each.
        sample_documents: Approximate number of documents to sample when finding frequent pre-tokens.
    """
    sc = docs.sparkSession.sparkContext
    prepare_workers(docs.sparkSession)
    definition = sc.broadcast(read_definition(tokenizer_path))
    table = sc.broadcast(
        _build_token_count_table(docs, definition, table_entries, sample_documents)
    )

    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        return map_blocks(
            texts,
            lambda block: _count_block_tokens(
                block, load_tokenizer(definition.value), table.value
            ),
        )

    return docs.withColumn("n_tokens", n_tokens(text_or_empty()))


@dataclass(frozen=True)
class TokenCountTable:
    """Hash table from 64-bit pre-token hash to token count, with linear probing and a load factor of at most 0.5."""

    hashes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, lengths: np.ndarray) -> TokenCountTable:
        """Build a table from distinct hashes, skipping counts that do not fit in a byte."""
        capacity = 1 << (2 * len(hashes)).bit_length()
        table = cls(
            np.zeros(capacity, np.uint64), np.full(capacity, _UNKNOWN_COUNT, np.uint8)
        )
        pending_idx = np.flatnonzero(lengths < _UNKNOWN_COUNT)
        probe_offset = 0
        while len(pending_idx):
            slots, first_idx = np.unique(
                table._slots(hashes[pending_idx], probe_offset), return_index=True
            )
            is_free = table.lengths[slots] == _UNKNOWN_COUNT
            table.hashes[slots[is_free]] = hashes[pending_idx[first_idx[is_free]]]
            table.lengths[slots[is_free]] = lengths[pending_idx[first_idx[is_free]]]
            pending_idx = np.delete(pending_idx, first_idx[is_free])
            probe_offset = probe_offset + 1
        return table

    def look_up(self, hashes: np.ndarray, probe_offset: int = 0) -> np.ndarray:
        """Return the token count for each hash, or -1 if it is not in the table."""
        slots = self._slots(hashes, probe_offset)
        lengths = self.lengths[slots].astype(np.int64)
        lengths[lengths == _UNKNOWN_COUNT] = -1
        collision_idx = np.flatnonzero((self.hashes[slots] != hashes) & (lengths >= 0))
        if len(collision_idx):
            lengths[collision_idx] = self.look_up(
                hashes[collision_idx], probe_offset + 1
            )
        return lengths

    def _slots(self, hashes: np.ndarray, probe_offset: int) -> np.ndarray:
        return (hashes.view(np.int64) + probe_offset) & (len(self.hashes) - 1)


def _count_block_tokens(
    block: TextBlock, tokenizer: PiecewiseTokenizer, table: TokenCountTable
) -> pa.Array:
    boundaries = np.flatnonzero(tokenizer.cuts(block))
    lengths = table.look_up(block.hashes(boundaries[:-1], boundaries[1:]))
    miss_idx = np.flatnonzero(lengths < 0)
    misses = block.pieces(boundaries).take(miss_idx).dictionary_encode()
    lengths[miss_idx] = tokenizer.lengths(misses.dictionary)[misses.indices.to_numpy()]
    return pa.array(
        np.diff(sizes_to_offsets(lengths)[np.searchsorted(boundaries, block.bounds)])
    )


def _build_token_count_table(
    docs: DataFrame, definition: Broadcast, max_entries: int, sample_documents: int
) -> TokenCountTable:
    def find_frequent_pre_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(definition.value)
        top_k = pa.table(
            {
                "values": pa.array([], pa.large_binary()),
                "counts": pa.array([], pa.int64()),
            }
        )
        for batch in batches:
            for rows in iter_block_slices(batch["text"]):
                block = TextBlock.of(batch["text"][rows])
                block_counts = pa.Table.from_struct_array(
                    block.pieces(np.flatnonzero(tokenizer.cuts(block))).value_counts()
                )
                grouped = pa.concat_tables([top_k, block_counts]).group_by(
                    "values", use_threads=False
                )
                totals = grouped.aggregate([("counts", "sum")])
                top_k = totals.rename_columns({"counts_sum": "counts"}).sort_by(
                    [("counts", "descending")]
                )[:max_entries]
        pre_tokens = top_k["values"].combine_chunks()
        block = TextBlock.of(pre_tokens)
        hashes = block.hashes(block.bounds[:-1], block.bounds[1:]).view(np.int64)
        yield pa.record_batch(
            {
                "hash": hashes,
                "length": tokenizer.lengths(pre_tokens),
                "n": top_k["counts"].to_numpy(),
            }
        )

    fraction = min(1.0, sample_documents / max(docs.count(), 1))
    sample_df = (
        docs.select(text_or_empty().alias("text"))
        .sample(fraction, seed=0)
        .repartition(_SAMPLE_TASKS)
    )
    candidates = sample_df.mapInArrow(
        find_frequent_pre_tokens, "hash long, length long, n long"
    ).toArrow()
    hashes, first_idx, inverse_idx = np.unique(
        candidates["hash"].to_numpy(), return_index=True, return_inverse=True
    )
    top_idx = np.argsort(
        -np.bincount(inverse_idx, candidates["n"].to_numpy()), kind="stable"
    )[:max_entries]
    return TokenCountTable.of(
        hashes[top_idx].view(np.uint64),
        candidates["length"].to_numpy()[first_idx[top_idx]],
    )
