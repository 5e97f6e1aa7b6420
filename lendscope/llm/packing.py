"""Pack documents into fixed-length training sequences with little padding and no unnecessary splits.

Only documents longer than a sequence are split. A cutting-stock plan, computed from a histogram of chunk lengths,
decides which lengths share a sequence. Each chunk is then assigned a slot in the plan by its rank among chunks of
the same length. The plan depends only on the histogram, so it stays small regardless of corpus size.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.arrays import sizes_to_offsets, sizes_to_group_ids, ragged_range
from lendscope.llm.blocks import iter_document_blocks
from lendscope.llm.corpus import Corpus
from lendscope.llm.cutting_stock import Pattern, solve_cutting_stock
from lendscope.llm.runtime import prepare_workers, store
from lendscope.llm.tokenizer_files import load_tokenizer, read_definition
from lendscope.session import create_small_dataframe

_CHUNKS_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
_SLOTS_SCHEMA = "_size long, _first_rank long, _end_rank long, _per_sequence long, _first_sequence long"

# Chunks of the same size are ranked in salted groups, so no single task has to sort all chunks of a common size.
# Groups are hash-partitioned across tasks, which balances the load only if they are small.
_CHUNKS_PER_GROUP = 50
_MAX_GROUPS = 4_096


def pack(
    docs: DataFrame,
    tokenizer_path: str | Path,
    eos_id: int,
    *,
    sequence_length: int = 2048,
    n_sizes: int = 256,
    with_ids: bool = True,
) -> DataFrame:
    """Split documents into chunks and assign each chunk to a training sequence.

    ``eos_id`` is appended to each document's tokens, so a null or empty text becomes a one-token chunk. Rows with
    a null id are dropped, and duplicate ids are packed once. Chunks of equal size are ranked by
    their id and its hash, so the result is independent of row order and partitioning.

    Args:
        docs: The documents to pack.
        tokenizer_path: Path to a JSON file in the ``tokenizers`` library's format.
        eos_id: The token id appended to every document.
        sequence_length: Maximum number of tokens per sequence.
        n_sizes: Number of histogram bins. Lengths are planned as multiples of ``sequence_length / n_sizes``.
        with_ids: Whether to include the token ids, which ``assemble_sequences`` requires, or return only the layout.

    Returns:
        One row per chunk: doc_id; start and length of the chunk in the document; ids_crc32, the checksum of its ids
        as little-endian 32-bit integers; doc_tokens; zero-based sequence_id; offset in that sequence; and ids if
        ``with_ids`` is set.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    n_sizes = min(n_sizes, sequence_length)
    chunks_df = store(
        _chunk_documents(
            Corpus.of(docs), tokenizer_path, eos_id, sequence_length, with_ids
        )
    )
    binned_df = chunks_df.withColumn(
        "_size", F.ceil(F.col("length") * n_sizes / sequence_length)
    )

    histogram = dict(binned_df.groupBy("_size").count().collect())
    slots_df = create_small_dataframe(
        spark, _slots(solve_cutting_stock(histogram, n_sizes)), _SLOTS_SCHEMA
    )
    rank = F.col("_rank")
    preceding_window = (
        Window.partitionBy("sequence_id")
        .orderBy("doc_id", "start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _with_rank(binned_df, histogram)
        .join(F.broadcast(slots_df), "_size")
        .filter((F.col("_first_rank") <= rank) & (rank < F.col("_end_rank")))
        .withColumn(
            "sequence_id",
            F.expr("_first_sequence + (_rank - _first_rank) div _per_sequence"),
        )
        .withColumn(
            "offset", F.coalesce(F.sum("length").over(preceding_window), F.lit(0))
        )
        .select(
            *chunks_df.drop("ids").columns,
            "sequence_id",
            "offset",
            *(["ids"] if with_ids else []),
        )
    )


def assemble_sequences(
    packed_df: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Concatenate the chunks from ``pack`` into one row per sequence.

    Each row has sequence_id, ids, n_tokens before padding, and the document id and offset of each chunk.
    A sequence is padded to ``sequence_length`` unless its length is already a power of two.
    """
    chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    n_tokens = F.col("n_tokens")
    n_pad_tokens = (
        F.when(F.bit_count(n_tokens) == 1, 0)
        .otherwise(sequence_length - n_tokens)
        .cast("int")
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(chunks.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            F.concat(
                F.flatten("pieces.ids"), F.array_repeat(F.lit(pad_id), n_pad_tokens)
            ).alias("ids"),
            n_tokens,
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _chunk_documents(
    corpus: Corpus,
    tokenizer_path: str | Path,
    eos_id: int,
    sequence_length: int,
    with_ids: bool,
) -> DataFrame:
    definition = corpus.docs.sparkSession.sparkContext.broadcast(
        read_definition(tokenizer_path)
    )

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, block in iter_document_blocks(batches):
            encoded = load_tokenizer(definition.value).encode(block)
            ids = np.insert(
                encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], eos_id
            )
            doc_tokens = encoded.value_lengths().to_numpy().astype(np.int64) + 1
            n_chunks = (doc_tokens - 1) // sequence_length + 1
            rows = sizes_to_group_ids(n_chunks)
            starts = ragged_range(n_chunks) * sequence_length
            lengths = np.minimum(doc_tokens[rows] - starts, sequence_length)
            offsets = sizes_to_offsets(lengths)
            columns = {
                "doc_id": doc_ids[rows],
                "start": starts,
                "length": lengths,
                "ids_crc32": [
                    zlib.crc32(ids[start:end])
                    for start, end in pairwise(offsets.tolist())
                ],
                "doc_tokens": doc_tokens[rows],
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()), ids
                )
            yield pa.record_batch(columns)

    return corpus.texts.mapInArrow(
        tokenize_and_chunk,
        f"{_CHUNKS_SCHEMA}, ids array<int>" if with_ids else _CHUNKS_SCHEMA,
    )


def _with_rank(binned_df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add each chunk's zero-based rank within its size. At most ``_MAX_GROUPS`` counts per size are broadcast."""
    counts = np.array(
        [histogram.get(size, 0) for size in range(max(histogram, default=0) + 1)]
    )
    n_groups = F.get(
        F.lit(np.minimum(counts // _CHUNKS_PER_GROUP + 1, _MAX_GROUPS)),
        F.col("_size").cast("int"),
    )
    salted_df = binned_df.withColumn(
        "_group", F.pmod(F.xxhash64("doc_id", "start"), n_groups)
    )
    running_count = F.sum("count").over(Window.partitionBy("_size").orderBy("_group"))
    offsets_df = (
        salted_df.groupBy("_size", "_group")
        .count()
        .withColumn("_earlier", running_count - F.col("count"))
        .drop("count")
    )
    rank_in_group = F.row_number().over(
        Window.partitionBy("_size", "_group").orderBy("doc_id", "start")
    )
    return salted_df.join(F.broadcast(offsets_df), ["_size", "_group"]).withColumn(
        "_rank", F.col("_earlier") + rank_in_group - 1
    )


def _slots(plan: Mapping[Pattern, int]) -> Iterator[tuple[int, ...]]:
    """For each size in each pattern, yield the range of chunk ranks assigned to the pattern's sequences."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for pattern, n_sequences in sorted(plan.items(), reverse=True):
        for size, per_sequence in Counter(pattern).items():
            end_rank = next_rank[size] + per_sequence * n_sequences
            yield size, next_rank[size], end_rank, per_sequence, first_sequence
            next_rank[size] = end_rank
        first_sequence += n_sequences
