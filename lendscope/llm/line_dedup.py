"""Remove boilerplate lines that occur in many documents, such as menus, notices and signatures.

Only line hashes are shuffled. They are range-partitioned and sorted by hash, document and position, so each task
streams through its partition and sees a line's earliest occurrence first. Partitioning on both hash and document
spreads a very common line across many tasks to avoid skew. The result is one compressed bitmap per affected document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.arrays import sizes_to_group_ids, ragged_range, run_starts
from lendscope.llm.corpus import (
    Corpus,
    join_on_doc_id,
    text_or_empty,
    unique_column_name,
)
from lendscope.llm.runtime import Workspace, prepare_workers, store

_HASH_COLUMNS = ("hash_high", "hash_low")
_LINES_SCHEMA = "hash_high long, hash_low long, doc_id long, position long"
_WHITESPACE = " \t\n\v\f\r"


def drop_repeated_lines(
    docs: DataFrame,
    *,
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
    details: bool = True,
) -> DataFrame:
    """Remove lines repeated across documents. See ``build_keep_bitmaps`` and ``apply_bitmaps`` for the arguments.

    A null or empty text counts as one empty line, and a text whose lines are all removed becomes empty. Rows with
    a null id are dropped, and duplicate ids are counted and returned once.
    """
    corpus = Corpus.of(docs)
    return apply_bitmaps(
        corpus.docs,
        _build_keep_bitmaps(corpus, min_documents, min_chars, keep_first),
        details=details,
    )


def build_keep_bitmaps(
    docs: DataFrame,
    *,
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Return (doc_id, n_dropped, keep_bitmap) for each document with at least one line to drop.

    Texts are split on line feeds. Lines are compared by a 128-bit hash of their normalized key: the line with ASCII
    whitespace trimmed and A-Z lowercased. The bitmap is zlib-compressed and has one bit per line, in little-endian
    bit order. A set bit means the line is kept. Lines past the end of the bitmap are also kept.

    Args:
        docs: Input documents.
        min_documents: Drop all lines whose key occurs in at least this many documents.
        min_chars: Always keep lines whose key has fewer code points than this.
        keep_first: Keep the first occurrence of each repeated key, in the document with the smallest id.
    """
    return _build_keep_bitmaps(Corpus.of(docs), min_documents, min_chars, keep_first)


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, *, details: bool = True
) -> DataFrame:
    """Filter lines using the output of ``build_keep_bitmaps``.

    If ``details`` is set, add the columns ``n_lines`` (the line count before filtering) and ``n_dropped``.
    """
    prepare_workers(docs.sparkSession)
    temp_col_name = unique_column_name(docs, "verdict")
    bitmap_structs = bitmaps.select(
        "doc_id", F.struct("n_dropped", "keep_bitmap").alias(temp_col_name)
    )
    bitmap_struct = F.col(temp_col_name)
    filtered = F.arrow_udf(_filter_lines, "text string, n_lines long")(
        text_or_empty(), bitmap_struct["keep_bitmap"]
    )
    columns = {"text": filtered["text"]}
    if details:
        columns |= {
            "n_lines": filtered["n_lines"],
            "n_dropped": F.coalesce(bitmap_struct["n_dropped"], F.lit(0)),
        }
    return join_on_doc_id(docs, bitmap_structs).withColumns(columns).drop(temp_col_name)


def _build_keep_bitmaps(
    corpus: Corpus, min_documents: int, min_chars: int, keep_first: bool
) -> DataFrame:
    if min_documents < 1:
        raise ValueError("min_documents must be at least 1")
    spark = corpus.docs.sparkSession
    prepare_workers(spark)
    with Workspace(spark) as workspace:
        # Materialize the hashes, or sampling the range partition bounds would read and hash every text again.
        lines = workspace.store(
            corpus.texts.mapInArrow(
                partial(_hash_lines, min_chars=min_chars), _LINES_SCHEMA
            )
        )
        sorted_lines = lines.repartitionByRange(
            *_HASH_COLUMNS, "doc_id"
        ).sortWithinPartitions(*_HASH_COLUMNS, "doc_id", "position")
        scan = partial(_scan_range, min_documents=min_documents, keep_first=keep_first)
        candidates = workspace.store(
            sorted_lines.mapInArrow(scan, f"{_LINES_SCHEMA}, settled boolean")
        )

        dropped = candidates.filter("settled").unionByName(
            _resolve_boundary_lines(
                candidates.filter("not settled"), min_documents, keep_first
            )
        )
        positions = dropped.groupBy("doc_id").agg(
            F.collect_list("position").alias("positions")
        )
        bitmap = F.arrow_udf(_encode_bitmaps, "binary")("positions").alias(
            "keep_bitmap"
        )
        return store(
            positions.select(
                "doc_id", F.size("positions").cast("long").alias("n_dropped"), bitmap
            )
        )


def _hash_lines(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = pc.split_pattern(batch["text"], "\n")
        keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), _WHITESPACE))
        eligible_idx = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        digests = map(
            xxhash.xxh3_128_digest,
            keys.cast(pa.large_binary()).to_numpy(zero_copy_only=False)[eligible_idx],
        )
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        n_lines = lines.value_lengths().to_numpy()
        doc_ids = batch["doc_id"].take(sizes_to_group_ids(n_lines)[eligible_idx])
        positions = ragged_range(n_lines)[eligible_idx]
        yield pa.record_batch(
            [high, low, doc_ids, positions], [*_HASH_COLUMNS, "doc_id", "position"]
        )


def _scan_range(
    batches: Iterator[pa.RecordBatch], min_documents: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the lines to drop from a sorted partition, plus boundary lines with ``settled`` set to false.

    Boundary lines depend on other partitions. They are those in the first ``min_documents`` documents of the
    partition's first and last key. At most that many documents' lines for one key are carried over between batches.
    """
    carryover = first_key = None
    for batch in batches:
        lines = batch if carryover is None else pa.concat_batches([carryover, batch])
        high, low, doc_ids = (
            lines[name].to_numpy() for name in (*_HASH_COLUMNS, "doc_id")
        )
        first_key = first_key or (high[0], low[0])
        is_first = run_starts(high, low)
        is_new_doc = run_starts(high, low, doc_ids)
        key_idx = np.cumsum(is_first) - 1
        running_doc_count = np.cumsum(is_new_doc)
        in_leading_docs = (
            running_doc_count - running_doc_count[is_first][key_idx] < min_documents
        )

        is_carryover = in_leading_docs & (key_idx == key_idx[-1])
        is_unresolved = in_leading_docs & (high == first_key[0]) & (low == first_key[1])
        drop_mask = (np.bincount(key_idx, is_new_doc)[key_idx] >= min_documents) & ~(
            is_first & keep_first
        )
        yield lines.append_column("settled", pa.array(~is_unresolved)).filter(
            (drop_mask | is_unresolved) & ~is_carryover
        )
        carryover = lines.filter(is_carryover)
    if carryover is not None:
        yield carryover.append_column(
            "settled", pa.array(np.zeros(len(carryover), bool))
        )


def _resolve_boundary_lines(
    lines: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return the boundary lines to drop. Each partition contributes at most ``min_documents`` documents per key."""
    key_window = Window.partitionBy(*_HASH_COLUMNS)
    return (
        lines.withColumn(
            "nth_document", F.dense_rank().over(key_window.orderBy("doc_id"))
        )
        .withColumn(
            "nth_line", F.row_number().over(key_window.orderBy("doc_id", "position"))
        )
        .withColumn("n_documents", F.max("nth_document").over(key_window))
        .filter(
            (F.col("n_documents") >= min_documents)
            & (F.col("nth_line") > int(keep_first))
        )
        .select(*lines.columns)
    )


def _encode_bitmaps(dropped: pa.Array) -> pa.Array:
    bitmaps = []
    for positions in dropped.to_numpy(zero_copy_only=False):
        drop_mask = np.zeros(positions.max() + 1, bool)
        drop_mask[positions] = True
        bitmaps.append(zlib.compress(~np.packbits(drop_mask, bitorder="little")))
    return pa.array(bitmaps, pa.binary())


def _filter_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    output_texts = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    n_lines = [text.count(b"\n") + 1 for text in output_texts]
    for row in np.flatnonzero(bitmaps.is_valid()):
        keep_bits = np.frombuffer(zlib.decompress(bitmaps[row].as_py()), np.uint8)
        drop_mask = np.unpackbits(~keep_bits, count=n_lines[row], bitorder="little")
        output_texts[row] = b"\n".join(
            compress(output_texts[row].split(b"\n"), drop_mask == 0)
        )
    columns = [
        pa.array(output_texts, pa.binary()).view(pa.string()),
        pa.array(n_lines, pa.int64()),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_lines"])
