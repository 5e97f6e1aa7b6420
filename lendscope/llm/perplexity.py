"""Score documents with a ``LanguageModel`` that is too large to broadcast.

A bounded set of frequent words and bigrams is broadcast and scored map-side, so no hot keys are shuffled.
The rest are looked up in the model shard responsible for their key, which returns one partial sum per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.arrays import distinct, find, sizes_to_group_ids
from lendscope.llm.blocks import iter_document_blocks
from lendscope.llm.corpus import Corpus
from lendscope.llm.language_model import (
    FREQUENT_PAIRS,
    FREQUENT_WORDS,
    PAIRS,
    WORDS,
    LanguageModel,
    hash_bigrams,
    tokenize_block,
)
from lendscope.llm.packets import (
    PACKET_SCHEMA,
    PART_BYTES,
    RecordLayout,
    shuffle_and_apply,
    only,
    partition_for_document,
    partition_for_hash,
    truncate_hashes,
)
from lendscope.llm.runtime import prepare_workers

_WORD_LOOKUPS = RecordLayout("asked_words", key=np.uint64, doc_id=np.int64)
_PAIR_LOOKUPS = RecordLayout("asked_pairs", key=np.uint64, doc_id=np.int64)
_SUMS = RecordLayout(
    "sums",
    doc_id=np.int64,
    n_tokens=np.uint32,
    n_known=np.uint32,
    base=np.float64,
    score=np.float32,
)


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    *,
    smoothing: float = 0.1,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Compute each document's log probability under the model and under a unigram baseline.

    A null or empty text is scored as a single end token. Rows with a null id are dropped, and duplicate ids
    are scored once.

    Args:
        docs: The documents to score, which need not be the model's training data.
        model: The result of ``language_model.train``.
        smoothing: The baseline's additive smoothing constant, applied to every word and to one unknown word.
        part_bytes: Bytes of input text per logical partition. Does not affect the result.

    Returns:
        doc_id; n_tokens, the word count plus one end token; n_known, the number seen in training; base_score and
        score, the log10 probabilities under the baseline and the model; and the model's per-token perplexity.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    corpus = Corpus.of(docs)
    # If the corpus is much larger than the training corpus, spread its lookups across replicas of each shard.
    n_shards = model.n_parts
    n_replicas = max(1, corpus.n_parts(part_bytes) // n_shards)
    n_partitions = n_shards * n_replicas
    unknown_score = model.unknown_score

    packets = only(model.packets, FREQUENT_WORDS, FREQUENT_PAIRS).toArrow()
    frequent_ngrams = spark.sparkContext.broadcast(
        (FREQUENT_WORDS.read(packets), FREQUENT_PAIRS.read(packets))
    )

    def sum_word_scores(
        n_rows: int, word_rows: np.ndarray, counts: np.ndarray, scores: np.ndarray
    ) -> list[np.ndarray]:
        """Return each row's known-word count and its baseline and model score gains relative to unknown words."""
        gains = (
            None,
            np.log10(1 + counts / smoothing),
            scores.astype(float) - unknown_score,
        )
        return [np.bincount(word_rows, gain, n_rows) for gain in gains]

    def emit_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (words, counts, word_scores), (pairs, pair_scores) = frequent_ngrams.value
        for doc_ids, block in iter_document_blocks(batches):
            contexts, tokens, n_tokens = tokenize_block(block)
            rows = sizes_to_group_ids(n_tokens)
            keys = hash_bigrams(contexts, tokens)
            token_doc_ids = doc_ids[rows]
            replica_ids = partition_for_document(doc_ids, n_replicas)[rows]

            found, indices = find(words, tokens)
            n_known, base, score = sum_word_scores(
                len(block), rows[found], counts[indices], word_scores[indices]
            )
            partition_ids = (
                partition_for_hash(tokens[~found], n_shards) * n_replicas
                + replica_ids[~found]
            )
            yield _WORD_LOOKUPS.scatter(
                partition_ids, tokens[~found], token_doc_ids[~found]
            )

            found, indices = find(pairs, keys)
            score = score + np.bincount(rows[found], pair_scores[indices], len(block))
            partition_ids = (
                partition_for_hash(keys[~found], n_shards) * n_replicas
                + replica_ids[~found]
            )
            yield _PAIR_LOOKUPS.scatter(
                partition_ids, truncate_hashes(keys[~found]), token_doc_ids[~found]
            )
            yield _SUMS.scatter(
                partition_for_document(doc_ids, n_partitions),
                doc_ids,
                n_tokens,
                n_known,
                base,
                score,
            )

    def resolve_lookups(
        partition_id: int, packets: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        (words, counts, word_scores), (word_lookups, word_doc_ids) = WORDS.read(
            packets
        ), _WORD_LOOKUPS.read(packets)
        (pairs, pair_scores), (pair_lookups, pair_doc_ids) = PAIRS.read(
            packets
        ), _PAIR_LOOKUPS.read(packets)
        word_found, word_indices = find(words, word_lookups)
        pair_found, pair_indices = find(pairs.view(np.uint64), pair_lookups)

        doc_ids, rows = distinct(
            np.concatenate([word_doc_ids[word_found], pair_doc_ids[pair_found]])
        )
        n_known, base, score = sum_word_scores(
            len(doc_ids),
            rows[: len(word_indices)],
            counts[word_indices],
            word_scores[word_indices],
        )
        score = score + np.bincount(
            rows[len(word_indices) :], pair_scores[pair_indices], len(doc_ids)
        )
        yield _SUMS.scatter(
            partition_for_document(doc_ids, n_partitions),
            doc_ids,
            np.zeros(len(doc_ids)),
            n_known,
            base,
            score,
        )
        yield _SUMS.send(partition_id, *_SUMS.read(packets))

    def merge_partial_sums(_: int, packets: pa.Table) -> Iterator[pa.RecordBatch]:
        record_doc_ids, *columns = _SUMS.read(packets)
        doc_ids, rows = distinct(record_doc_ids)
        sums = [np.bincount(rows, column) for column in columns]
        yield pa.record_batch(
            [doc_ids, *sums], ["doc_id", "n_tokens", "n_known", "base", "score"]
        )

    replica_partitions = F.explode(
        F.sequence(F.col("part") * n_replicas, (F.col("part") + 1) * n_replicas - 1)
    )
    shards_df = only(model.packets, WORDS, PAIRS).withColumn("part", replica_partitions)
    partial_sums_df = shuffle_and_apply(
        corpus.texts.mapInArrow(emit_lookups, PACKET_SCHEMA).unionByName(shards_df),
        resolve_lookups,
    )
    totals_df = shuffle_and_apply(
        partial_sums_df,
        merge_partial_sums,
        "doc_id long, n_tokens double, n_known double, base double, score double",
    )

    n_tokens = F.col("n_tokens")
    unknown_base = math.log10(
        smoothing / (model.n_tokens + smoothing * (model.n_words + 1))
    )
    return totals_df.select(
        "doc_id",
        n_tokens.cast("long").alias("n_tokens"),
        F.col("n_known").cast("long").alias("n_known"),
        (F.col("base") + n_tokens * unknown_base).alias("base_score"),
        (F.col("score") + n_tokens * unknown_score).alias("score"),
    ).withColumn("perplexity", F.pow(10.0, -F.col("score") / n_tokens))
