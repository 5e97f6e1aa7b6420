"""Score document quality with a factorisation machine.

The features are hashed words, structural text statistics and hashed metadata, and the model learns their pairwise
interactions. It is fitted on a bounded sample of labelled documents and has a fixed size of a few
megabytes, so scoring is a map-only operation with a broadcast model.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.arrays import (
    mix64,
    sizes_to_offsets,
    sizes_to_group_ids,
    ragged_range,
    runs,
)
from lendscope.llm.blocks import TextBlock, iter_block_slices
from lendscope.llm.corpus import sample_labelled_documents, text_or_empty
from lendscope.llm.factorisation_machine import FactorisationMachine, SparseRows
from lendscope.llm.runtime import prepare_workers

# The fraction of a text in each of these character classes is a feature.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
    "#$%&*<>\\^_`{|}~",
    " \t",
    "\n",
)
_N_STATISTICS = len(_CHARACTER_CLASSES) + 6
_METADATA_BUCKETS = 1 << 12
_WORD_BUCKETS = 1 << 16

# Feature 0 is the bias, followed by the statistics, metadata and word features, in that order.
_METADATA_OFFSET = 1 + _N_STATISTICS
_WORD_OFFSET = _METADATA_OFFSET + _METADATA_BUCKETS
_MAX_Z_SCORE = 4


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model with its metadata columns and the training mean and standard deviation of each statistic."""

    machine: FactorisationMachine
    means: np.ndarray
    deviations: np.ndarray
    metadata: Sequence[Column | str]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[Column | str] = (),
        *,
        max_rows: int = 10_000,
    ) -> QualityClassifier:
        """Fit the classifier on labelled documents. If there are none, every score is 0.5.

        Args:
            docs: The input documents. Only labelled ones are used.
            labels: (doc_id, label), with 1 for high quality and 0 for low quality. Null labels are ignored.
            metadata: Categorical columns or expressions, such as the language. Null is its own category.
            max_rows: Maximum number of labelled documents to sample. Their features are collected to the driver.
        """
        prepare_workers(docs.sparkSession)
        featurize_udf = F.arrow_udf(
            _featurize_texts, "features array<int>, values array<float>"
        )
        features_col = featurize_udf(text_or_empty(), _hash_metadata(metadata))
        sample_df = sample_labelled_documents(docs, labels, max_rows).select(
            "doc_id", "label", features_col.alias("row")
        )
        table = sample_df.select("doc_id", "label", "row.*").toArrow().sort_by("doc_id")
        features, values = (
            pc.list_flatten(table[name]).to_numpy() for name in ("features", "values")
        )
        rows = SparseRows(
            pc.list_value_length(table["features"]).to_numpy(), features, values.copy()
        )

        statistics = (
            rows.values[_statistic_indices(rows)]
            if len(table)
            else np.zeros((1, _N_STATISTICS))
        )
        means = statistics.mean(axis=0)
        stds = statistics.std(axis=0) + 0.01
        _standardize(rows, means, stds)
        model = FactorisationMachine.fit(
            rows, table["label"].to_numpy(), _WORD_OFFSET + _WORD_BUCKETS
        )
        return cls(model, means, stds, metadata)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` between 0 and 1 to every row, regardless of its id. Null text is treated as empty."""
        return docs.withColumn("score", self._score(docs))

    def keep(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows scoring at least ``threshold``. A classifier fitted without labels keeps every row."""
        return (
            docs.filter(self._score(docs) >= threshold)
            if self.machine.weights.any()
            else docs
        )

    def _score(self, docs: DataFrame) -> Column:
        prepare_workers(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.machine, self.means, self.deviations)
        )

        @F.arrow_udf("double")
        def score(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            model, means, stds = broadcast_model.value
            scores = []
            for block_slice in iter_block_slices(texts):
                rows = _extract_features(
                    TextBlock.of(texts[block_slice]), metadata[block_slice]
                )
                _standardize(rows, means, stds)
                scores.append(model.probabilities(rows))
            return pa.array(np.concatenate(scores))

        return score(text_or_empty(), _hash_metadata(self.metadata))


def _hash_metadata(metadata: Sequence[Column | str]) -> Column:
    buckets = (
        F.pmod(F.xxhash64(F.lit(i), column), _METADATA_BUCKETS)
        for i, column in enumerate(metadata)
    )
    return F.array(*buckets).cast("array<int>")


def _featurize_texts(texts: pa.Array, metadata: pa.Array) -> pa.Array:
    feature_batches = []
    for block_slice in iter_block_slices(texts):
        rows = _extract_features(
            TextBlock.of(texts[block_slice]), metadata[block_slice]
        )
        offsets = pa.array(sizes_to_offsets(rows.sizes), pa.int32())
        lists = [
            pa.ListArray.from_arrays(offsets, column)
            for column in (rows.features.astype(np.int32), rows.values)
        ]
        feature_batches.append(
            pa.StructArray.from_arrays(lists, ["features", "values"])
        )
    return pa.concat_arrays(feature_batches)


def _extract_features(block: TextBlock, metadata: pa.ListArray) -> SparseRows:
    """Build a sparse feature row for each text.

    Words are weighted by the square root of their relative frequency, which normalises for text length.
    """
    words, n_words = block.word_hashes()
    rows, buckets, counts = _count_per_row(words, n_words, _WORD_BUCKETS)
    categories = metadata.flatten().to_numpy().reshape(len(block), -1)
    n_fixed_features = _METADATA_OFFSET + categories.shape[1]
    n_buckets = np.bincount(rows, minlength=len(block))

    sizes = n_fixed_features + n_buckets
    starts = sizes_to_offsets(sizes)[:-1]
    result = SparseRows(
        sizes, np.zeros(sizes.sum(), np.int64), np.ones(sizes.sum(), np.float32)
    )
    indices = _statistic_indices(result)
    result.features[indices], result.values[indices] = np.arange(
        1, _METADATA_OFFSET
    ), _compute_statistics(block, words, n_words)
    result.features[
        starts[:, np.newaxis] + np.arange(_METADATA_OFFSET, n_fixed_features)
    ] = (_METADATA_OFFSET + categories)
    indices = ragged_range(n_buckets, starts + n_fixed_features)
    result.features[indices], result.values[indices] = _WORD_OFFSET + buckets, np.sqrt(
        counts / n_words[rows]
    )
    return result


def _compute_statistics(
    block: TextBlock, words: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    """Return one row per text: the square roots of its character-class and repetition ratios, then length features."""
    class_lookup = np.full(256, len(_CHARACTER_CLASSES), np.uint8)
    for char_class, characters in enumerate(_CHARACTER_CLASSES):
        class_lookup[list(characters.encode())] = char_class
    classes_per_text = np.split(
        np.frombuffer(block.data.tobytes().translate(class_lookup), np.uint8),
        block.bounds[1:-1],
    )
    class_counts = np.array(
        [
            np.bincount(classes, minlength=len(_CHARACTER_CLASSES) + 1)[:-1]
            for classes in classes_per_text
        ]
    )
    n_bytes = np.diff(block.bounds)
    safe_n_words = np.maximum(n_words, 1)

    prev_words = np.where(ragged_range(n_words) > 0, np.roll(words, 1), np.uint64(0))
    repeat_counts = [
        np.bincount(sizes_to_group_ids(n_words), words == prev_words, len(block))
    ]
    for keys in (words, mix64(prev_words) + words):
        repeat_counts.append(
            n_words
            - np.bincount(
                _count_per_row(keys, n_words, 1 << 36)[0], minlength=len(block)
            )
        )

    ratios = np.column_stack(
        [
            class_counts / np.maximum(n_bytes, 1)[:, np.newaxis],
            *(n / safe_n_words for n in repeat_counts),
        ]
    )
    length_features = (
        np.log1p(n_words),
        (1 + n_words) ** -0.5,
        np.log1p(n_bytes / safe_n_words),
    )
    return np.column_stack([np.sqrt(ratios), *length_features])


def _count_per_row(
    keys: np.ndarray, sizes: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row, bucket, count) arrays for hashed keys concatenated by row. ``n_buckets`` must be a power of two."""
    composite_keys = np.sort(
        sizes_to_group_ids(sizes) * n_buckets + (keys.view(np.int64) & (n_buckets - 1))
    )
    starts, counts = runs(composite_keys)
    return (
        composite_keys[starts] // n_buckets,
        composite_keys[starts] & (n_buckets - 1),
        counts,
    )


def _statistic_indices(rows: SparseRows) -> np.ndarray:
    return sizes_to_offsets(rows.sizes)[:-1, np.newaxis] + np.arange(
        1, _METADATA_OFFSET
    )


def _standardize(rows: SparseRows, means: np.ndarray, stds: np.ndarray) -> None:
    indices = _statistic_indices(rows)
    rows.values[indices] = ((rows.values[indices] - means) / stds).clip(
        -_MAX_Z_SCORE, _MAX_Z_SCORE
    )
