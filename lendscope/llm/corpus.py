"""Corpus helpers shared by the operators: deduplication by id, size statistics and labelled sampling."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def doc_fold(n_folds: int) -> Column:
    """Assign each document a deterministic fold: the CRC-32 of its id as a string, modulo ``n_folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return the columns of ``df`` in order, backtick-quoted to handle special characters in their names."""
    return [df["`" + name.replace("`", "``") + "`"] for name in df.columns]


def join_on_doc_id(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join ``results`` (at most one row per ``doc_id``) to ``docs``, preserving the column order of ``docs``.

    The results grow with the corpus, so they are never broadcast. A shuffle hash join with the results as the
    build side avoids sorting the document texts.
    """
    result_columns = [] if how == "left_anti" else results.drop("doc_id").columns
    return docs.join(results.hint("shuffle_hash"), "doc_id", how).select(
        *quoted_columns(docs), *result_columns
    )


@dataclass(frozen=True)
class Corpus:
    """Documents deduplicated by ``doc_id``, with the size statistics that operators use for partitioning."""

    docs: DataFrame
    n_documents: int
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame) -> Corpus:
        """Compute size statistics in one scan, drop null ids, and deduplicate by id, keeping the text that sorts last."""
        docs = docs.filter(F.col("doc_id").isNotNull())
        id_stats = docs.groupBy("doc_id").agg(
            F.count("*").alias("n"),
            F.max(F.octet_length(text_or_empty())).alias("size"),
        )
        [(n_documents, max_rows_per_id, n_bytes)] = id_stats.agg(
            F.count("*"), F.max("n"), F.sum("size")
        ).collect()
        if n_documents and max_rows_per_id > 1:
            row = F.struct(*quoted_columns(docs))
            selected_row = F.max_by(row, F.struct(text_or_empty(), F.to_json(row)))
            docs = docs.groupBy("doc_id").agg(selected_row.alias("row")).select("row.*")
        return cls(docs, n_documents, n_bytes or 0)

    @property
    def texts(self) -> DataFrame:
        """The (doc_id, text) projection, with null text replaced by an empty string."""
        return self.docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
        )

    def n_parts(self, partition_bytes: int) -> int:
        """Return the number of partitions needed for each to cover about ``partition_bytes`` of input text."""
        return max(1, math.ceil(self.n_bytes / partition_bytes))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents with their ``label``, selected deterministically by a hash of the id.

    Only the sampled labels are broadcast, and only the matching documents are shuffled.

    Args:
        docs: Documents to sample from. For duplicate ids, the text that sorts last is kept.
        labels: (doc_id, label) with labels 0 and 1. Other values and nulls are ignored; conflicts resolve to 0.
        max_rows: Maximum sample size.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").cast("int").isin(0, 1)
    )
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.min(F.col("label").cast("int")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    sample = docs.drop("label").join(F.broadcast(sampled_labels), "doc_id")
    return (
        sample.groupBy("doc_id")
        .agg(F.max_by(F.struct("*"), text_or_empty()).alias("row"))
        .select("row.*")
    )
