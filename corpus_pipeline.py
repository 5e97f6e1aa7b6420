"""Pipeline from raw documents to packed training sequences: filter, deduplicate at three granularities, and pack.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last
preserve the input columns and recompute ``n_chars`` when the text changes. From the second stage on, null text
is treated as empty, rows with a null id are dropped, and rows are deduplicated by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.line_dedup import drop_repeated_lines
from lendscope.llm.near_duplicates import drop_near_duplicates
from lendscope.llm.packing import pack
from lendscope.llm.queries import (
    END_ID,
    MIN_QUALITY,
    SEQUENCE_LENGTH,
    fit_quality_classifier,
)
from lendscope.llm.runtime import Workspace, store
from lendscope.llm.suffix_dedup import remove_repeats
from lendscope.llm.tokenizer_files import resolve_tokenizer_path
from lendscope.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table in ``sf_dir``."""
    return fit_quality_classifier(docs, sf_dir).keep(docs, MIN_QUALITY)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents."""
    return _with_n_chars(drop_repeated_lines(docs, details=False))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that also appear in a document with a smaller id."""
    return _with_n_chars(remove_repeats(docs, details=False))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return pack(
        docs,
        resolve_tokenizer_path("byte_bpe_50k.json"),
        END_ID,
        sequence_length=SEQUENCE_LENGTH,
        with_ids=False,
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_common_lines),
    ("near_dedup", keep_one_of_each_group),
    ("suffix_dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    *cleaning_stages, (_, final_stage) = STAGES
    source_df = docs = read_table(spark, sf_dir, "documents")
    with Workspace(spark) as workspace:
        for _, stage in cleaning_stages:
            docs, previous_df = workspace.store(stage(spark, docs, sf_dir)), docs
            if previous_df is not source_df:
                workspace.discard(previous_df)
        return store(final_stage(spark, docs, sf_dir))


def _with_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("long"))
