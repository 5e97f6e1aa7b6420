"""Predefined corpus queries. Each runs one operator with its production settings on a directory of tables.

The queries read ``documents`` (doc_id, text, lang, source, n_chars) and ``labels`` (doc_id, quality), and load
vocabularies from the directory set by ``TOKENIZER_DIR``. Large output values are reported as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm import byte_bpe, language_model
from lendscope.llm.corpus import doc_fold, text_or_empty
from lendscope.llm.line_dedup import drop_repeated_lines
from lendscope.llm.near_duplicates import cluster_near_duplicates
from lendscope.llm.packing import pack
from lendscope.llm.perplexity import score_documents
from lendscope.llm.quality_classifier import QualityClassifier
from lendscope.llm.quality_rules import apply_rules, fit_rules
from lendscope.llm.suffix_dedup import remove_repeats
from lendscope.llm.token_counts import count_tokens
from lendscope.llm.tokenizer_files import resolve_tokenizer_path
from lendscope.sources.tables import read_table

SEQUENCE_LENGTH = 2048
END_ID = 1
MIN_QUALITY = 0.7


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the sequence length."""
    counts_df = count_tokens(
        _read_texts(spark, data_dir), resolve_tokenizer_path("word_bpe_49k.json")
    )
    return counts_df.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > SEQUENCE_LENGTH).alias("over_limit"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction. A quarter of the labels is held out for evaluation."""
    docs = _read_texts(spark, data_dir)
    return (
        fit_quality_classifier(docs, data_dir)
        .score(docs)
        .select(
            "doc_id",
            _is_label_holdout().alias("held_out"),
            "score",
            (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
        )
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by its smallest document id."""
    return cluster_near_duplicates(_read_texts(spark, data_dir))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with the multilingual vocabulary, returning digests of the ids and the text."""
    return byte_bpe.round_trip(
        _read_texts(spark, data_dir),
        resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"),
    ).select(
        "doc_id",
        (F.length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, and summarise the result for each document."""
    deduped_df = drop_repeated_lines(_read_texts(spark, data_dir))
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50 bytes or more found in an earlier document, and summarise the result per document."""
    deduped_df = remove_repeats(_read_texts(spark, data_dir))
    n_removed = F.aggregate(
        "removed_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduped_df.select(
        "doc_id",
        (F.octet_length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, whether it passes the base and learned rules, and which rule rejects it."""
    docs = _read_texts(spark, data_dir)
    flagged_df = apply_rules(
        docs, fit_rules(docs, _read_training_labels(spark, data_dir))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return flagged_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    return pack(
        _read_texts(spark, data_dir),
        tokenizer_path,
        END_ID,
        sequence_length=SEQUENCE_LENGTH,
        with_ids=False,
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability and perplexity under a model trained on 90% of the corpus."""
    docs = _read_texts(spark, data_dir)
    held_out = doc_fold(10) == 0
    model = language_model.train(docs.filter(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def fit_quality_classifier(docs: DataFrame, data_dir: str) -> QualityClassifier:
    """Fit the production classifier. Its only metadata is a text size bucket, to avoid language or source bias."""
    size_bucket = F.floor(F.log2(F.octet_length(text_or_empty()) + 1))
    labels = _read_training_labels(docs.sparkSession, data_dir)
    return QualityClassifier.fit(docs.select("doc_id", "text"), labels, [size_bucket])


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~_is_label_holdout())
    return labels.select("doc_id", F.col("quality").alias("label"))


def _is_label_holdout() -> Column:
    return doc_fold(4) == 2


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
