"""Filter documents with interpretable rules: two fixed base rules, then a decision list learned from labels.

The statistics and the rules are built-in Spark expressions, so filtering runs in the JVM without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.corpus import sample_labelled_documents
from lendscope.llm.decision_list import Rule, first_match, learn_rules
from lendscope.llm.text_statistics import text_metrics, with_statistics

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def fit_rules(
    docs: DataFrame, labels: DataFrame, *, max_rows: int = 10_000
) -> tuple[Rule, ...]:
    """Learn rules to reject low-quality documents that pass the base rules. If there are none, return no rules.

    Args:
        docs: The input documents. Only labelled ones are used.
        labels: (doc_id, label), with 1 for high quality and 0 for low quality. Null labels are ignored.
        max_rows: Maximum number of labelled documents to sample. A few metrics for each are collected to the driver.
    """
    metrics = text_metrics()
    sample_df = with_statistics(
        sample_labelled_documents(docs.select("doc_id", "text"), labels, max_rows)
    ).filter(~_fails_base_rules())
    rows = sorted(
        sample_df.select(F.xxhash64("doc_id"), "label", *metrics.values()).collect()
    )
    _, label_values, *metric_values = (
        np.array(rows, float).reshape(len(rows), 2 + len(metrics)).T
    )
    return learn_rules(dict(zip(metrics, metric_values)), label_values == 0)


def apply_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add text statistics and rule results to every row, regardless of its id.

    ``base_failed`` flags texts with fewer than ``MIN_WORDS`` words (including null or empty texts) or with more than
    ``MAX_REPEATED_PERCENT`` percent of their words in repeats. For all other texts, ``rejected_by`` is the first
    matching learned rule, if any. ``kept`` is true if neither applies.
    """
    rejected_by = F.when(~_fails_base_rules(), first_match(rules, text_metrics()))
    flagged_df = with_statistics(docs).withColumns(
        {"base_failed": _fails_base_rules(), "rejected_by": rejected_by}
    )
    return flagged_df.withColumn(
        "kept", ~F.col("base_failed") & F.isnull("rejected_by")
    )


def _fails_base_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
