"""Generate and write a synthetic loan portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscope.sources.files import save_json, save_table
from lendscope.sources.paths import require_disjoint_paths
from lendscope.sources.synthetic import DEFAULT_SEED, generate_synthetic_loans

SAMPLE_SIZE = 3


def generate_book(
    spark: SparkSession,
    output_path: str,
    n_loans: int = 1_000,
    seed: int = DEFAULT_SEED,
    *,
    sample_path: str | None = None,
) -> DataFrame:
    """Write a synthetic portfolio as CSV or Parquet and return the saved DataFrame.

    The first few loans are also written as JSON records to ``sample_path`` (default: ``<output_path>.sample.json``).
    """
    sample_path = sample_path or f"{output_path.rstrip('/')}.sample.json"
    require_disjoint_paths(spark, output_path, sample_path)
    saved = save_table(generate_synthetic_loans(spark, n_loans, seed), output_path)
    save_json(
        generate_synthetic_loans(spark, min(n_loans, SAMPLE_SIZE), seed, partitions=1),
        sample_path,
    )
    return saved
