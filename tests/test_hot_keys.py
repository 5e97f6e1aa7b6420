"""Tests for skewed loan data in which one customer accounts for most of the rows."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lendscope.operators.customers import open_loans_at_origination
from lendscope.operators.hot_keys import SALT, HotKeys
from tests.awkward_tables import make_dirty_loan, write_tables
from tests.support import largest_task_share


@pytest.fixture(scope="module")
def pooled_book(tmp_path_factory) -> Path:
    rng = random.Random(11)
    loans = [make_dirty_loan(rng, 4_000) for _ in range(4_000)]
    hot_key_rows = [row | {"customer_id": "CUST000001"} for row in loans[1_500:]]
    return write_tables(
        tmp_path_factory.mktemp("pooled"),
        {"loans": loans[:1_500] + hot_key_rows + hot_key_rows[:100]},
    )


def test_salt_count_is_proportional_to_hot_key_frequency(spark):
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, -1).when(row_id % 10 != 1, row_id).alias("key")
    df = spark.range(200_000).select(key)
    hot_keys = HotKeys.of(df, ["key"])

    salt_counts_df = (
        hot_keys.with_every_salt(df.distinct())
        .groupBy("key")
        .agg(F.count_distinct(SALT).alias("n_salts"))
    )
    assert dict(salt_counts_df.filter("n_salts > 1").collect()) == pytest.approx(
        {-1: 32, None: 7}, abs=3
    )
    assert [split_df.count() for split_df in hot_keys.split(df)] == [120_000, 80_000]


def test_empty_table_has_no_hot_keys(spark):
    assert HotKeys.of(spark.range(0), ["id"]).salt_counts.isEmpty()


def test_open_loans_parallelism_scales_with_input_size(spark, small_tasks):
    loans_df = spark.range(20_000).selectExpr(
        "string(id) AS loan_id",
        "string(if(id < 10000, id div 2, -1)) AS customer_id",
        "100d AS loan_amount",
        "date_from_unix_date(int(id % 2)) AS start_date",
        "date_from_unix_date(30) AS end_date",
    )
    result_df = open_loans_at_origination(loans_df)
    balances_df = result_df.groupBy("open_loans", "open_amount").count()
    assert sorted(balances_df.collect()) == [
        (0, 0.0, 10_000),
        (1, 100.0, 5_000),
        (5_000, 500_000.0, 5_000),
    ]
    assert largest_task_share(result_df.filter("customer_id != '-1'")) < 0.1
