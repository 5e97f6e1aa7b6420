"""Tests for the join, ordering and aggregation primitives used by the reports."""

from __future__ import annotations

import random
import statistics
from bisect import bisect_right
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.money import (
    RetractableSum,
    split_amount,
    rounded_mean,
    money_sum,
)
from lendscope.functions.values import round_half_even
from lendscope.operators.cleaning import standardize
from lendscope.operators.joins import lookup_join
from lendscope.operators.ordering import medians, running_totals, value_counts
from lendscope.scratch import materialize, get_checkpoint_dir, stage
from lendscope.session import get_broadcast_threshold, create_small_dataframe
from tests.awkward_tables import awkward_tables
from tests.support import (
    create_df,
    largest_task_share,
    get_physical_plan,
    collect_records,
)


def create_numeric_df(spark, values) -> DataFrame:
    return create_small_dataframe(spark, [(value,) for value in values], "x double")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("broadcast_bytes", "strategy"),
    [(10_000, "BroadcastHashJoin"), (50, "ShuffledHashJoin"), (10, "SortMergeJoin")],
)
def test_lookup_join_selects_strategy_by_size_with_identical_results(
    spark, how, broadcast_bytes, strategy
):
    keys = ["hot"] * 50 + [None, "a", "b"]
    lookup = {"hot": 1, None: 2, "a": 3, "unused": 4}
    df = create_small_dataframe(spark, [(key,) for key in keys], "key string")
    lookup_df = create_small_dataframe(spark, lookup.items(), "key string, value int")
    joined_df = lookup_join(
        df, lookup_df, ["key"], how, broadcast_bytes=broadcast_bytes
    )
    expected = {
        "left": [(key, lookup.get(key)) for key in keys],
        "inner": [(key, lookup[key]) for key in keys if key in lookup],
        "left_semi": [(key,) for key in keys if key in lookup],
        "left_anti": [("b",)],
    }
    assert sorted(map(tuple, joined_df.collect()), key=str) == sorted(
        expected[how], key=str
    )
    assert strategy in get_physical_plan(joined_df)


@pytest.mark.parametrize("hot_key", [0, None])
def test_lookup_join_distributes_duplicate_hot_key_rows_across_tasks(
    strained_spark, hot_key
):
    key = F.when(F.col("id") % 4 == 0, F.col("id")).otherwise(hot_key).alias("key")
    skewed_df = strained_spark.range(0, 30_000, numPartitions=24).select(key)
    joined_df = lookup_join(
        skewed_df, strained_spark.range(30_000).toDF("key"), ["key"]
    )
    assert joined_df.count() == 30_000
    assert largest_task_share(joined_df) < 0.6


def test_running_totals_handle_ties_and_distribute_skewed_values(strained_spark):
    rng = random.Random(1)
    values = [
        rng.choice([5.0, 5.0, 5.0, rng.choice([-0.0, 0.0, rng.gauss(0, 1e-3), 1e300])])
        for _ in range(6_000)
    ]
    df = materialize(
        create_numeric_df(strained_spark, values).withColumn("n", F.lit(1))
    )
    totals_df = running_totals(df, "x", ["n"])
    sorted_values = sorted(values)
    expected = [
        (value, bisect_right(sorted_values, value), len(values))
        for value in sorted_values
    ]
    assert (
        sorted((row.x, row.running_n, row.total_n) for row in totals_df.collect())
        == expected
    )
    assert largest_task_share(totals_df) < 0.7


def test_medians_are_exact_in_every_group(spark):
    rng = random.Random(2)
    groups = {
        size: [float(round(rng.expovariate(0.01))) for _ in range(size)]
        for size in (1, 2, 3, 4, 999, 5_000)
    }
    rows = [(size, x) for size, values in groups.items() for x in [*values, None]]
    df = create_small_dataframe(spark, rows, "size int, x double")
    actual = medians(
        materialize(value_counts(df, ["x"], by=["size"])), ["size"]
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (size, size, statistics.median(values)) for size, values in groups.items()
    ]


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([0.1] * 1_000, 100.0),
        ([0.1, 0.2, -0.3], 0.0),
        ([0.00125, 1.0], 1.00125),
        ([1e307], 1e307),
    ],
)
def test_money_sums_are_exact(spark, amounts, total):
    assert (
        create_numeric_df(spark, amounts).agg(money_sum(F.col("x"))).first()[0] == total
    )


@pytest.mark.parametrize(
    ("amounts", "mean"),
    [
        ([0.01, 0.02], 0.02),
        ([0.02, 0.03], 0.02),
        ([-0.02, -0.03], -0.02),
        ([0.025] * 999 + [0.0251], 0.03),
        ([1e30], 1e30),
    ],
)
def test_rounded_mean_rounds_only_exact_ties_to_even(spark, amounts, mean):
    assert (
        create_numeric_df(spark, amounts)
        .agg(rounded_mean(split_amount(F.col("x"))))
        .first()[0]
        == mean
    )


def test_rounded_mean_matches_decimal_arithmetic(spark):
    rng = random.Random(3)
    groups = [
        [
            round(rng.uniform(-1, 3) * 10 ** rng.randrange(9), decimals)
            for _ in range(rng.choice([1, 2, 4, 7]))
        ]
        for decimals in rng.choices([2, 3, 5], k=3_000)
    ]
    df = create_small_dataframe(
        spark,
        [(i, x) for i, group in enumerate(groups) for x in group],
        "i int, x double",
    )
    means = [
        mean
        for _, mean in sorted(
            df.groupBy("i").agg(rounded_mean(split_amount(F.col("x")))).collect()
        )
    ]
    quantized = [
        [Decimal(repr(x)).quantize(Decimal("0.0001"), ROUND_HALF_UP) for x in group]
        for group in groups
    ]
    assert means == [
        float((sum(group) / len(group)).quantize(Decimal("0.01"), ROUND_HALF_EVEN))
        for group in quantized
    ]


def test_retractable_sum_stays_exact_after_retractions(spark):
    retractable_sum = RetractableSum("x")
    entries = retractable_sum.entries(F.col("x"))
    sums_df = create_numeric_df(
        spark, [1e30, 0.01, 1e15 + 0.25, None, -1e30, -1e15 - 0.25]
    ).agg(*(F.sum(entry).alias(name) for name, entry in entries.items()))
    assert sums_df.select(retractable_sum.balance()).first()[0] == 0.01


def test_round_half_even_uses_shortest_decimal_representation(spark):
    values = [units / 1_000 for units in range(-3_000, 3_000, 5)] + [
        0.1 + 0.2,
        123456789.125,
    ]
    rounded = [
        row[0]
        for row in create_numeric_df(spark, values)
        .select(round_half_even(F.col("x"), 2))
        .collect()
    ]
    assert rounded == [
        float(Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_EVEN))
        for value in values
    ]


def test_standardize_is_idempotent(spark):
    standardized_df = standardize(create_df(spark, awkward_tables()["loans"]))
    assert collect_records(standardize(standardized_df)) == collect_records(
        standardized_df
    )


@pytest.mark.parametrize(
    ("setting", "limit"),
    [("-1", -1), ("1024", 1024), ("10485760b", 10 << 20), ("64MB", 64 << 20)],
)
def test_broadcast_threshold_is_read_from_session_config(spark, setting, limit):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", setting)
    assert get_broadcast_threshold(session) == limit


def test_intermediate_results_are_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(5))
    staged_df = stage(spark.range(5))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert all(str(checkpoint_dir) in path for path in staged_df.inputFiles())
    assert (
        sorted(materialized_df.collect())
        == sorted(staged_df.collect())
        == spark.range(5).collect()
    )


def test_checkpoint_dir_is_required_on_cluster():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
