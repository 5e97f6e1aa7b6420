from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pytest

from lendscope.models.comparables import find_comparables
from lendscope.models.kd_tree import find_nearest_neighbours
from lendscope.models.segments import SEGMENT_AXES
from lendscope.scratch import get_checkpoint_dir
from tests.support import create_df, loan, create_outcomes_df


def pairwise_distances(points: np.ndarray, queries: np.ndarray) -> np.ndarray:
    return np.linalg.norm(queries[:, np.newaxis] - points, axis=2)


@pytest.mark.parametrize("n_points", [1, 4, 25, 3_000])
def test_kd_tree_finds_nearest_neighbours_with_ties(n_points):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(n_points, 3)).round()
    queries = rng.normal(size=(500, 3)).round(1)
    indices, distances = find_nearest_neighbours(points, queries, 5)
    assert distances == pytest.approx(
        np.sort(pairwise_distances(points, queries))[:, :5]
    )
    assert distances == pytest.approx(
        np.take_along_axis(pairwise_distances(points, queries), indices, axis=1)
    )
    assert all(len(set(row)) == min(n_points, 5) for row in indices)


@pytest.mark.parametrize(
    ("n_decided", "loans_per_cell"), [(600, 30), (3, 20_000), (0, 20_000)]
)
def test_comparables_match_brute_force_with_duplicate_feature_vectors(
    spark, n_decided, loans_per_cell
):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(map(loan, range(1_500))).set_index("loan_id", drop=False)
    is_randomized = rng.random(len(pdf)) > 1 / 3
    pdf.loc[is_randomized, "credit_score"] = rng.integers(600, 800, is_randomized.sum())
    pdf.loc[is_randomized, "payment_history_score"] = rng.integers(
        95, 101, is_randomized.sum()
    )
    pdf.loc[is_randomized, "loan_amount"] = rng.lognormal(7, 1, is_randomized.sum())
    outcomes = dict(
        zip(pdf.loan_id[:n_decided], (rng.random(n_decided) < 0.3).tolist())
    )

    df = create_df(
        spark,
        [
            *pdf.to_dict("records"),
            loan(9_000, credit_score=999.0),
            loan(9_001, loan_amount=None),
        ],
    )
    outcomes_df = create_outcomes_df(
        spark,
        [*outcomes.items(), (pdf.index[-1], None), (loan(9_000)["loan_id"], True)],
    )
    result_pdf = (
        find_comparables(df, outcomes_df, loans_per_cell=loans_per_cell)
        .toArrow()
        .to_pandas()
    )
    result_pdf = result_pdf.sort_values(["loan_id", "list_position"])

    features = pdf.assign(loan_amount=np.log(pdf.loan_amount))[list(SEGMENT_AXES)]
    points = ((features - features.mean()) / features.std()).fillna(0)
    k = min(n_decided, 5)
    expected_positions = [
        (loan_id, position + 1)
        for loan_id in pdf.index[n_decided:]
        for position in range(k)
    ]
    assert list(zip(result_pdf.loan_id, result_pdf.list_position)) == expected_positions
    expected = np.sort(
        pairwise_distances(points[:n_decided].to_numpy(), points[n_decided:].to_numpy())
    )[:, :k]
    assert result_pdf.distance.to_numpy() == pytest.approx(expected.ravel())
    deltas = (
        points.loc[result_pdf.loan_id].to_numpy()
        - points.loc[result_pdf.comparable_id].to_numpy()
    )
    assert result_pdf.distance.to_numpy() == pytest.approx(
        np.linalg.norm(deltas, axis=1)
    )
    assert list(result_pdf.defaulted) == [
        outcomes[loan_id] for loan_id in result_pdf.comparable_id
    ]
    assert not result_pdf.duplicated(["loan_id", "comparable_id"]).any()


def test_large_k_results_are_exact_across_cells_without_being_materialized(spark):
    amounts = np.random.default_rng(2).lognormal(7, 1, 2_000)
    loans = [loan(i, loan_amount=amount) for i, amount in enumerate(amounts)]
    outcomes_df = create_outcomes_df(
        spark, [(row["loan_id"], False) for row in loans[:1_000]]
    )
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    existing_files = set(checkpoint_dir.glob("run-*/*.parquet"))
    result = find_comparables(
        create_df(spark, loans), outcomes_df, 40, loans_per_cell=200
    ).toArrow()

    points = (np.log(amounts) / np.log(amounts).std(ddof=1))[:, np.newaxis]
    expected = np.sort(pairwise_distances(points[:1_000], points[1_000:]))[:, :40]
    distances = result.sort_by(
        [("loan_id", "ascending"), ("list_position", "ascending")]
    )["distance"].to_numpy()
    assert distances == pytest.approx(expected.ravel())
    staged_bytes = sum(
        file.stat().st_size
        for file in set(checkpoint_dir.glob("run-*/*.parquet")) - existing_files
    )
    assert 0 < staged_bytes < distances.nbytes / 2
