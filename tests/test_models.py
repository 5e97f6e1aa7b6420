"""Test the models against brute-force references, optimality conditions and holdout accuracy."""

from __future__ import annotations

import math
from datetime import date, timedelta
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lendscope import DEFAULT_RULES, load_rules, score
from lendscope.models.default_probability import calibration_table
from lendscope.models.regressions import (
    PRICING_FACTORS,
    estimate_credit_scores,
    fit_pricing_by_purpose,
)
from lendscope.models.risk_weights import fit_risk_weights
from lendscope.models.scorecard import learn_scorecard
from lendscope.models.segments import SEGMENT_AXES, segment_loans
from lendscope.models.strangeness import rank_by_anomaly_score
from lendscope.models.thresholds import fit_natural_breaks
from lendscope.plans.training import forecast_defaults, publish_fitted_rules
from lendscope.queries.modelling import binned_scorecard, scorecard_reason_codes
from lendscope.schema import LOAN_PURPOSES
from lendscope.scratch import materialize
from lendscope.session import create_small_dataframe
from tests.support import compute_roc_auc, create_df, loan, create_outcomes_df

FACTORS = list(DEFAULT_RULES.weighted_fields)
NEW_YEARS_DAY = date(2024, 1, 1)
EDGE_CASE_ROWS = [
    {"loan_id": "BLANK", "start_date": NEW_YEARS_DAY},
    loan(
        900_001,
        credit_score=999.0,
        loan_amount=-5.0,
        loan_purpose="学費",
        start_date=NEW_YEARS_DAY,
    ),
    loan(
        900_002,
        credit_score=math.nan,
        interest_rate=math.inf,
        start_date=date(1970, 1, 1),
    ),
]


@pytest.fixture(scope="module")
def book() -> pd.DataFrame:
    """Generate synthetic loans whose features and defaults depend on a latent borrower quality."""
    rng, n = np.random.default_rng(0), 8_000
    quality = rng.normal(size=n)
    noise = rng.normal(size=(4, n))
    start_dates = [
        date(2021, 1, 1) + timedelta(int(day)) for day in rng.integers(0, 1_461, n)
    ]
    loans_pdf = pd.DataFrame(map(loan, range(n))).assign(
        credit_score=(680 + 60 * quality + 40 * noise[0]).clip(300, 850).round(),
        debt_to_income_ratio=(0.4 - 0.08 * quality + 0.15 * noise[1])
        .clip(0, 1)
        .round(3),
        payment_history_score=(78 + 8 * quality + 7 * noise[2]).clip(0, 100).round(),
        interest_rate=(7 - 1.6 * quality + 0.5 * noise[3]).clip(1, 15).round(2),
        loan_amount=rng.lognormal(9, 1, n).round(2),
        loan_purpose=rng.choice(LOAN_PURPOSES, n),
        start_date=start_dates,
        end_date=[
            start + timedelta(int(rng.choice([180, 365, 730]))) for start in start_dates
        ],
    )
    log_odds = (
        -3.6
        - quality
        + 3 * loans_pdf.debt_to_income_ratio
        + 0.6 * (loans_pdf.loan_purpose == "BUSINESS")
    )
    return loans_pdf.assign(defaulted=rng.uniform(size=n) < 1 / (1 + np.exp(-log_odds)))


def materialize_loans(
    spark, loans_pdf: pd.DataFrame, extra_rows: list[dict] = EDGE_CASE_ROWS
):
    return materialize(create_df(spark, loans_pdf.to_dict("records") + extra_rows))


def materialize_outcomes(spark, loans_pdf: pd.DataFrame):
    edge_case_outcomes = [(row["loan_id"], True) for row in EDGE_CASE_ROWS]
    labeled_outcomes = zip(loans_pdf.loan_id, loans_pdf.defaulted, strict=True)
    return materialize(
        create_outcomes_df(
            spark, [*labeled_outcomes, *edge_case_outcomes, ("UNDECIDED", None)]
        )
    )


class TestRiskWeights:
    @pytest.mark.parametrize(
        ("largest_amount", "defaulted"),
        [(1e5, True), (1e12, True), (1e15, True), (1e15, False)],
    )
    def test_weights_maximize_likelihood(self, spark, book, largest_amount, defaulted):
        book = book.copy()
        book.loc[(book.defaulted == defaulted).idxmax(), "loan_amount"] = largest_amount
        fitted = fit_risk_weights(
            materialize_loans(spark, book), materialize_outcomes(spark, book)
        )
        design_matrix = np.column_stack([np.ones(len(book)), book[FACTORS]])
        log_odds = design_matrix @ [fitted.intercept, *fitted.weights.values()]
        label_sign = np.where(book.defaulted, 1, -1)
        residuals = label_sign * np.exp(-np.logaddexp(0, label_sign * log_odds))
        assert fitted.n_rows == len(book)
        assert residuals @ design_matrix / np.median(
            design_matrix, axis=0
        ) == pytest.approx(0, abs=1e-6)

    def test_published_weights_can_be_used_for_scoring(self, spark, book, tmp_path):
        path = str(tmp_path / "rules.json")
        fitted = publish_fitted_rules(
            materialize_loans(spark, book[:500]),
            materialize_outcomes(spark, book),
            path,
        )
        scored = score(create_df(spark, [loan()]), load_rules(spark, path)).first()
        assert scored.risk_score == pytest.approx(
            sum(loan()[name] * weight for name, weight in fitted.weights.items())
        )
        categories = (
            score(materialize_loans(spark, book), load_rules(spark, path))
            .groupBy("risk_category")
            .count()
            .collect()
        )
        assert dict(categories) == pytest.approx(
            {"Low Risk": 4_000, "Medium Risk": 2_400, "High Risk": 1_600}, abs=400
        )

    def test_raises_when_max_iterations_exceeded(self, spark, book, monkeypatch):
        monkeypatch.setattr("lendscope.models.risk_weights._MOST_PASSES", 2)
        with pytest.raises(ArithmeticError, match="not converged"):
            fit_risk_weights(
                materialize_loans(spark, book[:300]), materialize_outcomes(spark, book)
            )

    @pytest.mark.parametrize(
        "change",
        [
            {"defaulted": False},
            {"defaulted": lambda book: book.credit_score < 650},
            {
                "defaulted": lambda book: book.defaulted
                & (book.payment_history_score == 70)
            },
            {"debt_to_income_ratio": lambda book: book.credit_score / 1_000},
        ],
        ids=["one class", "separated", "separated but for ties", "collinear"],
    )
    def test_weights_are_null_without_unique_finite_optimum(self, spark, book, change):
        book = (
            book[:300]
            .assign(payment_history_score=book.payment_history_score.clip(70))
            .assign(**change)
        )
        report = (
            fit_risk_weights(
                materialize_loans(spark, book), materialize_outcomes(spark, book)
            )
            .report(spark)
            .collect()
        )
        assert [tuple(row) for row in report] == [
            (term, None, 300) for term in ["intercept", *FACTORS]
        ]


class TestDefaultProbability:
    def test_ranks_and_calibrates_newer_loans_without_label_leakage(
        self, spark, book, tmp_path
    ):
        def forecast(labeled_pdf: pd.DataFrame) -> pd.Series:
            loans_df = materialize_loans(
                spark,
                book,
                [*EDGE_CASE_ROWS, *[loan(900_003, start_date=NEW_YEARS_DAY)] * 2],
            )
            result_df = forecast_defaults(
                loans_df,
                materialize_outcomes(spark, labeled_pdf),
                NEW_YEARS_DAY,
                str(tmp_path / "model"),
            )
            return (
                result_df.toArrow()
                .to_pandas()
                .set_index("loan_id")
                .default_probability.sort_index()
            )

        holdout = book[book.start_date >= NEW_YEARS_DAY].set_index("loan_id")
        predicted = forecast(book)
        assert set(predicted.index) == {*holdout.index, "BLANK", "LOAN00900001"}
        assert predicted.between(0, 1).all()
        assert predicted.mean() == pytest.approx(holdout.defaulted.mean(), abs=0.02)
        baseline_auc = compute_roc_auc(-holdout.credit_score, holdout.defaulted)
        assert (
            compute_roc_auc(predicted[holdout.index], holdout.defaulted)
            > baseline_auc + 0.02
        )
        assert forecast(
            book[book.start_date < NEW_YEARS_DAY]
        ).to_numpy() == pytest.approx(predicted.to_numpy())

    def test_calibration_matches_isotonic_regression(self, spark):
        rng = np.random.default_rng(4)
        scores = rng.uniform(-20, 20, 600)
        defaulted = rng.uniform(-40, 60, 600) < scores
        scored_df = create_small_dataframe(
            spark,
            [*enumerate(scores.tolist()), (0, None)],
            "loan_id int, risk_score double",
        )
        outcomes_df = create_small_dataframe(
            spark, enumerate(defaulted.tolist()), "loan_id int, defaulted boolean"
        )
        calibration_rows = sorted(
            calibration_table(scored_df.repartition(4), outcomes_df).collect()
        )

        steps = np.floor(scores)
        assert [row.score_step for row in calibration_rows] == list(range(-20, 20))
        for row in calibration_rows:
            lows, highs = range(-20, row.score_step + 1), range(row.score_step, 20)
            expected = max(
                min(
                    defaulted[(low <= steps) & (steps <= high)].mean() for high in highs
                )
                for low in lows
            )
            assert row.default_probability == pytest.approx(expected)
            assert row.n_defaults == defaulted[steps == row.score_step].sum()


class TestRegressions:
    def test_pricing_matches_ordinary_least_squares(self, spark, book):
        report = fit_pricing_by_purpose(score(materialize_loans(spark, book))).collect()
        book = book.assign(
            loan_duration_days=[
                duration.days for duration in book.end_date - book.start_date
            ]
        )
        assert len(report) == len(LOAN_PURPOSES)
        for purpose, n_rows, *coefficients, r_squared in report:
            rows = book[book.loan_purpose == purpose]
            design_matrix = np.column_stack(
                [np.ones(len(rows)), rows[list(PRICING_FACTORS)]]
            )
            expected, [sse], *_ = np.linalg.lstsq(design_matrix, rows.interest_rate)
            assert (n_rows, *coefficients) == pytest.approx((len(rows), *expected))
            assert r_squared == pytest.approx(
                1 - sse / rows.interest_rate.var(ddof=0) / len(rows)
            )

    def test_pricing_handles_constant_rate_and_too_few_loans(self, spark, book):
        constant_rate = book[:50].assign(loan_purpose="BUSINESS", interest_rate=0.7)
        small_sample = book[:4].assign(loan_purpose="EDUCATION")
        business, education = sorted(
            fit_pricing_by_purpose(
                score(
                    materialize_loans(spark, pd.concat([constant_rate, small_sample]))
                )
            ).collect()
        )
        assert business[1:] == pytest.approx((50, 0.7, 0, 0, 0, 0, None))
        assert education[1:] == (4, *[None] * 6)

    def test_credit_score_estimates_beat_linear_baseline_without_label_leakage(
        self, spark, book
    ):
        def estimate(loans_pdf: pd.DataFrame) -> pd.DataFrame:
            estimates_df = estimate_credit_scores(
                materialize_loans(spark, loans_pdf), F.col("loan_id").endswith("0")
            )
            return estimates_df.toArrow().to_pandas().set_index("loan_id").sort_index()

        is_holdout = book.loan_id.str.endswith("0")
        training = book[~is_holdout]
        holdout = book[is_holdout].set_index("loan_id")
        estimates = estimate(book)
        assert set(estimates.index[estimates.is_held_out]) == set(holdout.index)
        assert set(estimates.index[~estimates.is_held_out]) == {
            row["loan_id"] for row in EDGE_CASE_ROWS
        }
        assert estimates.predicted_score.between(300, 850).all()

        baseline_fit = np.polyfit(
            training.payment_history_score, training.credit_score, 1
        )
        baseline_mse = (
            (
                np.polyval(baseline_fit, holdout.payment_history_score)
                - holdout.credit_score
            )
            ** 2
        ).mean()
        assert (
            (estimates.predicted_score - holdout.credit_score) ** 2
        ).mean() < 0.8 * baseline_mse
        masked_estimates = estimate(
            book.assign(credit_score=book.credit_score.mask(is_holdout, 300.0))
        )
        assert masked_estimates.predicted_score.to_numpy() == pytest.approx(
            estimates.predicted_score.to_numpy()
        )

    def test_credit_score_estimates_are_null_without_training_rows(self, spark):
        estimates = estimate_credit_scores(
            create_df(spark, [loan(), *EDGE_CASE_ROWS]), F.lit(True)
        ).collect()
        assert [row.predicted_score for row in estimates] == [None] * 4


class TestThresholds:
    @pytest.mark.parametrize("n_bins", [4, 2_048])
    @pytest.mark.parametrize(
        "scores",
        [
            np.random.default_rng(5).lognormal(5, 1, 150).round(),
            np.concatenate(
                [
                    np.random.default_rng(6).normal(centre, 1e-6, 40)
                    for centre in (0, 1_000)
                ]
            ),
            np.array([1.0, 1.0, 1.0 + 1e-9, 7.0]),
        ],
        ids=["long tail", "two tight clusters", "three values"],
    )
    def test_band_error_is_within_one_percent_of_optimal_split(
        self, spark, scores, n_bins
    ):
        scores_df = create_small_dataframe(
            spark, [(None,), *((x,) for x in scores.tolist())], "risk_score double"
        )
        bands = fit_natural_breaks(scores_df, n_bins=n_bins).collect()
        inliers = np.sort(scores[abs(scores - scores.mean()) <= 3 * scores.std(ddof=1)])
        splits = combinations(np.flatnonzero(np.diff(inliers)) + 1, 2)
        min_sse = min(
            sum(part.var() * len(part) for part in np.split(inliers, split))
            for split in splits
        )

        assert sum(band.squared_error for band in bands) <= 1.01 * min_sse
        assert all(
            lower.max_score < upper.min_score for lower, upper in pairwise(bands)
        )
        parts = np.split(inliers, np.cumsum([band.n_loans for band in bands])[:2])
        for band_no, (band, part) in enumerate(zip(bands, parts, strict=True), 1):
            assert band == pytest.approx(
                (
                    band_no,
                    len(part),
                    part[0],
                    part[-1],
                    part.mean(),
                    part.var() * len(part),
                )
            )

    @pytest.mark.parametrize(
        "scores", [[1.0], [1.0, 2.0, 2.0], [0.7] * 20 + [0.8] * 20 + [1e6]]
    )
    def test_returns_no_bands_for_fewer_than_three_distinct_inliers(
        self, spark, scores
    ):
        assert fit_natural_breaks(
            create_small_dataframe(spark, [(x,) for x in scores], "risk_score double")
        ).isEmpty()


class TestSegments:
    @staticmethod
    def best_of_many_runs(points: np.ndarray) -> float:
        rng, inertias = np.random.default_rng(7), []
        for _ in range(10):
            centroids = points[rng.choice(len(points), 1)]
            for iteration in range(60):
                sq_dists = ((points[:, None] - centroids) ** 2).sum(axis=2)
                min_sq_dists, labels = sq_dists.min(axis=1), sq_dists.argmin(axis=1)
                if iteration < 4:
                    centroids = np.vstack(
                        [
                            centroids,
                            points[
                                rng.choice(
                                    len(points), p=min_sq_dists / min_sq_dists.sum()
                                )
                            ],
                        ]
                    )
                else:
                    centroids = np.array(
                        [points[labels == k].mean(axis=0) for k in np.unique(labels)]
                    )
            inertias.append(min_sq_dists.sum())
        return min(inertias)

    @pytest.mark.parametrize(
        "choose",
        [
            lambda book: book[:3_000],
            lambda book: book[:30],
            lambda book: book[:5],
            lambda book: book[:200].assign(
                credit_score=700.0,
                payment_history_score=80.0,
                loan_amount=500.0,
                debt_to_income_ratio=[1.0, *np.linspace(0, 1e-3, 199)],
            ),
        ],
        ids=["many", "few", "five", "one tight cluster"],
    )
    def test_segments_converge_with_inertia_close_to_reference_kmeans(
        self, spark, book, choose
    ):
        sample = choose(book)
        result = (
            segment_loans(materialize_loans(spark, sample))
            .toArrow()
            .to_pandas()
            .set_index("loan_id")
            .sort_index()
        )
        features = sample.assign(loan_amount=np.log(sample.loan_amount))[
            list(SEGMENT_AXES)
        ]
        points = ((features - features.mean()) / features.std()).to_numpy()[
            :, features.nunique() > 1
        ]
        assert list(result.index) == list(sample.loan_id)
        assert set(result.segment) == {1, 2, 3, 4, 5}

        labels = result.segment.to_numpy() - 1
        sq_dists = (
            (points[:, None] - [points[labels == k].mean(axis=0) for k in range(5)])
            ** 2
        ).sum(axis=2)
        assert result.squared_distance.to_numpy() == pytest.approx(
            sq_dists[np.arange(len(labels)), labels]
        )
        assert (sq_dists.argmin(axis=1) == labels).mean() >= 0.98
        assert (
            result.squared_distance.sum()
            <= 1.1 * self.best_of_many_runs(points) + 1e-12
        )

    def test_raises_when_segments_do_not_converge(self, spark, book, monkeypatch):
        monkeypatch.setattr("lendscope.models.segments._MOST_PASSES", 0)
        with pytest.raises(RuntimeError, match="not settled"):
            segment_loans(materialize_loans(spark, book[:30]))


class TestScorecard:
    @pytest.fixture(scope="class")
    @staticmethod
    def card(spark, book):
        return learn_scorecard(
            materialize_loans(spark, book[:6_000]), materialize_outcomes(spark, book)
        )

    def test_bands_cover_each_loan_once_and_points_decrease_with_risk(
        self, spark, card
    ):
        report = card.report(spark).toArrow().to_pandas()
        assert set(report.groupby("field").n_loans.sum()) == {
            6_000 + len(EDGE_CASE_ROWS)
        }
        assert set(report[report.band_no == 0].band) == {"missing or invalid"}

        bands_by_field = dict(list(report[report.band_no > 0].groupby("field")))
        credit = bands_by_field["credit_score"]
        debt = bands_by_field["debt_to_income_ratio"]
        assert list(credit.upper_bound[:-1]) == list(credit.lower_bound[1:])
        assert credit.n_loans.min() >= 300
        assert (
            credit.default_rate.is_monotonic_decreasing
            and credit.points.is_monotonic_increasing
        )
        assert (
            debt.default_rate.is_monotonic_increasing
            and debt.points.iloc[0] > debt.points.iloc[-1] + 20
        )

    def test_ranks_and_calibrates_holdout_loans(self, spark, book, card):
        holdout = book[6_000:].set_index("loan_id")
        scored = (
            card.apply(materialize_loans(spark, book[6_000:]))
            .toArrow()
            .to_pandas()
            .set_index("loan_id")
        )
        assert scored.scorecard_points.notna().all()
        baseline_auc = compute_roc_auc(-holdout.credit_score, holdout.defaulted)
        assert (
            compute_roc_auc(-scored.scorecard_points[holdout.index], holdout.defaulted)
            > baseline_auc + 0.02
        )
        assert scored.default_probability.mean() == pytest.approx(
            holdout.defaulted.mean(), abs=0.02
        )

    def test_queries_include_loans_with_duplicate_rows(self, spark, data_root):
        data_dir = str(data_root / "sf0.001")
        loan_ids = sorted(
            pd.read_parquet(f"{data_dir}/loans.parquet").loan_id.dropna().unique()
        )
        assert (
            sorted(
                row.loan_id for row in scorecard_reason_codes(spark, data_dir).collect()
            )
            == loan_ids
        )
        n_labeled = (
            pd.read_parquet(f"{data_dir}/loan_outcomes.parquet")
            .dropna()
            .loan_id.isin(loan_ids)
            .sum()
        )
        assert set(
            binned_scorecard(spark, data_dir)
            .toArrow()
            .to_pandas()
            .groupby("field")
            .n_loans.sum()
        ) == {n_labeled}

    def test_reason_codes_list_fields_with_largest_point_loss(self, spark, book, card):
        def band_contains(band, value) -> bool:
            if isinstance(value, str) or band.label == "missing or invalid":
                return band.label == value
            lower, upper = band.bounds
            return (lower is None or lower <= value) and (
                upper is None or value < upper
            )

        max_points = pd.DataFrame(card.bands).groupby("field").points.max()
        rows = book[:200].assign(
            loan_duration_days=lambda pdf: [
                duration.days for duration in pdf.end_date - pdf.start_date
            ]
        )
        rows = [
            *rows.to_dict("records"),
            {
                "loan_id": "BLANK",
                **dict.fromkeys(max_points.index, "missing or invalid"),
            },
        ]
        scored_by_id = {
            row.loan_id: row
            for row in card.apply(materialize_loans(spark, book[:200])).collect()
        }
        for row in rows:
            points = {
                band.field: band.points
                for band in card.bands
                if band_contains(band, row[band.field])
            }
            losses = sorted(
                (points[field] - max_points[field], field)
                for field in points
                if points[field] < max_points[field]
            )
            assert scored_by_id[row["loan_id"]].scorecard_points == sum(points.values())
            assert scored_by_id[row["loan_id"]].reasons == ",".join(
                field for _, field in losses[:3]
            )


def test_injected_errors_rank_among_top_anomalies(spark, book):
    typical = {
        "loan_amount": 8_000.0,
        "credit_score": 680.0,
        "interest_rate": 7.0,
        "debt_to_income_ratio": 0.4,
    }
    typical["payment_history_score"] = 78.0
    anomalies = [
        loan(900_010, **typical | {"loan_amount": 4_000_000.0}),
        loan(900_011, **typical | {"end_date": date(2099, 12, 31)}),
        loan(900_012, **typical | {"loan_purpose": "educatoin"}),
        loan(
            900_013,
            **typical
            | {
                "credit_score": 845.0,
                "interest_rate": 11.5,
                "payment_history_score": 99.0,
            },
        ),
    ]
    loans_df = create_df(
        spark,
        [
            *book.to_dict("records"),
            *EDGE_CASE_ROWS,
            *anomalies,
            loan(900_014, **typical),
        ],
    )
    ranked = rank_by_anomaly_score(loans_df).toArrow().to_pandas().set_index("loan_id")

    assert list(ranked.strangeness_rank) == list(
        ranked.strangeness.rank(method="min", ascending=False)
    )
    assert ranked.strangeness.nunique() > ranked.strangeness.round(3).nunique()
    ranked_anomalies = ranked.loc[[row["loan_id"] for row in anomalies]]
    assert ranked_anomalies.strangeness_rank.max() < 0.02 * len(book)
    assert list(ranked_anomalies.strangest_field[:3]) == [
        "loan_amount",
        "loan_duration_days",
        "loan_purpose",
    ]
    assert ranked.strangeness_rank["BLANK"] == 1
    assert ranked.strangeness_rank["LOAN00900014"] > len(book) / 2
