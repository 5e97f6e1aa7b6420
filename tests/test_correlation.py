"""Tests for the Pearson correlation matrix, using pandas as the reference."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from lendscope.operators.correlation import correlations
from lendscope.session import create_small_dataframe


def test_correlations_use_pairwise_deletion_and_are_numerically_stable(spark):
    rng = np.random.default_rng(9)
    pdf = pd.DataFrame(
        rng.normal(size=(500, 4)) @ rng.normal(size=(4, 4)), columns=list("abcd")
    )
    pdf = pdf.mask(rng.uniform(size=pdf.shape) < 0.3).assign(empty=np.nan)
    pdf["a"] += 1e6
    pdf.loc[pdf.c.isna().idxmax(), "b"] = 1e30
    pdf.loc[pdf.a.notna(), "d"] = 0.5

    rows = pdf.astype(object).where(pdf.notna(), None).to_numpy().tolist()
    schema = ", ".join(f"{name} double" for name in pdf.columns)
    actual = correlations(
        create_small_dataframe(spark, rows, schema), list(pdf.columns)
    ).collect()

    expected = pdf.corr()
    assert len(actual) == expected.size
    for x, y, n_pairs, correlation, _ in actual:
        assert n_pairs == (pdf[x].notna() & pdf[y].notna()).sum()
        assert correlation == (
            None
            if np.isnan(expected[x][y])
            else pytest.approx(expected[x][y], abs=1e-9)
        )


def test_correlations_reject_too_many_columns(spark):
    with pytest.raises(ValueError, match="more than"):
        correlations(spark.range(1), ["id"] * 13)
