"""Test that sketch-based jobs stay within their error bounds and report exact counts."""

import numpy as np
import pandas as pd
import pytest

from riskframe.plans.data_quality import (
    approx_cardinality_profile,
    approx_medians,
    approx_payment_outliers,
)
from riskframe.plans.ratings import approx_roc_auc
from riskframe.sources.schemas import CREDIT_TABLES
from tests.helpers import pairwise_auc, read_applications


def read_column_values(
    data_dir: str, table: str, column: str, clear_days: bool = True
) -> pd.Series:
    values = pd.read_parquet(f"{data_dir}/{table}.parquet", columns=[column])[
        column
    ].dropna()
    return (
        values[values != 365243]
        if clear_days and column.startswith("days_")
        else values
    )


def assert_within_rank_tolerance(
    values: pd.Series, p: float, estimate: float | None
) -> None:
    assert (estimate is None) == values.empty
    assert (values < (estimate or 0)).sum() <= (p + 0.001) * len(values) + 1
    assert (values > (estimate or 0)).sum() <= (1.001 - p) * len(values) + 1


def test_approx_medians(spark, odd_dir):
    rows = approx_medians(spark, odd_dir).collect()
    assert len(rows) == 58
    for table, column, n, median in rows:
        values = read_column_values(odd_dir, table, column)
        assert n == len(values)
        assert_within_rank_tolerance(values, 0.5, median)


def test_approx_payment_outliers(spark, large_dir):
    rows = approx_payment_outliers(spark, large_dir).collect()
    assert len(rows) == 6
    for row in rows:
        values = read_column_values(large_dir, "installments_payments", row.column_name)
        for p, estimate in [(0.25, row.q1), (0.5, row.median), (0.75, row.q3)]:
            assert_within_rank_tolerance(values, p, estimate)
        iqr_margin = 1.5 * (row.q3 - row.q1)
        assert (row.low_fence, row.high_fence) == (
            row.q1 - iqr_margin,
            row.q3 + iqr_margin,
        )
        counts = (
            len(values),
            (values < row.low_fence).sum(),
            (values > row.high_fence).sum(),
        )
        assert (row.n, row.n_below, row.n_above) == counts


@pytest.mark.parametrize("folder", ["odd_dir", "large_dir"])
def test_approx_cardinality_profile(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = approx_cardinality_profile(spark, data_dir).collect()
    assert len(rows) == sum(map(len, CREDIT_TABLES.values()))
    for table, column, n_values, estimate in rows:
        values = read_column_values(data_dir, table, column, clear_days=False)
        assert n_values == len(values)
        assert estimate == pytest.approx(values.nunique(), rel=0.05)


def test_approx_roc_auc(spark, odd_dir):
    applications = read_applications(odd_dir)
    actual = {
        row.score_name: row.auc for row in approx_roc_auc(spark, odd_dir).collect()
    }
    ratings = applications.filter(like="ext_source")
    expected = {
        name: pairwise_auc(applications["target"], np.negative(applications[name]))
        for name in ratings
    }
    assert actual == pytest.approx(expected, abs=0.01)
