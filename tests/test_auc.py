import numpy as np
import pandas as pd
import pytest

from riskframe.operators.auc import (
    approximate_auc_by_column,
    auc_by_column,
    auc_by_group,
    compute_auc_by_column,
)
from tests.helpers import create_df, from_pandas, pairwise_auc, collect_sorted_tuples

SCORE_COLUMNS = ["smooth", "tied", "tiny", "gappy"]


@pytest.fixture(scope="module")
def scored() -> pd.DataFrame:
    rng = np.random.default_rng(3)
    labels = (rng.random(5_000) < 0.1).astype(int)
    scores = rng.normal(labels, 1)
    return pd.DataFrame(
        {
            "label": labels,
            "smooth": scores,
            "tied": scores.clip(0).round(),
            "tiny": np.where(scores > 3, 1, scores * 1e-12),
            "gappy": np.where(rng.random(5_000) < 0.5, np.nan, -scores),
        }
    )


def test_exact_auc_matches_pairwise_auc(spark, scored):
    expected = {
        name: pairwise_auc(scored["label"], scored[name]) for name in SCORE_COLUMNS
    }
    actual = compute_auc_by_column(from_pandas(spark, scored), SCORE_COLUMNS, "label")
    assert actual == pytest.approx(expected, abs=1e-12)


def test_approximate_auc_is_within_tolerance_across_score_distributions(spark, scored):
    actual = approximate_auc_by_column(
        from_pandas(spark, scored), SCORE_COLUMNS, "label"
    ).collect()
    assert len(actual) == len(SCORE_COLUMNS)
    for name, n_positive, n_negative, auc in actual:
        labels = scored["label"][scored[name].notna()]
        assert (n_positive, n_negative) == (labels.sum(), len(labels) - labels.sum())
        assert auc == pytest.approx(
            pairwise_auc(scored["label"], scored[name]), abs=0.005
        )


def test_ties_count_half_and_single_class_group_has_null_auc(spark):
    rows = [(None, 0, 0.1), (None, 0, 0.5), (None, 1, 0.5), (None, 1, 0.9)]
    rows += [("a", 1, 0.3), ("b", 0, None)]
    df = create_df(spark, "kind string, label int, score double", *rows)
    expected = [(None, 2, 2, 0.875), ("a", 1, 0, None)]
    assert (
        collect_sorted_tuples(auc_by_group(df, ["kind"], "score", "label")) == expected
    )


@pytest.mark.parametrize("measure", [auc_by_column, approximate_auc_by_column])
def test_all_null_score_column_returns_row_with_null_auc(spark, measure):
    df = create_df(spark, "label int, score double", (0, None), (1, None))
    assert collect_sorted_tuples(measure(df, ["score"], "label")) == [
        ("score", 0, 0, None)
    ]
