"""Compare regression imputation and PCA with in-memory NumPy reference implementations."""

import numpy as np
import pandas as pd
import pytest

from riskframe.features.application import CONTINUOUS_COLUMNS, NUMERIC_COLUMNS
from riskframe.plans.exploration import (
    explore_and_reduce,
    pca_by_variance,
    pca_projection,
)
from riskframe.plans.preparation import impute_regression
from riskframe.preprocessing.ridge import RegressionImputer
from riskframe.sources.reports import read_report
from tests.helpers import (
    create_df,
    from_pandas,
    read_applications,
    to_pandas,
    collect_sorted_tuples,
)


def impute_in_memory(pdf: pd.DataFrame, sweeps: int = 3) -> pd.DataFrame:
    observed = pdf.dropna(axis="columns", how="all")
    scales = observed.std(ddof=0).where(observed.nunique() > 1, 1)
    standardized = ((observed - observed.mean()) / scales).fillna(0)
    is_missing = observed.isna()
    imputation_order = sorted(
        is_missing.columns[is_missing.any()],
        key=lambda name: (is_missing[name].sum(), name),
    )
    for name in imputation_order * sweeps:
        predictors = standardized.drop(columns=name)
        x = predictors[~is_missing[name]]
        y = standardized[name][~is_missing[name]]
        x_centered = (x - x.mean()).to_numpy()
        regularized_gram = x_centered.T @ x_centered + np.eye(x.shape[1])
        coefficients = np.linalg.solve(regularized_gram, x_centered.T @ (y - y.mean()))
        standardized.loc[is_missing[name], name] = (
            y.mean() + (predictors[is_missing[name]] - x.mean()) @ coefficients
        )
    return pdf.fillna(standardized * scales + observed.mean())


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_imputation_job_matches_in_memory_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    features = read_applications(data_dir)[CONTINUOUS_COLUMNS]
    actual = to_pandas(impute_regression(spark, data_dir), "sk_id_curr")
    pd.testing.assert_frame_equal(
        actual, impute_in_memory(features), rtol=1e-8, atol=1e-8
    )
    pd.testing.assert_frame_equal(
        actual.where(features.notna()), features, check_exact=True
    )


@pytest.mark.parametrize("n_patterns_held", [0, 3, 14])
def test_imputer_includes_missingness_patterns_beyond_fetch_limit(
    spark, n_patterns_held
):
    rng = np.random.default_rng(4)
    correlated = rng.normal(size=(200, 1)) + rng.normal(size=(200, 3))
    pdf = pd.DataFrame(correlated, columns=["a", "b", "c"])
    pdf = pdf.assign(constant=0.1).mask(rng.random((200, 4)) < 0.2).assign(empty=np.nan)
    df = from_pandas(spark, pdf.reset_index())
    imputer = RegressionImputer(
        list(pdf), sweeps=2, max_fetched_sums=n_patterns_held * 5 * 5
    )
    actual = to_pandas(imputer.fit(df).transform(df), "index")
    assert np.allclose(actual, impute_in_memory(pdf, sweeps=2), equal_nan=True)


def test_imputer_falls_back_to_mean_for_column_without_training_nulls(spark):
    model = RegressionImputer(["x"]).fit(create_df(spark, "x double", (1,), (3,)))
    assert collect_sorted_tuples(
        model.transform(create_df(spark, "x double", (None,)))
    ) == [(2,)]


def test_pca_components_and_projections_match_eigendecomposition(spark, odd_dir):
    train = read_applications(odd_dir)[NUMERIC_COLUMNS]
    train = train.loc[:, train.nunique() > 1]
    combined = pd.concat(
        [train, read_applications(odd_dir, "application_test")[train.columns]]
    ).sort_index()
    standardized = (combined - train.mean()).fillna(0) / train.fillna(train.mean()).std(
        ddof=0
    )
    variances, eigenvectors = np.linalg.eigh(
        np.cov(standardized.loc[train.index].T, ddof=0)
    )
    variances = variances[::-1]
    eigenvectors = eigenvectors[:, ::-1]
    n_components = int((np.cumsum(variances) < 0.9 * train.shape[1]).sum()) + 1

    summary = to_pandas(pca_by_variance(spark, odd_dir), "component")
    assert set(summary["n_inputs"]) == {train.shape[1]}
    assert summary["variance"].tolist() == pytest.approx(variances[:n_components])
    assert np.allclose(
        summary["cumulative_share"],
        np.cumsum(variances[:n_components]) / train.shape[1],
    )

    projected = to_pandas(pca_projection(spark, odd_dir), "sk_id_curr")
    expected = standardized.to_numpy() @ eigenvectors
    actual = np.stack(projected["components"])
    signs = np.sign((actual * expected[:, :n_components]).sum(axis=0))
    assert np.allclose(actual * signs, expected[:, :n_components], atol=1e-6)
    assert np.allclose(
        projected["kept_norm"], np.linalg.norm(expected[:, :n_components], axis=1)
    )
    assert np.allclose(
        projected["residual_norm"], np.linalg.norm(expected[:, n_components:], axis=1)
    )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_exploration_balances_classes_and_decorrelates_features(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    applications = read_applications(data_dir)
    reduced = to_pandas(
        explore_and_reduce(spark, data_dir, str(tmp_path)), "sk_id_curr"
    )
    n_defaults = applications["target"].sum()
    assert reduced["target"].value_counts().to_dict() == {0: n_defaults, 1: n_defaults}

    projections = np.stack(reduced["components"])
    variances = projections.var(axis=0)
    assert np.allclose(projections.mean(axis=0), 0)
    assert np.allclose(np.cov(projections.T, ddof=0), np.diag(variances))
    assert (np.diff(variances) <= 1e-9).all()
    assert variances[:-1].sum() < 0.9 * reduced["n_inputs"].iloc[0] <= variances.sum()

    report = read_report(spark, str(tmp_path), "exploration")
    assert set(report["dropped_columns"]) == set(
        applications.columns[applications.isna().mean() > 0.7]
    )
    assert report["class_counts_before"] == {
        "0": len(applications) - n_defaults,
        "1": n_defaults,
    }
    assert report["width_after"] == len(variances) < report["width_before"]
