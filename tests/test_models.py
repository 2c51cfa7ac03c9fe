"""Tests for learners, scorers and stackers on data with a known signal and on applications."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from riskframe.features.application import NUMERIC_COLUMNS
from riskframe.models.learners import Boosted, Forest, Logistic, Network, Tree
from riskframe.models.scorer import Scorer, score_out_of_fold
from riskframe.operators.sampling import assign_fold
from riskframe.plans import form_models
from riskframe.preprocessing.impute import GapMarker, MedianImputer
from riskframe.preprocessing.scale import MatrixPreparer
from tests.helpers import (
    create_df,
    from_pandas,
    pairwise_auc,
    read_applications,
    to_pandas,
    collect_sorted_tuples,
)

SMALL_BOOSTED_LEARNER = Boosted(trees=3)


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic data where only ``signal`` predicts the target (best possible AUC 0.86)."""
    rng = np.random.default_rng(5)
    target = (rng.random(3_000) < 0.15).astype("int32")
    data = {
        "sk_id_curr": np.arange(3_000),
        "target": target,
        "signal": rng.normal(1.5 * target, 1),
        "noise": rng.random(3_000),
        "empty": np.nan,
    }
    return from_pandas(spark, pd.DataFrame(data))


def flip_labels(df, condition):
    target = col("target")
    return df.withColumn("target", when(condition, 1 - target).otherwise(target))


def test_all_learners_generalize_to_holdout_and_round_trip_through_save(
    planted, tmp_path
):
    learners = {
        "logistic": Logistic(),
        "tree": Tree(max_depth=3),
        "forest": Forest(trees=10),
        "boosted": Boosted(),
        "network": Network(),
    }
    train_df = planted.where("sk_id_curr < 2000")
    holdout_df = planted.where("sk_id_curr >= 2000")
    scorer = Scorer.fit(
        train_df, MatrixPreparer(["noise", "empty", "signal"]), learners
    )
    assert scorer.features == ["noise", "signal"]
    scores = to_pandas(scorer.score(holdout_df))
    for name in learners:
        assert scores[name].between(0, 1).all()
        assert pairwise_auc(scores["target"], scores[name]) > 0.8, name

    scorer.save(str(tmp_path / "scorer"))
    reordered_df = holdout_df.select(holdout_df.columns[::-1])
    loaded = Scorer.load(str(tmp_path / "scorer"))
    assert collect_sorted_tuples(loaded.score(reordered_df)) == collect_sorted_tuples(
        scorer.score(holdout_df)
    )


def test_split_counts_attribute_every_internal_node_to_its_feature(planted):
    learners = {"stump": Boosted(trees=1, max_leaves=2), "trees": SMALL_BOOSTED_LEARNER}
    scorer = Scorer.fit(planted, MedianImputer(["noise", "empty", "signal"]), learners)
    assert scorer.split_counts("stump") == {"noise": 0, "signal": 1}
    n_internal_nodes = (
        scorer.models["trees"].totalNumNodes - SMALL_BOOSTED_LEARNER.trees
    ) // 2
    assert sum(scorer.split_counts("trees").values()) == n_internal_nodes


@pytest.mark.parametrize(
    "size, depth", [({"max_depth": 6}, 6), ({"max_leaves": 31}, 5)]
)
def test_tree_depth_respects_max_depth_and_max_leaves(planted, size, depth):
    scorer = Scorer.fit(
        planted, GapMarker(["noise", "signal"]), {"score": Boosted(trees=2, **size)}
    )
    assert [tree_depth for tree_depth, _ in scorer.tree_sizes()] == [depth, depth]


def test_scores_do_not_depend_on_the_number_of_cores(spark, monkeypatch):
    df = spark.range(60_000).selectExpr(
        "id AS sk_id_curr",
        "double(hash(id)) AS x",
        "int(x + hash(-id) > 1e9) AS target",
    )

    def fit_and_score(n_cores: int):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_cores)
        scorer = Scorer.fit(
            df.repartition(n_cores), GapMarker(["x"]), {"score": SMALL_BOOSTED_LEARNER}
        )
        return to_pandas(scorer.score(df), "sk_id_curr")

    assert fit_and_score(2).equals(fit_and_score(4))


def test_out_of_fold_scores_have_chance_auc_on_noise_and_no_label_leakage(planted):
    def compute_oof_scores(df):
        scored_df = score_out_of_fold(
            df, MedianImputer(["noise"]), SMALL_BOOSTED_LEARNER, n_folds=3
        )
        return to_pandas(scored_df, "sk_id_curr")

    baseline = compute_oof_scores(planted)
    flipped = compute_oof_scores(
        flip_labels(planted, assign_fold("sk_id_curr", 3) == 1)
    )
    assert len(baseline) == 3_000
    assert pairwise_auc(baseline["target"], baseline["score"]) == pytest.approx(
        0.5, abs=0.05
    )
    assert ((baseline["score"] == flipped["score"]) == (baseline["fold"] == 1)).all()


def test_trees_learn_from_missingness(planted):
    df = planted.withColumn("noise", when(col("target") == 0, col("noise")))
    scores = to_pandas(
        Scorer.fit(df, GapMarker(["noise"]), {"score": SMALL_BOOSTED_LEARNER}).score(df)
    )
    assert pairwise_auc(scores["target"], scores["score"]) == 1


def test_scorer_handles_single_class_or_no_usable_features(spark):
    df = create_df(
        spark, "sk_id_curr bigint, target int, x double", (1, 0, None), (2, 1, None)
    )
    learners = {
        "boosted": SMALL_BOOSTED_LEARNER,
        "tree": Tree(),
        "logistic": Logistic(),
    }
    featureless_scorer = Scorer.fit(df, MatrixPreparer(["x"]), learners)
    assert featureless_scorer.split_counts("boosted") == {}
    assert np.allclose(to_pandas(featureless_scorer.score(df))[list(learners)], 0.5)
    single_class_scorer = Scorer.fit(df.where("target = 0"), GapMarker(["x"]), learners)
    assert (to_pandas(single_class_scorer.score(df))[list(learners)] < 0.5).all(
        axis=None
    )


def test_logistic_coefficients_reach_same_minimum_as_newtons_method(spark, odd_dir):
    applications = read_applications(odd_dir)
    numeric_features = applications[NUMERIC_COLUMNS].dropna(axis="columns", how="all")
    imputed = numeric_features.fillna(numeric_features.median())
    scaled = (imputed - imputed.min()) / (imputed.max() - imputed.min()).replace(0, 1)
    x = scaled.assign(intercept=1.0)
    y = applications["target"].to_numpy()
    weights = len(y) / (2 * np.bincount(y))[y]
    penalty_mask = x.columns != "intercept"

    def objective(beta):
        margins = x.to_numpy() @ beta
        return (
            weights @ (np.logaddexp(0, margins) - y * margins)
            + (beta[penalty_mask] ** 2).sum() / 2
        )

    newton_beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x.to_numpy() @ newton_beta))
        hessian = x.T @ x.mul(weights * p * (1 - p), axis=0) + np.diag(penalty_mask)
        newton_beta -= np.linalg.solve(
            hessian, x.T @ (weights * (p - y)) + newton_beta * penalty_mask
        )

    actual = to_pandas(form_models.logistic_coefficients(spark, odd_dir), "feature")
    assert set(actual.index) == set(x.columns)
    actual_objective = objective(actual["coefficient"][x.columns].to_numpy())
    assert np.allclose(actual["objective"], actual_objective, rtol=1e-10)
    assert actual_objective == pytest.approx(objective(newton_beta), rel=1e-5)
    assert (actual["coefficient"][imputed.columns[imputed.nunique() == 1]] == 0).all()


def test_decision_tree_score_equals_weighted_leaf_default_rate(spark, odd_dir):
    scores = to_pandas(form_models.decision_tree_scores(spark, odd_dir))
    train = scores.dropna()
    assert (
        set(scores["score"]) == set(train["score"]) and train["score"].nunique() <= 64
    )
    weight = 1 / train.groupby("target")["target"].transform("size")
    leaves = (
        train.assign(weight=weight, defaults=weight * train["target"])
        .groupby("score")
        .sum()
    )
    default_rates = leaves["defaults"] / leaves["weight"]
    assert np.allclose(default_rates, default_rates.index, atol=1e-9)


@pytest.mark.parametrize(
    "job", [form_models.random_forest_scores, form_models.model_set_scores]
)
def test_form_models_reach_minimum_training_auc(spark, medium_dir, job):
    scores = to_pandas(job(spark, medium_dir), "sk_id_curr")
    assert len(scores) == 1_200
    for name in scores.columns.drop("target"):
        assert scores[name].between(0, 1).all()
        assert pairwise_auc(scores["target"], scores[name]) >= 0.75


def test_out_of_fold_job_has_balanced_folds_and_auc_in_expected_range(spark, large_dir):
    scores = to_pandas(form_models.out_of_fold_scores(spark, large_dir))
    assert scores["sk_id_curr"].nunique() == len(scores) == 10_000
    assert scores["fold"].value_counts(normalize=True).between(0.15, 0.25).all()
    assert 0.72 < pairwise_auc(scores["target"], scores["score"]) < 0.89
