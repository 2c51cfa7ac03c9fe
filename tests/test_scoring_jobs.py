"""End-to-end tests for jobs that produce scores, submissions and saved models from raw tables."""

import dataclasses
import shutil
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from riskframe.models import catalog
from riskframe.models.score_tables import ScoreTable
from riskframe.models.source_model import SourceFeatures, SourceModel
from riskframe.plans import model_selection, preparation, source_scores, staged
from riskframe.preprocessing.drop import NullLimit
from riskframe.sources.reports import read_report
from riskframe.sources.tables import TableCatalog
from tests.helpers import (
    pairwise_auc,
    read_applications,
    to_pandas,
    collect_sorted_tuples,
)

SMALL_BOOSTED_LEARNER = dataclasses.replace(catalog.STAGE_LEARNER, trees=2)


def copy_tables(source_dir: str, target_dir: Path, *table_names: str) -> str:
    target_dir.mkdir(exist_ok=True)
    for name in table_names:
        shutil.copy(f"{source_dir}/{name}.parquet", target_dir)
    return str(target_dir)


def read_csv_output(path: Path) -> pd.DataFrame:
    parts = [
        pd.read_csv(part, float_precision="round_trip") for part in path.glob("*.csv")
    ]
    return (
        pd.concat(part for part in parts if len(part))
        .set_index("sk_id_curr")
        .sort_index()
    )


def select_scores_without_history(
    scores: pd.DataFrame, data_dir: str, table_name: str
) -> pd.DataFrame:
    ids_with_history = pd.read_parquet(f"{data_dir}/{table_name}.parquet")["sk_id_curr"]
    return scores.drop(ids_with_history, errors="ignore")


def test_source_job_reports_auc_and_writes_test_submission(spark, odd_dir, tmp_path):
    scores = to_pandas(
        source_scores.pos_scores(spark, odd_dir, str(tmp_path)), "sk_id_curr"
    )
    assert len(scores) == 1_200 and scores["score"].between(0, 1).all()
    assert (
        select_scores_without_history(scores, odd_dir, "pos_cash_balance")[
            "score"
        ].nunique()
        == 1
    )
    reported_auc = read_report(spark, str(tmp_path), "pos")["training_auc"]
    assert reported_auc == pytest.approx(
        pairwise_auc(scores["target"], scores["score"])
    )
    submitted_scores = read_csv_output(tmp_path / "submissions/pos")["target"]
    assert submitted_scores.equals(scores["score"][scores["target"].isna()])


def test_model_fitted_without_test_rows_matches_end_to_end_scores(spark, medium_dir):
    tables = TableCatalog(spark, medium_dir)
    history_tables = {"credit_card_balance": tables["credit_card_balance"]}
    training_tables = history_tables | {
        "application_train": tables["application_train"]
    }
    model = SourceModel.fit(catalog.CARD, training_tables, SMALL_BOOSTED_LEARNER)
    end_to_end_df = source_scores.score_source(
        spark, medium_dir, catalog.CARD, SMALL_BOOSTED_LEARNER
    )
    expected_df = end_to_end_df.where("target IS NULL").drop("target")
    assert collect_sorted_tuples(
        model.score(history_tables, tables["application_test"])
    ) == collect_sorted_tuples(expected_df)


def test_out_of_fold_auc_is_lower_than_in_sample_auc(spark, medium_dir):
    features = SourceFeatures.build(
        catalog.DELINQUENCY, TableCatalog(spark, medium_dir)
    )
    in_sample, out_of_fold = (
        to_pandas(features.fit_and_score(SMALL_BOOSTED_LEARNER, n_folds), "sk_id_curr")
        for n_folds in (1, 3)
    )
    assert out_of_fold["target"].equals(in_sample["target"])
    assert out_of_fold.pop("fold").isna().equals(in_sample["target"].isna())
    assert pairwise_auc(*out_of_fold.T.values) < pairwise_auc(*in_sample.T.values)


@pytest.mark.parametrize(
    "name, history, bar",
    [
        ("card_scores", "credit_card_balance", 0.54),
        ("installment_scores", "installments_payments", 0.62),
        ("bureau_scores", "bureau", 0.62),
        ("previous_scores", "previous_application", 0.62),
        ("application_scores", None, 0.75),
        ("card_extended_scores", "credit_card_balance", 0.54),
        ("delinquency_scores", "installments_payments", 0.62),
        ("bureau_profile_scores", "bureau", 0.62),
        ("previous_profile_scores", "previous_application", 0.62),
        ("cleaned_application_scores", None, 0.75),
    ],
)
def test_each_source_scores_all_applicants_and_meets_training_auc_threshold(
    spark, medium_dir, name, history, bar
):
    scores_df = getattr(source_scores, name)(spark, medium_dir)
    assert scores_df.dtypes == [
        ("sk_id_curr", "bigint"),
        ("target", "int"),
        ("score", "double"),
    ]
    scores = to_pandas(scores_df, "sk_id_curr")
    assert (
        scores.index.is_unique
        and len(scores) == 1_200
        and scores["score"].between(0, 1).all()
    )
    assert pairwise_auc(scores["target"], scores["score"]) >= bar
    assert (
        not history
        or select_scores_without_history(scores, medium_dir, history)["score"].nunique()
        == 1
    )


def test_model_matrix_has_imputed_and_scaled_category_columns(spark, small_dir):
    matrix = to_pandas(
        preparation.model_matrix(spark, small_dir, catalog.POS), "sk_id_curr"
    )
    shares = matrix.dropna(subset="target").filter(like="name_contract_status__")
    assert shares.shape[1] > 1 and ((shares >= 0) & (shares <= 1)).all(axis=None)


def test_null_limit_is_configurable_and_dropped_columns_are_reported(
    spark, medium_dir, tmp_path
):
    limit = NullLimit("n_null", 600)
    staged.refresh_scores(
        spark, medium_dir, str(tmp_path), ["main"], SMALL_BOOSTED_LEARNER, limit
    )
    report = read_report(spark, str(tmp_path), "form_columns")
    assert report["dropped"] == ["car_age", "dwelling_area", "referral_channel"]
    assert len(report["features"]) == 52 and "car_age" not in report["features"]


def test_staged_job_rejects_applicants_with_lower_external_ratings(spark, large_dir):
    decisions = to_pandas(staged.staged_submission(spark, large_dir), "sk_id_curr")[
        "target"
    ]
    mean_ratings = (
        read_applications(large_dir, "application_test")["ext_source_2"]
        .groupby(decisions)
        .mean()
    )
    assert mean_ratings[1] < mean_ratings[0]


def test_second_refresh_replaces_adds_and_preserves_score_columns(spark, medium_dir):
    scores = to_pandas(staged.refresh_source_scores(spark, medium_dir), "sk_id_curr")
    assert list(scores) == ["installments", "main", "previous", "installments_before"]
    assert scores["installments"].equals(scores["installments_before"])
    assert (
        scores["main"].corr(
            read_applications(medium_dir, "application_test")["ext_source_2"]
        )
        < 0
    )


def test_saved_model_scores_without_training_table(spark, odd_dir, tmp_path):
    scores_df = source_scores.saved_model_scoring(
        spark, odd_dir, str(tmp_path), catalog.CARD_EXTENDED
    )
    scores = to_pandas(scores_df, "sk_id_curr")
    assert len(scores) == 200 and scores["score"].equals(scores["score_before_save"])
    assert (scores["decision"] == (scores["score"] > 0.5)).all()

    model_dir = read_report(spark, str(tmp_path), "saved_model")["model_dir"]
    inference_dir = copy_tables(
        odd_dir, tmp_path / "later", "application_test", "credit_card_balance"
    )
    inference_df = source_scores.score_with_saved_model(spark, inference_dir, model_dir)
    inference_scores = to_pandas(inference_df, "sk_id_curr")
    assert inference_scores.equals(scores[["score", "decision"]])


def test_staged_job_resumes_without_rerunning_completed_stages(
    spark, odd_dir, tmp_path
):
    application_tables = ["application_train", "application_test"]
    output_dir = str(tmp_path / "out")
    first_run_dir = copy_tables(
        odd_dir, tmp_path / "early", *application_tables, "bureau", "bureau_balance"
    )
    with pytest.raises(AnalysisException, match="installments_payments"):
        staged.staged_submission(
            spark, first_run_dir, output_dir, SMALL_BOOSTED_LEARNER
        )
    table = ScoreTable(spark, f"{output_dir}/stage_scores_test")
    completed_df = table.read()
    assert completed_df.columns == ["sk_id_curr", "bureau"]

    # The second run has no bureau tables, so rerunning the bureau stage would fail.
    history_tables = [
        "installments_payments",
        "credit_card_balance",
        "previous_application",
    ]
    second_run_dir = copy_tables(
        odd_dir, tmp_path / "late", *application_tables, *history_tables
    )
    result = to_pandas(
        staged.staged_submission(
            spark, second_run_dir, output_dir, SMALL_BOOSTED_LEARNER
        ),
        "sk_id_curr",
    )
    assert table.read().columns == ["sk_id_curr", *staged.STAGES]
    assert collect_sorted_tuples(
        table.read().select(completed_df.columns)
    ) == collect_sorted_tuples(completed_df)
    assert len(result) == 200 and (result["target"] == (result["score"] > 0.5)).all()
    assert set(result["target"]) == {0, 1}
    assert (
        read_csv_output(tmp_path / "out/submission")["target"] == result["target"]
    ).all()


def test_refresh_processes_only_selected_sources(spark, small_dir, tmp_path):
    required_tables = ["application_train", "application_test", "installments_payments"]
    data_dir = copy_tables(small_dir, tmp_path / "data", *required_tables)
    scores_df = staged.refresh_source_scores(
        spark, data_dir, first=["main"], second=["installments"]
    )
    scores = to_pandas(scores_df, "sk_id_curr")
    assert list(scores) == ["main", "installments", "main_before"]
    assert scores["main"].equals(scores["main_before"]) and scores.notna().all(
        axis=None
    )
    with pytest.raises(ValueError, match="no sources named"):
        staged.refresh_scores(spark, data_dir, str(tmp_path / "scores"), ["mortgages"])


@pytest.mark.parametrize(
    "job, measure, n_rows, sources",
    [
        (
            model_selection.compare_learners,
            "train_auc",
            1_000,
            catalog.ENSEMBLE_SOURCES,
        ),
        (
            model_selection.compare_learners_on_holdout,
            "holdout_auc",
            200,
            [catalog.POS, catalog.APPLICATION],
        ),
    ],
)
def test_each_source_has_one_best_learner(
    spark, medium_dir, job, measure, n_rows, sources
):
    ranking = to_pandas(job(spark, medium_dir, sources=sources))
    assert len(ranking) == 3 * len(sources) and set(ranking["n_rows"]) == {n_rows}
    if measure == "train_auc":
        worst_auc = ranking.groupby("source")[measure].min()
        assert worst_auc.min() > 0.52 and worst_auc["application"] >= 0.75
    best_auc = ranking[ranking["is_best"]].set_index("source")[measure].sort_index()
    assert best_auc.equals(ranking.groupby("source")[measure].max())
    assert best_auc["application"] >= 0.7


def test_top_features_are_ranked_by_split_importance_and_include_category_names(
    spark, medium_dir
):
    top_features_df = model_selection.top_features_by_source(
        spark, medium_dir, 1_000, [catalog.APPLICATION]
    )
    ranked = to_pandas(top_features_df, "rank")
    sort_keys = list(zip(-ranked["importance"], ranked["feature"]))
    assert sort_keys == sorted(set(sort_keys))
    assert ranked["feature"][:10].str.startswith("ext_").any()
    assert "employer_sector_Trade, retail" in set(ranked["feature"])
    assert not {"sk_id_curr", "target"} & set(ranked["feature"])
