"""Per-source jobs that predict each applicant's default probability from the source's raw tables.

Each returns the key, the label (null for test applicants) and ``score``. For larger models pass a
``learner`` such as ``dataclasses.replace(ENSEMBLE_LEARNER, trees=200, rate=0.05, max_depth=6)``.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskframe.functions.literals import typed_literal
from riskframe.models import catalog
from riskframe.models.catalog import ENSEMBLE_LEARNER, STAGE_LEARNER, Source
from riskframe.models.learners import Learner
from riskframe.models.score_tables import (
    binarize_score,
    read_submission,
    write_submission,
)
from riskframe.models.scorer import SCORE_COL
from riskframe.models.source_model import SourceFeatures, SourceModel
from riskframe.operators.auc import compute_auc_by_column
from riskframe.operators.columns import union_all
from riskframe.operators.joins import left_join_all
from riskframe.preprocessing.drop import NULL_COUNT_LIMIT, NULL_SHARE_LIMIT, NullLimit
from riskframe.sources.reports import write_report
from riskframe.sources.schemas import APPLICANT_ID, LABEL
from riskframe.sources.tables import Schemas, TableCatalog, Tables, split_by_label
from riskframe.sources.workspace import resolve_output_folder


def score_source(
    spark: SparkSession, data_dir: str, source: Source, learner: Learner | None = None
) -> DataFrame:
    """Fit a source's model once, and score training and test applicants with it."""
    return SourceFeatures.build(source, TableCatalog(spark, data_dir)).fit_and_score(
        learner
    )


def submit_source(
    spark: SparkSession,
    data_dir: str,
    source: Source,
    output_dir: str | None = None,
    learner: Learner | None = None,
) -> DataFrame:
    """Score from one source, report the training AUC and write the test scores as a submission.

    The returned test scores are read back from the submission file.
    """
    folder = resolve_output_folder(spark, output_dir)
    train_df, test_df = split_by_label(score_source(spark, data_dir, source, learner))
    training_auc = compute_auc_by_column(train_df, [SCORE_COL], LABEL)[SCORE_COL]
    write_report(spark, folder, source.name, {"training_auc": training_auc})
    path = write_submission(
        test_df, SCORE_COL, folder, f"submissions/{source.score_column}"
    )
    return union_all([train_df, read_submission(spark, path, SCORE_COL)])


def card_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = ENSEMBLE_LEARNER,
) -> DataFrame:
    """Score applicants from monthly card balances and write a submission."""
    return submit_source(spark, data_dir, catalog.CARD, output_dir, learner)


def installment_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = ENSEMBLE_LEARNER,
) -> DataFrame:
    """Score applicants from installment payments and write a submission."""
    return submit_source(spark, data_dir, catalog.INSTALLMENT, output_dir, learner)


def pos_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = ENSEMBLE_LEARNER,
) -> DataFrame:
    """Score applicants from point-of-sale and cash loan snapshots and write a submission."""
    return submit_source(spark, data_dir, catalog.POS, output_dir, learner)


def bureau_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = ENSEMBLE_LEARNER,
) -> DataFrame:
    """Score applicants from bureau credits and their monthly statuses and write a submission."""
    return submit_source(spark, data_dir, catalog.BUREAU, output_dir, learner)


def previous_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = ENSEMBLE_LEARNER,
) -> DataFrame:
    """Score applicants from previous applications and write a submission."""
    return submit_source(spark, data_dir, catalog.PREVIOUS, output_dir, learner)


def application_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = ENSEMBLE_LEARNER,
) -> DataFrame:
    """Score applicants from the application form and write a submission."""
    return submit_source(spark, data_dir, catalog.APPLICATION, output_dir, learner)


def bureau_profile_scores(
    spark: SparkSession, data_dir: str, learner: Learner = STAGE_LEARNER
) -> DataFrame:
    """Score applicants from the forward-filled profile of bureau credits."""
    return score_source(spark, data_dir, catalog.BUREAU_PROFILE, learner)


def delinquency_scores(
    spark: SparkSession, data_dir: str, learner: Learner = STAGE_LEARNER
) -> DataFrame:
    """Score applicants from days past due and payment shortfalls."""
    return score_source(spark, data_dir, catalog.DELINQUENCY, learner)


def build_cleaned_form_features(
    tables: Tables, null_limit: NullLimit, folder: str
) -> SourceFeatures:
    """Build the imputed and encoded application features.

    Also write the ``form_columns`` report, which lists the retained and dropped columns.
    """
    features = SourceFeatures.build(
        catalog.make_cleaned_application_source(null_limit), tables
    )
    column_report = {
        "features": features.preparation.columns,
        "dropped": features.dropped,
    }
    write_report(
        features.rows.sparkSession,
        folder,
        "form_columns",
        column_report | vars(null_limit),
    )
    return features


def cleaned_application_scores(
    spark: SparkSession,
    data_dir: str,
    learner: Learner = STAGE_LEARNER,
    null_limit: NullLimit = NULL_COUNT_LIMIT,
    output_dir: str | None = None,
) -> DataFrame:
    """Score applicants from the imputed and encoded application form.

    A count-based ``null_limit`` drops more columns as the table grows; a share-based one does not.
    """
    tables = TableCatalog(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return build_cleaned_form_features(tables, null_limit, folder).fit_and_score(
        learner
    )


def score_own_forms(
    spark: SparkSession,
    data_dir: str,
    schemas: Schemas | None = None,
    learner: Learner = STAGE_LEARNER,
    null_limit: NullLimit = NULL_SHARE_LIMIT,
    output_dir: str | None = None,
) -> DataFrame:
    """Score applicants from application tables with custom ``schemas``.

    Every column of the two application tables except the key and label is used as a feature,
    unless it exceeds ``null_limit``. Each row also includes the feature count (``n_features``)
    and the names of the ``dropped`` columns.
    """
    tables = TableCatalog(spark, data_dir, schemas)
    folder = resolve_output_folder(spark, output_dir)
    features = build_cleaned_form_features(tables, null_limit, folder)
    return features.fit_and_score(learner).withColumns(
        {
            "n_features": lit(len(features.preparation.columns)),
            "dropped": typed_literal(features.dropped, "array<string>"),
        }
    )


def card_extended_scores(
    spark: SparkSession, data_dir: str, learner: Learner = STAGE_LEARNER
) -> DataFrame:
    """Score applicants from the extended card features."""
    return score_source(spark, data_dir, catalog.CARD_EXTENDED, learner)


def previous_profile_scores(
    spark: SparkSession, data_dir: str, learner: Learner = STAGE_LEARNER
) -> DataFrame:
    """Score applicants from the forward-filled profile of previous applications."""
    return score_source(spark, data_dir, catalog.PREVIOUS_PROFILE, learner)


def save_source_model(
    spark: SparkSession, data_dir: str, source: Source, model_dir: str
) -> None:
    """Fit a source's model on the training applicants, and save it to a new folder."""
    SourceModel.fit(source, TableCatalog(spark, data_dir)).save(model_dir)


def score_with_saved_model(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Score and classify the test applications with a saved model; no training table is needed."""
    tables = TableCatalog(spark, data_dir)
    scores_df = SourceModel.load(model_dir).score(tables, tables["application_test"])
    return scores_df.withColumn("decision", binarize_score(SCORE_COL))


def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: Source = catalog.DELINQUENCY,
) -> DataFrame:
    """Fit, save and reload a source's model, and return both sets of test scores for comparison.

    Each run saves its model to a unique folder and records the path in a report.
    """
    folder = resolve_output_folder(spark, output_dir)
    model_dir = f"{folder}/models/{source.name}-{uuid.uuid4().hex[:8]}"
    features = SourceFeatures.build(source, TableCatalog(spark, data_dir))
    model = features.fit()
    model.save(model_dir)
    write_report(spark, folder, "saved_model", {"model_dir": model_dir})
    original_scores_df = model.scorer.score(
        split_by_label(features.rows)[1].drop(LABEL)
    )
    reloaded_scores_df = score_with_saved_model(spark, data_dir, model_dir)
    return left_join_all(
        original_scores_df.withColumnRenamed(SCORE_COL, "score_before_save"),
        APPLICANT_ID,
        reloaded_scores_df,
    )
