"""Resumable job that upserts each source's scores in turn and stacks them with boosted trees.

The saved score tables are the job's only state. A stage is complete once both contain its column.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskframe.models.catalog import CLEANED_APPLICATION, STAGE_LEARNER, STAGED_SOURCES
from riskframe.models.learners import Boosted, Learner
from riskframe.models.score_tables import ScoreTable, binarize_score, write_submission
from riskframe.models.scorer import SCORE_COL
from riskframe.models.source_model import SourceFeatures
from riskframe.models.stacking import BALANCED_STACKER, fit_boosted_stacker
from riskframe.operators.joins import left_join_all
from riskframe.plans.source_scores import build_cleaned_form_features
from riskframe.preprocessing.drop import NULL_COUNT_LIMIT, NullLimit
from riskframe.session import get_wide_table_session, map_with_prefetch
from riskframe.sources.schemas import APPLICANT_ID, LABEL
from riskframe.sources.tables import TableCatalog, split_by_label
from riskframe.sources.workspace import materialize, resolve_output_folder

# Stages in execution order, keyed by score column name.
STAGES = {source.score_column: source for source in STAGED_SOURCES}


def _iter_stage_features(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    null_limit: NullLimit,
    folder: str,
) -> Iterator[tuple[str, SourceFeatures]]:
    """Yield the name and the features of all applicants for each requested stage, in order.

    Training runs as a series of short Spark jobs, so the next stage's features are prefetched to
    use the idle time between them.
    """
    if unknown_names := [name for name in names if name not in STAGES]:
        raise ValueError(
            f"There are no sources named {unknown_names}; choose from {list(STAGES)}."
        )
    tables = TableCatalog(get_wide_table_session(spark), data_dir)

    def build_features(name: str) -> tuple[str, SourceFeatures]:
        if STAGES[name] is CLEANED_APPLICATION:
            return name, build_cleaned_form_features(tables, null_limit, folder)
        return name, SourceFeatures.build(STAGES[name], tables)

    return map_with_prefetch(spark, build_features, names)


def staged_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = STAGE_LEARNER,
    stacker: Boosted = BALANCED_STACKER,
    retrain: Sequence[str] = (),
    null_limit: NullLimit = NULL_COUNT_LIMIT,
    retention: int = 2,
) -> DataFrame:
    """Run the incomplete stages, stack all five, and write a 0/1 decision per test applicant.

    To resume an interrupted run, rerun with the same ``output_dir``. Stages listed in ``retrain``
    run even if already complete. Application columns that exceed ``null_limit`` are dropped and
    reported. Of the table versions written by this run, the latest ``retention`` are kept.
    """
    tables = TableCatalog(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    train_df = tables["application_train"]
    test_df = tables["application_test"]
    train_table = ScoreTable(spark, f"{folder}/stage_scores_train", retention)
    test_table = ScoreTable(spark, f"{folder}/stage_scores_test", retention)

    incomplete_stages = [
        name for name in STAGES if not (train_table.has(name) and test_table.has(name))
    ]
    stages_to_run = list(dict.fromkeys([*incomplete_stages, *retrain]))
    for name, features in _iter_stage_features(
        spark, data_dir, stages_to_run, null_limit, folder
    ):
        stage_scores_df = features.fit_and_score(learner).withColumnRenamed(
            SCORE_COL, name
        )
        train_scores_df, test_scores_df = split_by_label(stage_scores_df)
        train_table.upsert(train_scores_df.drop(LABEL), train_df)
        test_table.upsert(test_scores_df.drop(LABEL), test_df)

    labelled_df = train_table.read().join(
        train_df.select(APPLICANT_ID, LABEL), APPLICANT_ID
    )
    stacked_scores_df = fit_boosted_stacker(labelled_df, stacker).score(
        test_table.read()
    )
    predictions_df = stacked_scores_df.withColumn(LABEL, binarize_score(SCORE_COL))
    write_submission(predictions_df, LABEL, folder, "submission")
    return predictions_df


def refresh_scores(
    spark: SparkSession,
    data_dir: str,
    table_dir: str,
    sources: Sequence[str],
    learner: Learner = STAGE_LEARNER,
    null_limit: NullLimit = NULL_COUNT_LIMIT,
    retention: int = 2,
) -> DataFrame:
    """Retrain ``sources`` and upsert their columns into the test applicants' saved score table.

    Other sources' columns are left unchanged, and their history tables are not read.
    """
    if not sources:
        raise ValueError(f"Name at least one source to retrain, out of {list(STAGES)}.")
    tables = TableCatalog(spark, data_dir)
    score_table = ScoreTable(spark, table_dir, retention)
    for name, features in _iter_stage_features(
        spark, data_dir, sources, null_limit, table_dir
    ):
        _, unlabelled_df = split_by_label(features.rows)
        scores_df = materialize(
            features.fit(learner).scorer.score(unlabelled_df.drop(LABEL))
        )
        score_table.upsert(
            scores_df.withColumnRenamed(SCORE_COL, name), tables["application_test"]
        )
    return score_table.read()


def refresh_source_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first: Sequence[str] = ("installments", "main"),
    second: Sequence[str] = ("main", "previous"),
    null_limit: NullLimit = NULL_COUNT_LIMIT,
) -> DataFrame:
    """Refresh a score table twice to show that the second run leaves other sources unchanged.

    Each source in ``first`` but not ``second`` also gets a ``<name>_before`` column containing its
    scores from the first run.
    """
    table_dir = f"{resolve_output_folder(spark, output_dir)}/scores"
    before_df = refresh_scores(spark, data_dir, table_dir, first, null_limit=null_limit)
    after_df = refresh_scores(spark, data_dir, table_dir, second, null_limit=null_limit)
    unchanged_columns = (
        before_df[name].alias(f"{name}_before") for name in first if name not in second
    )
    return left_join_all(
        after_df, APPLICANT_ID, before_df.select(APPLICANT_ID, *unchanged_columns)
    )
