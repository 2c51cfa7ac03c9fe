"""Model selection and feature importance for each feature source."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc, col, desc, row_number

from riskframe.functions.literals import create_literal_df
from riskframe.models.catalog import ENSEMBLE_LEARNER, ENSEMBLE_SOURCES, Source
from riskframe.models.learners import Learner, Logistic, Tree
from riskframe.models.scorer import SCORE_COL, Scorer
from riskframe.models.source_model import SourceFeatures, SourceModel
from riskframe.operators.auc import auc_by_group
from riskframe.operators.columns import union_with_source_name
from riskframe.operators.ordered import top_k
from riskframe.operators.sampling import with_holdout
from riskframe.session import map_concurrently
from riskframe.sources.schemas import APPLICANT_ID, LABEL
from riskframe.sources.tables import TableCatalog
from riskframe.sources.workspace import materialize

CANDIDATE_LEARNERS = {
    "logistic": Logistic(),
    "tree": Tree(),
    "boosted": ENSEMBLE_LEARNER,
}


def _rank_learners(
    spark: SparkSession,
    data_dir: str,
    learners: Mapping[str, Learner],
    sources: Sequence[Source],
    holdout_share: float,
) -> DataFrame:
    """Compute each learner's ``auc`` per source and flag the best learner.

    AUC is measured on the holdout set, or on the training set if ``holdout_share`` is 0.
    """
    tables = TableCatalog(spark, data_dir)

    def score_source(source: Source) -> tuple[str, DataFrame]:
        features = SourceFeatures.build(source, tables, tables["application_train"])
        train_df = eval_df = features.rows
        if holdout_share:
            split_df = with_holdout(features.rows, APPLICANT_ID, holdout_share)
            train_df = split_df.filter(~col("is_holdout"))
            eval_df = split_df.filter("is_holdout")
        scores_df = materialize(
            Scorer.fit(train_df, features.preparation, learners).score(eval_df)
        )
        return source.name, scores_df.unpivot(
            LABEL, list(learners), "learner", SCORE_COL
        )

    scores_df = union_with_source_name(
        dict(map_concurrently(spark, score_source, sources)), "source"
    )
    rank_window = Window.partitionBy("source").orderBy(desc("auc"), "learner")
    return auc_by_group(scores_df, ["source", "learner"], SCORE_COL, LABEL).select(
        "source",
        "learner",
        (col("n_positive") + col("n_negative")).alias("n_rows"),
        "auc",
        (row_number().over(rank_window) == 1).alias("is_best"),
    )


def compare_learners(
    spark: SparkSession,
    data_dir: str,
    learners: Mapping[str, Learner] = CANDIDATE_LEARNERS,
    sources: Sequence[Source] = ENSEMBLE_SOURCES,
) -> DataFrame:
    """Fit every learner on each source's preprocessed features and flag the best training AUC."""
    ranking_df = _rank_learners(spark, data_dir, learners, sources, holdout_share=0)
    return ranking_df.withColumnRenamed("auc", "train_auc")


def compare_learners_on_holdout(
    spark: SparkSession,
    data_dir: str,
    learners: Mapping[str, Learner] = CANDIDATE_LEARNERS,
    sources: Sequence[Source] = ENSEMBLE_SOURCES,
    holdout_share: float = 0.2,
) -> DataFrame:
    """Compare learners by holdout AUC so that overfitting is not rewarded."""
    ranking_df = _rank_learners(spark, data_dir, learners, sources, holdout_share)
    return ranking_df.withColumnRenamed("auc", "holdout_auc")


def top_features_by_source(
    spark: SparkSession,
    data_dir: str,
    top: int = 20,
    sources: Sequence[Source] = ENSEMBLE_SOURCES,
) -> DataFrame:
    """Return each source's top features, ranked by split count in its boosted trees."""
    tables = TableCatalog(spark, data_dir)
    models = map_concurrently(
        spark, lambda source: SourceModel.fit(source, tables), sources
    )
    rows = (
        {"source": model.source.name, "feature": feature, "importance": n_splits}
        for model in models
        for feature, n_splits in model.split_counts().items()
    )
    importances_df = create_literal_df(
        spark, rows, "source string, feature string, importance bigint"
    )
    ranked_df = top_k(
        importances_df, top, [desc("importance"), asc("feature")], by=["source"]
    )
    return ranked_df.select("source", "rank", "feature", "importance")
