"""Streaming scoring of applications using application fields and precomputed payment features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskframe.features.application import (
    NUMERIC_COLUMNS,
    nullify_days_employed_placeholder,
)
from riskframe.features.installments import DELINQUENCY_FEATURES, summarize_delinquency
from riskframe.functions.literals import create_literal_df
from riskframe.models.learners import Boosted, Learner
from riskframe.models.scorer import SCORE_COL, Scorer
from riskframe.operators.joins import left_join_all
from riskframe.preprocessing.impute import MedianImputer
from riskframe.sources.clustered import make_clustered_writer, rows_for_keys
from riskframe.sources.saved_tables import AppendTable
from riskframe.sources.schemas import APPLICANT_ID
from riskframe.sources.tables import Tables
from riskframe.sources.workspace import materialize
from riskframe.streaming.sinks import start_foreach_batch_stream

FEATURES = [*NUMERIC_COLUMNS, *(feature.name for feature in DELINQUENCY_FEATURES)]


def _with_payment_features(applications: DataFrame, model_dir: str) -> DataFrame:
    payment_features = applications.sparkSession.read.parquet(
        f"{model_dir}/payment_features"
    )
    matched_features = rows_for_keys(payment_features, applications, APPLICANT_ID)
    return left_join_all(
        nullify_days_employed_placeholder(applications), APPLICANT_ID, matched_features
    )


def publish_application_model(
    tables: Tables, model_dir: str, learner: Learner = Boosted()
) -> None:
    """Save the aggregated payment features and the fitted model to a new directory.

    Payments are aggregated once here and clustered by applicant for lookup in each micro-batch.
    """
    payment_features = summarize_delinquency(tables)
    make_clustered_writer(payment_features, APPLICANT_ID).parquet(
        f"{model_dir}/payment_features"
    )
    train_df = materialize(
        _with_payment_features(tables["application_train"], model_dir)
    )
    Scorer.fit(train_df, MedianImputer(FEATURES), {SCORE_COL: learner}).save(
        f"{model_dir}/scorer"
    )


def score_applications(applications: DataFrame, model_dir: str) -> DataFrame:
    """Compute ``score`` for a batch of applications using the published model."""
    return Scorer.load(f"{model_dir}/scorer").score(
        _with_payment_features(applications, model_dir)
    )


def start_scoring_stream(
    applications: DataFrame,
    model_dir: str,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends each application's score to the scores table exactly once."""
    scorer = Scorer.load(f"{model_dir}/scorer")
    table = AppendTable(applications.sparkSession, f"{output_dir}/scores")

    def write_batch(batch_df: DataFrame, delivery_id: str) -> None:
        table.append(
            scorer.score(_with_payment_features(batch_df, model_dir)), delivery_id
        )

    return start_foreach_batch_stream(
        applications, table, trigger_interval, write_batch
    )


def read_committed_scores(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the scores that `start_scoring_stream` has committed so far."""
    scores = AppendTable(spark, f"{output_dir}/scores").read()
    if scores is None:
        return create_literal_df(
            spark, [], f"{APPLICANT_ID} bigint, {SCORE_COL} double"
        )
    return scores
