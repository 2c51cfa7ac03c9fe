"""Streaming jobs that process Parquet files from a landing directory.

Each job processes the files added to ``inbox`` since its last run and returns the stored result.
If ``every`` is set to a trigger interval, such as ``"5 minutes"``, the job runs continuously.
"""

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.cleaning import nullify_nans
from riskframe.sources.schemas import SCHEMAS
from riskframe.sources.tables import TableCatalog, read_table
from riskframe.streaming import features, ingest, scoring

FILES_PER_BATCH = 10_000


def read_file_stream(
    spark: SparkSession, inbox: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read the Parquet files in ``inbox`` as a stream, using the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return nullify_nans(reader.parquet(inbox))


def follow_payments(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame | None:
    """Update each applicant's late payment and underpayment features from incoming payments."""
    payments_df = read_file_stream(
        spark, inbox, "installments_payments", files_per_batch
    )
    features.maintain_delinquency_features(
        payments_df, output_dir, every
    ).awaitTermination()
    return features.get_feature_table(spark, output_dir).read()


def follow_bureau_balances(
    spark: SparkSession,
    inbox: str,
    data_dir: str,
    output_dir: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame | None:
    """Update each applicant's bureau aggregates from incoming monthly balances."""
    balances_df = read_file_stream(spark, inbox, "bureau_balance", files_per_batch)
    credits_df = read_table(spark, data_dir, "bureau")
    features.maintain_bureau_rollup(
        balances_df, credits_df, output_dir, every
    ).awaitTermination()
    return features.get_feature_table(spark, output_dir).read()


def follow_bureau_reports(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame | None:
    """Update each applicant's most recently opened credit from incoming bureau reports."""
    credits_df = read_file_stream(spark, inbox, "bureau", files_per_batch)
    features.maintain_latest_credit(credits_df, output_dir, every).awaitTermination()
    return features.get_feature_table(spark, output_dir).read()


def follow_bureau_lines(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Parse incoming bureau CSV lines, quarantine invalid ones and return a per-file summary."""
    lines_df = read_file_stream(spark, inbox, "bureau_csv_lines", files_per_batch)
    ingest.ingest_bureau_lines(lines_df, output_dir, every).awaitTermination()
    return ingest.summarize_ingested_files(spark, output_dir)


def publish_model(spark: SparkSession, data_dir: str, model_dir: str) -> None:
    """Fit and save the model used to score incoming applications."""
    scoring.publish_application_model(TableCatalog(spark, data_dir), model_dir)


def run_application_scoring(
    spark: SparkSession,
    inbox: str,
    model_dir: str,
    output_dir: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score incoming applications with a published model."""
    applications_df = read_file_stream(
        spark, inbox, "application_test", files_per_batch
    )
    query = scoring.start_scoring_stream(applications_df, model_dir, output_dir, every)
    query.awaitTermination()
    return scoring.read_committed_scores(spark, output_dir)
