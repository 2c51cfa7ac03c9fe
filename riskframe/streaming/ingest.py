"""Streaming ingestion of raw bureau CSV lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskframe.plans.ingest import BUREAU_LINE_FORMAT
from riskframe.sources.csv_lines import OUTCOME_COL, IngestedLines
from riskframe.streaming.sinks import start_append_stream


def ingest_bureau_lines(
    lines_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Validate incoming lines and append them exactly once to the typed table or quarantine."""
    path = read_ingested_bureau_lines(lines_df.sparkSession, output_dir).path
    return start_append_stream(
        BUREAU_LINE_FORMAT.validate(lines_df),
        path,
        trigger_interval,
        partition_by=[OUTCOME_COL],
    )


def read_ingested_bureau_lines(spark: SparkSession, output_dir: str) -> IngestedLines:
    """Return the typed table and quarantine written by `ingest_bureau_lines`."""
    return IngestedLines(spark, output_dir, BUREAU_LINE_FORMAT)


def summarize_ingested_files(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each file's skipped, accepted and rejected line counts and accepted credit total."""
    return read_ingested_bureau_lines(spark, output_dir).tally(
        "amt_credit_sum", total="credit_total"
    )
