"""Submissions and score tables, with one row per applicant and one probability column per source."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, LongType, StructType

from riskframe.functions.arithmetic import flag
from riskframe.models.scorer import SCORE_COL
from riskframe.operators.joins import replace_columns
from riskframe.operators.profiling import missing_counts
from riskframe.session import map_concurrently
from riskframe.sources.csv_files import read_csv, write_csv
from riskframe.sources.saved_tables import SnapshotTable
from riskframe.sources.schemas import APPLICANT_ID, LABEL

SUBMISSION_SCHEMA = StructType().add(APPLICANT_ID, LongType()).add(LABEL, DoubleType())
DECISION_THRESHOLD = 0.5


class MissingScoresError(ValueError):
    """Raised when a score table that should be complete contains nulls."""


def binarize_score(score_col: str, threshold: float = DECISION_THRESHOLD) -> Column:
    """Return 1 where the probability exceeds ``threshold``, otherwise 0."""
    return flag(col(score_col) > threshold)


def write_submission(
    scores_df: DataFrame, score_col: str, directory: str, name: str
) -> str:
    """Write the key and ``score_col``, aliased as the label, to CSV and return the path."""
    return write_csv(
        scores_df.select(APPLICANT_ID, col(score_col).alias(LABEL)), directory, name
    )


def read_submission(
    spark: SparkSession, path: str, score_col: str = LABEL
) -> DataFrame:
    """Read a submission and rename its score column to ``score_col``."""
    return read_csv(spark, path, SUBMISSION_SCHEMA).toDF(APPLICANT_ID, score_col)


def merge_submissions(
    spark: SparkSession, paths: Mapping[str, str], how: str = "left"
) -> DataFrame:
    """Join the named submissions into one column each, with nulls for missing applicants.

    The result has the applicants of the first submission, or of all of them with ``how="full"``.
    """
    submissions = (read_submission(spark, path, name) for name, path in paths.items())
    return reduce(lambda left, right: left.join(right, APPLICANT_ID, how), submissions)


def write_and_merge_submissions(
    spark: SparkSession, scores_by_source: Mapping[str, DataFrame], directory: str
) -> DataFrame:
    """Write each source's ``score`` to ``submissions/<name>``, then read and merge the files."""

    def write_scores(name: str) -> tuple[str, str]:
        return name, write_submission(
            scores_by_source[name], SCORE_COL, directory, f"submissions/{name}"
        )

    return merge_submissions(
        spark, dict(map_concurrently(spark, write_scores, scores_by_source))
    )


def validate_no_null_scores(scores_df: DataFrame) -> dict[str, int]:
    """Return the null count per column, raising `MissingScoresError` if any is nonzero."""
    null_counts = dict(
        missing_counts(scores_df).select("column_name", "n_null").collect()
    )
    if any(null_counts.values()):
        raise MissingScoresError(f"The score table has nulls: {null_counts}")
    return null_counts


class ScoreTable(SnapshotTable):
    """A persisted score table to which sources add their columns incrementally."""

    def has(self, column: str) -> bool:
        existing_df = self.read()
        return existing_df is not None and column in existing_df.columns

    def upsert(self, scores_df: DataFrame, applications: DataFrame) -> None:
        """Add or fully overwrite the columns in ``scores_df``, then save the table.

        An existing table keeps its keys. ``applications`` supplies them only on the first write.
        """
        existing_df = self.read()
        target_df = (
            applications.select(APPLICANT_ID) if existing_df is None else existing_df
        )
        self.save(replace_columns(target_df, scores_df, APPLICANT_ID))
