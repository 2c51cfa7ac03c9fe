"""Validate submissions against held-out labels and score the valid ones."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from riskframe.functions.csv_fields import as_decimal, as_integer
from riskframe.functions.literals import create_literal_df
from riskframe.models.scorer import SCORE_COL
from riskframe.operators.auc import auc_by_group
from riskframe.operators.columns import union_with_source_name
from riskframe.operators.sampling import with_holdout
from riskframe.sources.csv_files import CSV_OPTIONS
from riskframe.sources.schemas import APPLICANT_ID, LABEL
from riskframe.sources.workspace import materialize

ERROR_COUNT_COLUMNS = ["n_missing", "n_unknown", "n_repeated", "n_bad_score"]


def _read_submission_permissive(spark: SparkSession, path: str) -> DataFrame:
    """Read a submission, parsing non-numeric values as null so one bad file cannot fail the job."""
    raw_df = spark.read.options(**CSV_OPTIONS).csv(
        path, f"{APPLICANT_ID} string, {SCORE_COL} string"
    )
    return raw_df.select(
        as_integer(col(APPLICANT_ID)).alias(APPLICANT_ID),
        as_decimal(col(SCORE_COL)).alias(SCORE_COL),
    )


def evaluate_submissions(labels: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Return one row per submission with its record count, `ERROR_COUNT_COLUMNS` and AUCs.

    ``labels`` must contain the key, the label and ``is_public``. The public and private AUCs are
    null unless every error count is zero.

    ``n_missing`` counts labelled applicants with no record. ``n_unknown`` and ``n_repeated`` count
    distinct ids, treating all unparseable ids as one. ``n_bad_score`` counts records whose score
    is not a number between 0 and 1.
    """
    spark = labels.sparkSession
    if not paths:
        raise ValueError("Name at least one submission to grade.")
    submission_dfs = {
        name: _read_submission_permissive(spark, path) for name, path in paths.items()
    }
    per_id_df = (
        union_with_source_name(submission_dfs, "submission")
        .groupBy("submission", APPLICANT_ID)
        .agg(
            count(lit(1)).alias("n"),
            count_if(col(SCORE_COL).between(0, 1)).alias("n_good"),
            F.max(SCORE_COL).alias(SCORE_COL),
        )
    )
    joined_df = materialize(per_id_df.join(labels, APPLICANT_ID, "left"))
    counts_df = joined_df.groupBy("submission").agg(
        F.sum("n").alias("n_records"),
        count(LABEL).alias("n_labelled"),
        count_if(isnull(LABEL)).alias("n_unknown"),
        count_if(col("n") > 1).alias("n_repeated"),
        F.sum(col("n") - col("n_good")).alias("n_bad_score"),
    )
    split_auc_df = auc_by_group(
        joined_df.filter(isnotnull(LABEL)),
        ["submission", "is_public"],
        SCORE_COL,
        LABEL,
    )
    auc_df = split_auc_df.groupBy("submission").agg(
        expr("max(auc) FILTER (WHERE is_public) AS public_auc"),
        expr("max(auc) FILTER (WHERE NOT is_public) AS private_auc"),
    )
    return (
        create_literal_df(
            spark, ({"submission": name} for name in paths), "submission string"
        )
        .join(counts_df, "submission", "left")
        .fillna(0)
        .withColumn("n_missing", labels.count() - col("n_labelled"))
        .withColumn("accepted", greatest(*ERROR_COUNT_COLUMNS) == 0)
        .join(auc_df, "submission", "left")
        .withColumns(
            {name: when(col("accepted"), col(name)) for name in auc_df.columns[1:]}
        )
        .select(
            "submission",
            "n_records",
            *ERROR_COUNT_COLUMNS,
            "accepted",
            *auc_df.columns[1:],
        )
    )


def grade_files(
    spark: SparkSession,
    labels: str,
    submissions: Sequence[str],
    public_share: float = 0.2,
) -> DataFrame:
    """Grade submission files against a Parquet label table; the last ids form the public split."""
    labels_df = with_holdout(
        spark.read.parquet(labels).select(APPLICANT_ID, LABEL),
        APPLICANT_ID,
        public_share,
    )
    return evaluate_submissions(
        labels_df.withColumnRenamed("is_holdout", "is_public"),
        dict(zip(submissions, submissions)),
    )
