"""Univariate AUC of application columns, in particular the external credit ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, negative

from riskframe.features.application import (
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    EXT_SOURCE_COLUMNS,
    load_training_applications,
)
from riskframe.operators.auc import (
    approximate_auc_by_column,
    auc_by_column,
    auc_by_group,
)
from riskframe.operators.columns import column_name, to_cells
from riskframe.operators.ordered import top_k
from riskframe.sources.schemas import LABEL


def _load_ratings_as_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training applications with ratings negated, as a higher rating means lower risk."""
    return load_training_applications(spark, data_dir).withColumns(
        {name: negative(name) for name in EXT_SOURCE_COLUMNS}
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve for each external rating."""
    auc_df = auc_by_column(
        _load_ratings_as_risk_scores(spark, data_dir), EXT_SOURCE_COLUMNS, LABEL
    )
    return auc_df.withColumnRenamed("column_name", "score_name")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each external rating's AUC to within 0.01, without shuffling the ratings."""
    auc_df = approximate_auc_by_column(
        _load_ratings_as_risk_scores(spark, data_dir), EXT_SOURCE_COLUMNS, LABEL
    )
    return auc_df.withColumnRenamed("column_name", "score_name")


def roc_auc_by_segment(
    spark: SparkSession, data_dir: str, rating: str = "ext_source_2"
) -> DataFrame:
    """Compute a rating's exact AUC for each value of each categorical column, including null."""
    unpivoted_df = to_cells(
        _load_ratings_as_risk_scores(spark, data_dir),
        CATEGORICAL_COLUMNS,
        "string",
        keep=[rating, LABEL],
    )
    auc_df = auc_by_group(unpivoted_df, ["column", "value"], rating, LABEL)
    return auc_df.select(
        column_name(CATEGORICAL_COLUMNS), "value", "n_positive", "n_negative", "auc"
    )


def feature_auc_ranking(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Return the top numeric columns, ranked by the distance of their univariate AUC from 0.5."""
    auc_df = auc_by_column(
        load_training_applications(spark, data_dir), NUMERIC_COLUMNS, LABEL
    ).dropna(subset="auc")
    predictive_power = F.round(F.abs(col("auc") - 0.5), 9)
    ranked_df = top_k(auc_df, top, [predictive_power.desc(), asc("column_name")])
    row_count = col("n_positive") + col("n_negative")
    return ranked_df.select("rank", "column_name", row_count.alias("n"), "auc")
