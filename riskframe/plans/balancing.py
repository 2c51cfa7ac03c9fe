"""Jobs for handling class imbalance in loan defaults and creating a validation split."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.sampling import (
    balanced_weights,
    lookup_by_class,
    count_by_class,
    oversample,
    positive_weights,
    undersample,
    with_holdout,
)
from riskframe.sources.schemas import APPLICANT_ID, LABEL
from riskframe.sources.tables import read_table


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training applicant's class count and weight under both weighting schemes."""
    train = read_table(spark, data_dir, "application_train")
    counts = count_by_class(train, LABEL)
    return train.select(
        APPLICANT_ID,
        LABEL,
        lookup_by_class(LABEL, counts).cast("bigint").alias("class_count"),
        lookup_by_class(LABEL, balanced_weights(counts))
        .cast("double")
        .alias("balanced_weight"),
        lookup_by_class(LABEL, positive_weights(counts))
        .cast("double")
        .alias("positive_weight"),
    )


def holdout_split(spark: SparkSession, data_dir: str, share: float = 0.2) -> DataFrame:
    """Flag the last ``share`` of training applicants, ordered by ID, as the holdout set."""
    train = read_table(spark, data_dir, "application_train")
    return with_holdout(train.select(APPLICANT_ID, LABEL), APPLICANT_ID, share)


def undersample_majority(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return all minority-class applications and an equal-sized, reproducible majority sample."""
    return undersample(
        read_table(spark, data_dir, "application_train"), APPLICANT_ID, LABEL, seed
    )


def oversample_minority(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return the training applications with minority rows duplicated to balance the classes."""
    train = read_table(spark, data_dir, "application_train")
    oversampled = oversample(train, APPLICANT_ID, LABEL, seed)
    return oversampled.select(
        APPLICANT_ID, "copy_number", *train.drop(APPLICANT_ID).columns
    )
