"""Preprocess applications for modelling. All estimators are fitted on training rows only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskframe.features.application import (
    CATEGORICAL_COLUMNS,
    APPLICATION_COLUMNS,
    CONTINUOUS_COLUMNS,
    NUMERIC_COLUMNS,
    load_all_applications,
    load_training_applications,
)
from riskframe.models.catalog import CARD, Source
from riskframe.models.source_model import SourceFeatures
from riskframe.operators.profiling import missing_counts, infer_roles_and_fill_values
from riskframe.preprocessing.base import ColumnEstimator
from riskframe.preprocessing.drop import (
    NULL_COUNT_LIMIT,
    NULL_SHARE_LIMIT,
    DropColumns,
    NullLimit,
    restore_dropped_columns,
)
from riskframe.preprocessing.encode import (
    CategoryEncoder,
    OneHotFlags,
    expand_category_columns,
)
from riskframe.preprocessing.impute import MedianImputer
from riskframe.preprocessing.ridge import RegressionImputer
from riskframe.preprocessing.scale import MinMaxScaler, Standardizer
from riskframe.sources.schemas import APPLICANT_ID, LABEL
from riskframe.sources.tables import TableCatalog, read_table
from riskframe.sources.workspace import (
    materialize,
    resolve_output_folder,
    replace_table,
)


def _make_double_type_map(columns: Sequence[str]) -> dict[str, str]:
    return dict.fromkeys(columns, "double")


def _fit_and_transform(
    spark: SparkSession, data_dir: str, step: ColumnEstimator
) -> DataFrame:
    transformed_df = step.fit(load_training_applications(spark, data_dir)).transform(
        load_all_applications(spark, data_dir)
    )
    return restore_dropped_columns(
        transformed_df, {APPLICANT_ID: "bigint"} | _make_double_type_map(step.columns)
    )


def drop_sparse_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: NullLimit = NULL_SHARE_LIMIT,
) -> DataFrame:
    """Write both application tables without their sparse columns; return per-column null stats.

    Only the ``limit`` threshold is applied, but the result flags the columns that a share-based
    and a count-based threshold would each drop.
    """
    tables = TableCatalog(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    null_counts_df = materialize(
        missing_counts(tables["application_train"].select(APPLICATION_COLUMNS))
    )
    dropper = DropColumns.over_limit(null_counts_df, limit)
    for name in ("application_train", "application_test"):
        replace_table(dropper.transform(tables[name]), folder, f"dense/{name}")
    thresholds = {
        threshold.measure: threshold
        for threshold in (NULL_SHARE_LIMIT, NULL_COUNT_LIMIT, limit)
    }
    return null_counts_df.select(
        "column_name",
        "n_null",
        "null_share",
        thresholds["null_share"].exceeded().alias("drop_by_share"),
        thresholds["n_null"].exceeded().alias("drop_by_count"),
    )


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each column as categorical, discrete or continuous, and compute its fill value."""
    return infer_roles_and_fill_values(
        read_table(spark, data_dir, "application_train"), APPLICATION_COLUMNS
    )


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode all applications' categories in sorted order, with null and unseen ones last."""
    encoder = CategoryEncoder(CATEGORICAL_COLUMNS).fit(
        load_training_applications(spark, data_dir)
    )
    return encoder.transform(
        load_all_applications(spark, data_dir).select(
            APPLICANT_ID, *CATEGORICAL_COLUMNS
        )
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in all applications with the exact training median."""
    return _fit_and_transform(spark, data_dir, MedianImputer(NUMERIC_COLUMNS))


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale all applications' numeric columns so that training values span [0, 1]."""
    return _fit_and_transform(spark, data_dir, MinMaxScaler(NUMERIC_COLUMNS))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize all applications' numeric columns using the training mean and variance."""
    return _fit_and_transform(spark, data_dir, Standardizer(NUMERIC_COLUMNS))


def impute_regression(spark: SparkSession, data_dir: str, sweeps: int = 3) -> DataFrame:
    """Impute each continuous column of the training applications by regression on the others."""
    train_df = load_training_applications(spark, data_dir).select(
        APPLICANT_ID, *CONTINUOUS_COLUMNS
    )
    return (
        RegressionImputer(CONTINUOUS_COLUMNS, sweeps).fit(train_df).transform(train_df)
    )


def model_matrix(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    """Return a source's preprocessed model input features for all applicants."""
    features = SourceFeatures.build(source, TableCatalog(spark, data_dir))
    transformed_df = features.preparation.fit(features.labelled).transform(
        features.rows
    )
    column_types = {APPLICANT_ID: "bigint", LABEL: "int"} | _make_double_type_map(
        features.preparation.columns
    )
    one_hot_encoders = {
        encoder.name: encoder
        for encoder in features.encoders
        if isinstance(encoder, OneHotFlags)
    }
    column_types |= {
        name: dtype for name, dtype in transformed_df.dtypes if name in one_hot_encoders
    }
    return expand_category_columns(
        restore_dropped_columns(transformed_df, column_types), one_hot_encoders
    )


def card_model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card features for all applicants, imputed with training medians and scaled."""
    return model_matrix(spark, data_dir, CARD)
