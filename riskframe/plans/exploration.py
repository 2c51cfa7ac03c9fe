"""Exploratory analysis of the training applications: distributions and principal components."""

from itertools import accumulate

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, size

from riskframe.features.application import (
    CATEGORICAL_COLUMNS,
    FLAG_COLUMNS,
    APPLICATION_COLUMNS,
    CONTINUOUS_COLUMNS,
    NUMERIC_COLUMNS,
    load_all_applications,
    load_training_applications,
)
from riskframe.functions.literals import create_literal_df
from riskframe.operators.columns import get_numeric_columns
from riskframe.operators.correlations import compute_correlations
from riskframe.operators.distributions import (
    compute_box_plot_stats,
    compute_histograms,
    compute_moments,
    compute_qq_points,
)
from riskframe.operators.profiling import count_values_by_class
from riskframe.operators.sampling import count_by_class, undersample
from riskframe.preprocessing.drop import NULL_SHARE_LIMIT, SparseColumnDropper
from riskframe.preprocessing.encode import CategoryEncoder
from riskframe.preprocessing.impute import ModeImputer
from riskframe.preprocessing.pca import VarianceReducer
from riskframe.preprocessing.ridge import RegressionImputer
from riskframe.sources.reports import write_report
from riskframe.sources.schemas import APPLICANT_ID, LABEL
from riskframe.sources.tables import read_table
from riskframe.sources.workspace import materialize, resolve_output_folder

EXPLAINED_VARIANCE_THRESHOLD = 0.9


def skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, mean, dispersion and skewness of every numeric column."""
    return compute_moments(load_training_applications(spark, data_dir), NUMERIC_COLUMNS)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric application columns, including the label."""
    applications = load_training_applications(spark, data_dir)
    return compute_correlations(
        applications, get_numeric_columns(applications, exclude=[APPLICANT_ID])
    )


def density_table(spark: SparkSession, data_dir: str, n_bins: int = 50) -> DataFrame:
    """Compute the histogram bins for each continuous column's density plot."""
    return compute_histograms(
        load_training_applications(spark, data_dir), CONTINUOUS_COLUMNS, n_bins
    )


def normal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot points for each continuous column, using exact percentiles."""
    return compute_qq_points(
        load_training_applications(spark, data_dir), CONTINUOUS_COLUMNS
    )


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, box-plot fences and outlier counts for each continuous column."""
    return compute_box_plot_stats(
        load_training_applications(spark, data_dir), CONTINUOUS_COLUMNS
    )


def class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each categorical and flag column by default status."""
    return count_values_by_class(
        load_training_applications(spark, data_dir),
        CATEGORICAL_COLUMNS + FLAG_COLUMNS,
        LABEL,
    )


def pca_by_variance(
    spark: SparkSession,
    data_dir: str,
    variance_share: float = EXPLAINED_VARIANCE_THRESHOLD,
) -> DataFrame:
    """Summarize the fewest principal components that explain ``variance_share`` of the variance."""
    reducer = VarianceReducer(NUMERIC_COLUMNS, variance_share).fit(
        load_training_applications(spark, data_dir)
    )
    pca_model = reducer.stages[-1]
    rows = (
        {
            "component": component,
            "n_inputs": pca_model.n_inputs,
            "variance": share * pca_model.n_inputs,
            "variance_share": share,
            "cumulative_share": cumulative_share,
        }
        for component, (share, cumulative_share) in enumerate(
            zip(pca_model.shares, accumulate(pca_model.shares)), 1
        )
    )
    variance_schema = "variance double, variance_share double, cumulative_share double"
    return create_literal_df(
        spark, rows, f"component int, n_inputs int, {variance_schema}"
    )


def pca_projection(
    spark: SparkSession,
    data_dir: str,
    variance_share: float = EXPLAINED_VARIANCE_THRESHOLD,
) -> DataFrame:
    """Project training and test applications onto principal components fitted on training rows."""
    reducer = VarianceReducer(NUMERIC_COLUMNS, variance_share).fit(
        load_training_applications(spark, data_dir)
    )
    projected = reducer.transform(load_all_applications(spark, data_dir))
    n_components = size("components").alias("n_components")
    return projected.select(
        APPLICANT_ID, n_components, "components", "kept_norm", "residual_norm"
    )


def explore_and_reduce(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    variance_share: float = EXPLAINED_VARIANCE_THRESHOLD,
) -> DataFrame:
    """Drop sparse columns, impute missing values, balance the classes and apply PCA."""
    train = read_table(spark, data_dir, "application_train")
    drop_model = SparseColumnDropper(APPLICATION_COLUMNS, NULL_SHARE_LIMIT).fit(train)
    categorical_columns = [
        name for name in CATEGORICAL_COLUMNS if name not in drop_model.dropped
    ]
    numeric_columns = [
        name for name in NUMERIC_COLUMNS if name not in drop_model.dropped
    ]
    stages = [
        ModeImputer(categorical_columns),
        CategoryEncoder(categorical_columns),
        RegressionImputer(numeric_columns),
    ]
    preprocessor = PipelineModel([drop_model, *(stage.fit(train) for stage in stages)])

    # The imputers are fitted on all rows but only need to be applied to the sampled rows.
    balanced = materialize(
        preprocessor.transform(undersample(train, APPLICANT_ID, LABEL))
    )
    reducer = VarianceReducer(
        categorical_columns + numeric_columns, variance_share
    ).fit(balanced)
    pca_model = reducer.stages[-1]
    report = {
        "dropped_columns": drop_model.dropped,
        "class_counts_before": count_by_class(train, LABEL),
        "class_counts_after": count_by_class(balanced, LABEL),
        "width_before": pca_model.n_inputs,
        "width_after": len(pca_model.shares),
    }
    write_report(spark, resolve_output_folder(spark, output_dir), "exploration", report)
    n_inputs = lit(pca_model.n_inputs).alias("n_inputs")
    return reducer.transform(balanced).select(
        APPLICANT_ID, LABEL, n_inputs, "components"
    )
