"""Data quality checks to run on the input tables before downstream processing."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, get, isnotnull, lit, zeroifnull

from riskframe.features.bureau import with_applicant_id
from riskframe.operators.cleaning import nullify_day_placeholders
from riskframe.operators.columns import (
    column_name,
    get_double_columns,
    union_with_source_name,
    to_cells,
    union_all,
)
from riskframe.operators.distributions import compute_box_plot_stats
from riskframe.operators.joins import left_join_all
from riskframe.operators.profiling import (
    approximate_distinct_counts,
    check_referential_integrity,
    missing_counts,
    compute_value_summaries,
)
from riskframe.operators.quantiles import approximate_quantiles
from riskframe.sources.schemas import (
    APPLICANT_ID,
    BUREAU_ID,
    CREDIT_TABLES,
    LABEL,
    LOAN_ID,
)
from riskframe.sources.tables import TableCatalog, union_applications, read_table

LOAN_HISTORY_TABLES = (
    "pos_cash_balance",
    "credit_card_balance",
    "installments_payments",
)
APPLICANT_HISTORY_TABLES = ("bureau", "previous_application", *LOAN_HISTORY_TABLES)
APPLICATION_TABLES = ("application_train", "application_test", "previous_application")


def _profile_tables(
    spark: SparkSession,
    data_dir: str,
    names: Iterable[str],
    profile: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    profiles = {name: profile(read_table(spark, data_dir, name)) for name in names}
    return union_with_source_name(profiles, "table_name")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and placeholder values in every column of the eight input tables."""
    return _profile_tables(spark, data_dir, CREDIT_TABLES, missing_counts)


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts for every column of the current and previous applications."""

    def count_distinct_values(df: DataFrame) -> DataFrame:
        summaries = compute_value_summaries(df, df.columns)
        return summaries.select("column_name", "n_distinct", "n_distinct_with_null")

    return _profile_tables(spark, data_dir, APPLICATION_TABLES, count_distinct_values)


def approx_cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts for every column of the eight input tables."""
    return _profile_tables(spark, data_dir, CREDIT_TABLES, approximate_distinct_counts)


def approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians of the history tables' double columns, in one pass per table."""

    def compute_medians(df: DataFrame) -> DataFrame:
        quantiles = approximate_quantiles(
            nullify_day_placeholders(df), get_double_columns(df), [0.5]
        )
        return quantiles.select("column_name", "n", get("quantiles", 0).alias("median"))

    return _profile_tables(spark, data_dir, APPLICANT_HISTORY_TABLES, compute_medians)


def approx_payment_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and exact outlier counts for the payments' double columns."""
    payments = nullify_day_placeholders(
        read_table(spark, data_dir, "installments_payments")
    )
    return compute_box_plot_stats(payments, get_double_columns(payments), exact=False)


def key_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphan rows, parents without children and maximum fan-out for each foreign key."""
    tables = TableCatalog(spark, data_dir)
    relationships = [
        (union_applications(tables), APPLICANT_HISTORY_TABLES, APPLICANT_ID),
        (tables["previous_application"], LOAN_HISTORY_TABLES, LOAN_ID),
        (tables["bureau"], ["bureau_balance"], BUREAU_ID),
    ]
    return union_all(
        check_referential_integrity(
            parent, {name: tables[name] for name in children}, key
        )
        for parent, children, key in relationships
    )


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report training applicant counts and default rates with and without each history source."""
    tables = TableCatalog(spark, data_dir)
    row_counts = {
        name: tables[name].groupBy(APPLICANT_ID).count()
        for name in APPLICANT_HISTORY_TABLES
    }
    month_counts = with_applicant_id(
        tables["bureau_balance"].groupBy(BUREAU_ID).count(), tables["bureau"]
    )
    row_counts["bureau_balance"] = month_counts.groupBy(APPLICANT_ID).sum("count")
    applicants = left_join_all(
        tables["application_train"].select(APPLICANT_ID, LABEL),
        APPLICANT_ID,
        *(counts.toDF(APPLICANT_ID, name) for name, counts in row_counts.items()),
    )
    coverage = (
        to_cells(applicants, list(row_counts), "bigint", keep=[LABEL])
        .groupBy("column", isnotnull("value").alias("has_history"))
        .agg(
            count(lit(1)).alias("n_applicants"),
            F.sum(zeroifnull("value")).alias("n_history_rows"),
            avg(LABEL).alias("default_rate"),
        )
    )
    return coverage.select(
        column_name(list(row_counts)).alias("source"), *coverage.columns[1:]
    )
