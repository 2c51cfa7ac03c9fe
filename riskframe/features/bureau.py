"""Features from an applicant's credits with other lenders, as reported by a credit bureau.

Aggregation has two levels: monthly balances are rolled up per credit, then credits per applicant.
Each credit therefore has equal weight regardless of the length of its history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from riskframe.functions.arithmetic import flag, ratio
from riskframe.operators.cleaning import (
    nullify_day_placeholders,
    nullify_text_placeholders,
)
from riskframe.operators.columns import get_numeric_columns, get_string_columns
from riskframe.operators.joins import left_join_all
from riskframe.operators.ordered import get_latest_per_key
from riskframe.operators.rollup import (
    MAX,
    MEAN,
    MIN,
    SUM,
    Feature,
    Statistic,
    define_features,
    define_features_with_overrides,
    most_frequent,
    roll_up,
    row_count_feature,
    segment_subset,
)
from riskframe.operators.shares import compute_category_shares, compute_sparse_means
from riskframe.preprocessing.encode import OneHotEncoder, OneHotFlags
from riskframe.sources.schemas import APPLICANT_ID, BUREAU_ID
from riskframe.sources.tables import TableCatalog, Tables, read_table

CATEGORICAL_COLUMNS = ["credit_active", "credit_currency", "credit_type"]

# Bureau credit types, split by whether they are backed by collateral.
SECURED_TYPES = (
    "Car loan",
    "Loan for the purchase of equipment",
    "Mortgage",
    "Real estate loan",
    "Loan for purchase of shares (margin lending)",
)
UNSECURED_TYPES = (
    "Another type of loan",
    "Cash loan (non-earmarked)",
    "Consumer credit",
    "Credit card",
    "Interbank credit",
    "Loan for business development",
    "Loan for working capital replenishment",
    "Microloan",
    "Mobile operator loan",
    "Unknown type of loan",
)

# Numeric credit columns are averaged per applicant, except for these overrides.
NON_MEAN_AGGREGATIONS = {
    "days_credit": [MIN],
    "amt_credit_sum_debt": [SUM],
    "amt_credit_sum_overdue": [SUM],
}

# Columns that are also aggregated separately for active and closed credits.
BY_STATUS_COLUMNS = [
    "amt_credit_sum",
    "amt_credit_max_overdue",
    "amt_credit_sum_limit",
    "days_credit",
    "days_credit_enddate",
]

YEARS_SINCE_FIRST = Statistic(
    "years_since_first", lambda days: F.abs(F.min(days) / 365)
)
CREDIT_MONTHS_FEATURES = define_features(["months_balance"], [MIN, MAX, SUM])
LOAN_MIX_FEATURES = [
    Feature("sec_loan_count", "secured", SUM),
    Feature("unsec_loan_count", "unsecured", SUM),
]


def with_credit_ratios(credits: DataFrame) -> DataFrame:
    """Nullify day placeholders and add each credit's debt and annuity relative to its amount."""
    return nullify_day_placeholders(credits).withColumns(
        {
            "ex_pay": col("amt_annuity") - col("amt_credit_sum"),
            "debt": ratio("amt_credit_sum_debt", "amt_credit_sum"),
            "annu_per_cred": ratio("amt_annuity", "amt_credit_sum"),
        }
    )


def with_secured_flags(credits: DataFrame) -> DataFrame:
    """Add secured and unsecured flags; neither is set for an unlisted credit type."""
    credit_type = col("credit_type")
    return credits.withColumns(
        {
            "secured": flag(credit_type.isin(*SECURED_TYPES)),
            "unsecured": flag(credit_type.isin(*UNSECURED_TYPES)),
        }
    )


def _build_debt_features(credits: DataFrame) -> list[Feature]:
    """Define features over the numeric columns and the `CREDIT_MONTHS_FEATURES` joined later."""
    columns = get_numeric_columns(credits, exclude=[APPLICANT_ID, BUREAU_ID])
    columns += [feature.name for feature in CREDIT_MONTHS_FEATURES]
    active = segment_subset("active_", "credit_active", "Active")
    closed = segment_subset("closed_", "credit_active", "Closed")
    return [
        *define_features_with_overrides(columns, [MEAN], NON_MEAN_AGGREGATIONS),
        Feature("abs_cre_max", "days_credit", YEARS_SINCE_FIRST),
        *define_features(["amt_credit_max_overdue"], [MAX]),
        row_count_feature("cnt"),
        *define_features(
            [*BY_STATUS_COLUMNS, "amt_credit_sum_debt"], [MEAN, MAX], active
        ),
        *define_features(BY_STATUS_COLUMNS, [MEAN, MAX], closed),
    ]


def fit_monthly_statuses(tables: Tables) -> OneHotFlags:
    return OneHotEncoder(["status"], "statuses").fit(tables["bureau_balance"])


def fit_credit_categories(tables: Tables) -> OneHotFlags:
    return OneHotEncoder(get_string_columns(tables["bureau"]), "categories").fit(
        tables["bureau"]
    )


def _mean_status_shares(tables: Tables, statuses: OneHotFlags) -> DataFrame:
    per_credit = statuses.shares(tables["bureau_balance"], BUREAU_ID)
    return compute_sparse_means(
        with_applicant_id(per_credit, tables["bureau"]), APPLICANT_ID, statuses.name
    )


def summarize_bureau(
    tables: Tables, statuses: OneHotFlags, categories: OneHotFlags
) -> DataFrame:
    """Aggregate debt and loan mix features, with status and category shares as sparse columns."""
    balance_summary = roll_up(
        tables["bureau_balance"], BUREAU_ID, CREDIT_MONTHS_FEATURES
    )
    credits = with_credit_ratios(tables["bureau"])
    features = _build_debt_features(credits) + LOAN_MIX_FEATURES
    summary = roll_up(
        with_secured_flags(left_join_all(credits, BUREAU_ID, balance_summary)),
        APPLICANT_ID,
        features,
    )
    shares = _mean_status_shares(tables, statuses), categories.shares(
        credits, APPLICANT_ID
    )
    return left_join_all(summary, APPLICANT_ID, *shares)


def get_latest_credits(credits: DataFrame) -> DataFrame:
    """Return each applicant's most recently opened credit, breaking ties by highest bureau ID."""
    cleaned_df = nullify_day_placeholders(
        credits.select(APPLICANT_ID, BUREAU_ID, "days_credit", *CATEGORICAL_COLUMNS)
    )
    return get_latest_per_key(cleaned_df, [APPLICANT_ID], ["days_credit", BUREAU_ID])


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 43 debt, overdue and timing features per applicant, overall and by credit status."""
    tables = TableCatalog(spark, data_dir)
    balance_summary = roll_up(
        tables["bureau_balance"], BUREAU_ID, CREDIT_MONTHS_FEATURES
    )
    credits = with_credit_ratios(tables["bureau"])
    return roll_up(
        left_join_all(credits, BUREAU_ID, balance_summary),
        APPLICANT_ID,
        _build_debt_features(credits),
    )


def bureau_loan_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count secured and unsecured credits per applicant."""
    return roll_up(
        with_secured_flags(read_table(spark, data_dir, "bureau")),
        APPLICANT_ID,
        LOAN_MIX_FEATURES,
    )


def bureau_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each credit's share of months in each status, then average per applicant."""
    tables = TableCatalog(spark, data_dir)
    statuses = fit_monthly_statuses(tables)
    return statuses.as_rows(
        _mean_status_shares(tables, statuses), APPLICANT_ID, "status"
    )


def bureau_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's non-zero shares of credits by status, currency and type."""
    return compute_category_shares(
        read_table(spark, data_dir, "bureau"), APPLICANT_ID, CATEGORICAL_COLUMNS
    )


def with_applicant_id(per_credit: DataFrame, credits: DataFrame) -> DataFrame:
    """Join the applicant ID onto per-credit summaries, dropping rows with no matching credit."""
    return credits.select(BUREAU_ID, APPLICANT_ID).join(per_credit, BUREAU_ID)


def bureau_credit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each known credit's monthly history: month range and status min, max and mode."""
    tables = TableCatalog(spark, data_dir)
    per_status = (
        tables["bureau_balance"]
        .groupBy(BUREAU_ID, "status")
        .agg(
            count(lit(1)).alias("n_rows"),
            F.min("months_balance").alias("first"),
            F.max("months_balance").alias("last"),
            F.sum("months_balance").alias("total"),
        )
    )
    per_credit = (
        nullify_text_placeholders(per_status)
        .groupBy(BUREAU_ID)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("first").alias("months_balance_min"),
            F.max("last").alias("months_balance_max"),
            F.sum("total").alias("months_balance_sum"),
            F.min("status").alias("status_min"),
            F.max("status").alias("status_max"),
            most_frequent("status", "n_rows").alias("status_mode"),
        )
    )
    return with_applicant_id(per_credit, tables["bureau"])


def latest_bureau_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's most recently opened credit, with its status, currency and type."""
    return get_latest_credits(read_table(spark, data_dir, "bureau"))
