"""Amount, cost and outcome features from an applicant's previous applications to this lender."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskframe.functions.arithmetic import flag, nan_to_null, ratio
from riskframe.operators.cleaning import (
    nullify_day_placeholders,
    nullify_non_finite,
    nullify_text_placeholders,
)
from riskframe.operators.columns import get_numeric_columns, get_string_columns
from riskframe.operators.joins import left_join_all, join_history_to_spine
from riskframe.operators.rollup import (
    MAX,
    MEAN,
    Subset,
    define_features,
    roll_up,
    segment_subset,
)
from riskframe.operators.shares import compute_category_shares
from riskframe.preprocessing.encode import OneHotEncoder, OneHotFlags
from riskframe.sources.schemas import APPLICANT_ID, LABEL, LOAN_ID
from riskframe.sources.tables import TableCatalog, Tables, read_table

LOAN_COST_COLUMNS = ["extra_paid", "to_pay", "roi", "si", "xap", "dp"]
SMALL_DOWN_PAYMENT = 0.4

MAX_AGG_COLUMNS = [
    "amt_annuity",
    "amt_credit",
    "amt_down_payment",
    "days_termination",
    "days_first_due",
    "days_last_due",
    "days_last_due_1st_version",
    "hour_appr_process_start",
]
BY_OUTCOME_COLUMNS = ["amt_credit", "roi", "amt_annuity", "amt_down_payment", "to_pay"]


def with_loan_costs(applications: DataFrame) -> DataFrame:
    """Add the `LOAN_COST_COLUMNS` to each application.

    These are the overpayment, the amount payable after the down payment, the interest rate per
    period, the simple interest, and flags for "no reject reason" and a small down payment. The
    rate is infinite when the term or credit is zero.
    """
    term = col("cnt_payment")
    credit = col("amt_credit")
    down_payment = col("amt_down_payment")
    total_repayment = term * col("amt_annuity")
    rate = nan_to_null(ratio(lit(1.0), term) * (ratio(total_repayment, credit) - 1))
    return applications.withColumns(
        {
            "extra_paid": total_repayment - credit,
            "to_pay": total_repayment - down_payment,
            "roi": rate,
            "si": nan_to_null(credit * rate * term / 100),
            "xap": flag(col("code_reject_reason") == "XAP"),
            "dp": flag(down_payment <= SMALL_DOWN_PAYMENT * credit),
        }
    )


def fit_previous_categories(tables: Tables) -> OneHotFlags:
    applications = tables["previous_application"]
    return OneHotEncoder(get_string_columns(applications), "categories").fit(
        applications
    )


def summarize_previous(
    tables: Tables, categories: OneHotFlags | None = None
) -> DataFrame:
    """Aggregate 53 features per applicant, plus category shares if ``categories`` is given."""
    applications = with_loan_costs(
        nullify_day_placeholders(tables["previous_application"])
    )
    overall = Subset("prev_")
    refused_or_canceled = segment_subset(
        "cr_", "name_contract_status", "Refused", "Canceled"
    )
    approved = segment_subset("va_", "name_contract_status", "Approved")
    features = [
        *define_features(
            get_numeric_columns(applications, exclude=[APPLICANT_ID, LOAN_ID]),
            [MEAN],
            overall,
        ),
        *define_features(MAX_AGG_COLUMNS, [MAX], overall),
        *define_features(
            BY_OUTCOME_COLUMNS, [MEAN, MAX], refused_or_canceled, approved
        ),
    ]
    share_dfs = [categories.shares(applications, APPLICANT_ID)] if categories else []
    return left_join_all(
        roll_up(applications, APPLICANT_ID, features), APPLICANT_ID, *share_dfs
    )


def previous_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 53 amount, timing and loan-cost features per applicant, overall and by outcome."""
    return summarize_previous(TableCatalog(spark, data_dir))


def previous_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each applicant's previous applications in each category they have."""
    applications = read_table(spark, data_dir, "previous_application")
    return compute_category_shares(
        applications, APPLICANT_ID, get_string_columns(applications)
    )


def previous_loan_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each previous application's loan costs; a zero term or credit gives a null rate."""
    costs_df = with_loan_costs(read_table(spark, data_dir, "previous_application"))
    return nullify_non_finite(
        costs_df.select(LOAN_ID, APPLICANT_ID, *LOAN_COST_COLUMNS)
    )


def clear_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return previous applications with placeholders and non-finite values replaced by null."""
    applications = read_table(spark, data_dir, "previous_application")
    return nullify_non_finite(
        nullify_text_placeholders(nullify_day_placeholders(applications))
    )


def labelled_previous_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join previous applications to training labels; applicants with none get one null row."""
    tables = TableCatalog(spark, data_dir)
    labels = tables["application_train"].select(APPLICANT_ID, LABEL)
    return join_history_to_spine(tables["previous_application"], labels, APPLICANT_ID)
