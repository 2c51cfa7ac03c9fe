"""Per-applicant bureau credit profile, with nulls forward-filled from earlier credits."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.features.bureau import CATEGORICAL_COLUMNS, with_applicant_id
from riskframe.features.codes import fit_training_codes
from riskframe.operators.cleaning import nullify_text_placeholders
from riskframe.operators.columns import add_prefix, get_numeric_columns
from riskframe.operators.joins import left_join_all
from riskframe.operators.ordered import forward_fill, get_latest_per_key
from riskframe.operators.ranges import build_sort_key
from riskframe.operators.rollup import (
    MAX,
    MEAN,
    MIN,
    VAR,
    define_features,
    mode_of_codes,
    roll_up,
    row_count_feature,
)
from riskframe.preprocessing.encode import CategoryCodes
from riskframe.sources.schemas import APPLICANT_ID, BUREAU_ID
from riskframe.sources.tables import TableCatalog, Tables, read_table
from riskframe.sources.workspace import materialize

OPENING_ORDER = ["days_credit", BUREAU_ID]

RANGE_COLUMNS = [
    "days_credit_enddate",
    "days_enddate_fact",
    "amt_credit_sum_limit",
    "days_credit_update",
]
SPREAD_COLUMNS = [
    "days_credit",
    "credit_day_overdue",
    "amt_credit_max_overdue",
    "cnt_credit_prolong",
    "amt_credit_sum",
    "amt_credit_sum_debt",
    "amt_credit_sum_overdue",
    "amt_annuity",
]


def fit_status_codes(tables: Tables) -> CategoryCodes:
    statuses = tables["bureau_balance"].select(BUREAU_ID, "status").distinct()
    return fit_training_codes(
        tables, with_applicant_id(statuses, tables["bureau"]), ["status"]
    )


def fit_credit_codes(tables: Tables) -> CategoryCodes:
    return fit_training_codes(tables, tables["bureau"], CATEGORICAL_COLUMNS)


def profile_bureau(
    tables: Tables, status_codes: CategoryCodes, credit_codes: CategoryCodes
) -> DataFrame:
    """Compute 59 bureau features per applicant.

    These cover summary statistics, status modes at the credit and applicant levels, and the
    latest credit's categories.
    """
    mode = mode_of_codes(status_codes.sizes["status"] + 1)
    balance_summary = roll_up(
        status_codes.transform(tables["bureau_balance"]),
        BUREAU_ID,
        [
            *define_features(["months_balance"], [MIN, MAX]),
            *define_features(["status"], [MIN, MAX, mode]),
        ],
    )
    credits = materialize(
        left_join_all(
            credit_codes.transform(tables["bureau"]), BUREAU_ID, balance_summary
        )
    )
    numeric_columns = get_numeric_columns(
        credits, exclude=[APPLICANT_ID, BUREAU_ID, *CATEGORICAL_COLUMNS]
    )
    features = [
        *define_features(["months_balance_min", "months_balance_max"], [MIN, MAX]),
        *define_features(["status_min"], [MIN, mode]),
        *define_features(["status_max"], [MAX, mode]),
        *define_features(["status_mode"], [MIN, MAX, mode]),
        row_count_feature("count_bureau_credits"),
        *define_features(RANGE_COLUMNS, [MIN, MAX, MEAN]),
        *define_features(SPREAD_COLUMNS, [MIN, MAX, MEAN, VAR]),
    ]
    filled_df = forward_fill(
        credits.drop(*CATEGORICAL_COLUMNS),
        numeric_columns,
        OPENING_ORDER,
        [APPLICANT_ID],
    )
    # Select the latest credit separately so the other aggregations avoid the sort it requires.
    sort_keyed_df = credits.select(
        APPLICANT_ID,
        *CATEGORICAL_COLUMNS,
        build_sort_key(OPENING_ORDER).alias("opened")
    )
    latest_df = add_prefix(
        get_latest_per_key(sort_keyed_df, [APPLICANT_ID], ["opened"]).drop("opened"),
        "latest_",
        APPLICANT_ID,
    )
    return left_join_all(
        roll_up(filled_df, APPLICANT_ID, features), APPLICANT_ID, latest_df
    )


def bureau_profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 59 bureau features per applicant, forward-filling nulls from earlier credits."""
    tables = TableCatalog(spark, data_dir)
    return profile_bureau(tables, fit_status_codes(tables), fit_credit_codes(tables))


def forward_fill_by_applicant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing values in bureau credits from the same applicant's earlier credits."""
    credits = nullify_text_placeholders(read_table(spark, data_dir, "bureau"))
    value_columns = credits.drop(APPLICANT_ID, BUREAU_ID).columns
    return forward_fill(credits, value_columns, OPENING_ORDER, by=[APPLICANT_ID])
