"""Term and delinquency features from monthly snapshots of previous point-of-sale and cash loans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskframe.operators.columns import get_numeric_columns
from riskframe.operators.joins import left_join_all
from riskframe.operators.rollup import (
    MAX,
    MEAN,
    SUM,
    Subset,
    lookback_subset,
    define_features,
    define_features_with_overrides,
    roll_up,
    row_count_feature,
    segment_subset,
)
from riskframe.preprocessing.encode import OneHotEncoder, OneHotFlags
from riskframe.sources.schemas import APPLICANT_ID, LOAN_ID
from riskframe.sources.tables import TableCatalog, Tables

STATUS_COLUMN = "name_contract_status"
TERM_AND_DPD_COLUMNS = [
    "cnt_instalment",
    "cnt_instalment_future",
    "sk_dpd",
    "sk_dpd_def",
]


def get_valid_snapshots(tables: Tables) -> DataFrame:
    """Filter out snapshots with status ``XNA`` (not available), keeping null statuses."""
    return tables["pos_cash_balance"].filter(~col(STATUS_COLUMN).eqNullSafe("XNA"))


def fit_pos_statuses(tables: Tables) -> OneHotFlags:
    return OneHotEncoder([STATUS_COLUMN], "statuses").fit(get_valid_snapshots(tables))


def summarize_pos_loans(
    tables: Tables, statuses: OneHotFlags | None = None
) -> DataFrame:
    """Compute 28 features per applicant, plus snapshot shares by status if given ``statuses``."""
    snapshots = get_valid_snapshots(tables)
    columns = get_numeric_columns(snapshots, exclude=[APPLICANT_ID, LOAN_ID])
    lookbacks = [
        lookback_subset(f"m{months}_", "months_balance", months) for months in (24, 12)
    ]
    status_subsets = [
        segment_subset("active_", STATUS_COLUMN, "Active"),
        segment_subset("completed_", STATUS_COLUMN, "Completed"),
    ]
    features = [
        *define_features_with_overrides(
            columns, [MEAN], {"months_balance": [SUM, MEAN, MAX]}, Subset("pos_")
        ),
        row_count_feature("pos_cnt"),
        *define_features(["cnt_instalment_future"], [MEAN, MAX], *lookbacks),
        *define_features(TERM_AND_DPD_COLUMNS, [MEAN, MAX], *status_subsets),
    ]
    shares = [statuses.shares(snapshots, APPLICANT_ID)] if statuses else []
    return left_join_all(
        roll_up(snapshots, APPLICANT_ID, features), APPLICANT_ID, *shares
    )


def pos_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 28 features per applicant: overall, recent, and for active and completed loans."""
    return summarize_pos_loans(TableCatalog(spark, data_dir))


def pos_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's share of loan snapshots in each status, including zero shares."""
    tables = TableCatalog(spark, data_dir)
    statuses = fit_pos_statuses(tables)
    shares = statuses.shares(get_valid_snapshots(tables), APPLICANT_ID)
    return statuses.as_rows(shares, APPLICANT_ID, "status")
