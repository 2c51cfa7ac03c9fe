"""Payment timing and shortfall features from an applicant's installment history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskframe.functions.arithmetic import flag, positive_part, ratio
from riskframe.operators.cleaning import nullify_day_placeholders
from riskframe.operators.columns import get_numeric_columns
from riskframe.operators.rollup import (
    MAX,
    MEAN,
    MIN,
    NUNIQUE,
    SUM,
    VAR,
    Subset,
    lookback_subset,
    define_features,
    define_features_with_overrides,
    roll_up,
    row_count_feature,
)
from riskframe.sources.schemas import APPLICANT_ID, LOAN_ID
from riskframe.sources.tables import TableCatalog, Tables

SCHEDULE_VERSION = "num_instalment_version"

# All numeric payment columns are averaged. These also get a sum, min and max.
KEY_PAYMENT_COLUMNS = [
    SCHEDULE_VERSION,
    "num_instalment_number",
    "late_pay",
    "less_pay",
]

# Per-column aggregations for each lookback window, keyed by days before the application.
_MID_TERM_AGGREGATIONS = {
    "late_pay": [MEAN, MAX],
    "ltp_flag": [SUM],
    "less_pay": [MEAN, MIN, MAX],
}
LOOKBACK_AGGREGATIONS = {
    1095: {"late_pay": [MEAN, MIN, MAX], "ltp_flag": [SUM]},
    730: {**_MID_TERM_AGGREGATIONS, "lsp_flag": [SUM]},
    365: {**_MID_TERM_AGGREGATIONS, "lsp_flag": [SUM]},
    180: _MID_TERM_AGGREGATIONS,
    90: {"late_pay": [MEAN, MIN, MAX], "less_pay": [MEAN, MIN, MAX]},
}

ALL_INSTALMENTS = Subset("instal_")
DELINQUENCY_FEATURES = [
    *define_features([SCHEDULE_VERSION], [NUNIQUE], ALL_INSTALMENTS),
    *define_features(["dpd", "dbd"], [MAX, MEAN, SUM], ALL_INSTALMENTS),
    *define_features(
        ["payment_perc", "payment_diff"], [MAX, MEAN, SUM, VAR], ALL_INSTALMENTS
    ),
    *define_features(["amt_instalment"], [MAX, MEAN, SUM], ALL_INSTALMENTS),
    *define_features(["amt_payment"], [MIN, MAX, MEAN, SUM], ALL_INSTALMENTS),
    *define_features(["days_entry_payment"], [MAX, MEAN, SUM], ALL_INSTALMENTS),
    row_count_feature("instal_count"),
]


def with_payment_timing(payments: DataFrame) -> DataFrame:
    """Add each payment's days early and amount shortfall, their average, and a flag for each.

    Despite their names, ``late_pay`` and ``ltp_flag`` are positive for a payment made early.
    """
    days_early = col("days_instalment") - col("days_entry_payment")
    shortfall = col("amt_instalment") - col("amt_payment")
    return nullify_day_placeholders(payments).withColumns(
        {
            "late_pay": days_early,
            "less_pay": shortfall,
            "late_lp": (days_early + shortfall) / 2,
            "ltp_flag": flag(days_early > 0),
            "lsp_flag": flag(shortfall > 0),
        }
    )


def with_delinquency(payments: DataFrame) -> DataFrame:
    """Add each payment's days past due, days before due, fraction paid and unpaid amount."""
    due_day = col("days_instalment")
    payment_day = col("days_entry_payment")
    return payments.withColumns(
        {
            "dpd": positive_part(payment_day - due_day),
            "dbd": positive_part(due_day - payment_day),
            "payment_perc": ratio("amt_payment", "amt_instalment"),
            "payment_diff": col("amt_instalment") - col("amt_payment"),
        }
    )


def summarize_payments(tables: Tables) -> DataFrame:
    """Aggregate timing and shortfall per applicant, overall and per `LOOKBACK_AGGREGATIONS`."""
    payments = with_payment_timing(tables["installments_payments"])
    columns = get_numeric_columns(payments, exclude=[APPLICANT_ID, LOAN_ID])
    overrides = dict.fromkeys(KEY_PAYMENT_COLUMNS, [MEAN, SUM, MAX, MIN])
    features = define_features_with_overrides(
        columns, [MEAN], overrides, Subset("inst_")
    )
    features.append(row_count_feature("cnt_inst"))
    for days, statistics_by_column in LOOKBACK_AGGREGATIONS.items():
        lookback = lookback_subset(f"d{days}_", "days_entry_payment", days)
        for column, statistics in statistics_by_column.items():
            features += define_features([column], statistics, lookback)
    return roll_up(payments, APPLICANT_ID, features)


def summarize_delinquency(tables: Tables) -> DataFrame:
    """Compute the `DELINQUENCY_FEATURES` for each applicant with payments."""
    payments = with_delinquency(tables["installments_payments"])
    return roll_up(payments, APPLICANT_ID, DELINQUENCY_FEATURES)


def installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 54 timing and shortfall features per applicant, overall and over five lookbacks."""
    return summarize_payments(TableCatalog(spark, data_dir))


def delinquency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 26 features per applicant covering days past due, days before due and shortfalls."""
    return summarize_delinquency(TableCatalog(spark, data_dir))
