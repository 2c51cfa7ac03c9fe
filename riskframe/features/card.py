"""Card usage and repayment features from monthly snapshots of an applicant's credit cards."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.features.codes import fit_training_codes
from riskframe.functions.arithmetic import ratio
from riskframe.functions.rowwise import row_sum
from riskframe.operators.columns import pack_columns
from riskframe.operators.rollup import (
    MAX,
    MEAN,
    MIN,
    SIZE,
    SUM,
    VAR,
    Feature,
    define_features,
    roll_up,
    row_count_feature,
)
from riskframe.preprocessing.encode import CategoryCodes
from riskframe.sources.schemas import APPLICANT_ID
from riskframe.sources.tables import TableCatalog, Tables

STATUS_COLUMN = "name_contract_status"

# Monthly drawing types: ATM, total, other and point of sale.
DRAWING_TYPES = ["atm_current", "current", "other_current", "pos_current"]
DRAWING_AMOUNTS = [f"amt_drawings_{drawing_type}" for drawing_type in DRAWING_TYPES]
DRAWING_COUNTS = [f"cnt_drawings_{drawing_type}" for drawing_type in DRAWING_TYPES]

# Numerator and denominator of each monthly ratio. diff_tr_tc is a ratio despite its name.
RATIOS = {
    "ratio_ab_acl": ("amt_balance", "amt_credit_limit_actual"),
    "ratio_tc_tr": ("amt_payment_total_current", "amt_total_receivable"),
    "ratio_pc_ar": ("amt_payment_current", "amt_recivable"),
    "diff_tr_tc": ("amt_total_receivable", "amt_payment_total_current"),
    "ratio_pc_ptc": ("amt_payment_current", "amt_payment_total_current"),
}

_USAGE_AND_REPAYMENT_FEATURES = [
    *define_features(["months_balance"], [MIN, MAX, SIZE]),
    *define_features([name for name in DRAWING_COUNTS if "other" not in name], [MAX]),
    *define_features(["cnt_instalment_mature_cum"], [MEAN, SUM]),
    *define_features(["amt_balance"], [MIN, MAX, MEAN, SUM]),
    *define_features(["amt_credit_limit_actual"], [MAX, MEAN, VAR]),
    *define_features([name for name in DRAWING_AMOUNTS if "other" not in name], [MAX]),
    *define_features(["amt_payment_current", "amt_payment_total_current"], [MAX]),
    *define_features(["amt_receivable_principal", "amt_recivable"], [MEAN, SUM]),
    *define_features(["amt_total_receivable"], [MEAN]),
    *define_features(RATIOS, [MIN, MAX, MEAN]),
]
FEATURES = [*_USAGE_AND_REPAYMENT_FEATURES, row_count_feature("cc_count")]
EXTENDED_FEATURES = [
    *_USAGE_AND_REPAYMENT_FEATURES,
    *define_features(
        ["amt_drawings_other_current", "cnt_drawings_other_current"], [MAX]
    ),
    *define_features(["amt_credit_limit_actual"], [MIN, SUM]),
    *define_features(["amt_inst_min_regularity"], [MAX]),
    *define_features(["sk_dpd", "sk_dpd_def"], [MAX, SUM]),
    Feature("status_code_mean", STATUS_COLUMN, MEAN),
    *define_features(
        ["sum_draw", "sum_cntdraw", "ratio_draw", "ratio_rp_ar"], [MIN, MAX, MEAN]
    ),
    row_count_feature("cc_count"),
]


def with_card_ratios(snapshots: DataFrame) -> DataFrame:
    """Add monthly credit utilization and repayment ratios."""
    return snapshots.withColumns(
        {name: ratio(*operands) for name, operands in RATIOS.items()}
    )


def summarize_cards(tables: Tables) -> DataFrame:
    """Compute the 41 `FEATURES` for each applicant with a card."""
    return roll_up(
        with_card_ratios(tables["credit_card_balance"]), APPLICANT_ID, FEATURES
    )


def fit_card_status_codes(tables: Tables) -> CategoryCodes:
    return fit_training_codes(tables, tables["credit_card_balance"], [STATUS_COLUMN])


def summarize_cards_extended(tables: Tables, status_codes: CategoryCodes) -> DataFrame:
    """Compute the 63 `EXTENDED_FEATURES` for each applicant with a card."""
    drawing_amount = row_sum(DRAWING_AMOUNTS)
    drawing_count = row_sum(DRAWING_COUNTS)
    snapshots = with_card_ratios(
        status_codes.transform(tables["credit_card_balance"])
    ).withColumns(
        {
            "sum_draw": drawing_amount,
            "sum_cntdraw": drawing_count,
            "ratio_draw": ratio(drawing_amount, drawing_count),
            "ratio_rp_ar": ratio("amt_receivable_principal", "amt_recivable"),
        }
    )
    return roll_up(snapshots, APPLICANT_ID, EXTENDED_FEATURES)


def card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 41 card usage and repayment features per applicant, across all of their cards."""
    return summarize_cards(TableCatalog(spark, data_dir))


def card_features_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 63 card features per applicant, adding drawing totals, DPD and encoded status."""
    tables = TableCatalog(spark, data_dir)
    return pack_columns(
        summarize_cards_extended(tables, fit_card_status_codes(tables)),
        {
            "amt_drawings_maxima": [f"{name}_max" for name in DRAWING_AMOUNTS],
            "cnt_drawings_maxima": [f"{name}_max" for name in DRAWING_COUNTS],
        },
    )
