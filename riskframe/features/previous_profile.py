"""Per-applicant statistics of previous applications, with missing values forward-filled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskframe.features.codes import fit_training_codes
from riskframe.functions.arithmetic import ratio
from riskframe.operators.cleaning import (
    nullify_day_placeholders,
    get_day_offset_columns,
)
from riskframe.operators.columns import pack_columns
from riskframe.operators.joins import left_join_all
from riskframe.operators.ordered import forward_fill
from riskframe.operators.rollup import (
    MAX,
    MEAN,
    MIN,
    MODE,
    VAR,
    Feature,
    define_features,
    mode_of_codes,
    roll_up,
)
from riskframe.preprocessing.encode import CategoryCodes
from riskframe.sources.schemas import APPLICANT_ID, LOAN_ID, get_declared_columns
from riskframe.sources.tables import TableCatalog, Tables, read_table
from riskframe.sources.workspace import materialize

DECISION_ORDER = ["days_decision", LOAN_ID]
SUMMARY_STATISTICS = [MIN, MAX, MEAN, VAR]

# Column pairs used to derive the ratio and difference features.
RATIOS = {
    f"ratio_{left}_to_{right}": (left, right)
    for left, right in [
        ("amt_application", "amt_credit"),
        ("amt_credit", "amt_annuity"),
        ("amt_application", "amt_annuity"),
    ]
}
DIFFERENCES = {
    f"diff_{left}_minus_{right}": (left, right)
    for left, right in [
        ("amt_credit", "amt_goods_price"),
        ("amt_application", "amt_goods_price"),
        ("rate_down_payment", "rate_interest_primary"),
        ("days_last_due", "days_first_due"),
    ]
}

CATEGORICAL_COLUMNS = get_declared_columns("previous_application", "string", "int")
NUMERIC_COLUMNS = [
    *(
        name
        for name in get_declared_columns("previous_application", "double")
        if name != "cnt_payment"
    ),
    *RATIOS,
    *DIFFERENCES,
]


def fit_previous_codes(tables: Tables) -> CategoryCodes:
    return fit_training_codes(
        tables, tables["previous_application"], CATEGORICAL_COLUMNS
    )


def profile_previous(tables: Tables, codes: CategoryCodes) -> DataFrame:
    """Aggregate 110 features per applicant: four statistics of 23 numeric columns and 18 modes."""
    applications = tables["previous_application"]
    schedule_day_cols = [
        name
        for name in get_day_offset_columns(applications)
        if name not in DECISION_ORDER
    ]
    derived_df = nullify_day_placeholders(applications, schedule_day_cols).withColumns(
        {name: ratio(left, right) for name, (left, right) in RATIOS.items()}
        | {name: col(left) - col(right) for name, (left, right) in DIFFERENCES.items()}
    )
    encoded_df = codes.transform(derived_df)
    if codes.keeps_table:
        encoded_df = materialize(encoded_df)
    stats = define_features(NUMERIC_COLUMNS, SUMMARY_STATISTICS)
    modes = [
        define_features([name], [mode_of_codes(codes.sizes[name] + 1)])[0]
        for name in CATEGORICAL_COLUMNS
    ]
    # Category codes are never null, so exclude them from the forward fill's shuffle and sort.
    numeric_df = encoded_df.select(APPLICANT_ID, LOAN_ID, *NUMERIC_COLUMNS)
    filled_df = forward_fill(
        numeric_df, NUMERIC_COLUMNS, DECISION_ORDER, by=[APPLICANT_ID]
    )
    profile_df = left_join_all(
        roll_up(filled_df, APPLICANT_ID, stats),
        APPLICANT_ID,
        _aggregate_modes(encoded_df, modes),
    )
    return profile_df.selectExpr(
        APPLICANT_ID, *(feature.name for feature in stats + modes)
    )


def _aggregate_modes(encoded_df: DataFrame, modes: Sequence[Feature]) -> DataFrame:
    """Compute modes in two aggregations, as Spark skips whole-stage codegen above 100 counters.

    Columns with too many codes for per-code counters stay together, since they share one pass.
    """
    high_cardinality = [feature for feature in modes if feature.statistic is MODE]
    low_cardinality = [feature for feature in modes if feature.statistic is not MODE]
    first_half_df = roll_up(
        encoded_df, APPLICANT_ID, low_cardinality[::2] + high_cardinality
    )
    return left_join_all(
        first_half_df,
        APPLICANT_ID,
        roll_up(encoded_df, APPLICANT_ID, low_cardinality[1::2]),
    )


def previous_profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 110 profile features, packing each numeric column's statistics into an array."""
    tables = TableCatalog(spark, data_dir)
    return pack_columns(
        profile_previous(tables, fit_previous_codes(tables)),
        {
            f"{name}_stats": [f"{name}_{stat.name}" for stat in SUMMARY_STATISTICS]
            for name in NUMERIC_COLUMNS
        },
    )


def forward_fill_whole_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing values across all previous applications, ordered by loan id."""
    applications = read_table(spark, data_dir, "previous_application")
    return forward_fill(
        applications, applications.drop(LOAN_ID, APPLICANT_ID).columns, [LOAN_ID]
    )
