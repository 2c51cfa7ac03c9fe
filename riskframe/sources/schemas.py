"""Declared schemas of the input tables, with their columns in stored order."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

APPLICANT_ID = "sk_id_curr"
BUREAU_ID = "sk_id_bureau"
LOAN_ID = "sk_id_prev"
LABEL = "target"


def _build_schema(*column_groups: tuple[DataType, str]) -> StructType:
    """Build a schema from ``(data type, space-separated column names)`` pairs."""
    return StructType(
        [
            StructField(name, data_type)
            for data_type, names in column_groups
            for name in names.split()
        ]
    )


_LONG = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_TEXT = StringType()

_APPLICATION_COLUMN_GROUPS = (
    (_TEXT, "contract_kind income_kind education_level housing_kind occupation"),
    (_TEXT, "employer_sector referral_channel"),
    (_DOUBLE, "amt_income_total amt_credit amt_annuity amt_goods_price"),
    (_DOUBLE, "days_birth days_employed cnt_fam_members"),
    (_DOUBLE, "obs_30_cnt_social_circle def_30_cnt_social_circle"),
    (_DOUBLE, "obs_60_cnt_social_circle def_60_cnt_social_circle"),
    (
        _DOUBLE,
        "amt_req_credit_bureau_hour amt_req_credit_bureau_day amt_req_credit_bureau_week",
    ),
    (
        _DOUBLE,
        "amt_req_credit_bureau_mon amt_req_credit_bureau_qrt amt_req_credit_bureau_year",
    ),
    (_DOUBLE, "ext_source_1 ext_source_2 ext_source_3 car_age dwelling_area"),
    (
        _INT,
        "flag_mobil flag_emp_phone flag_work_phone flag_cont_mobile flag_phone flag_email",
    ),
    (_INT, " ".join(f"flag_document_{number}" for number in range(2, 22))),
)

CREDIT_TABLES = {
    "application_train": _build_schema(
        (_LONG, APPLICANT_ID), (_INT, LABEL), *_APPLICATION_COLUMN_GROUPS
    ),
    "application_test": _build_schema(
        (_LONG, APPLICANT_ID), *_APPLICATION_COLUMN_GROUPS
    ),
    "bureau": _build_schema(
        (_LONG, "sk_id_bureau sk_id_curr"),
        (_TEXT, "credit_active credit_currency credit_type"),
        (
            _DOUBLE,
            "days_credit credit_day_overdue days_credit_enddate days_enddate_fact",
        ),
        (
            _DOUBLE,
            "amt_credit_max_overdue cnt_credit_prolong amt_credit_sum amt_credit_sum_debt",
        ),
        (
            _DOUBLE,
            "amt_credit_sum_limit amt_credit_sum_overdue days_credit_update amt_annuity",
        ),
    ),
    "bureau_balance": _build_schema(
        (_LONG, "sk_id_bureau months_balance"), (_TEXT, "status")
    ),
    "previous_application": _build_schema(
        (_LONG, "sk_id_prev sk_id_curr"),
        (_TEXT, "name_contract_type"),
        (
            _DOUBLE,
            "amt_annuity amt_application amt_credit amt_down_payment amt_goods_price",
        ),
        (_TEXT, "weekday_appr_process_start"),
        (_DOUBLE, "hour_appr_process_start"),
        (_TEXT, "flag_last_appl_per_contract"),
        (_INT, "nflag_last_appl_in_day"),
        (_DOUBLE, "rate_down_payment rate_interest_primary rate_interest_privileged"),
        (_TEXT, "name_cash_loan_purpose name_contract_status"),
        (_DOUBLE, "days_decision"),
        (
            _TEXT,
            "name_payment_type code_reject_reason name_type_suite name_client_type",
        ),
        (_TEXT, "name_goods_category name_portfolio name_product_type channel_type"),
        (_DOUBLE, "sellerplace_area"),
        (_TEXT, "name_seller_industry"),
        (_DOUBLE, "cnt_payment"),
        (_TEXT, "name_yield_group product_combination"),
        (_DOUBLE, "days_first_drawing days_first_due days_last_due_1st_version"),
        (_DOUBLE, "days_last_due days_termination"),
        (_INT, "nflag_insured_on_approval"),
    ),
    "pos_cash_balance": _build_schema(
        (_LONG, "sk_id_prev sk_id_curr months_balance"),
        (_DOUBLE, "cnt_instalment cnt_instalment_future"),
        (_TEXT, "name_contract_status"),
        (_DOUBLE, "sk_dpd sk_dpd_def"),
    ),
    "credit_card_balance": _build_schema(
        (_LONG, "sk_id_prev sk_id_curr months_balance"),
        (_DOUBLE, "amt_balance amt_credit_limit_actual amt_drawings_current"),
        (
            _DOUBLE,
            "amt_drawings_atm_current amt_drawings_other_current amt_drawings_pos_current",
        ),
        (
            _DOUBLE,
            "amt_inst_min_regularity amt_payment_current amt_payment_total_current",
        ),
        (_DOUBLE, "amt_receivable_principal amt_recivable amt_total_receivable"),
        (
            _DOUBLE,
            "cnt_drawings_current cnt_drawings_atm_current cnt_drawings_other_current",
        ),
        (_DOUBLE, "cnt_drawings_pos_current cnt_instalment_mature_cum"),
        (_TEXT, "name_contract_status"),
        (_DOUBLE, "sk_dpd sk_dpd_def"),
    ),
    "installments_payments": _build_schema(
        (_LONG, "sk_id_prev sk_id_curr"),
        (_DOUBLE, "num_instalment_version num_instalment_number"),
        (_DOUBLE, "days_instalment days_entry_payment amt_instalment amt_payment"),
    ),
}

SCHEMAS = {
    **CREDIT_TABLES,
    "bureau_csv_lines": _build_schema(
        (_LONG, "line_id"), (_TEXT, "file_name line_text")
    ),
}


def get_declared_columns(table: str, *sql_types: str) -> list[str]:
    """Return the declared columns of ``table`` whose type is in ``sql_types``, in schema order."""
    return [
        field.name
        for field in SCHEMAS[table]
        if field.dataType.simpleString() in sql_types
    ]
