"""Tests for the feature builders on small inputs with hand-computed expected values."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from riskframe.features import (
    application,
    bureau,
    card,
    installments,
    orders,
    pos,
    previous,
)
from riskframe.operators.rollup import Statistic
from riskframe.plans.feature_table import applicant_feature_table
from tests.comparison import assert_tables_equal
from tests.helpers import create_input_df


def collect_by_applicant(df) -> dict:
    return {row.sk_id_curr: row for row in df.collect()}


def test_payment_lookback_windows_are_inclusive_and_null_when_empty(spark):
    columns = [
        "sk_id_curr",
        "days_instalment",
        "days_entry_payment",
        "amt_instalment",
        "amt_payment",
    ]
    rows = [(1, -85, -90, 100, 100), (1, -101, -91, 100, 60), (1, -800, -800, 50, 50)]
    rows.append((2, -30, None, 80, None))
    payments = create_input_df(
        spark, "installments_payments", *(dict(zip(columns, row)) for row in rows)
    )
    tables = {"installments_payments": payments}

    summary = collect_by_applicant(installments.summarize_payments(tables))
    expected = {
        "cnt_inst": (3, 1),
        "inst_late_pay_sum": (-5, 0),
        "inst_ltp_flag_mean": (1 / 3, 0),
        "d90_late_pay_mean": (5, None),
        "d180_late_pay_mean": (-2.5, None),
        "d180_ltp_flag_sum": (1, None),
        "d365_less_pay_max": (40, None),
    }
    assert {name: (summary[1][name], summary[2][name]) for name in expected} == expected
    delinquency = collect_by_applicant(installments.summarize_delinquency(tables))
    assert (delinquency[1].instal_dpd_max, delinquency[2].instal_dpd_max) == (10, 0)


def test_max_utilization_is_null_for_card_with_balance_and_zero_limit(spark):
    snapshots = [
        {"sk_id_curr": 1, "amt_balance": balance, "amt_credit_limit_actual": limit}
        for balance, limit in [(50, 100), (10, 0), (0, 0)]
    ]
    tables = {
        "credit_card_balance": create_input_df(spark, "credit_card_balance", *snapshots)
    }
    row = card.summarize_cards(tables).first()
    assert (row.ratio_ab_acl_min, row.ratio_ab_acl_max, row.ratio_ab_acl_mean) == (
        0.5,
        None,
        None,
    )


def test_loan_costs(spark):
    loan = {"amt_annuity": 120, "amt_credit": 1000, "amt_down_payment": 400}
    loans = create_input_df(
        spark, "previous_application", *(loan | {"cnt_payment": n} for n in (10, 0))
    )
    regular_loan, zero_term_loan = (
        previous.with_loan_costs(loans).select(previous.LOAN_COST_COLUMNS).collect()
    )
    assert tuple(regular_loan) == pytest.approx((200, 800, 0.02, 2, 0, 1))
    assert (zero_term_loan.roi, zero_term_loan.si) == (float("-inf"), None)


def test_pos_summary_counts_null_status_but_excludes_xna(spark):
    snapshots = [
        {"sk_id_curr": 1, pos.STATUS_COLUMN: status}
        for status in ("Active", "XNA", None)
    ]
    tables = {
        "pos_cash_balance": create_input_df(spark, "pos_cash_balance", *snapshots)
    }
    statuses = pos.fit_pos_statuses(tables)
    row = pos.summarize_pos_loans(tables, statuses).first()
    assert (row["pos_cnt"], dict(row[statuses.name])) == (2, {0: 0.5})


def test_bureau_status_shares_are_a_mean_of_means(spark):
    credits = [{"sk_id_bureau": bureau_id, "sk_id_curr": 1} for bureau_id in (1, 2, 3)]
    balances = [{"sk_id_bureau": 1, "status": status} for status in "CCCX"]
    balances += [
        {"sk_id_bureau": 2, "status": "X"},
        {"sk_id_bureau": 99, "status": "C"},
    ]
    tables = {
        "bureau": create_input_df(spark, "bureau", *credits),
        "bureau_balance": create_input_df(spark, "bureau_balance", *balances),
    }
    statuses = bureau.fit_monthly_statuses(tables)
    row = bureau.summarize_bureau(
        tables, statuses, bureau.fit_credit_categories(tables)
    ).first()
    assert dict(row[statuses.name]) == {0: 0.375, 1: 0.625}


def test_feature_builders_include_columns_outside_declared_schema(spark):
    payments = create_input_df(spark, "installments_payments", {"sk_id_curr": 1})
    tables = {"installments_payments": payments.withColumn("amt_fee", lit(3.0))}
    assert installments.summarize_payments(tables).first().inst_amt_fee_mean == 3

    applications = create_input_df(
        spark, "application_train", {"sk_id_curr": 1, "target": 0}
    )
    applications = applications.withColumn("pet_kind", lit("cat"))
    cleaned = application.fit_form_cleaning(
        {"application_train": applications}
    ).transform(applications)
    assert cleaned.first().asDict() == {"sk_id_curr": 1, "target": 0, "pet_kind": 0}


def test_order_features_accept_custom_lookbacks_and_statistics(spark, small_dir):
    double_max = Statistic("double_max", lambda price: 2 * F.max(price))
    features = orders.build_order_features(
        lookback_days=[9999], per_lookback=[double_max], statuses={}
    )
    result = orders.customer_order_features(spark, small_dir, features)
    assert "open_max" not in result.columns
    assert result.filter("NOT d9999_double_max <=> 2 * all_max").isEmpty()


def test_feature_table_contains_all_feature_groups_and_categories(
    spark, odd_dir, tmp_path
):
    history_features = {
        "cc": card.card_features(spark, odd_dir),
        "ip": installments.installment_features(spark, odd_dir),
        "pc": pos.pos_features(spark, odd_dir),
        "bu": bureau.bureau_features(spark, odd_dir).join(
            bureau.bureau_loan_mix(spark, odd_dir), "sk_id_curr"
        ),
        "pa": previous.previous_features(spark, odd_dir),
    }
    result = applicant_feature_table(spark, odd_dir, str(tmp_path))
    applications = application.application_features(spark, odd_dir)
    assert_tables_equal(
        result.select(applications.columns).toArrow(), applications.toArrow()
    )
    for prefix, features in history_features.items():
        feature_array = array(*sorted(features.columns[1:])).alias(f"{prefix}_features")
        joined = applications.select("sk_id_curr").join(features, "sk_id_curr", "left")
        expected = joined.select("sk_id_curr", feature_array)
        assert_tables_equal(
            result.select(expected.columns).toArrow(), expected.toArrow()
        )

    stored = spark.read.parquet(str(tmp_path / "applicant_features.parquet")).toArrow()
    shares = previous.previous_category_shares(spark, odd_dir)
    matched_shares = shares.join(applications, "sk_id_curr", "left_semi")
    expected_totals = (
        matched_shares.groupBy("column_name", "value").sum("share").collect()
    )
    share_columns = [
        name for name in stored.column_names if name.startswith("pa_") and "__" in name
    ]
    actual_totals = [
        sum(stored[name].drop_null().to_pylist()) for name in share_columns
    ]
    assert sorted(actual_totals) == pytest.approx(
        sorted(total for _, _, total in expected_totals)
    )
