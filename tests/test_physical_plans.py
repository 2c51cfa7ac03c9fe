"""Check that physical plans keep the properties needed to scale with data volume."""

import pytest
from pyspark.sql.functions import expr

from riskframe.features import (
    bureau,
    bureau_profile,
    card,
    installments,
    pos,
    previous,
    previous_profile,
)
from riskframe.plans import balancing, data_quality, preparation
from riskframe.sources.tables import TableCatalog
from tests.helpers import get_physical_plan


@pytest.mark.parametrize(
    "job",
    [
        card.card_features,
        installments.installment_features,
        pos.pos_features,
        previous.previous_features,
        bureau.latest_bureau_credit,
    ],
)
def test_rollup_uses_one_scan_and_one_shuffle_with_partial_aggregation(
    spark, small_dir, capsys, job
):
    plan = get_physical_plan(job(spark, small_dir), capsys)
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "partial_" in plan.split("Exchange")[1]
    assert "Python" not in plan


@pytest.mark.parametrize(
    "job",
    [
        preparation.impute_median,
        preparation.label_codes,
        balancing.holdout_split,
        balancing.oversample_minority,
    ],
)
def test_fitted_transforms_avoid_shuffles_and_python_udfs(
    spark, small_dir, capsys, job
):
    plan = get_physical_plan(job(spark, small_dir), capsys)
    assert "Exchange" not in plan and "Python" not in plan


def test_regression_imputation_uses_one_arrow_udf_without_shuffle(
    spark, small_dir, capsys
):
    plan = get_physical_plan(preparation.impute_regression(spark, small_dir), capsys)
    assert (
        "Exchange" not in plan
        and plan.count("Python") == plan.count("ArrowEvalPython") == 1
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir, capsys):
    plan = get_physical_plan(bureau.bureau_loan_mix(spark, small_dir), capsys)
    assert "ReadSchema: struct<sk_id_curr:bigint,credit_type:string>" in plan
    plan = get_physical_plan(pos.pos_features(spark, small_dir), capsys)
    assert "PushedFilters: [Not(EqualNullSafe(name_contract_status,XNA))" in plan


def test_key_integrity_report_avoids_joins(spark, small_dir, capsys):
    assert "Join" not in get_physical_plan(
        data_quality.key_integrity_report(spark, small_dir), capsys
    )


def test_category_shares_use_one_scan_and_partial_aggregation(spark, small_dir, capsys):
    plan = get_physical_plan(pos.pos_status_shares(spark, small_dir), capsys)
    _, *shuffle_subplans = plan.split("Exchange hashpartitioning")
    assert (
        plan.count("FileScan") == 1
        and len(shuffle_subplans) == 2
        and "Python" not in plan
    )
    assert all("partial_" in subplan.splitlines()[1] for subplan in shuffle_subplans)


def test_bureau_profile_moments_use_hash_aggregation(spark, small_dir, capsys):
    plan = get_physical_plan(
        bureau_profile.bureau_profile_features(spark, small_dir), capsys
    )
    agg_lines = [line for line in plan.splitlines() if "min(months_balance_min" in line]
    assert (
        agg_lines
        and all("HashAggregate" in line for line in agg_lines)
        and "FileScan" not in plan
    )


def test_additional_high_cardinality_mode_columns_add_no_scans_or_shuffles(
    spark, small_dir, capsys
):
    table_catalog = TableCatalog(spark, small_dir)

    def count_scans_and_exchanges(n_columns: int) -> tuple[int, int]:
        high_cardinality_columns = dict.fromkeys(
            previous_profile.CATEGORICAL_COLUMNS[:n_columns],
            expr("string(sk_id_prev % 61)"),
        )
        tables = {
            "application_train": table_catalog["application_train"],
            "previous_application": table_catalog["previous_application"].withColumns(
                high_cardinality_columns
            ),
        }
        codes = previous_profile.fit_previous_codes(tables)
        plan = get_physical_plan(
            previous_profile.profile_previous(tables, codes), capsys
        )
        return plan.count("FileScan"), plan.count("Exchange")

    assert (
        count_scans_and_exchanges(0)
        < count_scans_and_exchanges(1)
        == count_scans_and_exchanges(6)
    )
