"""Roll-up features applied to a non-credit dataset: customer orders and their line items."""

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, lit

from riskframe.operators.joins import left_join_all
from riskframe.operators.rollup import (
    MAX,
    MEAN,
    MIN,
    MODE,
    SUM,
    VAR,
    Feature,
    Statistic,
    Subset,
    lookback_subset,
    roll_up,
    row_count_feature,
    segment_subset,
)
from riskframe.operators.rule_rollup import RollupLevel, roll_up_by_rule
from riskframe.sources.tables import read_table

AS_OF_DATE = datetime.date(2001, 8, 1)
ORDER_STATUSES = {"open": "O", "finished": "F"}


def build_order_features(
    column: str = "o_totalprice",
    overall: Sequence[Statistic] = (SUM, MEAN, MAX, VAR),
    lookback_days: Sequence[int] = (90, 365),
    per_lookback: Sequence[Statistic] = (SUM, MEAN, MAX),
    statuses: Mapping[str, str] = ORDER_STATUSES,
    per_status: Sequence[Statistic] = (MEAN, MAX),
) -> list[Feature]:
    """Define order counts and ``column`` statistics overall, per lookback window and per status."""

    def build_subset_features(
        subset: Subset, statistics: Sequence[Statistic]
    ) -> list[Feature]:
        return [
            Feature(subset.prefix + stat.name, column, stat, subset)
            for stat in statistics
        ]

    features = [
        row_count_feature("all_count"),
        *build_subset_features(Subset("all_"), overall),
    ]
    for days in lookback_days:
        lookback = lookback_subset(f"d{days}_", "days_ordered", days)
        features += [
            row_count_feature(f"d{days}_count", lookback),
            *build_subset_features(lookback, per_lookback),
        ]
    for name, status in statuses.items():
        features += build_subset_features(
            segment_subset(f"{name}_", "o_orderstatus", status), per_status
        )
    return [*features, Feature("priority_mode", "o_orderpriority", MODE)]


def customer_order_features(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[Feature] | None = None,
    as_of: datetime.date = AS_OF_DATE,
) -> DataFrame:
    """Compute order features for every customer, with lookback windows relative to ``as_of``."""
    orders = read_table(spark, data_dir, "orders").withColumns(
        {
            "c_custkey": col("o_custkey"),
            "days_ordered": datediff("o_orderdate", lit(as_of)),
        }
    )
    summary = roll_up(orders, "c_custkey", features or build_order_features())
    return left_join_all(
        read_table(spark, data_dir, "customer").select("c_custkey"),
        "c_custkey",
        summary,
    )


def rollup_any_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up line items and orders into numeric means and category shares per customer."""
    line_items, orders = (
        read_table(spark, data_dir, name) for name in ("lineitem", "orders")
    )
    key_columns = [
        name for name in line_items.columns + orders.columns if name.endswith("key")
    ]
    return roll_up_by_rule(
        RollupLevel(
            line_items,
            "l_orderkey",
            ignore=key_columns,
            overrides={"l_quantity": [MIN, MAX, SUM]},
        ),
        RollupLevel(
            orders,
            "o_custkey",
            "o_orderkey",
            key_columns,
            overrides={"o_totalprice": [SUM]},
        ),
    )
