"""Incremental refresh of card features from monthly batches, without rereading older months."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from riskframe.features.card import with_card_ratios
from riskframe.operators.columns import union_all
from riskframe.operators.mergeable import MergeableRollup
from riskframe.operators.rollup import (
    MAX,
    MEAN,
    MIN,
    SUM,
    VAR,
    define_features,
    row_count_feature,
)
from riskframe.sources.saved_tables import UpsertTable
from riskframe.sources.schemas import APPLICANT_ID
from riskframe.sources.tables import read_table
from riskframe.sources.workspace import materialize

BALANCE_FEATURES = MergeableRollup(
    [
        *define_features(["months_balance"], [MIN, MAX]),
        *define_features(["amt_balance"], [MIN, MAX, MEAN, SUM]),
        *define_features(["amt_credit_limit_actual"], [MAX, MEAN, VAR]),
        *define_features(["ratio_ab_acl"], [MIN, MAX, MEAN]),
        row_count_feature("cc_count"),
    ]
)


def merge_card_delivery(
    snapshots: DataFrame,
    delivery: str,
    state: str | UpsertTable,
    rollup: MergeableRollup = BALANCE_FEATURES,
) -> DataFrame:
    """Upsert a batch into the saved aggregation state and return features for all applicants.

    Only applicants in the batch are rewritten. The merge is idempotent: ``delivery`` is the batch
    ID, and replaying an ID already in the state is a no-op. ``merge_action`` shows whether this
    batch ``inserted`` or ``updated`` an applicant, or ``kept`` it unchanged.

    ``state`` is a directory, or an `UpsertTable` that is reused across calls and prunes its writes.
    """
    spark = snapshots.sparkSession
    table = (
        UpsertTable(spark, state, [APPLICANT_ID]) if isinstance(state, str) else state
    )
    batch_state = materialize(
        with_card_ratios(snapshots).groupBy(APPLICANT_ID).agg(*rollup.from_rows())
    )
    saved_state = table.read(matching=batch_state.select(APPLICANT_ID))
    states = (
        batch_state if saved_state is None else union_all([batch_state, saved_state])
    )
    merged = states.groupBy(APPLICANT_ID).agg(
        *rollup.from_states(),
        when(count(lit(1)) > 1, "updated").otherwise("inserted").alias("last_action"),
        lit(delivery).alias("last_delivery"),
    )
    table.upsert(merged, delivery)

    features = rollup.finish(
        table.read(), keep=[APPLICANT_ID, "last_delivery", "last_action"]
    )
    action = when(col("last_delivery") == delivery, col("last_action")).otherwise(
        "kept"
    )
    return features.withColumn("merge_action", action).drop(
        "last_delivery", "last_action"
    )


def refresh_card_features(
    spark: SparkSession, data_dir: str, delivery: str, state_dir: str
) -> DataFrame:
    """Merge the batch of card snapshots in ``data_dir`` into the saved applicant features."""
    snapshots = read_table(spark, data_dir, "credit_card_balance")
    return merge_card_delivery(snapshots, delivery, state_dir)
