"""Incrementally update applicant features from streaming history data.

Spark partially aggregates each micro-batch before the shuffle and keeps one fixed-size state row
per group, so state rows do not grow with key skew or history length. Lookup tables are clustered
by key, so each micro-batch reads only the Parquet pages that contain its keys.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from riskframe.features.bureau import (
    CREDIT_MONTHS_FEATURES,
    get_latest_credits,
    with_applicant_id,
)
from riskframe.features.installments import (
    ALL_INSTALMENTS,
    SCHEDULE_VERSION,
    with_delinquency,
)
from riskframe.functions.arithmetic import flag
from riskframe.operators.mergeable import MergeableRollup
from riskframe.operators.rollup import (
    MAX,
    MEAN,
    SUM,
    VAR,
    Feature,
    define_features,
    roll_up,
    row_count_feature,
)
from riskframe.sources.clustered import rows_for_keys
from riskframe.sources.saved_tables import SnapshotTable, UpsertTable
from riskframe.sources.schemas import APPLICANT_ID, BUREAU_ID
from riskframe.streaming.sinks import start_foreach_batch_stream, start_upsert_stream

DELINQUENCY_ROLLUP = MergeableRollup(
    [
        *define_features(["dpd", "dbd"], [MAX, MEAN, SUM], ALL_INSTALMENTS),
        *define_features(["payment_diff"], [MAX, MEAN, SUM, VAR], ALL_INSTALMENTS),
        *define_features(["amt_payment"], [MAX, MEAN, SUM], ALL_INSTALMENTS),
        *define_features(["days_entry_payment"], [MAX], ALL_INSTALMENTS),
        row_count_feature("instal_count"),
    ]
)

CREDIT_HISTORY_ROLLUP = MergeableRollup(
    [
        row_count_feature("n_rows"),
        *CREDIT_MONTHS_FEATURES,
        Feature("closed_share", "closed", MEAN),
    ]
)
APPLICANT_CREDIT_FEATURES = [
    row_count_feature("n_credits"),
    Feature("n_rows", "n_rows", SUM),
    *define_features(
        [*(feature.name for feature in CREDIT_MONTHS_FEATURES), "closed_share"], [MEAN]
    ),
]


def get_feature_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the per-applicant feature table that this module's queries write to ``output_dir``."""
    return UpsertTable(spark, f"{output_dir}/features", [APPLICANT_ID])


def maintain_latest_credit(
    credits_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert each applicant's most recently opened credit, regardless of arrival order."""
    table = get_feature_table(credits_df.sparkSession, output_dir)
    return start_upsert_stream(get_latest_credits(credits_df), table, trigger_interval)


def maintain_delinquency_features(
    payments_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Update each applicant's late payment and underpayment features as payments arrive.

    State is keyed by applicant and schedule version, so the exact number of distinct versions is
    a row count. Storing a set of versions per applicant could grow without bound.
    """
    key = [APPLICANT_ID, SCHEDULE_VERSION]
    version_count_col = f"instal_{SCHEDULE_VERSION}_nunique"

    def compute_features(version_states_df: DataFrame) -> DataFrame:
        states_df = version_states_df.groupBy(APPLICANT_ID).agg(
            count(SCHEDULE_VERSION).alias(version_count_col),
            *DELINQUENCY_ROLLUP.from_states(),
        )
        return DELINQUENCY_ROLLUP.finish(
            states_df, keep=[APPLICANT_ID, version_count_col]
        )

    per_version_df = (
        with_delinquency(payments_df).groupBy(key).agg(*DELINQUENCY_ROLLUP.from_rows())
    )
    return _maintain_two_level_aggregation(
        per_version_df, key, compute_features, output_dir, trigger_interval
    )


def maintain_bureau_rollup(
    balances_df: DataFrame,
    credits_df: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally aggregate monthly balances by credit and then by applicant.

    ``credits_df`` is the static bureau table. Its credit-to-applicant lookup is saved, clustered
    by credit ID, the first time the stream starts.
    """
    lookup_table = SnapshotTable(credits_df.sparkSession, f"{output_dir}/credit_owners")
    if not lookup_table.versions():
        lookup_table.save(
            credits_df.select(BUREAU_ID, APPLICANT_ID), cluster_by=BUREAU_ID
        )
    lookup_df = lookup_table.read()

    def join_applicant_id(batch_df: DataFrame) -> DataFrame:
        return with_applicant_id(
            batch_df, rows_for_keys(lookup_df, batch_df, BUREAU_ID)
        )

    def compute_features(credit_aggregates_df: DataFrame) -> DataFrame:
        return roll_up(credit_aggregates_df, APPLICANT_ID, APPLICANT_CREDIT_FEATURES)

    monthly_df = balances_df.withColumn("closed", flag(col("status") == "C"))
    states_df = monthly_df.groupBy(BUREAU_ID).agg(*CREDIT_HISTORY_ROLLUP.from_rows())
    per_credit_df = CREDIT_HISTORY_ROLLUP.finish(states_df, keep=[BUREAU_ID])
    key = [APPLICANT_ID, BUREAU_ID]
    return _maintain_two_level_aggregation(
        per_credit_df,
        key,
        compute_features,
        output_dir,
        trigger_interval,
        join_applicant_id,
    )


def _maintain_two_level_aggregation(
    aggregates_df: DataFrame,
    key: list[str],
    compute_features: Callable[[DataFrame], DataFrame],
    output_dir: str,
    trigger_interval: str | None,
    add_key_columns: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Upsert partial aggregates from a stream and recompute features for the affected applicants.

    Chained streaming aggregations require a watermark, so the second level runs as a batch step
    that passes all stored partial aggregates of the affected applicants to ``compute_features``.
    """
    spark = aggregates_df.sparkSession
    partials_table = UpsertTable(spark, f"{output_dir}/parts", key)
    feature_table = get_feature_table(spark, output_dir)

    def upsert_batch(batch_df: DataFrame, delivery_id: str) -> None:
        partials_table.upsert(
            add_key_columns(batch_df) if add_key_columns else batch_df, delivery_id
        )
        if delivery_id not in feature_table.deliveries():
            feature_table.upsert(
                compute_features(
                    partials_table.read(matching=partials_table.changed_by(delivery_id))
                ),
                delivery_id,
            )

    return start_foreach_batch_stream(
        aggregates_df, partials_table, trigger_interval, upsert_batch
    )
