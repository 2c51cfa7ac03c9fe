"""Job that builds and writes the applicant feature table from all sources."""

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession

from riskframe.features import application, bureau, card, installments, pos, previous
from riskframe.operators.columns import add_prefix, get_numeric_columns, pack_columns
from riskframe.operators.joins import left_join_all
from riskframe.preprocessing.encode import OneHotFlags, expand_category_columns
from riskframe.session import map_concurrently
from riskframe.sources.schemas import APPLICANT_ID
from riskframe.sources.tables import TableCatalog, union_applications
from riskframe.sources.workspace import (
    materialize,
    resolve_output_folder,
    resolve_output_path,
    make_overwrite_writer,
)

# Column prefix -> (aggregation function, functions that fit the encoders for its category shares).
HISTORY_ROLLUPS = {
    "cc_": (card.summarize_cards, []),
    "ip_": (installments.summarize_payments, []),
    "pc_": (pos.summarize_pos_loans, [pos.fit_pos_statuses]),
    "bu_": (
        bureau.summarize_bureau,
        [bureau.fit_monthly_statuses, bureau.fit_credit_categories],
    ),
    "pa_": (previous.summarize_previous, [previous.fit_previous_categories]),
}


def applicant_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every applicant's features from all six sources, with one column per category value.

    Every rollup is already partitioned by applicant, so the joins shuffle only the applications.
    The result is read back from the written table. It omits the data-dependent category columns
    and packs each history's remaining features into one array, ordered by feature name.
    """
    tables = TableCatalog(spark, data_dir)

    def summarize_history(prefix: str) -> tuple[DataFrame, dict[str, OneHotFlags]]:
        summarize, fit_functions = HISTORY_ROLLUPS[prefix]
        encoders = [fit(tables) for fit in fit_functions]
        summary = add_prefix(summarize(tables, *encoders), prefix, APPLICANT_ID)
        return summary, {prefix + encoder.name: encoder for encoder in encoders}

    summaries, encoders = zip(
        *map_concurrently(spark, summarize_history, HISTORY_ROLLUPS)
    )
    application_encoder = application.fit_form_categories(tables)
    applications = application_encoder.transform(
        application.with_application_features(union_applications(tables))
    )
    # Keep the categories sparse through the joins and expand them to columns only when writing.
    features = materialize(
        left_join_all(
            application.format_application_output(applications),
            APPLICANT_ID,
            *summaries,
        )
    )
    sparse_encoders = ChainMap(
        *reversed(encoders), {application_encoder.name: application_encoder}
    )
    path = resolve_output_path(
        resolve_output_folder(spark, output_dir), "applicant_features.parquet"
    )
    make_overwrite_writer(
        expand_category_columns(features, sparse_encoders), path, computed=True
    ).save(format="parquet")

    feature_groups = {
        f"{prefix}features": sorted(
            get_numeric_columns(summary, exclude=[APPLICANT_ID])
        )
        for prefix, summary in zip(HISTORY_ROLLUPS, summaries)
    }
    return pack_columns(
        spark.read.schema(features.drop(*sparse_encoders).schema).parquet(path),
        feature_groups,
    )
