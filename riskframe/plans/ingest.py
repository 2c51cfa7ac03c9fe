"""Ingest CSV files into typed tables and export tables as CSV."""

from contextlib import nullcontext
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.literals import create_literal_df
from riskframe.operators.columns import union_with_source_name
from riskframe.operators.ordered import with_row_number
from riskframe.operators.profiling import compute_reconciliation_stats
from riskframe.session import map_concurrently
from riskframe.sources.csv_files import (
    check_header,
    infer_csv_schema,
    read_csv,
    write_csv,
)
from riskframe.sources.csv_lines import IngestedLines, LineFormat
from riskframe.sources.saved_tables import path_exists, staging_folder
from riskframe.sources.schemas import APPLICANT_ID, BUREAU_ID, CREDIT_TABLES
from riskframe.sources.tables import Schemas, get_declared_schema, read_table
from riskframe.sources.workspace import (
    materialize,
    resolve_output_folder,
    resolve_output_path,
    replace_table,
)

BUREAU_LINE_FORMAT = LineFormat(CREDIT_TABLES["bureau"], keys=[BUREAU_ID, APPLICANT_ID])


def _get_credit_schemas(spark: SparkSession) -> Schemas:
    return {name: get_declared_schema(spark, name) for name in CREDIT_TABLES}


def load_csv_folder(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    schemas: Schemas | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Load each ``<table>.csv`` into a typed table and return per-column reconciliation stats.

    The output folder can be used as the ``data_dir`` of all other jobs. All headers and records
    are validated before any table is created or replaced. An initial load writes directly to
    staged Parquet files and moves them into place. A reload overwrites existing tables, so it
    must materialize all parsed rows first. See `read_csv` for ``line_breaks``.
    """
    folder, schemas = resolve_output_folder(
        spark, output_dir
    ), schemas or _get_credit_schemas(spark)
    file_names = {name: f"{name}.parquet" for name in schemas}
    paths = {
        name: resolve_output_path(folder, file_name)
        for name, file_name in file_names.items()
    }
    is_reload = any(path_exists(spark, path) for path in paths.values())

    def validate_header(name: str) -> None:
        check_header(spark, f"{csv_dir}/{name}.csv", schemas[name])

    def parse_csv(name: str) -> tuple[str, DataFrame]:
        df = read_csv(spark, f"{csv_dir}/{name}.csv", schemas[name], line_breaks)
        return name, materialize(df) if is_reload else df

    list(map_concurrently(spark, validate_header, schemas))
    parsed_dfs = dict(map_concurrently(spark, parse_csv, schemas))

    def write_table(target_dir: str, name: str) -> None:
        replace_table(parsed_dfs[name], target_dir, name, computed=True)

    def profile_table(name: str) -> tuple[str, DataFrame]:
        return name, compute_reconciliation_stats(
            spark.read.schema(parsed_dfs[name].schema).parquet(paths[name])
        )

    write_context = (
        nullcontext(folder)
        if is_reload
        else staging_folder(spark, folder, file_names.values())
    )
    with write_context as target_dir:
        list(map_concurrently(spark, partial(write_table, target_dir), schemas))
    return union_with_source_name(
        dict(map_concurrently(spark, profile_table, schemas)), "table_name"
    )


def compare_csv_types(
    spark: SparkSession,
    csv_dir: str,
    schemas: Schemas | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Compare each ``<table>.csv``'s declared schema with the one inferred from all its records.

    Run this before a load. A column missing from either schema has a null type on that side, and
    a numeric column containing text is inferred as a string.
    """
    schemas = schemas or _get_credit_schemas(spark)

    def compare_schemas(table: str) -> list[dict]:
        inferred_schema = infer_csv_schema(spark, f"{csv_dir}/{table}.csv", line_breaks)
        declared_types, inferred_types = (
            {field.name: field.dataType.simpleString() for field in schema}
            for schema in (schemas[table], inferred_schema)
        )
        return [
            {
                "table_name": table,
                "column_name": column,
                "declared_type": declared_types.get(column),
                "inferred_type": inferred_types.get(column),
            }
            for column in declared_types | inferred_types
        ]

    rows = chain.from_iterable(map_concurrently(spark, compare_schemas, schemas))
    result_schema = "table_name string, column_name string, declared_type string, inferred_type string"
    return create_literal_df(spark, rows, result_schema)


def bureau_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw bureau lines into typed and quarantine tables; return each record's status."""
    ingested = IngestedLines(
        spark, resolve_output_folder(spark, output_dir), BUREAU_LINE_FORMAT
    )
    ingested.replace(read_table(spark, data_dir, "bureau_csv_lines"))
    return ingested.records()


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each bureau input file for comparison with the declared schema."""
    return BUREAU_LINE_FORMAT.infer_file_types(
        read_table(spark, data_dir, "bureau_csv_lines")
    )


def sorted_bureau_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all bureau credits to CSV, with row numbers ordered by applicant and opening day.

    Return the row numbers and sort keys as read back from the export.
    """
    sort_columns = [APPLICANT_ID, "days_credit", BUREAU_ID]
    credits_df = with_row_number(read_table(spark, data_dir, "bureau"), sort_columns)
    path = write_csv(
        credits_df, resolve_output_folder(spark, output_dir), "bureau_export"
    )
    exported_df = read_csv(spark, path, credits_df.schema)
    return exported_df.select("position", APPLICANT_ID, BUREAU_ID, "days_credit")
