"""Validation, storage and type inference for raw CSV lines.

Input DataFrames have the columns ``line_id``, ``file_name`` and ``line_text``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    posexplode_outer,
    size,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import IntegralType, NumericType, StructType

from riskframe.functions.csv_fields import (
    as_decimal,
    as_integer,
    field_text,
    split_fields,
)
from riskframe.functions.literals import quoted
from riskframe.functions.rowwise import row_count_non_null
from riskframe.operators.columns import (
    group_columns_by_type,
    convert_columns,
    with_sql_columns,
)
from riskframe.sources.workspace import make_overwrite_writer

OUTCOME_COL = "outcome"
ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"


@dataclass(frozen=True)
class LineFormat:
    """The expected ``schema`` of a CSV line and its non-nullable key columns, ``keys``."""

    schema: StructType
    keys: Sequence[str]

    def with_fields(self, lines_df: DataFrame) -> DataFrame:
        """Add ``is_record`` (neither empty nor a header) and ``fields`` for well-formed records."""
        line = col("line_text")
        first_header = self.schema.names[0].upper()
        is_record = (line != "") & ~substring_index(line, ",", 1).isin(
            first_header, f'"{first_header}"'
        )
        fields = when(
            is_record, transform(split_fields(line, len(self.schema)), field_text)
        )
        return lines_df.withColumns({"is_record": is_record, "fields": fields})

    def validate(self, lines_df: DataFrame) -> DataFrame:
        """Validate lines, setting `OUTCOME_COL` on every line and ``verdict`` on every record.

        The verdict is the first match among ``bad_shape``, ``bad_key``, ``bad_number`` and ``ok``.
        Accepted lines keep their typed values and rejected lines keep their raw text. Supports
        both batch and streaming DataFrames.
        """
        parsed_df = with_sql_columns(
            self.with_fields(lines_df),
            {name: f"fields[{index}]" for index, name in enumerate(self.schema.names)},
        )
        for data_type, columns in group_columns_by_type(self.schema).items():
            if isinstance(data_type, NumericType):
                parsed_df = convert_columns(
                    parsed_df, columns, _make_number_parser(data_type)
                )
        null_key_sql = " OR ".join(
            ["false", *(f"{quoted(key)} IS NULL" for key in self.keys)]
        )
        # A non-null field that parsed to null is an invalid number.
        has_invalid_number = size(array_compact("fields")) > row_count_non_null(
            self.schema.names
        )
        verdict = (
            when(isnull("fields"), "bad_shape")
            .when(expr(null_key_sql), "bad_key")
            .when(has_invalid_number, "bad_number")
            .otherwise("ok")
        )
        if_ok_template = "IF(verdict = 'ok', {0}, NULL) AS {0}"
        return parsed_df.withColumn(
            "verdict", when(col("is_record"), verdict)
        ).selectExpr(
            "line_id",
            "file_name",
            "IF(verdict != 'ok', line_text, NULL) AS line_text",
            "verdict",
            *(if_ok_template.format(quoted(name)) for name in self.schema.names),
            f"decode(verdict, 'ok', '{ACCEPTED}', NULL, '{SKIPPED}', '{REJECTED}') AS {OUTCOME_COL}",
        )

    def infer_file_types(self, lines_df: DataFrame) -> DataFrame:
        """Infer a type per ``file_name`` and 1-based ``position`` from the well-formed records."""
        # A non-outer explode would split each line two more times to filter out rows without fields.
        fields_df = self.with_fields(lines_df).select(
            "file_name", posexplode_outer("fields")
        )
        cells_df = fields_df.dropna(subset="pos").selectExpr(
            "file_name", "pos + 1 position", "col value"
        )
        return infer_types(cells_df, ["file_name", "position"])


def _make_number_parser(data_type: NumericType) -> Callable[[Column], Column]:
    parse = as_integer if isinstance(data_type, IntegralType) else as_decimal
    return lambda raw_value: parse(raw_value).try_cast(data_type)


def infer_types(cells_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``inferred_type``, ``n_values`` and ``n_missing`` per group of string ``value``s.

    The type is bigint for integers without nulls, double for other numbers, and string otherwise.
    """
    value, n_cells = col("value"), count(lit(1))
    inferred_type = (
        when(count(as_decimal(value)) < count(value), "string")
        .when(count(as_integer(value)) == n_cells, "bigint")
        .otherwise("double")
    )
    return cells_df.groupBy(*group_cols).agg(
        inferred_type.alias("inferred_type"),
        count(value).alias("n_values"),
        (n_cells - count(value)).alias("n_missing"),
    )


@dataclass(frozen=True)
class IngestedLines:
    """Validated lines stored in ``folder``, partitioned by outcome.

    The typed table and the quarantine are two of those partitions. A single write populates both,
    so each line is parsed once and the two always stay consistent.
    """

    spark: SparkSession
    folder: str
    line_format: LineFormat

    @property
    def path(self) -> str:
        return f"{self.folder}/ingested_lines"

    def replace(self, lines_df: DataFrame) -> None:
        """Validate ``lines_df`` and overwrite all previously stored lines."""
        writer = make_overwrite_writer(self.line_format.validate(lines_df), self.path)
        writer.save(
            format="parquet", partitionBy=OUTCOME_COL, partitionOverwriteMode="static"
        )

    def records(self) -> DataFrame:
        """Return the verdict for every record, with typed values for the accepted ones."""
        records_df = self._stored().filter(col(OUTCOME_COL) != SKIPPED)
        return records_df.select("line_id", "verdict", *self.line_format.schema.names)

    def typed_table(self) -> DataFrame:
        """Return the accepted rows with the declared schema."""
        accepted_df = self._stored().filter(col(OUTCOME_COL) == ACCEPTED)
        return accepted_df.select(*self.line_format.schema.names)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their raw text and verdict."""
        rejected_df = self._stored().filter(col(OUTCOME_COL) == REJECTED)
        return rejected_df.select("file_name", "line_id", "line_text", "verdict")

    def tally(self, amount_col: str, total: str) -> DataFrame:
        """Per file, count lines by outcome and sum the accepted ``amount_col`` as ``total``."""
        counts = (
            count_if(col(OUTCOME_COL) == outcome).alias(f"n_{outcome}")
            for outcome in (SKIPPED, ACCEPTED, REJECTED)
        )
        control_total = coalesce(F.sum(amount_col), lit(0.0)).alias(total)
        return self._stored().groupBy("file_name").agg(*counts, control_total)

    def _stored(self) -> DataFrame:
        metadata_ddl = (
            "line_id bigint, file_name string, line_text string, verdict string"
        )
        schema = (
            f"{metadata_ddl}, {self.line_format.schema.toDDL()}, {OUTCOME_COL} string"
        )
        return self.spark.read.schema(schema).parquet(self.path)
