"""Read and write CSV files with headers so that values round-trip unchanged.

Parsing rules do not depend on file size: a record ends at an unquoted LF or CRLF, and blank lines
are skipped. Files of any size can be split across tasks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    format_string,
    from_csv,
    inline,
    isnotnull,
    lit,
    lower,
    monotonically_increasing_id,
    raise_error,
    regexp_count,
    regexp_replace,
    sort_array,
    struct,
    trim,
    when,
)
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from riskframe.functions.csv_fields import as_decimal, as_integer, has_unclosed_quote
from riskframe.functions.literals import quoted
from riskframe.functions.missing import CSV_NULL_VALUES, null_if_any
from riskframe.operators.columns import (
    group_columns_by_type,
    convert_columns,
    to_cells,
    union_all,
)
from riskframe.sources.csv_lines import infer_types
from riskframe.sources.workspace import (
    materialize,
    resolve_output_path,
    make_overwrite_writer,
)

# Quotes are escaped by doubling them, and leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
ROWS_PER_FILE = 2_000_000


class HeaderMismatchError(ValueError):
    """Raised when a CSV header does not match the schema's column names and order."""


def write_csv(
    df: DataFrame, output_dir: str, name: str, single_file: bool = False
) -> str:
    """Write ``df`` as CSV to ``<output_dir>/<name>``, overwriting it, and return the path.

    By default, each task writes its own file. ``single_file`` repartitions to a single partition
    instead, which is only suitable for small tables.
    """
    path = resolve_output_path(output_dir, name)
    writer = make_overwrite_writer(df.repartition(1) if single_file else df, path)
    writer.save(
        format="csv",
        maxRecordsPerFile=0 if single_file else ROWS_PER_FILE,
        **CSV_OPTIONS,
    )
    return path


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the lowercased column names of the first file under ``path``."""
    return [
        name.lower() for name in spark.read.options(**CSV_OPTIONS).csv(path).columns
    ]


def check_header(spark: SparkSession, path: str, schema: StructType) -> None:
    """Raise `HeaderMismatchError` if the first file's header does not match ``schema``.

    The comparison is case-insensitive. The remaining files are validated when they are read.
    """
    actual = read_header(spark, path)
    expected = [name.lower() for name in schema.names]
    if actual != expected:
        missing = [name for name in expected if name not in actual]
        extra = [name for name in actual if name not in expected]
        reason = (
            f"lacks {missing} and adds {extra}"
            if missing or extra
            else "is out of order"
        )
        raise HeaderMismatchError(
            f"The header of {path} {reason}; expected {expected}."
        )


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = True
) -> DataFrame:
    """Read CSV files with ``schema``, failing on any bad header, malformed row or invalid number.

    If no field contains a line break, set ``multiline`` to False to skip the scan for them.
    """
    has_string_cols = any(isinstance(field.dataType, StringType) for field in schema)
    df = _read_as_strings(spark, path, schema.names, multiline and has_string_cols)
    for data_type, columns in group_columns_by_type(schema).items():
        df = convert_columns(df, columns, _make_field_parser(data_type))
    return df


def infer_csv_schema(
    spark: SparkSession, path: str, multiline: bool = True
) -> StructType:
    """Infer a schema from all records under ``path``, for files without a declared schema.

    Spark's built-in inference would treat a numeric column containing ``NA`` as a string column.
    """
    columns = read_header(spark, path)
    raw_df = _read_as_strings(spark, path, columns, multiline)
    cleaned_value = null_if_any(col("value"), CSV_NULL_VALUES)
    types_df = infer_types(
        to_cells(raw_df, columns, "string").withColumn("value", cleaned_value),
        ["column"],
    )
    types = dict(types_df.select("column", "inferred_type").collect())
    fields = (
        f"{quoted(name)} {types.get(index, 'double')}"
        for index, name in enumerate(columns)
    )
    return StructType.fromDDL(", ".join(fields))


def _read_as_strings(
    spark: SparkSession, path: str, columns: list[str], multiline: bool
) -> DataFrame:
    """Read all fields as strings, because Spark's CSV reader supports only one null marker."""
    schema = StructType([StructField(name, StringType()) for name in columns])
    ends_in_quotes = has_unclosed_quote(col("value"))
    if not (multiline and spark.read.text(path).filter(ends_in_quotes).count()):
        return spark.read.options(**CSV_OPTIONS).csv(
            path, schema, enforceSchema=False, mode="FAILFAST"
        )

    options = {name: str(value) for name, value in CSV_OPTIONS.items()} | {
        "mode": "FAILFAST"
    }
    fields = from_csv("record", schema.toDDL(), options)
    header = lower(regexp_replace("record", '["\ufeff]', ""))
    is_bad_header = col("is_header") & (header != ",".join(columns).lower())
    error_msg = format_string(
        "The CSV header does not conform to the schema in %s.", "file"
    )
    is_data = when(is_bad_header, raise_error(error_msg)).otherwise(~col("is_header"))
    return (
        _read_multiline_records(spark, path)
        .filter(is_data)
        .select(inline(array(fields)))
    )


def _read_multiline_records(spark: SparkSession, path: str) -> DataFrame:
    """Read files with quoted line breaks in parallel, returning one row per ``record``.

    Spark's multiline mode would read each file in a single task. A line ends inside a quoted field
    if the file's running quote count is odd. That count is computed within each file block, then
    offset by the count of the preceding blocks, using one summary row per block.
    """
    lines_df = materialize(
        spark.read.text(path, lineSep="\n").select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("line"),
            (regexp_count("value", lit('"')) % 2).alias("turns"),
            "value",
        )
    )
    prior_blocks_window = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets_df = lines_df.groupBy("file", "block").agg(
        coalesce(F.sum(F.sum("turns")).over(prior_blocks_window), lit(0)).alias(
            "before"
        )
    )
    running_window = Window.partitionBy("file", "block").orderBy("line")
    is_blank = col("value").rlike(r"\A[\x00- ]*\z")
    quote_counts_df = lines_df.join(block_offsets_df, ["file", "block"]).withColumns(
        {
            "total": col("before") + F.sum("turns").over(running_window),
            "is_header": (col("block") == 0)
            & (count_if(~is_blank).over(running_window) == 1),
        }
    )
    is_single_line = expr("turns = 0 AND total % 2 = 0")
    sorted_lines = sort_array(collect_list(struct("block", "line", "value")))
    multiline_df = (
        quote_counts_df.filter(~is_single_line)
        .groupBy("file", ceil(col("total") / 2))
        .agg(
            bool_or("is_header").alias("is_header"),
            array_join(sorted_lines.value, "\n").alias("value"),
        )
    )
    record = regexp_replace("value", r"\r\z", "").alias("record")
    records_df = union_all(
        [quote_counts_df.filter(is_single_line & ~is_blank), multiline_df]
    )
    return records_df.select("file", "is_header", record)


def _make_field_parser(data_type: DataType) -> Callable[[Column], Column]:
    """Build a ``data_type`` parser that maps null markers to null and raises on invalid values."""

    def parse(raw_value: Column) -> Column:
        validated = raw_value
        if isinstance(data_type, IntegralType):
            # Many tools write integers as floats (5.0) when the column contains nulls.
            validated = coalesce(
                as_integer(raw_value),
                as_integer(regexp_replace(trim(raw_value), r"\.0*\z", "")),
            )
        elif isinstance(data_type, NumericType):
            validated = when(isnotnull(as_decimal(trim(raw_value))), raw_value)
        error_msg = format_string(
            f"The field '%s' is not a valid {data_type.simpleString()}.", raw_value
        )
        value = coalesce(validated.try_cast(data_type), raise_error(error_msg))
        return when(~raw_value.isin(*CSV_NULL_VALUES), value)

    return parse
