"""Read Parquet tables from a data directory using their declared schemas."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull
from pyspark.sql.types import StructType

from riskframe.operators.cleaning import nullify_nans
from riskframe.sources.schemas import LABEL, SCHEMAS

# Jobs look up tables by name, so a plain dict of DataFrames can be used in place of a catalog.
Tables = Mapping[str, DataFrame]
Schemas = Mapping[str, StructType]

# Spark config key whose DDL value declares a table's schema for every job in the session.
SCHEMA_CONF_KEY = "spark.riskframe.schema.{table}"


class MissingColumnsError(ValueError):
    """Raised when a stored table is missing columns declared in its schema."""


def get_declared_schema(spark: SparkSession, name: str) -> StructType | None:
    """Return a table's schema from the session config, else the built-in schema, else None."""
    ddl = spark.conf.get(SCHEMA_CONF_KEY.format(table=name), None)
    return StructType.fromDDL(ddl) if ddl else SCHEMAS.get(name)


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, converting NaN to null.

    Uses ``schema`` if given, then the declared schema, and otherwise the stored Parquet schema.
    """
    path, schema = f"{data_dir}/{name}.parquet", schema or get_declared_schema(
        spark, name
    )
    stored_df = spark.read.parquet(path)
    if schema is None:
        return nullify_nans(stored_df)
    # Spark would silently read a missing column as all nulls.
    stored_cols = {column.lower() for column in stored_df.columns}
    if missing_cols := [
        column for column in schema.names if column.lower() not in stored_cols
    ]:
        raise MissingColumnsError(f"{path} lacks the declared columns {missing_cols}.")
    return nullify_nans(spark.read.schema(schema).parquet(path))


class TableCatalog(Tables):
    """The declared tables in a data directory, each loaded on first access and then reused.

    ``schemas`` declares additional tables or overrides the schemas of the built-in ones.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, schemas: Schemas | None = None
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._schemas = dict.fromkeys(SCHEMAS) | dict(schemas or {})
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = read_table(
                self._spark, self._data_dir, name, self._schemas[name]
            )
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._schemas)

    def __len__(self) -> int:
        return len(self._schemas)


def union_applications(tables: Tables) -> DataFrame:
    """Union the training and test applications. The label is null for test rows."""
    train_df = tables["application_train"]
    test_df = tables["application_test"]
    return train_df.unionByName(test_df, allowMissingColumns=True)


def split_by_label(applicants_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split applicants into labelled and unlabelled DataFrames."""
    has_label = isnotnull(LABEL)
    return applicants_df.filter(has_label), applicants_df.filter(~has_label)
