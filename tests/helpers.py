"""Test helpers: small DataFrame builders, reference implementations and query plan metrics."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.sources.schemas import SCHEMAS


def create_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(struct)))


def create_input_df(spark: SparkSession, table_name: str, *rows: dict) -> DataFrame:
    """Create a DataFrame with an input table's schema, filling omitted columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))
    )


def from_pandas(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    """Convert a pandas DataFrame to a multi-partition Spark DataFrame, mapping NaN to null."""
    return spark.createDataFrame(
        pa.Table.from_pandas(pdf, preserve_index=False)
    ).repartition(5)


def to_pandas(df: DataFrame, *index_cols: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.set_index(list(index_cols)).sort_index() if index_cols else pdf


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted by all columns with nulls first."""
    rows = [tuple(row) for row in df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def column(df: DataFrame, expression) -> list:
    """Evaluate an expression on a small DataFrame and collect the values in row order."""
    return [row[0] for row in df.select(expression).collect()]


def read_applications(
    data_dir: str, table_name: str = "application_train"
) -> pd.DataFrame:
    """Read applications indexed by ID, replacing the "not employed" placeholder with NaN."""
    applications = (
        pd.read_parquet(f"{data_dir}/{table_name}.parquet")
        .set_index("sk_id_curr")
        .sort_index()
    )
    return applications.replace({"days_employed": {365243: np.nan}})


def pairwise_auc(labels, scores) -> float:
    """Compute AUC by brute force, comparing every positive with every negative."""
    labels = np.asarray(labels, dtype=float)
    scores = np.asarray(scores, dtype=float)
    has_score = ~np.isnan(scores)
    margins = (
        scores[has_score & (labels == 1), None] - scores[has_score & (labels == 0)]
    )
    return float((np.sign(margins).mean() + 1) / 2)


def get_physical_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows read by the plan's first file scan after predicate pushdown."""
    scan = df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    scan.executeColumnar().count()
    return scan.metrics().apply("numOutputRows").value()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and count the rows written by all shuffles."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if node.nodeName() == "Exchange" else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())
