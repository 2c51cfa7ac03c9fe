"""Read and write JSON reports of job run metrics."""

import json
import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from riskframe.functions.literals import create_literal_df
from riskframe.sources.workspace import resolve_output_path

logger = logging.getLogger(__name__)


def write_report(
    spark: SparkSession, output_dir: str, name: str, metrics: Mapping[str, Any]
) -> None:
    """Log ``metrics`` and write them as one JSON object to ``<output_dir>/reports/<name>``."""
    metrics_json = json.dumps(metrics)
    logger.info("%s: %s", name, metrics_json)
    report_df = create_literal_df(spark, [{"value": metrics_json}], "value string")
    report_df.write.mode("overwrite").text(
        resolve_output_path(output_dir, f"reports/{name}")
    )


def read_report(spark: SparkSession, output_dir: str, name: str) -> dict[str, Any]:
    """Return the metrics last written by `write_report` under ``name``."""
    return json.loads(spark.read.text(f"{output_dir}/reports/{name}").first().value)
