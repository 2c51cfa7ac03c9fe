"""Paths and writers for job outputs and for checkpoints that must survive executor loss."""

import logging
import os
import re
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
LOCAL_WORK_DIR_ENV_VAR = "RISKFRAME_LOCAL_WORK_DIR"

logger = logging.getLogger(__name__)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    In local mode, falls back to the environment variable named by `LOCAL_WORK_DIR_ENV_VAR`. The
    variable is ignored on a cluster, where it would refer to a different directory on each node.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir and re.fullmatch(r"local(\[.*\])?", sc.master):
        checkpoint_dir = os.environ.get(LOCAL_WORK_DIR_ENV_VAR)
    if not checkpoint_dir:
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the checkpoint directory."""
    return (
        output_dir
        or f"{get_shared_folder(spark).rstrip('/')}/riskframe-{uuid.uuid4().hex}"
    )


def resolve_output_path(output_dir: str, name: str) -> str:
    """Return an output's path. Reruns overwrite it, so it must be strictly under ``output_dir``."""
    if not all(part.strip(".") for part in name.split("/")):
        raise ValueError(f"{name!r} does not name an output inside {output_dir}.")
    return f"{output_dir}/{name}"


def make_overwrite_writer(
    df: DataFrame, path: str, computed: bool = False
) -> DataFrameWriter:
    """Materialize ``df`` and return a writer that overwrites ``path``.

    Spark clears the path before reading any input, so a bad input would otherwise destroy the
    existing output. Set ``computed`` to skip materialization when ``df`` only rearranges a result
    of `materialize`, or when the path is in a new directory with no data to lose.
    """
    output_df = df if computed else materialize(df)
    logger.info("Writing %s", path)
    return output_df.write.mode("overwrite").option("path", path)


def replace_table(
    df: DataFrame, output_dir: str, name: str, computed: bool = False
) -> DataFrame:
    """Overwrite the Parquet table ``name`` via `make_overwrite_writer` and read it back."""
    path = resolve_output_path(output_dir, f"{name}.parquet")
    make_overwrite_writer(df, path, computed).save(format="parquet")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that multi-pass steps do not recompute it."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
