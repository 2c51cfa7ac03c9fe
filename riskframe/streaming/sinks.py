"""Exactly-once sinks for the streaming jobs.

Each table is paired with a sibling checkpoint directory, ``<table>_progress``, that tracks source
offsets. Batch IDs restart from 0 without it, so a stream rejects a table that was written under a
different checkpoint.
"""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskframe.sources.saved_tables import UpsertTable, VersionedTable, path_exists
from riskframe.sources.workspace import materialize


class CheckpointMismatchError(RuntimeError):
    """Raised when a sink table does not match its checkpoint directory."""

    def __init__(self, path: str):
        super().__init__(
            f"{path} does not belong with {path}_progress. Restore both or neither."
        )


def _read_query_id(spark: SparkSession, table_path: str) -> str | None:
    """Return the query ID from the checkpoint metadata, or None if the stream has never started."""
    path = f"{table_path}_progress/metadata"
    return (
        spark.read.json(path, "id string").first().id
        if path_exists(spark, path)
        else None
    )


def _start_query(
    writer: DataStreamWriter, table_path: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start the query. Without a ``trigger_interval``, it processes available data and stops."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{table_path}_progress")
        .trigger(**trigger)
        .start()
    )


def start_append_stream(
    stream_df: DataFrame,
    path: str,
    trigger_interval: str | None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append each row to a Parquet table exactly once, using Spark's file sink commit log."""
    spark = stream_df.sparkSession
    if path_exists(spark, f"{path}/_spark_metadata") and not _read_query_id(
        spark, path
    ):
        raise CheckpointMismatchError(path)
    writer = (
        stream_df.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    return _start_query(writer, path, trigger_interval)


def start_foreach_batch_stream(
    stream_df: DataFrame,
    table: VersionedTable,
    trigger_interval: str | None,
    write_batch: Callable[[DataFrame, str], object],
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch's new or updated rows and a delivery ID.

    The delivery ID combines the query ID and batch ID, so it is a stable idempotency key on replay.
    """
    spark = stream_df.sparkSession
    prefix = f"{_read_query_id(spark, table.path)}."
    if not all(delivery_id.startswith(prefix) for delivery_id in table.deliveries()):
        raise CheckpointMismatchError(table.path)
    get_query_id = cache(lambda: _read_query_id(spark, table.path))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materializing also makes Spark commit the batch's state when the table already has its rows.
        write_batch(materialize(batch_df), f"{get_query_id()}.{batch_id}")

    return _start_query(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        table.path,
        trigger_interval,
    )


def start_upsert_stream(
    aggregates: DataFrame, table: UpsertTable, trigger_interval: str | None
) -> StreamingQuery:
    """Upsert the aggregate rows updated by each micro-batch."""
    return start_foreach_batch_stream(aggregates, table, trigger_interval, table.upsert)
