"""Helpers for running NumPy and Arrow code over a DataFrame in size-bounded batches."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.functions.literals import quoted

SLICE_BYTES = 2 << 20

Batches = Iterable[pa.RecordBatch]


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location on the driver to the Python workers' PYTHONPATH."""
    environment = spark.sparkContext.environment
    import_root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if import_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, import_root])


def to_utf8_bytes(text_col: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(quoted(text_col)).cast("binary"), lit(b""))


def map_batches(
    df: DataFrame,
    compute: Callable[[Batches], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields columns as Arrow or NumPy arrays or lists."""
    add_package_to_worker_path(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_record_batches(batches: Batches) -> Batches:
        for columns in compute(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(compute_record_batches, spark_schema)


def append_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Sequence],
    schema: str,
    drop: Sequence[str] = (),
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Append the columns in ``schema`` by applying ``compute`` to slices of the ``inputs``.

    Slices are sized by the first input, which must be a text or list column. The ``drop`` columns
    are not serialised back from Python, since Spark cannot prune them automatically.
    """
    added_schema = StructType.fromDDL(schema)
    passthrough_schema = df.drop(*drop, *added_schema.names).schema
    worker_cols = [*map(col, map(quoted, passthrough_schema.names)), *inputs]
    n_passthrough = len(passthrough_schema)

    def append_to_batches(batches: Batches) -> Iterator[Sequence]:
        for batch in slice_batches(batches, n_passthrough, slice_size):
            yield [
                *batch.columns[:n_passthrough],
                *compute(*batch.columns[n_passthrough:]),
            ]

    aliased_df = df.select(
        *(column.alias(f"c{index}") for index, column in enumerate(worker_cols))
    )
    return map_batches(
        aliased_df, append_to_batches, StructType([*passthrough_schema, *added_schema])
    )


def slice_batches(
    batches: Batches, column: int | str, size: int = SLICE_BYTES
) -> Batches:
    """Slice batches at row boundaries so that ``column`` holds about ``size`` bytes or items."""
    for batch in batches:
        values = batch.column(column)
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        for start, stop in split_by_weight(
            length_fn(values).fill_null(0).to_numpy(), size
        ):
            yield batch.slice(start, stop - start)


def split_by_weight(weights: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each weighing less than ``size`` without its last item."""
    starts = find_run_starts(lengths_to_offsets(weights)[:-1] // size).tolist()
    return zip(starts, [*starts[1:], len(weights)])


def align_batches_to_groups(batches: Batches, keys: Sequence[str]) -> Batches:
    """Rebatch input sorted by integer ``keys`` so that no group spans two batches.

    The caller must ensure that group sizes are bounded.
    """
    pending = None
    for batch in batches:
        if pending is None:
            pending = batch
            continue
        last_group_start = int(
            find_run_starts(*(pending[key].to_numpy() for key in keys))[-1]
        )
        if last_group_start:
            yield pending.slice(0, last_group_start)
        pending = pa.concat_batches([pending.slice(last_group_start), batch])
    if pending is not None:
        yield pending


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null texts, and their offsets."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from a byte buffer and offsets; the inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indexes of the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the index of the first row in each run of equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def run_lengths(starts: np.ndarray, total: int) -> np.ndarray:
    """Return the length of each run, given the run ``starts`` and the ``total`` row count."""
    return np.concatenate((starts[1:], (total,)))[: len(starts)] - starts


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
