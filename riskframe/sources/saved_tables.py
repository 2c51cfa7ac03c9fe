"""Versioned Parquet tables that a job can both read and update.

Spark cannot overwrite a path it is reading, and an interrupted overwrite would lose the table.
Each change is therefore written to a new numbered directory, which becomes visible only once Spark
writes its ``_SUCCESS`` marker. Concurrent writers are not supported. A writer deletes only the
versions it wrote itself; `superseded` lists the expired versions left by earlier runs.

A delivery is a batch of rows with a unique ID, which makes appends and upserts idempotent.
"""

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit

from riskframe.functions.literals import create_literal_df
from riskframe.operators.ordered import get_latest_per_key
from riskframe.sources.clustered import make_clustered_writer, rows_for_keys

_DELIVERY_NAME_PATTERN = r"[\w.-]+"
_VERSION_FOLDER_PATTERN = re.compile(
    rf"(\d+)-(full|changes)-({_DELIVERY_NAME_PATTERN})-[0-9a-f]+", re.ASCII
)
_VERSION_COL = "_version"
_EARLIER_DELIVERIES = "_earlier_deliveries"


class TableVersion(NamedTuple):
    """A committed write: a snapshot of the table if ``full``, otherwise only the changed rows."""

    number: int
    full: bool
    delivery: str
    path: str


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path``, which work with any storage Spark can read."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


@contextmanager
def staging_folder(
    spark: SparkSession, folder: str, outputs: Iterable[str]
) -> Iterator[str]:
    """Yield a hidden staging directory for ``outputs``, which must not yet exist in ``folder``.

    Outputs are moved into place only after all are written, so a failed write publishes nothing.
    """
    path = f"{folder}/_staging-{uuid.uuid4().hex}"
    file_system, staging_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(staging_path)
    try:
        yield path
        for name in outputs:
            source, target = (
                _resolve_hadoop_path(spark, f"{parent}/{name}")[1]
                for parent in (path, folder)
            )
            file_system.mkdirs(target.getParent())
            if file_system.exists(target) or not file_system.rename(source, target):
                raise OSError(f"Could not add {name} to {folder}.")
    finally:
        file_system.delete(staging_path, True)


class VersionedTable:
    """Base class for versioned Parquet tables.

    ``retention`` is the number of full versions to keep, along with their subsequent incremental
    versions. None keeps all versions.
    """

    def __init__(self, spark: SparkSession, path: str, retention: int | None = 2):
        if retention is not None and retention < 1:
            raise ValueError("At least the newest version must be retained.")
        self.spark = spark
        self.path = path
        self.retention = retention
        self._own_versions: set[TableVersion] = set()
        self._earlier_deliveries: dict[TableVersion, set[str]] = {}

    def versions(self) -> list[TableVersion]:
        """Return the committed versions, oldest first."""
        file_system, pattern = _resolve_hadoop_path(
            self.spark, f"{self.path}/*/_SUCCESS"
        )
        success_markers = file_system.globStatus(pattern) or []
        dir_names = (
            marker.getPath().getParent().getName() for marker in success_markers
        )
        return sorted(
            TableVersion(
                int(match[1]), match[2] == "full", match[3], f"{self.path}/{match[0]}"
            )
            for match in map(_VERSION_FOLDER_PATTERN.fullmatch, dir_names)
            if match
        )

    def deliveries(self) -> set[str]:
        """Return the IDs of all committed deliveries, even if their versions have been deleted."""
        versions = self.versions()
        delivery_ids = {version.delivery for version in versions}
        for base_version in _get_active_versions(versions)[:1]:
            delivery_log_path = f"{base_version.path}{_EARLIER_DELIVERIES}"
            if base_version not in self._earlier_deliveries and path_exists(
                self.spark, delivery_log_path
            ):
                rows = self.spark.read.text(delivery_log_path).collect()
                self._earlier_deliveries = {base_version: {row.value for row in rows}}
            delivery_ids.update(self._earlier_deliveries.get(base_version, ()))
        return delivery_ids

    def superseded(self) -> list[TableVersion]:
        """Return the versions that have expired under the retention policy."""
        versions = self.versions()
        full_indices = [index for index, version in enumerate(versions) if version.full]
        return (
            versions[: full_indices[-self.retention :][0]]
            if full_indices and self.retention
            else []
        )

    def _rows_of(self, versions: Sequence[TableVersion]) -> DataFrame:
        return self.spark.read.parquet(*(version.path for version in versions))

    def _new_version(self, number: int, full: bool, delivery_id: str) -> TableVersion:
        if not re.fullmatch(_DELIVERY_NAME_PATTERN, delivery_id, re.ASCII):
            raise ValueError(
                f"A delivery's name must match {_DELIVERY_NAME_PATTERN}, unlike {delivery_id!r}."
            )
        dir_name = f"{number:08d}-{'full' if full else 'changes'}-{delivery_id}-{uuid.uuid4().hex[:8]}"
        return TableVersion(number, full, delivery_id, f"{self.path}/{dir_name}")

    def _write(self, writer: DataFrameWriter, version: TableVersion) -> None:
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            version.path
        )
        self._own_versions.add(version)
        for expired in self._own_versions.intersection(
            self.superseded() if version.full else ()
        ):
            self._own_versions.remove(expired)
            for path in (expired.path, f"{expired.path}{_EARLIER_DELIVERIES}"):
                file_system, hadoop_path = _resolve_hadoop_path(self.spark, path)
                file_system.delete(hadoop_path, True)


def _get_active_versions(versions: Sequence[TableVersion]) -> Sequence[TableVersion]:
    """Return the latest full version and the incremental versions after it."""
    base_index = max(
        (index for index, version in enumerate(versions) if version.full), default=0
    )
    return versions[base_index:]


def _get_next_version_number(versions: Sequence[TableVersion]) -> int:
    return versions[-1].number + 1 if versions else 1


class SnapshotTable(VersionedTable):
    """A table that writes a full snapshot on every save."""

    def read(self) -> DataFrame | None:
        """Return the latest committed snapshot, or None if there is none."""
        versions = self.versions()
        return self._rows_of(versions[-1:]) if versions else None

    def save(self, df: DataFrame, cluster_by: str | None = None) -> None:
        """Write a snapshot, optionally clustered on ``cluster_by`` for `rows_for_keys` lookups."""
        writer = make_clustered_writer(df, cluster_by) if cluster_by else df.write
        self._write(
            writer,
            self._new_version(_get_next_version_number(self.versions()), True, "save"),
        )


class AppendTable(VersionedTable):
    """An append-only table that writes each delivery exactly once."""

    def append(self, df: DataFrame, delivery_id: str) -> bool:
        """Append ``df``. Return False without writing if the delivery is already committed."""
        if delivery_id in self.deliveries():
            return False
        self._write(
            df.write,
            self._new_version(
                _get_next_version_number(self.versions()), False, delivery_id
            ),
        )
        return True

    def read(self) -> DataFrame | None:
        """Return all rows, or None before the first append."""
        versions = self.versions()
        return self._rows_of(versions) if versions else None


class UpsertTable(VersionedTable):
    """A merge-on-read table with one row per ``key``; each delivery writes only its changed rows.

    Reads return the latest row per key. Once a read spans ``max_layers`` versions, the next upsert
    compacts the table into a full version and logs the IDs of all earlier deliveries. Rows are
    clustered by the first key column, which must be an integer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        max_layers: int = 16,
        retention: int | None = 2,
    ):
        super().__init__(spark, path, retention)
        self.key = list(key)
        self.max_layers = max_layers

    def upsert(self, df: DataFrame, delivery_id: str) -> bool:
        """Upsert ``df``. Return False without writing if the delivery is already committed."""
        versions = self.versions()
        committed_ids = self.deliveries()
        if delivery_id in committed_ids:
            return False
        active_versions = _get_active_versions(versions)
        should_compact = len(active_versions) >= self.max_layers
        version = self._new_version(
            _get_next_version_number(versions),
            should_compact or not versions,
            delivery_id,
        )
        df = df.withColumn(_VERSION_COL, lit(version.number))
        if should_compact:
            df = self._newest(self._rows_of(active_versions).unionByName(df))
            delivery_log_df = create_literal_df(
                self.spark,
                ({"value": committed_id} for committed_id in committed_ids),
                "value string",
            )
            delivery_log_df.write.text(f"{version.path}{_EARLIER_DELIVERIES}")
        self._write(make_clustered_writer(df, self.key[0]), version)
        return True

    def read(self, matching: DataFrame | None = None) -> DataFrame | None:
        """Return the latest row per key, or None before the first upsert.

        If ``matching`` is given, read only the rows whose first key column value appears in it.
        """
        active_versions = _get_active_versions(self.versions())
        if not active_versions:
            return None
        df = self._rows_of(active_versions)
        if matching is not None:
            df = rows_for_keys(df, matching, self.key[0])
        return (self._newest(df) if len(active_versions) > 1 else df).drop(_VERSION_COL)

    def changed_by(self, delivery_id: str) -> DataFrame:
        """Return the rows upserted by a delivery. Its version must still be retained."""
        version = {v.delivery: v for v in self.versions()}[delivery_id]
        return (
            self._rows_of([version])
            .filter(col(_VERSION_COL) == version.number)
            .drop(_VERSION_COL)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self.key, [_VERSION_COL])
