"""Create Spark sessions and run independent jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from threading import Condition
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from riskframe.sources.workspace import get_shared_folder

Item = TypeVar("Item")
Result = TypeVar("Result")

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"

# These settings do not affect results, so every job also runs on an externally created session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state holds one row per applicant or credit, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The JVM does not JIT-compile methods over 8,000 bytes, which wide projections exceed.
    # With this limit, Spark splits such stages into methods small enough to compile.
    HUGE_METHOD_LIMIT_KEY: "8000",
    # Recording the Python call site of every expression adds seconds to wide feature tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("riskframe")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_wide_table_session(spark: SparkSession) -> SparkSession:
    """Return a session with the settings of ``spark`` in which wide projections are JIT-compiled.

    If ``spark`` already sets ``hugeMethodLimit``, it is returned as is. It is never modified.
    """
    settings = spark.conf.getAll
    if HUGE_METHOD_LIMIT_KEY in settings:
        return spark
    # This sets the checkpoint directory on the SparkContext, so the new session can find it.
    get_shared_folder(spark)
    new_session = spark.newSession()
    for key in dict(settings.items() ^ new_session.conf.getAll.items()):
        # Spark rejects changes to context-level settings, which both sessions share anyway.
        with suppress(AnalysisException):
            if key in settings:
                new_session.conf.set(key, settings[key])
            else:
                new_session.conf.unset(key)
    new_session.conf.set(HUGE_METHOD_LIMIT_KEY, DEFAULT_SETTINGS[HUGE_METHOD_LIMIT_KEY])
    return new_session


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[Result]:
    """Yield ``func(item)`` in input order, running the underlying Spark jobs concurrently.

    Training is a long sequence of short jobs that leaves executors idle in between; running
    independent sequences concurrently improves utilisation. Worker threads inherit the caller's
    job group and tags.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        for future in futures:
            yield future.result()


def map_with_prefetch(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[Result]:
    """Yield ``func(item)`` in order, prefetching the next result in a background thread.

    An item's exception is raised only when its result is requested.
    """
    with ThreadPoolExecutor(1) as pool:
        futures = (
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        )
        future = next(futures, None)
        while future:
            result = future.result()
            future = next(futures, None)
            yield result


class ResourceLimiter:
    """A weighted semaphore that caps concurrent jobs' use of a shared resource, such as cache."""

    def __init__(self):
        self._used = 0
        self._changed = Condition()

    @contextmanager
    def using(self, amount: int, limit: int) -> Iterator[None]:
        """Block until ``amount`` fits within ``limit``, then hold it. Oversized jobs run alone."""
        with self._changed:
            self._changed.wait_for(
                lambda: not self._used or self._used + amount <= limit
            )
            self._used += amount
        try:
            yield
        finally:
            with self._changed:
                self._used -= amount
                self._changed.notify_all()
