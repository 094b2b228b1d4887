"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import io
import socket
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from importlib import resources
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shortlist.sources import files

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # With a class loader per session, every stream and batch would recompile its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every expression dominates planning time for wide selects.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Over TCP, every Python task waits 40 ms for a delayed ACK, and training runs thousands of tasks.
# Clusters must opt in explicitly, since their temp paths may exceed the socket path length limit.
_LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": hasattr(socket, "AF_UNIX")
}

# Applied only if not already configured by the cluster or spark-submit.
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The JVM does not JIT-compile methods above this size, which wide plans easily exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming state has one row per application, which is too large for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_setup_lock = threading.RLock()
_shipped_app_ids: set[str] = set()
_intermediates_scope: ContextVar[ExitStack | None] = ContextVar(
    "intermediates", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("shortlist")
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=_LOCAL_SETTINGS)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    existing_conf = spark.conf.getAll
    for key, value in _DEFAULT_SETTINGS.items():
        if key not in existing_conf:
            spark.conf.set(key, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting the checkpoint directory if unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder shared by the cluster"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="shortlist-"))
    return configured_dir or sc.getCheckpointDir()


def new_output_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, for jobs run without an output directory."""
    return files.join_path(get_shared_dir(spark), f"{purpose}-{uuid.uuid4().hex}")


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    if _intermediates_scope.get():
        # Use Parquet, since Spark has no API for deleting a checkpoint on demand.
        return stored(rows, "checkpoint")
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, purpose: str, compression: str | None = None) -> DataFrame:
    """Like :func:`checkpointed`, but write Parquet to allow column pruning on wide tables.

    The table is deleted when the enclosing :func:`intermediates` block exits, or on Spark
    shutdown if there is none.
    """
    spark = rows.sparkSession
    if scope := _intermediates_scope.get():
        temp_dir = scope.enter_context(files.scratch(spark, get_shared_dir(spark)))
        path = files.join_path(temp_dir, purpose)
    else:
        path = files.temporary_path(spark, get_shared_dir(spark), purpose)
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def intermediates() -> Iterator[ExitStack]:
    """On exit, delete the tables stored or checkpointed within the block.

    To keep them longer, take ownership by calling ``pop_all()`` on the yielded stack.
    """
    with ExitStack() as scope:
        token = _intermediates_scope.set(scope)
        try:
            yield scope
        finally:
            _intermediates_scope.reset(token)


def run_concurrently(
    spark: SparkSession,
    actions: Sequence[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    if len(actions) == 1:
        return [actions[0]()]
    with ThreadPoolExecutor(min(max_workers, MAX_CONCURRENT_JOBS)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors that do not have it installed."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        path = files.temporary_path(
            spark, get_shared_dir(spark), f"{__package__}-executors.zip"
        )
        files.write_bytes(spark, path, _build_package_archive())
        sc.addPyFile(files.qualify_path(spark, path))
        _shipped_app_ids.add(sc.applicationId)


def _build_package_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [(__package__, resources.files(__package__))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()
