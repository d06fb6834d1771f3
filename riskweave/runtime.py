"""Spark runtime utilities: sessions, shared storage, package distribution and concurrent jobs."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from riskweave.sources.location import Location

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_SETTING = "spark.sql.shuffle.partitions"
CONCURRENT_JOBS = 8

# Parquet expands several times when decoded, so this much input gives a reasonable partition size.
INPUT_BYTES_PER_SHUFFLE_PARTITION = 64 * 2**20
MAX_SHUFFLE_PARTITIONS = 200_000

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Building a master table generates more classes than the default 100-entry cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site per column expression doubles the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The history streams keep state for every loan, which may not fit in the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_setup_lock = threading.RLock()


def build_session(
    app_name: str = "riskweave",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. The library also works with any caller-provided session."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def size_shuffles(spark: SparkSession, data: Location) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured."""
    if spark.conf.get(SHUFFLE_SETTING, None) is None and data.exists():
        num_partitions = min(
            data.size() // INPUT_BYTES_PER_SHUFFLE_PARTITION, MAX_SHUFFLE_PARTITIONS
        )
        spark.conf.set(
            SHUFFLE_SETTING, max(num_partitions, spark.sparkContext.defaultParallelism)
        )


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder shared by the cluster"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="riskweave-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return Location(spark, checkpoint_dir)


def new_shared_folder(spark: SparkSession, label: str) -> Location:
    """Return a unique directory path on shared storage."""
    return get_shared_folder(spark) / f"riskweave-{label}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(*frames: DataFrame) -> Iterator[None]:
    """Persist DataFrames for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        for frame in frames:
            frame.persist()
        yield
    finally:
        for frame in frames:
            frame.unpersist()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors' Python workers, once per application."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _setup_lock:
        loaded_from_archive = not package_dir.is_dir()
        if loaded_from_archive or sc in _contexts_with_package:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        target = new_shared_folder(spark, "code") / f"riskweave-{uuid.uuid4().hex}.zip"
        target.write_bytes(buffer.getvalue())
        sc.addPyFile(target.uri)
        _contexts_with_package.add(sc)


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job(item)`` concurrently for each item, and return the results in input order."""
    items = list(items)
    if len(items) <= 1:
        return [job(item) for item in items]
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs concurrently, and return their results in input order."""
    return map_concurrently(spark, lambda job: job(), jobs)
