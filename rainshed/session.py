"""Spark session configuration, and shared scratch storage that lets intermediate results survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rainshed.sources.files import HadoopFileSystem

ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A job generates more classes than the default cache size of 100, and recompiled classes lose JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A row can hold an entire patch (a third of a megabyte), and the default batch size is 4096 rows.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    ALLOW_DUPLICATE_KEYS_CONF: "true",
}
_SCRATCH_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Results do not depend on them."""
    builder = SparkSession.builder.appName("rainshed").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, unless the session already sets this option explicitly.

    JSON objects may repeat a key, in which case the last value is used. Spark supports this only via a session config.
    """
    if spark.conf.get(ALLOW_DUPLICATE_KEYS_CONF, None) is None:
        spark.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")


@cache
def _process_scratch_folder(spark: SparkSession, shared_folder: str) -> str:
    return HadoopFileSystem(spark).folder_until_exit(shared_folder.rstrip("/"))


def scratch_folder(spark: SparkSession) -> str:
    """Where intermediate results go: a folder within ``spark.checkpoint.dir`` that ends with the scope or program."""
    if scoped_folder := _SCRATCH_SCOPE.get():
        return scoped_folder
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        temp_folder = tempfile.mkdtemp(prefix="rainshed-")
        atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
        sc.setCheckpointDir(temp_folder)
        checkpoint_dir = sc.getCheckpointDir()
    return _process_scratch_folder(spark, checkpoint_dir)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit. Consume or save its DataFrames inside the block."""
    with HadoopFileSystem(spark).temporary_folder(scratch_folder(spark)) as folder:
        token = _SCRATCH_SCOPE.set(folder)
        try:
            yield
        finally:
            _SCRATCH_SCOPE.reset(token)


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to shared scratch storage as Parquet and read it back.

    This truncates the lineage and gives Spark accurate size statistics: downstream joins broadcast the
    result only if it is under the session's broadcast threshold, and shuffle it otherwise.
    """
    path = f"{folder or scratch_folder(df.sparkSession)}/rainshed-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently[Result](
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
