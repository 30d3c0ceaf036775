"""Spark session setup and the shared checkpoint directory for intermediate results."""

import tempfile
import threading
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from cohortlake.errors import ConfigurationError

IN_FILTER_PUSHDOWN_THRESHOLD = 200

# Enable data skipping for key lookups. Parquet checks each IN-list value against its statistics,
# and sufficiently large scans get an 8 MiB runtime Bloom filter for up to eight million keys.
LOOKUP_OPTIONS = {
    "spark.sql.parquet.pushdown.inFilterThreshold": str(IN_FILTER_PUSHDOWN_THRESHOLD),
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "64m",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "256m",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(2**26),
}

# Use small batches, since a body can be a megabyte. By default Spark reads 4,096 rows at a time
# into arrays that cannot spill and sends Python 64 MiB batches, which workers copy several times.
BODY_OPTIONS = {
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 1024 * 1024),
}

_DEFAULTS = {
    **LOOKUP_OPTIONS,
    **BODY_OPTIONS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Size estimates from compressed files are far too low, so broadcast only on AQE runtime stats.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "16m",
    # With a large heap, Spark would allocate a 64 MiB page for every sort, regardless of row count.
    "spark.buffer.pageSize": "2m",
    # An executor's first ICU case mapping blocks its tasks to build a table of all code points.
    # JVM case mapping differs only for the newest letters and in Turkic or Lithuanian locales.
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Reuse generated code: the application compiles many wide plans, the same in every session.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode the driver JVM does all the work. Heap growth causes a page fault every 4 KiB, which
# on a virtual machine can take longer than the job. Transparent huge pages are Linux-only.
_LOCAL_DEFAULTS = {
    "spark.driver.defaultJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
    )
}

_folder_lock = threading.Lock()


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the warehouse. Job results do not depend on this tuning."""
    defaults = _DEFAULTS | (
        _LOCAL_DEFAULTS if master and master.startswith("local") else {}
    )
    builder = SparkSession.builder.appName("cohortlake").config(
        map=defaults | (options or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_defaults(spark: SparkSession, options: dict[str, str]) -> list[str]:
    """Apply the options that are not already set on the session and return their keys."""
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, options[key])
    return unset_keys


@contextmanager
def temporary_defaults(spark: SparkSession, options: dict[str, str]) -> Iterator[None]:
    """Apply :func:`set_defaults` for the duration of a ``with`` block."""
    applied_keys = set_defaults(spark, options)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the application's directory in ``spark.checkpoint.dir``, which survives executor loss.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _folder_lock:
        root = spark.conf.get("spark.checkpoint.dir", None)
        checkpoint_dir = sc.getCheckpointDir()
        if checkpoint_dir and urlsplit(root or "").path in checkpoint_dir:
            return checkpoint_dir
        if not root and not sc.master.startswith("local"):
            raise ConfigurationError(
                "set spark.checkpoint.dir to a folder all executors share"
            )
        sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="cohortlake-"))
        return sc.getCheckpointDir()


@contextmanager
def meanwhile[T](
    spark: SparkSession, action: Callable[..., T], *args: Any
) -> Iterator[Future[T]]:
    """Run an independent Spark action in a background thread and wait for it on block exit.

    This keeps executors busy while either the action or the block is planning or on its last task.
    """
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action), *args)
        yield future
        future.result()
