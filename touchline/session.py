"""Spark session setup, the shared directory for intermediate results, and concurrent job execution."""

import tempfile
import threading
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from touchline.errors import ConfigurationError

# Performance tuning only. Job results do not depend on these settings.
SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site costs several extra JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Successive steps and micro-batches generate the same code. One class loader and a larger cache let them reuse it.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile methods above this size, so they would be interpreted for every row.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming state holds one row per key indefinitely, so keep it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Resource settings for local mode. On a cluster these are left to spark-submit.
LOCAL_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": (
        "-XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
        " -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
    ),
    "spark.ui.showConsoleProgress": "false",
}

_SHARED_DIR_LOCK = threading.Lock()


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    local_conf = LOCAL_SPARK_CONF if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName("touchline").config(
        map={**SPARK_CONF, **local_conf, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="touchline-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    A local session without that setting gets a temporary folder that lasts as long as the process. On a cluster it is
    an error, because a folder on one machine is invisible to the others and is lost with it.
    """
    sc = spark.sparkContext
    with _SHARED_DIR_LOCK:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not checkpoint_dir and not sc.master.startswith("local"):
                raise ConfigurationError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            sc.setCheckpointDir(checkpoint_dir or _get_local_temp_dir().name)
    return sc.getCheckpointDir()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to make use of idle cores.

    Returns results in input order. If a step fails, its error is raised after the remaining steps finish.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
