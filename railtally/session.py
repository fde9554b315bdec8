"""Spark session setup for the CLI, and a helper to run independent writes concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings affect performance and cleanup only. No result depends on the session's time
# zone, ANSI mode or partition count, so the library also runs in an externally created session.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Runs compress several times better in Parquet than in a shuffle; this avoids small files.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # A response body can be half a megabyte, and a batch of them has to fit into one array.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def local_settings(cores: int, memory: str) -> dict[str, str]:
    """Return settings for small datasets in local mode, where Spark's fixed overhead dominates."""
    return {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": (
            "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
        ),
        "spark.buffer.pageSize": "4m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.files.openCostInBytes": "128k",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.ui.showConsoleProgress": "false",
    }


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("railtally")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to make use of idle cores."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
