"""Spark session settings."""

from collections.abc import Mapping
from weakref import WeakSet

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOCAL_JAVA_OPTIONS = (
    # Without native libraries, Hadoop spawns a process for every local file it creates.
    "-Djdk.lang.Process.launchMechanism=VFORK",
    # Batch jobs favor throughput over short GC pauses. Transparent huge pages are Linux-only.
    "-XX:+UseParallelGC",
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:+UseTransparentHugePages",
)

_configured_sessions: WeakSet[SparkSession] = WeakSet()


def create_cluster_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Create a session using the master, resources and checkpoint directory from ``spark-submit``."""
    options = {**_STARTUP_SETTINGS, **(settings or {})}
    return configure_session(
        SparkSession.builder.appName("loanlake").config(map=options).getOrCreate()
    )


def create_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session in local mode."""
    return create_cluster_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.driver.memory": "8g",
            "spark.driver.defaultJavaOptions": " ".join(_LOCAL_JAVA_OPTIONS),
            **(settings or {}),
        }
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the default runtime settings without overriding explicitly configured values."""
    if spark not in _configured_sessions:
        defaults = {
            # Split skewed join partitions even if that requires an extra shuffle.
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            # Keep the sketches for each servicer and day in memory to avoid sort-based aggregation.
            "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
            # Accept JSON documents with duplicate keys, keeping the last value.
            "spark.sql.variant.allowDuplicateKeys": "true",
            # JVM case mappings are sufficient; loading ICU's takes several seconds per executor.
            "spark.sql.icu.caseMappings.enabled": "false",
            # Run partition discovery with one task per core instead of one per date partition.
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                spark.sparkContext.defaultParallelism
            ),
        }
        for key, value in defaults.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
        _configured_sessions.add(spark)
    return spark
