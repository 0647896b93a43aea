"""Create a Spark session tuned for the library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Performance tuning only; these settings don't affect results.
SETTINGS = {
    # Let AQE choose broadcast or shuffle joins from runtime statistics and split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A build or a check suite runs hundreds of stages, many of them with the same generated code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Loading the ICU case mapping tables takes several seconds per JVM.
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("careloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def local_settings(cores: int, memory: str) -> dict[str, str]:
    """Return additional settings for small datasets in local mode, where task startup overhead dominates."""
    return {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": str(cores),
        # By default, every sort, aggregation and broadcast starts by zeroing a memory page of up to 64 MB.
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
    }
