"""SparkSession setup with the recommended settings for these jobs. None of the settings affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting a skewed partition (e.g. a landlord's account) is worth the extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The jobs share most of their transformations, so a larger codegen cache pays off.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def local_settings(cores: int, memory: str = "8g") -> dict[str, str]:
    """Return local-mode settings, tuned to use every core even when the input is a few small files."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
        "spark.buffer.pageSize": "4m",
        "spark.ui.showConsoleProgress": "false",
    }


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession, with ``settings`` overriding the recommended defaults."""
    return (
        SparkSession.builder.appName("peakledger")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
