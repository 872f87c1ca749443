"""Spark session defaults tuned for the jobs. These settings do not affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Concurrent model fits use separate scheduler pools and share the cluster equally.
    "spark.scheduler.mode": "FAIR",
    # Clean up checkpoints that are no longer referenced by any DataFrame.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every broadcast allocates a full block, and boosting creates thousands of small broadcasts.
    "spark.broadcast.blockSize": "512k",
    # Streaming queries rerun the same plans, and the default cache holds only 100 compiled classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site adds a millisecond to every column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "fairlot", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Set master, memory and partitions through ``settings`` or spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
