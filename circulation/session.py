"""SparkSession setup with the recommended configuration for these jobs."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # AQE splits skewed join partitions at run time. Above 2,000 partitions Spark only detects skew
    # if it records accurate sizes for skewed shuffle blocks.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Multi-step jobs, and streams that repeat them, exceed the default cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("circulation")
    if master:
        builder = builder.master(master)
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()
