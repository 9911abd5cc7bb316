"""Build a SparkSession tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle before the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # These tables are about ten times larger in memory than on disk; account for that in broadcast decisions.
    "spark.sql.sources.fileCompressionFactor": "10",
    # Recording the Python call site of every column makes the wide label expressions slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The daily pipeline and the streams run the same plans repeatedly; cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# In local mode inputs are small, files are cheap to open and list, and broadcasts have no network cost.
LOCAL_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
}


def build_session(
    app_name: str = "jobsift",
    master: str | None = None,
    overrides: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create the SparkSession. If `master` is omitted, spark-submit decides where it runs."""
    local_settings = LOCAL_SETTINGS if (master or "").startswith("local[") else {}
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **local_settings, **(overrides or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
