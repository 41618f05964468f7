"""Create a Spark session and read its configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs with many steps generate more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``DEFAULT_SPARK_CONF`` and any overrides. The library works in any session."""
    spark_conf = {**DEFAULT_SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName("farebox").config(map=spark_conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
