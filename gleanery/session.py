"""SparkSession factory with recommended defaults. The jobs also work with any other session."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every Column makes building a plan about ten times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "gleanery", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; ``settings`` override the defaults."""
    conf = SparkConf().setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.config(conf=conf).appName(app_name).getOrCreate()
