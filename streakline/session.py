"""SparkSession configuration for the command-line interface."""

from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with this package's settings. Master and resources come from ``spark-submit``.

    The settings do not affect results, so the library can be used in any session.
    """
    return SparkSession.builder.appName("streakline").config(map=_SPARK_CONF)
