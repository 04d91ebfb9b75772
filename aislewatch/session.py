"""Default Spark session configuration. Jobs also run in any caller-provided session."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # These checkpoints only hold intermediate results, so Spark can clean them up once they are unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming jobs rebuild their plans for every micro-batch. Capturing each expression's Python call site makes
    # that several times slower, and the default codegen cache is too small to hold one batch's stages.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The Spark UI opens a port, so it is disabled by default.
    "spark.ui.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with the default config. The master and resource sizing are left to ``spark-submit``."""
    return SparkSession.builder.appName("aislewatch").config(map=DEFAULT_SPARK_CONF)
