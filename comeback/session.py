"""SparkSession setup for the CLI. Library functions work with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Clean up checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a Python call site per column expression dominates build time for wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs that train many models or run many batches repeatedly reuse the same generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def start_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are set at submit time."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**DEFAULT_SPARK_CONF, **(conf or {})}).getOrCreate()
