"""Build the Spark session for the CLI. The library itself works with any classic (non-Connect) session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Spark renders query plans as text after every stage even with the UI disabled; simple mode is much cheaper.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoids a sort when writing to a few output partitions, such as the three dataset splits.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Deletes checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Saves about ten JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Model fitting repeatedly generates the same code, and the default codegen cache is too small to hold it.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("halfstar").config(
        map={**RECOMMENDED_CONFIG, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
