"""Spark configuration that the library's query plans rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# One document or employee can account for a third of a table, so skew join optimization is always
# worthwhile, even when it adds a shuffle for the downstream operator.
_DEFAULTS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the library's defaults to ``spark`` without overriding user settings."""
    for key, value in _DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def create_session_builder(app_name: str = "grantbook") -> SparkSession.Builder:
    """Create a session builder for unattended jobs. Master and memory come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # These jobs run many short stages, so per-stage overhead adds up.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
    )
