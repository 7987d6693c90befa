"""Spark session setup and default configuration for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Jobs build a new plan for every batch. Capturing each expression's call site would account
    # for much of a small batch's runtime.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `overrides` applied over `SETTINGS`. Neither affects results."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(overrides or {})}
    )
    return builder.getOrCreate()
