"""Spark session configuration that the jobs are tuned for."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Split skewed join partitions even if doing so introduces an extra shuffle.
SKEW_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

_SESSION_SETTINGS = {
    **SKEW_SETTINGS,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # An export generates far more classes than the default 100-entry codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording a Python call site for every column expression dominates the planning time of wide extracts.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's settings; ``master`` defaults to the one given to spark-submit."""
    builder = SparkSession.builder.appName("chartloom").config(
        map={**_SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply ``settings`` without overriding values already set on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``set_defaults`` for the duration of the ``with`` block."""
    missing_settings = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    set_defaults(spark, missing_settings)
    try:
        yield
    finally:
        for name in missing_settings:
            spark.conf.unset(name)
