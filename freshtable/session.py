"""Spark session helpers. The library's results do not depend on session settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # An ingest plans the same queries for every micro-batch. These settings avoid recompiling
    # the generated code and capturing a Python call site for each expression.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "freshtable",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session, leaving the master to ``spark-submit`` unless one is given.

    The Spark UI is disabled unless enabled in ``settings``.
    """
    builder = SparkSession.builder.appName(app_name)
    builder = builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit.

    Settings are session-scoped, so concurrent jobs in one process should each use their own
    session from ``spark.newSession()``.
    """
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the block exits. A lost executor's partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
