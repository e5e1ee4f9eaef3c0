"""SparkSession setup and temporary config overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULT_CONF = {
    # Streams checkpoint in every micro-batch; let Spark delete those files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of each column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and iterative jobs repeat their plans; the default codegen cache is too small to avoid recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "spokeline",
    master: str | None = None,
    config: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the spark-submit setting applies."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_CONF, **(config or {})}
    )
    if master:
        builder = builder.master(master)
    return use_utc(builder.getOrCreate())


def use_utc(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC, since trip timestamps are timezone-naive and all dates are in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local or local-cluster mode."""
    return spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster")


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of `defaults` whose keys are not set in the session config."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
