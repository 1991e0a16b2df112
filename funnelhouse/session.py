"""Spark session settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Use UTC for day and month boundaries and for timestamps without an offset.
    "spark.sql.session.timeZone": "UTC",
    # If a JSON object has duplicate keys, keep the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These do not affect results, so values already set on the session take precedence.
DEFAULT_SETTINGS = {
    # Unlike the default encoding, this one lets timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Lookup joins rely on AQE to split partitions skewed by a hot owner, organization or product.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing many fields generates long methods, which the JVM won't JIT-compile above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Performance tuning, applied only to sessions created by `start_session`.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    # Parsing JSON costs far more than opening a file, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
}

# A partitioned table has a few large files and many small ones. Spark packs files into tasks
# largest first, so with the default open cost of 4 MB, one task gets most of the rows.
BALANCED_SCAN_SETTINGS = {"spark.sql.files.openCostInBytes": "128k"}


def apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings that the jobs rely on. They remain set because evaluation is lazy."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    apply_defaults(spark, DEFAULT_SETTINGS)
    return spark


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Like `apply_defaults`, but only for the duration of a `with` block."""
    applied_keys = apply_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def start_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Start a configured session. The master and resources come from `spark-submit`."""
    builder = SparkSession.builder.appName("funnelhouse")
    return configure(
        builder.config(map=STARTUP_SETTINGS | (settings or {})).getOrCreate()
    )
