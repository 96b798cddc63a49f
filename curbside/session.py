"""Spark session creation and temporary configuration overrides."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Performance tuning only; these settings do not affect results.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "curbside",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` provides it.

    The driver and executor JVMs run in UTC because JDBC converts ``TIMESTAMP_NTZ`` values using
    the JVM's default time zone.
    """
    builder = SparkSession.builder.appName(app_name).config(
        "spark.executorEnv.TZ", "UTC"
    )
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    time_zone_class = spark.sparkContext._jvm.java.util.TimeZone
    time_zone_class.setDefault(time_zone_class.getTimeZone("UTC"))
    return spark


def jvm_runs_in_utc(spark: SparkSession) -> bool:
    time_zone_class = spark.sparkContext._jvm.java.util.TimeZone
    return time_zone_class.getDefault().hasSameRules(time_zone_class.getTimeZone("UTC"))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver process, as with ``local[8]``."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_min_heap_bytes(spark: SparkSession) -> int:
    """Return the smaller of the driver and executor heap sizes, in bytes."""
    sc = spark.sparkContext
    driver_heap_bytes = sc._jvm.Runtime.getRuntime().maxMemory()
    if is_local_mode(spark):
        return driver_heap_bytes
    return min(
        driver_heap_bytes,
        sc._jsc.getConf().getSizeAsMb("spark.executor.memory", "1g") * 2**20,
    )


def has_persistent_catalog(spark: SparkSession) -> bool:
    """Return whether table metadata persists after the application exits."""
    return spark.conf.get("spark.sql.catalogImplementation") != "in-memory"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings in a ``with`` block, then restore or unset each one on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
