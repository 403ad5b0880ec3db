"""Recommended Spark configuration. Optional: every function works with any SparkSession."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Streaming state is never evicted, so store it on disk rather than in the executor heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

DEFAULTS = {"spark.sql.session.timeZone": "UTC", **STATE_DEFAULTS}


def _apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def falling_back_on(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Apply `defaults` to unset config keys for the duration of a `with` block."""
    applied_keys = _apply_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def get_session(app_name: str = "plyworks") -> SparkSession:
    """Get or create a SparkSession and apply `DEFAULTS` to any unset config keys."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    _apply_defaults(spark, DEFAULTS)
    return spark
