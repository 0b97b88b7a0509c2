"""Spark session configuration and helpers."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, has no column statistics, so timestamp filters cannot prune row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_DEFAULT_CONF = {
    # Optimize skewed joins even if this adds a shuffle for the downstream aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM's case mappings are sufficient, and ICU's take seconds to load on each executor.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def set_default_conf(spark: SparkSession, key: str, value: str) -> None:
    """Set a session config value unless the cluster or user has already set it."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


@contextmanager
def defaults_in_force(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply each setting like ``set_default_conf``, reverting when the context exits."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's configuration to an existing session."""
    for key, value in _REQUIRED_CONF.items():
        spark.conf.set(key, value)
    for key, value in _DEFAULT_CONF.items():
        set_default_conf(spark, key, value)
    return spark


def get_session(app_name: str = "wardbook") -> SparkSession:
    """Get or create a configured session. Master and resource settings come from spark-submit."""
    # Recording the Python call site of every column operation slows down building large plans.
    builder = SparkSession.builder.config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    )
    return configure_session(builder.appName(app_name).getOrCreate())


def from_records(
    spark: SparkSession, records: list[dict], schema: StructType
) -> DataFrame:
    """Create a single-partition DataFrame from a small list of control records.

    Passing the records as an Arrow table avoids starting a Python worker.
    """
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).coalesce(1)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
