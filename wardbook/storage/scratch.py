"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardbook.storage import files

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Application scratch directories, keyed by (application ID, shared directory).
_application_folders: dict[tuple[str, str], str] = {}

_job_folder: ContextVar[str | None] = ContextVar("job_folder", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks run in the driver process."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir``.

    It lasts until the enclosing ``job_scratch`` block ends, or else as long as the application.
    """
    return f"{_job_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid4().hex[:12]}"


@contextmanager
def job_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete a job's scratch data on exit, so long-running streams do not fill the disk."""
    with files.temporary_folder(spark, _get_application_folder(spark)) as job_dir:
        token = _job_folder.set(job_dir)
        try:
            yield
        finally:
            _job_folder.reset(token)


def _get_application_folder(spark: SparkSession) -> str:
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
    shared_dir = shared_dir or spark.sparkContext.getCheckpointDir()
    if shared_dir is None:
        if not is_local_mode(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.gettempdir()
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = files.make_temporary_folder(spark, shared_dir)
    return _application_folders[cache_key]


def materialize(
    df: DataFrame, prefix: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write the DataFrame to shared scratch storage and read it back.

    This truncates the lineage, freezes non-deterministic values, and gives the planner an
    accurate size for choosing between a broadcast and a shuffle join. The result is bound to
    ``spark`` if provided, otherwise to the session of ``df``.
    """
    spark = spark or df.sparkSession
    path = scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
