"""Streaming ingestion of the feed or plain CSV exports into a warehouse."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from wardbook.functions.rules import STANDARD_RULES, ValidationRules
from wardbook.plans.staging import StagedInput, stage
from wardbook.session import run_concurrently
from wardbook.sources.csv_exports import Exports, report_hidden_files
from wardbook.storage.derived import DerivedTable
from wardbook.storage.warehouse import Warehouse
from wardbook.streaming.runner import process_available_batches

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def ingest_feed(
    feed_df: DataFrame,
    warehouse: Warehouse,
    *summaries: DerivedTable,
    rules: ValidationRules = STANDARD_RULES,
) -> None:
    """Insert rows with new keys from each complete delivery and update the given summaries.

    Each delivery is cleaned independently, and each key is taken from the earliest delivery with a
    valid row for it, so the result does not depend on micro-batch boundaries. Rows are deduplicated
    against the request table, whose keys never expire, so replaying a delivery inserts nothing.
    """

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        staged = stage(warehouse.spark, batch_df, rules, scope="delivered_on")
        _write_staged_batch(staged, warehouse, summaries)

    process_available_batches(
        feed_df, warehouse.initialize().requests, process_batch, "append"
    )


def ingest_exports(
    landing_dir: str,
    warehouse: Warehouse,
    *summaries: DerivedTable,
    rules: ValidationRules = STANDARD_RULES,
) -> list[str]:
    """Ingest the CSV files that have arrived in ``landing_dir`` since the last call.

    Each file is parsed using its own header and cleaned independently. If files in one batch share
    a key, the first by name takes precedence. The stream only discovers paths; the files are then
    read as in a batch load, with large ones split across tasks. All files are recorded in
    ``warehouse.landed_files``, and the names of rejected files are returned.
    """
    spark, landing_dir = warehouse.initialize().spark, str(landing_dir)
    rejected_files = report_hidden_files(spark, landing_dir)

    def process_batch(new_files_df: DataFrame, tag: str) -> None:
        # Safe to collect: the file source already holds these paths to plan the batch.
        if paths := [row.path for row in new_files_df.collect()]:
            exports = Exports.read(spark, landing_dir, only=paths)
            rejected_files.extend(exports.refused_files())
            raw_df = exports.raw_rows()
            sample_df = exports.sampled_rows()
            _write_staged_batch(
                stage(spark, raw_df, rules, scope="file_name", sample=sample_df),
                warehouse,
                summaries,
            )
            warehouse.landed_files.append(exports.headers, tag)

    file_stream_df = spark.readStream.load(
        landing_dir, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    process_available_batches(
        file_stream_df.select("path"), warehouse.landed_files, process_batch, "append"
    )
    return rejected_files


def _write_staged_batch(
    staged: StagedInput, warehouse: Warehouse, summaries: Sequence[DerivedTable]
) -> None:
    now = datetime.now(UTC)

    def insert_new_rows() -> None:
        warehouse.requests.insert(staged.new_rows(warehouse.requests), now)
        for summary in summaries:
            summary.catch_up(warehouse.requests)

    def quarantine_bad_rows() -> None:
        staged.quarantine_into(warehouse.quarantine, now.date())

    run_concurrently(warehouse.spark, insert_new_rows, quarantine_bad_rows)
