"""Roll back rows written to the request table by runs after the last completed run."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    desc,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from wardbook.schemas import BIGINT, STORED_REQUESTS_SCHEMA, build_schema
from wardbook.storage.ledger import COMPLETED, FAILED, RUNNING
from wardbook.storage.table import Table
from wardbook.storage.warehouse import Warehouse

ROLLED_BACK_SCHEMA = StructType(
    [*STORED_REQUESTS_SCHEMA, *build_schema(undone_run=BIGINT)]
)


def get_rolled_back_table(warehouse: Warehouse) -> Table:
    """Return the archive of rolled-back requests, each with the id of the run that inserted it."""
    return Table(warehouse.spark, f"{warehouse.root}/rolled_back", ROLLED_BACK_SCHEMA)


def roll_back(warehouse: Warehouse) -> DataFrame:
    """Roll back every run after the last completed one and return the full rollback archive.

    A request belongs to the last run that started at or before its ``ingested_at``. Rows are
    archived before they are deleted, so an interruption loses no data and a rerun completes the
    rollback. A later load can reinsert the keys. Must not be called while a load is running.
    """
    requests = warehouse.requests
    ledger = warehouse.ledger
    archive = get_rolled_back_table(warehouse)
    latest_first_window = Window.orderBy(desc("started_at"), desc("id"))
    needs_rollback = ~bool_or(col("status") == COMPLETED).over(latest_first_window)
    rollback_runs_df = (
        ledger.contents().withColumn("is_undone", needs_rollback).filter("is_undone")
    )
    run_starts = sorted(
        rollback_runs_df.select(unix_micros("started_at"), "id").collect()
    )
    if not run_starts:
        return archive.read()

    ingested_since = {
        id_: col("ingested_at") >= timestamp_micros(lit(micros))
        for micros, id_ in run_starts
    }
    source_run_id = coalesce(
        *(when(condition, id_) for id_, condition in reversed(ingested_since.items()))
    )
    should_delete = ingested_since[run_starts[0].id]
    to_delete_df = (
        requests.read().filter(should_delete).withColumn("undone_run", source_run_id)
    )
    if not to_delete_df.isEmpty():
        archive.create().append(
            to_delete_df.join(archive.read(), ["unique_key", "undone_run"], "left_anti")
        )
        requests.delete(should_delete)

    abandoned_runs_df = rollback_runs_df.filter(col("status") == RUNNING)
    if not abandoned_runs_df.isEmpty():
        ledger.append(abandoned_runs_df.withColumn("status", lit(FAILED)))
    for derived_table in (*warehouse.summaries, requests.statistics):
        if derived_table.last_write():
            derived_table.catch_up(requests)
    return archive.read()
