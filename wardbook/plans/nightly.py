"""Backfill multiple nightly incremental loads in one pass over the feed.

Each night's bookmark is the running maximum position over the preceding nights, and a key is
inserted on the first night it appears after that bookmark. Neither depends on what earlier nights
wrote, so existing keys are looked up only once for the whole backfill. Nights are then committed
in groups, and a restart resumes after the last committed group.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace
from itertools import batched
from uuid import uuid4

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    greatest,
    timestamp_micros,
    when,
)

from wardbook.functions.rules import STANDARD_RULES, ValidationRules
from wardbook.functions.times import from_micros, to_micros
from wardbook.operators.cleaning import OK
from wardbook.plans.load import DEFAULT_MAX_COMMITS
from wardbook.plans.staging import StagedInput, stage
from wardbook.schemas import BIGINT, DATE, STRING, build_schema
from wardbook.session import from_records, run_concurrently
from wardbook.storage.ledger import (
    COMPLETED,
    FAILED,
    INCREMENTAL,
    Bookmark,
    Run,
    is_after_bookmark,
    position,
    bookmark_position,
)
from wardbook.storage.scratch import job_scratch, materialize
from wardbook.storage.table import Table
from wardbook.storage.warehouse import Warehouse

NIGHTLY_STATS_SCHEMA = build_schema(
    run_id=STRING,
    delivered_on=DATE,
    rows_read=BIGINT,
    dropped=BIGINT,
    behind_watermark=BIGINT,
    already_stored=BIGINT,
    inserted=BIGINT,
)


def _get_nightly_stats_table(warehouse: Warehouse) -> Table:
    return Table(warehouse.spark, f"{warehouse.root}/nights", NIGHTLY_STATS_SCHEMA)


def get_completed_nights(warehouse: Warehouse) -> DataFrame:
    """Return the row counts and bookmark of each nightly run marked completed in the ledger."""
    completed_runs_df = warehouse.ledger.read().filter(col("status") == COMPLETED)
    bookmarks_df = completed_runs_df.select(
        "run_id", "last_created_at", "last_unique_key"
    )
    return (
        _get_nightly_stats_table(warehouse)
        .read()
        .join(bookmarks_df, "run_id")
        .drop("run_id")
    )


def backfill_nightly_loads(
    warehouse: Warehouse,
    feed_df: DataFrame,
    rules: ValidationRules = STANDARD_RULES,
    commits: int = DEFAULT_MAX_COMMITS,
) -> None:
    """Load each delivery after the last completed night as a run, in at most ``commits`` writes.

    Summaries and table statistics are refreshed at the end.
    """
    spark = warehouse.spark
    ledger = warehouse.initialize().ledger
    last_loaded_date = (
        get_completed_nights(warehouse).agg(F.max("delivered_on")).first()[0]
    )
    pending_df = (
        feed_df
        if last_loaded_date is None
        else feed_df.filter(col("delivered_on") > last_loaded_date)
    )
    with job_scratch(spark):
        staged = stage(spark, pending_df, rules, scope="delivered_on")
        if staged.counts.rows_read:
            first_run = ledger.next_run(INCREMENTAL)
            (nights, new_rows_df), _ = run_concurrently(
                spark,
                lambda: _plan_nightly_loads(warehouse, staged, first_run),
                lambda: staged.quarantine_into(
                    warehouse.quarantine, first_run.started_at.date()
                ),
            )
            nightly_runs = zip(nights, _build_nightly_runs(nights, first_run))
            for group in batched(nightly_runs, math.ceil(len(nights) / commits)):
                _commit_nights(warehouse, new_rows_df, *zip(*group))
    run_concurrently(spark, warehouse.catch_up, warehouse.requests.analyze)


def _commit_nights(
    warehouse: Warehouse,
    new_rows_df: DataFrame,
    nights: Sequence[Row],
    runs: Sequence[Run],
) -> None:
    """Write consecutive nightly loads. They count as committed once the ledger marks them completed."""
    warehouse.ledger.record(runs[0])
    try:
        in_group = col("delivered_on").between(
            nights[0].delivered_on, nights[-1].delivered_on
        )
        stats = [
            {**night.asDict(), "run_id": run.run_id} for night, run in zip(nights, runs)
        ]
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.requests.append(new_rows_df.filter(in_group)),
            lambda: _get_nightly_stats_table(warehouse).append(
                from_records(warehouse.spark, stats, NIGHTLY_STATS_SCHEMA)
            ),
        )
    except Exception:
        warehouse.ledger.record(runs[0].ended(FAILED))
        raise
    warehouse.ledger.record(
        *(
            run.reaching(_get_night_bookmark(night)).ended(
                COMPLETED, night.rows_read, night.inserted
            )
            for night, run in zip(nights, runs)
        )
    )


def _plan_nightly_loads(
    warehouse: Warehouse, staged: StagedInput, first_run: Run
) -> tuple[list[Row], DataFrame]:
    """Return the row counts for each night and the rows to insert.

    The counts have one row per calendar day, so they are cheap to window, broadcast and collect.
    """
    is_clean = col("outcome") == OK
    nights_df = staged.rows.groupBy("delivered_on").agg(
        count("*").alias("rows_read"),
        count_if(is_clean).alias("clean"),
        F.max(when(is_clean, position())).alias("newest"),
    )
    preceding_window = Window.orderBy("delivered_on").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bookmark = greatest(
        F.max("newest").over(preceding_window), bookmark_position(first_run.bookmark)
    )
    # Start the runs one microsecond apart so they are ordered and each row maps to a single run.
    start_micros = count("*").over(preceding_window) + to_micros(first_run.started_at)
    nights_df = materialize(
        nights_df.withColumns({"bookmark": bookmark, "start": start_micros}), "nights"
    )

    ingested_at = timestamp_micros("start").alias("ingested_at")
    bookmarks_df = broadcast(nights_df.select("delivered_on", "bookmark", ingested_at))
    eligible_df = staged.due.join(bookmarks_df, "delivered_on").filter(
        is_after_bookmark(col("bookmark"))
    )
    new_rows_df = replace(staged, due=eligible_df).new_rows(warehouse.requests)
    new_rows_df = materialize(
        new_rows_df.sortWithinPartitions("delivered_on"), "new-rows"
    )

    def count_per_night(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("delivered_on").agg(count("*").alias(alias))

    stats_df = (
        nights_df.join(count_per_night(eligible_df, "due"), "delivered_on", "left")
        .join(count_per_night(new_rows_df, "inserted"), "delivered_on", "left")
        .fillna(0, ["due", "inserted"])
        .withColumns(
            {
                "dropped": col("rows_read") - col("clean"),
                "behind_watermark": col("clean") - col("due"),
                "already_stored": col("due") - col("inserted"),
            }
        )
    )
    return sorted(stats_df.collect(), key=lambda night: night.delivered_on), new_rows_df


def _get_night_bookmark(night: Row) -> Bookmark | None:
    return night.newest and Bookmark(*night.newest)


def _build_nightly_runs(nights: list[Row], run: Run) -> Iterator[Run]:
    """Yield each night's initial ledger entry, carrying forward the previous night's bookmark."""
    for night in nights:
        yield replace(run, started_at=from_micros(night.start))
        run = replace(
            run.reaching(_get_night_bookmark(night)), id=run.id + 1, run_id=str(uuid4())
        )
