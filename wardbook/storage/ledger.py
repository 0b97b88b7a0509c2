"""The run ledger, which tracks load history and the bookmark (watermark) for incremental loads."""

from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    max_by,
    row_number,
    struct,
    unix_micros,
    when,
)

from wardbook.functions.times import from_micros, to_micros
from wardbook.schemas import LEDGER_SCHEMA
from wardbook.session import from_records
from wardbook.storage.table import Table

FULL, INCREMENTAL = "full", "incremental"
RUN_MODES = (FULL, INCREMENTAL)
RUNNING = "running"
COMPLETED = "completed"
FAILED = "failed"


class Bookmark(NamedTuple):
    """A high-water mark: the latest request a run has processed. Ordered by time, then key."""

    created_micros: int
    unique_key: int

    @property
    def created_at(self) -> datetime:
        return from_micros(self.created_micros)


def position(timestamp_col: str = "created_at", key_col: str = "unique_key") -> Column:
    """Build a request's sort key as a struct that unpacks into a ``Bookmark`` when collected."""
    return struct(
        unix_micros(timestamp_col).alias("created_micros"),
        col(key_col).alias("unique_key"),
    )


def bookmark_position(bookmark: Bookmark | None) -> Column:
    """Convert a bookmark to a literal comparable with ``position``, or null if there is none."""
    value = struct(*map(lit, bookmark)) if bookmark else lit(None)
    return value.cast("struct<created_micros: bigint, unique_key: bigint>")


def is_after_bookmark(bookmark: Column) -> Column:
    """Check whether a request comes after the bookmark. Always true if the bookmark is null."""
    return bookmark.isNull() | (position() > bookmark)


def get_current_bookmark(runs: DataFrame) -> Bookmark | None:
    """Return the bookmark of the latest completed run that has one."""
    bookmark = runs.agg(_latest_bookmark()).first()[0]
    return bookmark and Bookmark(*bookmark)


def _latest_bookmark() -> Column:
    has_bookmark = (
        col("last_created_at").isNotNull() & col("last_unique_key").isNotNull()
    )
    sort_key = when(
        (col("status") == COMPLETED) & has_bookmark, struct("started_at", "id")
    )
    return max_by(position("last_created_at", "last_unique_key"), sort_key)


@dataclass(frozen=True)
class Run:
    """A ledger entry. A run starts from the current bookmark and ends with the one it reached."""

    id: int
    run_id: str
    run_mode: str
    started_at: datetime
    status: str = RUNNING
    completed_at: datetime | None = None
    last_created_at: datetime | None = None
    last_unique_key: int | None = None
    rows_processed: int = 0
    rows_inserted: int = 0
    rows_skipped: int = 0

    @property
    def bookmark(self) -> Bookmark | None:
        if self.last_created_at is None:
            return None
        return Bookmark(to_micros(self.last_created_at), self.last_unique_key)

    def reaching(self, new_bookmark: Bookmark | None) -> "Run":
        """Return the run advanced to ``new_bookmark``. A bookmark never moves backwards."""
        if new_bookmark is None or (self.bookmark and self.bookmark >= new_bookmark):
            return self
        return replace(
            self,
            last_created_at=new_bookmark.created_at,
            last_unique_key=new_bookmark.unique_key,
        )

    def ended(
        self, status: str, rows_processed: int = 0, rows_inserted: int = 0
    ) -> "Run":
        """Return a copy of the run marked as finished now, with its final status and row counts."""
        return replace(
            self,
            status=status,
            completed_at=max(datetime.now(UTC), self.started_at),
            rows_processed=rows_processed,
            rows_inserted=rows_inserted,
            rows_skipped=rows_processed - rows_inserted,
        )


class RunLedger(Table):
    """An append-only table that gets a row whenever a run starts, commits or ends."""

    view_sql = """
        SELECT * EXCEPT (age) FROM (
            SELECT *, row_number() OVER (
                PARTITION BY id ORDER BY status = 'running', rows_inserted DESC) AS age
            FROM ({rows}))
        WHERE age = 1"""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, LEDGER_SCHEMA)

    def contents(self) -> DataFrame:
        """Return the latest row for each run."""
        latest_first = col("status") == RUNNING, desc("rows_inserted")
        rank = row_number().over(Window.partitionBy("id").orderBy(*latest_first))
        ranked_df = self.read().withColumn("rank", rank)
        return ranked_df.filter("rank = 1").drop("rank")

    def next_run(self, run_mode: str) -> Run:
        """Create a run starting now from the latest completed run's bookmark, without saving it."""
        last_id, last_start_micros, bookmark = (
            self.read()
            .agg(
                coalesce(F.max("id"), lit(0)),
                coalesce(F.max(unix_micros("started_at")), lit(0)),
                _latest_bookmark(),
            )
            .first()
        )
        # Runs are ordered by start time, so clock skew must not put this one before the last.
        started_at = max(datetime.now(UTC), from_micros(last_start_micros + 1))
        run = Run(last_id + 1, str(uuid4()), run_mode, started_at)
        return run.reaching(bookmark and Bookmark(*bookmark))

    def record(self, *runs: Run) -> None:
        """Atomically append the current state of the given runs."""
        self.append(
            from_records(self.spark, [asdict(run) for run in runs], LEDGER_SCHEMA)
        )
