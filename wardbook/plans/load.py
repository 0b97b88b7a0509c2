"""Batch load job: extract, clean and store the input, then record the run."""

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from wardbook.functions.rules import STANDARD_RULES, ValidationRules
from wardbook.operators.cleaning import clean_rows
from wardbook.plans.chunks import Commit, commit_chunks
from wardbook.plans.staging import RowCounts, StagedInput, count_outcomes, stage
from wardbook.session import run_concurrently
from wardbook.sources.csv_exports import Exports
from wardbook.sources.run_reports import write_report
from wardbook.storage.ledger import (
    COMPLETED,
    FAILED,
    FULL,
    INCREMENTAL,
    RUN_MODES,
    Bookmark,
    Run,
)
from wardbook.storage.requests import RequestTable
from wardbook.storage.scratch import job_scratch, materialize
from wardbook.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maximum writes for a chunked load or nightly backfill. Each commit survives an interruption.
DEFAULT_MAX_COMMITS = 4


@dataclass
class LoadJob:
    """Configuration and state of a single load. ``run_load`` executes its steps."""

    warehouse: Warehouse
    mode: str = FULL
    rules: ValidationRules = STANDARD_RULES
    chunk_size: int | None = None
    commits: int = DEFAULT_MAX_COMMITS
    on_commit: Callable[[Commit], None] | None = None

    run: Run | None = None
    old_bookmark: Bookmark | None = None
    newest: Bookmark | None = None
    counts: RowCounts = RowCounts()
    added: DataFrame | None = None
    input_path: str | None = None
    sample: DataFrame | None = None
    refused_files: list[str] = field(default_factory=list)
    durations_ms: dict[str, int] = field(default_factory=dict)

    def __post_init__(self):
        if self.mode not in RUN_MODES:
            raise ValueError(
                f"mode must be one of {', '.join(RUN_MODES)}, not {self.mode!r}"
            )
        if self.chunk_size is not None and self.chunk_size < 1:
            raise ValueError(f"chunk size must be positive, not {self.chunk_size}")
        if self.commits < 1:
            raise ValueError(f"a load needs at least one commit, not {self.commits}")

    @contextmanager
    def timing(self, stage_name: str) -> Iterator[None]:
        """Record a stage's duration for the run report."""
        start = time.monotonic()
        yield
        self.durations_ms[stage_name] = int((time.monotonic() - start) * 1000)

    def begin(self) -> None:
        """Read the bookmark and record the run in the ledger as running."""
        self.run = self.warehouse.initialize().ledger.next_run(self.mode)
        self.old_bookmark = self.run.bookmark
        self.warehouse.ledger.record(self.run)

    def extract(self, source: str | DataFrame) -> DataFrame:
        """Read the source as raw rows. Rejected files are reported without failing the load."""
        if isinstance(source, DataFrame):
            return source
        self.input_path = str(source)
        exports = Exports.read(self.warehouse.spark, self.input_path)
        self.refused_files, self.sample = (
            exports.refused_files(),
            exports.sampled_rows(),
        )
        return exports.raw_rows()

    def transform(self, raw_df: DataFrame) -> StagedInput:
        """Deduplicate and validate the rows. An incremental run also applies the bookmark."""
        bookmark = self.old_bookmark if self.mode == INCREMENTAL else None
        spark = self.warehouse.spark
        requests = self.warehouse.requests
        options = {
            "chunk_size": self.chunk_size,
            "bookmark": bookmark,
            "sample": self.sample,
        }
        staged, _ = run_concurrently(
            spark,
            lambda: stage(spark, raw_df, self.rules, **options),
            lambda: requests.key_digest.catch_up(requests),
        )
        self.counts, self.newest = staged.counts, staged.newest
        return staged

    def store(self, staged: StagedInput) -> None:
        """Insert new requests, refresh the table statistics and quarantine rejected rows."""
        warehouse = self.warehouse
        started_at = self.run.started_at
        requests, self.added = warehouse.requests, warehouse.requests.read_writes([])

        def insert_new_rows() -> None:
            if self.chunk_size is None:
                self._count_in(requests.insert(staged.new_rows(requests), started_at))
            else:
                self._insert_chunks(staged)
            eligible_count = self.counts.clean - self.counts.behind_watermark
            self.counts = replace(
                self.counts, already_stored=eligible_count - self.counts.inserted
            )
            requests.statistics.catch_up(requests)

        def quarantine_rejected_rows() -> None:
            staged.quarantine_into(warehouse.quarantine, started_at.date())

        run_concurrently(warehouse.spark, insert_new_rows, quarantine_rejected_rows)

    def _count_in(self, inserted_df: DataFrame) -> None:
        self.added = self.added.union(inserted_df)
        self.counts = replace(
            self.counts, inserted=self.counts.inserted + inserted_df.count()
        )

    def _insert_chunks(self, staged: StagedInput) -> None:
        for commit in commit_chunks(self.warehouse, staged, self.run, self.commits):
            self._count_in(commit.added)
            self.warehouse.ledger.record(
                replace(self.run, rows_inserted=self.counts.inserted)
            )
            log.info(
                "chunks %d to %d are stored", commit.first_chunk, commit.last_chunk
            )
            if self.on_commit:
                self.on_commit(commit)

    def end(self, status: str) -> None:
        """Finalize the ledger entry and write the report. Only completed runs advance the bookmark."""
        counts = self.counts
        updated_run = self.run.reaching(self.newest if status == COMPLETED else None)
        self.run = updated_run.ended(status, counts.rows_read, counts.inserted)
        self.warehouse.ledger.record(self.run)
        write_report(
            self.warehouse.spark,
            self.warehouse.report_folder,
            self.run,
            input=self.input_path,
            rows={
                "in": counts.rows_read,
                "clean": counts.clean,
                "dupe": counts.duplicates,
                "bad": counts.parse_errors + counts.invalid,
                "parse_errors": counts.parse_errors,
                "behind_watermark": counts.behind_watermark,
                "already_stored": counts.already_stored,
                "inserted": counts.inserted,
            },
            durations_ms=self.durations_ms,
            refused_files=self.refused_files,
        )
        log.info("run %s %s: %s", self.run.run_id, status, counts)


def run_load(
    warehouse: Warehouse,
    source: str | DataFrame,
    mode: str = FULL,
    *,
    rules: ValidationRules = STANDARD_RULES,
    chunk_size: int | None = None,
    commits: int = DEFAULT_MAX_COMMITS,
    on_commit: Callable[[Commit], None] | None = None,
    dry_run: bool = False,
) -> LoadJob:
    """Load CSV exports from a path, or a DataFrame of raw rows, into the warehouse.

    A ``full`` run inserts every clean row whose key is not already stored. An ``incremental`` run
    inserts only those after the last completed run's bookmark, then refreshes the summaries.
    Existing rows are never modified, so repeating a completed or interrupted run creates no
    duplicates.

    If ``chunk_size`` is set, keys are deduplicated within chunks of that many parseable rows rather
    than across the whole input. Chunks are committed in at most ``commits`` groups, ``on_commit``
    is called after each, and a rerun on the same input resumes after the last commit. A ``dry_run``
    only computes row counts and neither reads nor writes the warehouse.
    """
    job = LoadJob(warehouse, mode, rules, chunk_size, commits, on_commit)
    with job_scratch(warehouse.spark):
        if dry_run:
            job.counts = RowCounts(
                *count_outcomes(job.extract(source), rules, chunk_size).first()
            )
        else:
            _run_load_steps(job, source)
    return job


def _run_load_steps(job: LoadJob, source: str | DataFrame) -> None:
    job.begin()
    try:
        with job.timing("extract"):
            raw_df = job.extract(source)
        with job.timing("transform"):
            staged = job.transform(raw_df)
        with job.timing("load"):
            job.store(staged)
        if job.mode == INCREMENTAL:
            with job.timing("refresh_mv"):
                job.warehouse.catch_up()
    except Exception:
        job.end(FAILED)
        raise
    job.end(COMPLETED)


def append_clean_rows(
    requests: RequestTable, raw_df: DataFrame, rules: ValidationRules = STANDARD_RULES
) -> DataFrame:
    """Insert and return the new clean rows, skipping the quarantine, ledger entry and report."""
    clean_df = materialize(clean_rows(raw_df, rules), "clean")
    return requests.insert(requests.new_rows(clean_df), datetime.now(UTC))
