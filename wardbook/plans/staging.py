"""Staging step shared by all loads: label each input row once, then count, store and quarantine."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, min_by, when

from wardbook.functions.rules import (
    PARSE_ERRORS,
    VALIDATION_ERRORS,
    STANDARD_RULES,
    ValidationRules,
)
from wardbook.operators.cleaning import (
    DUPLICATE,
    MALFORMED,
    OK,
    get_rejected_rows,
    deduplicate_across_scopes,
    label_outcomes,
    parse_rows,
)
from wardbook.schemas import REQUEST_COLUMNS
from wardbook.storage.key_digest import KeySpan, key_span
from wardbook.storage.ledger import (
    Bookmark,
    is_after_bookmark,
    position,
    bookmark_position,
)
from wardbook.storage.quarantine import Quarantine
from wardbook.storage.requests import RequestTable
from wardbook.storage.scratch import materialize


@dataclass(frozen=True)
class RowCounts:
    """A run's input row counts by outcome."""

    parse_errors: int = 0
    duplicates: int = 0
    invalid: int = 0
    clean: int = 0
    behind_watermark: int = 0
    already_stored: int = 0
    inserted: int = 0

    @property
    def rejected(self) -> int:
        return self.duplicates + self.invalid

    @property
    def extracted(self) -> int:
        return self.rejected + self.clean

    @property
    def rows_read(self) -> int:
        return self.parse_errors + self.extracted


def outcome_counters() -> list[Column]:
    """Return aggregates over labelled rows for the first four fields of ``RowCounts``."""
    outcome = col("outcome")
    return [
        count_if(outcome.isin(MALFORMED, *PARSE_ERRORS)).alias("parse_errors"),
        count_if(outcome == DUPLICATE).alias("duplicates"),
        count_if(outcome.isin(*VALIDATION_ERRORS)).alias("invalid"),
        count_if(outcome == OK).alias("clean"),
    ]


def count_outcomes(
    raw: DataFrame,
    rules: ValidationRules = STANDARD_RULES,
    chunk_size: int | None = None,
) -> DataFrame:
    """Return a single row of ``outcome_counters`` without staging the input."""
    if chunk_size is not None:
        return label_outcomes(raw, rules, chunk_size=chunk_size).agg(
            *outcome_counters()
        )
    # Skip per-row labels: each key's row count and the validity of its first row are enough.
    key = when(col("parse_fault").isNull(), col("unique_key")).alias("key")
    first_is_valid = min_by(rules.first_fault.isNull(), "source_pos").alias("is_valid")
    key_stats_df = (
        parse_rows(raw, rules)
        .groupBy(key)
        .agg(count("*").alias("copies"), first_is_valid)
    )
    is_parseable = col("key").isNotNull()
    row_count = col("copies")
    return key_stats_df.agg(
        F.sum(when(~is_parseable, row_count)).alias("parse_errors"),
        F.sum(when(is_parseable, row_count - 1)).alias("duplicates"),
        count_if(is_parseable & ~col("is_valid")).alias("invalid"),
        count_if("is_valid").alias("clean"),
    ).fillna(0)


@dataclass(frozen=True)
class StagedInput:
    """Labelled input, materialized on shared storage so that all sinks see the same outcomes.

    ``due`` holds the clean rows eligible for insertion, and ``key_span`` describes their keys. They
    are unique by key within each value of the ``scope`` column. ``newest`` is the latest position
    across all clean rows.
    """

    rows: DataFrame
    due: DataFrame
    scope: str | None
    counts: RowCounts
    newest: Bookmark | None
    key_span: KeySpan

    def new_rows(self, requests: RequestTable) -> DataFrame:
        """Return ``due`` rows whose key is not yet stored, keeping the earliest scope for each key."""
        new_rows_df = requests.new_rows(self.due, self.key_span)
        return (
            deduplicate_across_scopes(new_rows_df, self.scope)
            if self.scope
            else new_rows_df
        )

    def quarantine_into(self, quarantine: Quarantine, run_date: date) -> None:
        """Write rejected rows to the quarantine, skipping any it already contains."""
        if self.counts.rows_read > self.counts.clean:
            quarantine.admit(get_rejected_rows(self.rows), run_date)


def stage(
    spark: SparkSession,
    raw: DataFrame,
    rules: ValidationRules,
    *,
    scope: str | None = None,
    chunk_size: int | None = None,
    bookmark: Bookmark | None = None,
    sample: DataFrame | None = None,
) -> StagedInput:
    """Label, materialize and count the input. Clean rows after the bookmark are returned as ``due``."""
    labelled_df = label_outcomes(
        raw, rules, [scope] if scope else [], chunk_size, sample
    )
    is_clean = col("outcome") == OK
    is_eligible = is_after_bookmark(bookmark_position(bookmark))

    # Null out unused values: clean rows need only typed columns, rejected rows only raw fields.
    pruned_columns = {
        name: expr(f"if(outcome = '{OK}', {name}, NULL)") for name in REQUEST_COLUMNS
    }
    pruned_columns["raw"] = when(~is_clean, col("raw"))
    staged_df = materialize(
        labelled_df.drop("parse_fault").withColumns(pruned_columns), "staged", spark
    )

    *counts, latest_position, span = staged_df.agg(
        *outcome_counters(),
        count_if(is_clean & ~is_eligible),
        F.max(when(is_clean, position())),
        key_span(when(is_clean & is_eligible, col("unique_key"))),
    ).first()
    return StagedInput(
        rows=staged_df,
        due=staged_df.filter(is_clean & is_eligible).drop("raw", "outcome"),
        scope=scope if chunk_size is None else "chunk_no",
        counts=RowCounts(*counts),
        newest=latest_position and Bookmark(*latest_position),
        key_span=KeySpan(*span),
    )
