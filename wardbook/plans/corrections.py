"""Jobs for data that an insert-only load misses: updated records and wrongly rejected rows."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from wardbook.functions.rules import STANDARD_RULES, ValidationRules
from wardbook.functions.times import timestamp_literal
from wardbook.operators.cleaning import (
    OK,
    get_rejected_rows,
    malformed_outcome,
    deduplicate_keep_last,
    parse_rows,
    get_valid_rows,
)
from wardbook.schemas import REQUEST_COLUMNS, VALUE_COLUMNS
from wardbook.storage.quarantine import Quarantine
from wardbook.storage.requests import RequestTable
from wardbook.storage.scratch import materialize


def upsert_latest(
    requests: RequestTable, raw_df: DataFrame, rules: ValidationRules = STANDARD_RULES
) -> DataFrame:
    """Upsert the latest valid row for each key and return the changed rows.

    The ``action`` column is ``inserted`` or ``updated``. Unchanged rows keep their ``ingested_at``.
    Only year partitions containing a replaced row are rewritten, in one atomic write, so an
    interruption leaves the table unchanged.
    """
    latest_df = materialize(
        deduplicate_keep_last(get_valid_rows(raw_df, rules)).select(*REQUEST_COLUMNS),
        "latest",
    )
    values = struct(*VALUE_COLUMNS)
    existing_df = requests.sharing_keys_with(latest_df)
    existing_df = existing_df.select(
        "unique_key", "created_year", values.alias("stored")
    )
    diff_df = latest_df.join(existing_df, "unique_key", "left").filter(
        ~values.eqNullSafe(col("stored"))
    )
    changes_df = diff_df.select(
        *REQUEST_COLUMNS,
        col("created_year").alias("stored_year"),
        timestamp_literal(datetime.now(UTC)).alias("ingested_at"),
        when(col("stored").isNull(), "inserted").otherwise("updated").alias("action"),
    )
    changes_df = materialize(changes_df, "changes")
    replaced_keys_df = changes_df.select(
        "unique_key", col("stored_year").alias("created_year")
    ).dropna()
    requests.merge(changes_df, ["unique_key"], retire=replaced_keys_df)
    return changes_df.drop("stored_year")


def request_history(
    feed_df: DataFrame, rules: ValidationRules = STANDARD_RULES
) -> DataFrame:
    """Build an SCD Type 2 history: every version of each request, with its validity dates.

    The last valid row for a key in a delivery is its state for that day. Deduplicating first leaves
    at most one row per key per day, which bounds the size of each window partition.
    """
    daily_states_df = deduplicate_keep_last(
        get_valid_rows(feed_df, rules), scope=["delivered_on"]
    )
    history_window = Window.partitionBy("unique_key").orderBy("delivered_on")
    values = struct(*VALUE_COLUMNS)
    flagged_df = daily_states_df.withColumn(
        "is_new", ~values.eqNullSafe(lag(values).over(history_window))
    )
    return flagged_df.filter("is_new").select(
        *REQUEST_COLUMNS,
        row_number().over(history_window).alias("version_no"),
        col("delivered_on").alias("valid_from"),
        lead("delivered_on").over(history_window).alias("valid_to"),
    )


def replay_quarantine(
    requests: RequestTable,
    quarantined_df: DataFrame,
    new_quarantine: Quarantine,
    rules: ValidationRules = STANDARD_RULES,
) -> DataFrame:
    """Load the quarantined rows that pass the current rules and return the inserted requests.

    Quarantined rows have no input order, so an invalid duplicate never suppresses a valid row.
    Valid rows are deduplicated by earliest ``run_date``, with ties broken by the lowest values.
    Rows that still fail overwrite ``new_quarantine``, which must not be the source quarantine:
    that is the only record of the valid duplicates dropped here.
    """
    outcome = coalesce(malformed_outcome(quarantined_df), rules.first_fault, lit(OK))
    labelled_df = parse_rows(quarantined_df, rules).withColumn("outcome", outcome)
    earliest_record = F.min(struct("run_date", *VALUE_COLUMNS)).alias("best")
    recoverable_df = (
        labelled_df.filter(col("outcome") == OK)
        .groupBy("unique_key")
        .agg(earliest_record, count("*").alias("valid_copies"))
        .select("unique_key", "best.*", "valid_copies")
    )
    new_rows_df = requests.new_rows(materialize(recoverable_df, "recoverable"))
    inserted_df = requests.insert(new_rows_df, datetime.now(UTC))
    new_quarantine.overwrite(get_rejected_rows(labelled_df))
    return inserted_df
