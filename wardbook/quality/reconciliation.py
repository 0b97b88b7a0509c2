"""Reconcile the incoming feed against the stored request table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    struct,
    try_divide,
)

from wardbook.functions.rules import STANDARD_RULES, ValidationRules
from wardbook.functions.times import utc_date
from wardbook.operators.cleaning import (
    clean_rows,
    deduplicate_keep_last,
    exclude_stored_keys,
    get_valid_rows,
)
from wardbook.schemas import VALUE_COLUMNS
from wardbook.storage.scratch import materialize


def days_late() -> Column:
    """Return the days from request creation to delivery, negative for future-dated requests."""
    return datediff("delivered_on", utc_date("created_at")).alias("days_late")


def summarise_resent_changes(
    feed: DataFrame, stored: DataFrame, rules: ValidationRules = STANDARD_RULES
) -> DataFrame:
    """Count changes between stored requests and their latest valid feed rows, by stored type."""
    latest_df = deduplicate_keep_last(get_valid_rows(feed, rules)).alias("sent")

    def has_changed(*columns: str) -> Column:
        stored_values, feed_values = (
            struct(*(f"{alias}.{name}" for name in columns))
            for alias in ("held", "sent")
        )
        return ~stored_values.eqNullSafe(feed_values)

    stored_closed_at = col("held.closed_at")
    feed_closed_at = col("sent.closed_at")
    change_conditions = {
        "identical": ~has_changed(*VALUE_COLUMNS),
        "newly_closed": stored_closed_at.isNull() & feed_closed_at.isNotNull(),
        "reopened": stored_closed_at.isNotNull() & feed_closed_at.isNull(),
        "retimed": has_changed("created_at") | (stored_closed_at != feed_closed_at),
        "reworded": has_changed("complaint_type", "descriptor"),
        "moved": has_changed("borough", "latitude", "longitude"),
    }
    count_exprs = (
        count_if(condition).alias(name) for name, condition in change_conditions.items()
    )
    joined_df = stored.alias("held").join(latest_df, "unique_key")
    return joined_df.groupBy("held.complaint_type").agg(
        count("*").alias("resent"), *count_exprs
    )


def measure_arrival_lateness(
    feed: DataFrame, stored: DataFrame, rules: ValidationRules = STANDARD_RULES
) -> DataFrame:
    """Count new requests by days late, with the cumulative share a lookback window would capture.

    The unpartitioned windows see one row per ``days_late`` value, so the date range bounds their size.
    """
    new_df = exclude_stored_keys(clean_rows(feed, rules), stored)
    counts_df = new_df.groupBy(days_late()).agg(count("*").alias("request_count"))
    total = F.sum("request_count")
    cumulative_share = total.over(Window.orderBy("days_late")) / total.over(
        Window.partitionBy()
    )
    return counts_df.withColumn("cumulative_share", cumulative_share)


def measure_feed_type_drift(
    feed: DataFrame, stored: DataFrame, rules: ValidationRules = STANDARD_RULES
) -> DataFrame:
    """Compare the complaint type distributions of new and stored requests."""
    new_df = exclude_stored_keys(clean_rows(feed, rules), stored)
    combined_df = stored.select(
        "complaint_type", lit(False).alias("is_new")
    ).unionByName(new_df.select("complaint_type", lit(True).alias("is_new")))
    counts_df = combined_df.groupBy("complaint_type").agg(
        count_if(~col("is_new")).alias("stored_count"),
        count_if("is_new").alias("new_count"),
    )
    counts_df = materialize(counts_df, "type_counts")

    def compute_share(column: str) -> Column:
        return coalesce(
            try_divide(column, counts_df.agg(F.sum(column)).scalar()), lit(0.0)
        )

    share_columns = {
        "stored_share": compute_share("stored_count"),
        "new_share": compute_share("new_count"),
    }
    ratio = try_divide("new_share", "stored_share")
    return counts_df.withColumns(share_columns).withColumn("share_ratio", ratio)
