"""Streaming aggregations persisted as tables.

No watermarks are used, because rows can arrive years late and must still be counted. Partial
aggregation before the shuffle means a hot key reaches the state store as one row per task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, least, lit, struct, when, window

from wardbook.analytics.summaries import monthly_totals
from wardbook.functions.rules import (
    PARSE_ERRORS,
    VALIDATION_ERRORS,
    STANDARD_RULES,
    ValidationRules,
)
from wardbook.functions.times import period_index
from wardbook.operators.cleaning import parse_rows
from wardbook.storage.summary_tables import MonthlySummary
from wardbook.storage.table import Table, get_or_create_table
from wardbook.streaming.runner import upsert_stream


def update_monthly_summary(requests_df: DataFrame, path: str) -> Table:
    """Update the summary by month and complaint type from a stream of newly stored requests."""
    summary = MonthlySummary(requests_df.sparkSession, path)
    return upsert_stream(monthly_totals(requests_df), summary, list(summary.groups))


def monitor_quality(
    feed_df: DataFrame,
    path: str,
    max_error_rate: float = 0.2,
    rules: ValidationRules = STANDARD_RULES,
) -> Table:
    """Count bad rows per delivery and flag deliveries that exceed ``max_error_rate``."""
    error_types = (*PARSE_ERRORS, *VALIDATION_ERRORS)
    counts_df = (
        parse_rows(feed_df, rules)
        .select("delivered_on", rules.first_fault.alias("fault"))
        .groupBy("delivered_on")
        .agg(
            count("*").alias("rows_in"),
            *(count_if(col("fault") == error).alias(error) for error in error_types),
        )
    )
    malformed_count = sum(map(col, PARSE_ERRORS))
    invalid_count = sum(map(col, VALIDATION_ERRORS))
    error_rate = (malformed_count + invalid_count) / col("rows_in")
    error_ranks = (
        struct((-col(e)).alias("rank"), lit(e).alias("fault")) for e in error_types
    )
    metrics_df = counts_df.select(
        "delivered_on",
        "rows_in",
        malformed_count.alias("unreadable"),
        invalid_count.alias("invalid"),
        error_rate.alias("bad_share"),
        (error_rate > max_error_rate).alias("alert"),
        when(error_rate > 0, least(*error_ranks).fault).alias("top_fault"),
    )
    return upsert_stream(
        metrics_df, get_or_create_table(metrics_df, path), ["delivered_on"]
    )


def alert_on_surges(
    requests_df: DataFrame,
    path: str,
    min_count: int = 5,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
    days_per_partition: int = 7,
) -> Table:
    """Upsert an alert for each sliding window, borough and type that reaches ``min_count``."""
    counts_df = (
        requests_df.filter(col("borough").isNotNull())
        .groupBy(
            window("created_at", window_duration, slide_duration),
            "borough",
            "complaint_type",
        )
        .agg(count("*").alias("complaint_count"))
    )
    # Counts only increase, so an alert never needs to be retracted.
    alerts_df = counts_df.filter(col("complaint_count") >= min_count).select(
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        "borough",
        "complaint_type",
        "complaint_count",
        period_index("window.start", days_per_partition).alias("period"),
    )
    merge_keys = ["period", "window_start", "borough", "complaint_type"]
    return upsert_stream(
        alerts_df, get_or_create_table(alerts_df, path, "period"), merge_keys
    )
