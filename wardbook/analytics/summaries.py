"""Aggregations for the materialized summaries, and common queries on the request table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, grouping_id, try_divide

from wardbook.functions.times import (
    SECONDS_PER_HOUR,
    utc_date,
    utc_month_start,
    seconds_between,
)


def resolution_totals() -> list[Column]:
    """Return aggregate expressions for request counts and total resolution time.

    Unlike a mean, these are additive across groups and loads.
    """
    return [
        count("*").alias("complaint_count"),
        count("closed_at").alias("closed_count"),
        F.sum(seconds_between("created_at", "closed_at")).alias("resolution_seconds"),
    ]


def mean_hours() -> Column:
    """Return mean resolution hours from ``resolution_totals``, or null if no request is closed."""
    return try_divide("resolution_seconds", "closed_count") / SECONDS_PER_HOUR


def daily_counts(requests: DataFrame) -> DataFrame:
    """Count requests per creation date and borough, excluding null boroughs."""
    return (
        requests.filter(col("borough").isNotNull())
        .groupBy(utc_date("created_at").alias("complaint_date"), "borough")
        .agg(count("*").alias("complaint_count"))
    )


def monthly_totals(requests: DataFrame) -> DataFrame:
    """Compute ``resolution_totals`` per creation month and complaint type."""
    month = utc_month_start("created_at").alias("month")
    return requests.groupBy(month, "complaint_type").agg(*resolution_totals())


def sort_daily_summary(daily_df: DataFrame) -> DataFrame:
    """Sort the daily summary for display: newest date first, then by borough."""
    return daily_df.orderBy(desc("complaint_date"), "borough")


def complaints_by_day_borough(requests: DataFrame) -> DataFrame:
    """Return the daily summary, newest day first."""
    return sort_daily_summary(daily_counts(requests))


def complaints_by_type_month(requests: DataFrame) -> DataFrame:
    """Return the monthly summary, newest month first. Open requests are counted but not averaged."""
    return (
        monthly_totals(requests)
        .withColumn("avg_resolution_hours", mean_hours())
        .drop("closed_count", "resolution_seconds")
        .orderBy(desc("month"), desc("complaint_count"), "complaint_type")
    )


def complaints_by_borough(requests: DataFrame) -> DataFrame:
    """Count requests per borough, including the null borough, highest count first."""
    counts = requests.groupBy("borough").agg(count("*").alias("complaint_count"))
    return counts.orderBy(desc("complaint_count"), "borough")


def recent_complaints(requests: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recently created requests, breaking ties by descending key."""
    selected_df = requests.select(
        "unique_key", "created_at", "complaint_type", "borough"
    )
    return selected_df.orderBy(desc("created_at"), desc("unique_key")).limit(limit)


def record_count(requests: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the number of requests."""
    return requests.agg(count("*").alias("record_count"))


def request_cube(requests: DataFrame) -> DataFrame:
    """Aggregate volume and resolution time for every combination of month, borough and type.

    ``rollup_level`` is a bitmask of the rolled-up dimensions (month = 4, borough = 2, type = 1),
    which distinguishes a subtotal from a real null borough. Requests are pre-aggregated to the
    finest grain, so the cube's eightfold expansion applies to those groups rather than raw rows.
    """
    month = utc_month_start("created_at").alias("month")
    aggregated_df = requests.groupBy(month, "borough", "complaint_type").agg(
        *resolution_totals()
    )
    dimensions = aggregated_df.columns[:3]
    measures = aggregated_df.columns[3:]
    cube = aggregated_df.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rollup_level"),
        *(F.sum(measure).alias(measure) for measure in measures),
    )
    return cube.select(
        "rollup_level",
        *dimensions,
        "complaint_count",
        (col("complaint_count") - col("closed_count")).alias("open_count"),
        mean_hours().alias("avg_resolution_hours"),
    )
