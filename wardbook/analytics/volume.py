"""Request volume metrics over time.

Every job first aggregates requests to daily or monthly counts. Its windows then hold at most one
row per period, regardless of how many requests a borough or complaint type has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    when,
    year,
)

from wardbook.analytics.summaries import daily_counts, mean_hours, monthly_totals
from wardbook.functions.times import (
    utc_date,
    day_of_week,
    hour_of_day,
    month_index,
    utc_month_start,
)

HOURS_PER_WEEK = 168


def fill_missing_days(
    counts: DataFrame, date_col: str, start_date: Column, end_date: Column
) -> DataFrame:
    """Zero-fill missing dates in counts grouped by ``borough`` and ``date_col``.

    ``start_date`` and ``end_date`` are aggregate expressions evaluated per borough. All boroughs
    are filled from the earliest start to the latest end. Dates outside that range are dropped.
    """
    date_ranges = counts.groupBy("borough").agg(
        start_date.alias("first"), end_date.alias("last")
    )
    global_window = Window.partitionBy()
    dates = sequence(
        F.min("first").over(global_window), F.max("last").over(global_window)
    )
    date_spine = date_ranges.select("borough", dates.alias(date_col)).withColumn(
        date_col, explode(date_col)
    )
    observed = counts.withColumnsRenamed(
        {"borough": "known_borough", date_col: "known_day"}
    )
    join_condition = col("borough").eqNullSafe(col("known_borough")) & (
        col(date_col) == col("known_day")
    )
    return (
        date_spine.join(observed, join_condition, "left")
        .drop("known_borough", "known_day")
        .fillna(0)
    )


def daily_volume_trend(requests: DataFrame) -> DataFrame:
    """Return zero-filled daily counts per borough, with 7/28-day moving averages and YTD totals."""
    date_col = "complaint_date"
    series = fill_missing_days(
        daily_counts(requests), date_col, F.min(date_col), F.max(date_col)
    )
    borough_window = Window.partitionBy("borough").orderBy(date_col)
    year_window = Window.partitionBy("borough", year(date_col)).orderBy(date_col)

    def moving_average(days: int) -> Column:
        mean = avg("complaint_count").over(borough_window.rowsBetween(1 - days, 0))
        return when(row_number().over(borough_window) >= days, mean).alias(
            f"avg_{days}d"
        )

    year_to_date = F.sum("complaint_count").over(year_window).alias("year_to_date")
    return series.select(
        date_col,
        "borough",
        "complaint_count",
        moving_average(7),
        moving_average(28),
        year_to_date,
    )


def daily_backlog(requests: DataFrame) -> DataFrame:
    """Return opened, closed and backlog counts per borough and day, up to the last creation date."""
    date_col = "backlog_date"
    opened = col("opened_count")
    closed = col("closed_count")
    valid_requests = requests.filter("closed_at IS NULL OR closed_at >= created_at")
    event_dates = array(utc_date("created_at"), utc_date("closed_at"))
    event_counts = (
        valid_requests.select(
            "borough", posexplode(event_dates).alias("is_closing", date_col)
        )
        .groupBy("borough", date_col)
        .agg(
            F.sum(1 - col("is_closing")).alias("opened_count"),
            F.sum("is_closing").alias("closed_count"),
        )
    )
    series = fill_missing_days(
        event_counts, date_col, F.min(date_col), F.max(when(opened > 0, col(date_col)))
    )
    backlog = F.sum(opened - closed).over(
        Window.partitionBy("borough").orderBy(date_col)
    )
    return series.select(date_col, "borough", opened, closed, backlog.alias("backlog"))


def daily_volume_spikes(
    requests: DataFrame,
    baseline_days: int = 28,
    z_threshold: int = 3,
    min_count: int = 5,
) -> DataFrame:
    """Find days when a type's z-score against its trailing baseline exceeds ``z_threshold``.

    Days with no requests add nothing to the baseline sums, so they need no rows. The comparison is
    squared and scaled by ``baseline_days`` to use exact integer arithmetic, so a count exactly at
    the threshold is not flagged.
    """
    epoch_day = unix_date("complaint_date")
    count = col("complaint_count").cast("decimal(14, 0)")
    counts = requests.groupBy(
        utc_date("created_at").alias("complaint_date"), "complaint_type"
    ).agg(F.count("*").alias("complaint_count"))
    baseline_window = (
        Window.partitionBy("complaint_type")
        .orderBy(epoch_day)
        .rangeBetween(-baseline_days, -1)
    )
    baseline_sums = counts.withColumns(
        {
            "total": coalesce(F.sum(count).over(baseline_window), lit(0)).cast(
                "decimal(16, 0)"
            ),
            "squares": coalesce(F.sum(count * count).over(baseline_window), lit(0)),
        }
    )
    total = col("total")
    excess = count * baseline_days - total
    scaled_variance = col("squares") * baseline_days - total * total
    first_day = requests.agg(unix_date(utc_date(F.min("created_at")))).scalar()
    is_spike = (
        (count >= min_count)
        & (excess > 0)
        & (excess * excess > scaled_variance * z_threshold**2)
    )
    return baseline_sums.filter(
        is_spike & (epoch_day >= first_day + baseline_days)
    ).select(
        *counts.columns,
        (total.cast("double") / baseline_days).alias("baseline_mean"),
        (sqrt(scaled_variance) / baseline_days).alias("baseline_sd"),
    )


def year_over_year(requests: DataFrame) -> DataFrame:
    """Return monthly volume and resolution time per type, with prior-month and prior-year metrics."""
    month_window = Window.partitionBy("complaint_type").orderBy(
        month_index(utc_date("month"))
    )

    def lag_months(column: str, months: int) -> Column:
        return F.max(column).over(month_window.rangeBetween(-months, -months))

    monthly = monthly_totals(requests).withColumn("avg_resolution_hours", mean_hours())
    comparison = monthly.select(
        "month",
        "complaint_type",
        "complaint_count",
        "avg_resolution_hours",
        coalesce(lag_months("complaint_count", 1), lit(0)).alias("prior_month_count"),
        coalesce(lag_months("complaint_count", 12), lit(0)).alias("prior_year_count"),
        lag_months("avg_resolution_hours", 12).alias("prior_year_hours"),
    )
    return comparison.withColumn(
        "year_ratio", try_divide("complaint_count", "prior_year_count")
    )


def hour_of_week_profile(requests: DataFrame) -> DataFrame:
    """Return each complaint type's count and share for all 168 hours of the week."""
    hour_of_week = (day_of_week("created_at") - 1) * 24 + hour_of_day("created_at")
    histograms = (
        requests.groupBy("complaint_type", hour_of_week.alias("slot"))
        .agg(F.count("*").alias("requests"))
        .groupBy("complaint_type")
        .agg(
            map_from_entries(collect_list(struct("slot", "requests"))).alias("by_slot"),
            F.sum("requests").alias("total"),
        )
    )
    slots = histograms.withColumn(
        "slot", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1)))
    )
    count = coalesce(try_element_at("by_slot", "slot"), lit(0))
    return slots.select(
        "complaint_type",
        (floor(col("slot") / 24) + 1).cast("int").alias("day_of_week"),
        (col("slot") % 24).alias("hour_of_day"),
        count.alias("complaint_count"),
        (count / col("total")).alias("share"),
    )


def top_complaint_types(requests: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` types per month and borough, with their share of the group's requests."""
    counts = (
        requests.filter(col("borough").isNotNull())
        .groupBy(
            utc_month_start("created_at").alias("month"), "borough", "complaint_type"
        )
        .agg(F.count("*").alias("complaint_count"))
    )
    group_window = Window.partitionBy("month", "borough")
    rank_window = group_window.orderBy(desc("complaint_count"), "complaint_type")
    ranked = counts.select(
        "month",
        "borough",
        row_number().over(rank_window).alias("type_rank"),
        "complaint_type",
        "complaint_count",
        (col("complaint_count") / F.sum("complaint_count").over(group_window)).alias(
            "share"
        ),
    )
    return ranked.filter(col("type_rank") <= top_n)
