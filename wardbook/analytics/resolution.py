"""Reports on resolution time and the age of open requests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exists,
    floor,
    greatest,
    percentile_approx,
    product,
    struct,
    when,
)

from wardbook.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    floor_div,
    hours_between,
    micros_between,
    utc_month_start,
    whole_days_between,
)

PERCENTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}

# Age buckets in whole days; both bounds are inclusive.
AGE_BUCKETS = {
    "days_0_6": (0, 6),
    "days_7_29": (7, 29),
    "days_30_89": (30, 89),
    "days_90_plus": (90, 2**31 - 1),
}


def is_resolved() -> Column:
    """Return whether a request was closed at or after its creation time."""
    return col("closed_at") >= col("created_at")


def resolution_percentiles(requests: DataFrame) -> DataFrame:
    """Compute exact, interpolated percentiles of resolution hours per complaint type and borough.

    Spark's exact percentile holds a group's values in one task's memory. To avoid that, an hourly
    histogram finds the few buckets that contain a target rank, and only their durations are sorted.
    """
    quantiles = {**PERCENTILES, "max_hours": 1.0}
    duration_micros = micros_between("created_at", "closed_at").alias("micros")
    durations = (
        requests.filter(is_resolved())
        .groupBy(struct("complaint_type", "borough").alias("group"), duration_micros)
        .agg(count("*").alias("ties"))
        .withColumn("hour", floor_div(col("micros"), MICROS_PER_HOUR))
    )

    group_window = Window.partitionBy("group")
    histogram = durations.groupBy("group", "hour").agg(F.sum("ties").alias("in_hour"))
    histogram = histogram.withColumns(
        {
            "closed_count": F.sum("in_hour").over(group_window),
            "before_hour": F.sum("in_hour").over(group_window.orderBy("hour"))
            - col("in_hour"),
        }
    )
    ranks = {
        name: quantile * (col("closed_count") - 1)
        for name, quantile in quantiles.items()
    }
    low = col("before_hour") - 1
    high = col("before_hour") + col("in_hour")
    target_buckets = histogram.filter(
        exists(array(*ranks.values()), lambda r: (r > low) & (r < high))
    )

    bucket_window = Window.partitionBy("group", "hour").orderBy("micros")
    cumulative_count = col("before_hour") + F.sum("ties").over(bucket_window)
    ranked_df = durations.join(target_buckets, ["group", "hour"]).withColumn(
        "through", cumulative_count
    )

    def get_hours_at_rank(rank: Column) -> Column:
        micros_at_rank = F.min(when(col("through") > rank, col("micros")))
        return micros_at_rank / MICROS_PER_SECOND / SECONDS_PER_HOUR

    def interpolate_hours(rank: Column) -> Column:
        lower = get_hours_at_rank(floor(rank))
        upper = get_hours_at_rank(ceil(rank))
        return lower + (upper - lower) * (rank - floor(rank))

    return (
        ranked_df.groupBy("group", "closed_count")
        .agg(*(interpolate_hours(rank).alias(name) for name, rank in ranks.items()))
        .select("group.*", "closed_count", *quantiles)
    )


def approx_resolution_quantiles(requests: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate percentiles of resolution hours per month and complaint type.

    The relative rank error is at most ``1 / accuracy``.
    """
    resolution_hours = hours_between("created_at", "closed_at")
    quantiles_df = (
        requests.filter(is_resolved())
        .groupBy(utc_month_start("created_at").alias("month"), "complaint_type")
        .agg(
            count("*").alias("closed_count"),
            percentile_approx(
                resolution_hours, list(PERCENTILES.values()), accuracy
            ).alias("estimates"),
        )
    )
    estimates = {
        name: col("estimates")[index] for index, name in enumerate(PERCENTILES)
    }
    return quantiles_df.withColumns(estimates).drop("estimates")


def resolution_survival(requests: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of requests still open, by type and age in days.

    Open requests are right-censored at the latest timestamp in the table rather than dropped.
    """
    as_of = requests.agg(F.max(greatest("created_at", "closed_at"))).scalar()
    is_open = col("closed_at").isNull()
    age_counts = (
        requests.filter(is_open | is_resolved())
        .withColumn("until", coalesce("closed_at", as_of))
        .groupBy(
            "complaint_type",
            whole_days_between("created_at", "until").alias("age_days"),
        )
        .agg(count("*").alias("leaving"), count("closed_at").alias("closed_count"))
    )
    type_window = Window.partitionBy("complaint_type")
    at_risk = F.sum("leaving").over(type_window.orderBy(desc("age_days")))
    closure_counts = age_counts.withColumn("at_risk", at_risk).filter(
        col("closed_count") > 0
    )
    conditional_survival = 1 - col("closed_count") / col("at_risk")
    open_share = (
        product(conditional_survival)
        .over(type_window.orderBy("age_days"))
        .alias("still_open_share")
    )
    return closure_counts.select(
        "complaint_type", "age_days", "at_risk", "closed_count", open_share
    )


def open_request_aging(requests: DataFrame) -> DataFrame:
    """Count open requests by age bucket and find the oldest, per borough and complaint type.

    Ages are measured as of the latest creation time in the table.
    """
    as_of = requests.agg(F.max("created_at")).scalar()
    open_requests = requests.filter(col("closed_at").isNull()).withColumn("now", as_of)
    request_ages = open_requests.withColumn(
        "age", whole_days_between("created_at", "now")
    )
    return request_ages.groupBy("borough", "complaint_type").agg(
        count("*").alias("open_count"),
        *(
            count_if(col("age").between(*bounds)).alias(bucket)
            for bucket, bounds in AGE_BUCKETS.items()
        ),
        F.min(struct("created_at", "unique_key")).unique_key.alias("oldest_key"),
        F.max("age").alias("oldest_age_days"),
    )
