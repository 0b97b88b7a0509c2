"""Forecast daily complaint volume per borough."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_sub,
    datediff,
    floor,
    greatest,
    least,
    lit,
    percentile,
    try_divide,
    weekday,
    when,
)

from wardbook.analytics.summaries import daily_counts
from wardbook.analytics.volume import fill_missing_days
from wardbook.functions.times import utc_date
from wardbook.models.evaluation import Predictions
from wardbook.storage.scratch import materialize

LEVEL_HALF_LIFE_WEEKS = 4
PATTERN_HALF_LIFE_WEEKS = 17

# A small weight on the last week costs almost no accuracy and helps most after a level shift.
LAST_WEEK_WEIGHT = 0.25

# Cap daily counts at this multiple of a busy day's count, since outliers such as storms do not
# predict the following weeks.
SPIKE_LIMIT = 1.5


def forecast_daily_volume(requests: DataFrame, horizon_days: int = 28) -> Predictions:
    """Forecast the table's last ``horizon_days`` complete days from the preceding history.

    The model multiplies the borough's level by the citywide weekly seasonality, both exponentially
    weighted, and blends the result with a seasonal naive baseline (the last training week). The
    table's last day may be incomplete and is ignored. Windows hold one row per borough and day.
    """
    date_col = "complaint_date"
    count = col("actual_count")
    age = col("age")
    last_test_day = requests.agg(date_sub(utc_date(F.max("created_at")), 1)).scalar()
    last_training_day = date_sub(last_test_day, horizon_days)
    counts = daily_counts(requests).withColumnRenamed("complaint_count", "actual_count")
    series = fill_missing_days(
        counts, date_col, least(F.min(date_col), last_training_day), last_test_day
    )
    series = series.withColumns(
        {"age": datediff(last_training_day, date_col), "weekday": weekday(date_col)}
    )

    def borough_percentile(quantile: float, day_filter: Column) -> Column:
        return percentile(when(day_filter, count), quantile).over(
            Window.partitionBy("borough")
        )

    busy_day_count = greatest(
        borough_percentile(0.9, age >= 0),
        borough_percentile(0.5, age.between(0, 13)),
        lit(1),
    )
    series = series.withColumn("usual", least(count, SPIKE_LIMIT * busy_day_count))

    def exp_weighted_mean(half_life_weeks: int, *partition_cols: str) -> Column:
        weight = when(age >= 0, F.pow(0.5, floor(age / 7) / half_life_weeks))
        window = Window.partitionBy(*partition_cols)
        return try_divide(
            F.sum(weight * col("usual")).over(window), F.sum(weight).over(window)
        )

    level = exp_weighted_mean(LEVEL_HALF_LIFE_WEEKS, "borough")
    seasonality = try_divide(
        exp_weighted_mean(PATTERN_HALF_LIFE_WEEKS, "weekday"),
        exp_weighted_mean(PATTERN_HALF_LIFE_WEEKS),
    )
    smoothed = level * coalesce(seasonality, lit(1.0))
    last_week_count = when(age.between(0, 6), count).otherwise(0)
    baseline = F.max(last_week_count).over(Window.partitionBy("borough", "weekday"))
    prediction_cols = {
        "forecast_count": (1 - LAST_WEEK_WEIGHT) * smoothed
        + LAST_WEEK_WEIGHT * baseline,
        "baseline": baseline,
    }
    forecasts = materialize(
        series.withColumns(prediction_cols).filter(age < 0), "forecasts"
    )
    errors = (
        avg(F.abs(col(prediction_col) - count)) for prediction_col in prediction_cols
    )
    rows = forecasts.select("borough", date_col, "actual_count", "forecast_count")
    return Predictions.scored(
        rows, "mean absolute error", forecasts.agg(F.count("*"), *errors)
    )
