"""Predict how long a request will take to close."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expm1,
    greatest,
    lit,
    log1p,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from wardbook.analytics.resolution import is_resolved
from wardbook.functions.text import normalise_text
from wardbook.functions.times import day_of_week, hours_between
from wardbook.models.evaluation import Predictions, held_out
from wardbook.storage.scratch import materialize

# Effects in fitting order, as (grouping columns, prior weight). The prior weight is a pseudo-count
# that shrinks the effect towards zero for small groups. "form" is the complaint type with case and
# whitespace normalised.
EFFECTS = (
    ((), 0),
    (("form",), 0.25),
    (("profile.borough",), 20),
    (("profile.weekday",), 20),
    (("profile.complaint_type",), 5),
    (("form", "profile.borough"), 100),
)


def predict_resolution_hours(requests: DataFrame) -> Predictions:
    """Predict each request's hours to close from its complaint type, borough and weekday.

    The model is additive in ln(1 + hours), with each effect fitted to the residuals of the previous
    ones. Requests are pre-aggregated per ``profile`` (feature combination), so fitting never rescans
    them and its windows hold at most types * boroughs * 7 rows. The baseline is the mean per type.
    """
    weekday = day_of_week("created_at").alias("weekday")
    observations = requests.select(
        "unique_key",
        held_out(),
        when(is_resolved(), hours_between("created_at", "closed_at")).alias(
            "actual_hours"
        ),
        struct("complaint_type", "borough", weekday).alias("profile"),
    )
    train_target = when(~col("held_out"), log1p("actual_hours"))
    test_target = when(col("held_out"), log1p("actual_hours"))
    profiles = observations.groupBy("profile").agg(
        F.count(train_target).alias("count"),
        avg(train_target).alias("mean"),
        F.count(test_target).alias("test_count"),
        avg(test_target).alias("test_mean"),
        var_pop(test_target).alias("test_variance"),
    )

    def weighted_mean(
        value: Column, group_cols: tuple[str, ...], prior_weight: float = 0
    ) -> Column:
        window = Window.partitionBy(*group_cols)
        count = col("count")
        return try_divide(
            F.sum(count * value).over(window), F.sum(count).over(window) + prior_weight
        )

    mean, fit = col("mean"), col("fit")
    baseline = coalesce(
        weighted_mean(mean, ("profile.complaint_type",)), weighted_mean(mean, ())
    )
    normalised_type = normalise_text(col("profile.complaint_type"))
    fitted = profiles.withColumns(
        {"form": normalised_type, "fit": lit(0.0), "baseline": baseline}
    )
    for group_cols, prior_weight in EFFECTS:
        fitted = fitted.withColumn(
            "fit", fit + zeroifnull(weighted_mean(mean - fit, group_cols, prior_weight))
        )
    model = materialize(fitted, "profiles")

    def rmse(prediction_col: str) -> Column:
        mse = col("test_variance") + (col("test_mean") - col(prediction_col)) ** 2
        return sqrt(try_divide(F.sum(col("test_count") * mse), F.sum("test_count")))

    predicted_hours = expm1(greatest(fit, lit(0.0))).alias("predicted_hours")
    joined = observations.join(model, "profile")
    rows = joined.select("unique_key", "held_out", "actual_hours", predicted_hours)
    scores = model.agg(F.sum("test_count"), rmse("fit"), rmse("baseline"))
    return Predictions.scored(rows, "root mean squared error of ln(1 + hours)", scores)
