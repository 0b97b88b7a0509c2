"""Detect requests that pass validation but are anomalous for their complaint type."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    lit,
    log2,
    struct,
    when,
    xxhash64,
)

from wardbook.functions.geo import has_valid_location, grid_cell_columns
from wardbook.functions.rules import STANDARD_RULES, ValidationRules
from wardbook.functions.text import normalise_text
from wardbook.functions.times import hour_of_day, seconds_between
from wardbook.storage.scratch import materialize

LOCATION_CELLS_PER_DEGREE = 25

# Smoothing weight: the citywide prior dominates until a complaint type has about this many requests.
PRIOR_REQUESTS = 10


def score_request_anomalies(
    requests: DataFrame,
    threshold_bits: float = 10.0,
    rules: ValidationRules = STANDARD_RULES,
) -> DataFrame:
    """Score each valid request by the surprisal of its location, hour and time to close.

    A feature's surprisal is -log2 of its value's relative frequency within the complaint type,
    centred on that type's mean. Typical requests of any type therefore score about 0, and null
    features contribute 0. ``score`` is the sum in bits: 10 is about 1,000 times rarer than typical.
    """
    grid_row, grid_col = grid_cell_columns(LOCATION_CELLS_PER_DEGREE).values()
    features = {
        "place": when(has_valid_location(), xxhash64(grid_row, grid_col)),
        "hour": hour_of_day("created_at").cast("bigint"),
        "duration": floor(log2(1 + seconds_between("created_at", "closed_at") / 60)),
    }
    featurized = requests.filter(rules.first_violation.isNull()).withColumns(features)
    surprisals = materialize(
        _compute_surprisal(featurized, list(features)), "surprises"
    )

    score_cols = {feature: f"{feature}_surprise" for feature in features}
    for feature, score_col in score_cols.items():
        lookup = surprisals.filter(col("aspect") == feature).drop("aspect")
        lookup = lookup.withColumnsRenamed({"value": feature, "surprise": score_col})
        featurized = featurized.join(lookup, ["complaint_type", feature], "left")
    score = sum(map(col, score_cols.values()))
    feature_scores = (
        struct(col(score_col).alias("bits"), lit(feature).alias("aspect"))
        for feature, score_col in score_cols.items()
    )
    return featurized.fillna(0.0, list(score_cols.values())).select(
        "unique_key",
        "complaint_type",
        *score_cols.values(),
        score.alias("score"),
        greatest(*feature_scores).aspect.alias("oddest_aspect"),
        (score >= threshold_bits).alias("is_unusual"),
    )


def _compute_surprisal(featurized: DataFrame, feature_cols: list[str]) -> DataFrame:
    """Compute the centred surprisal of each feature value per complaint type.

    Each feature has under 500 distinct values. Types differing only in case or spacing are pooled.
    """
    counts = (
        featurized.unpivot("complaint_type", feature_cols, "aspect", "value")
        .groupBy("complaint_type", "aspect", "value")
        .agg(count("value").alias("requests"))
        .filter(col("requests") > 0)
        .withColumn("form", normalise_text(col("complaint_type")))
    )

    def sum_over(value: Column, *partition_cols: str) -> Column:
        return F.sum(value).over(Window.partitionBy("aspect", *partition_cols))

    n_requests = col("requests")
    bits = col("bits")
    prior_count = PRIOR_REQUESTS * sum_over(n_requests, "value") / sum_over(n_requests)
    type_total = sum_over(n_requests, "form")
    probability = (sum_over(n_requests, "form", "value") + prior_count) / (
        type_total + PRIOR_REQUESTS
    )
    mean_bits = sum_over(n_requests * bits, "form") / type_total
    return counts.withColumn("bits", -log2(probability)).select(
        "complaint_type", "aspect", "value", (bits - mean_bits).alias("surprise")
    )
