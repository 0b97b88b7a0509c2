"""Impute and cross-check a request's complaint type and borough from its other fields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    hypot,
    lit,
    md5,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from wardbook.functions.geo import (
    ADDRESS_COLUMNS,
    has_valid_location,
    grid_cell_columns,
)
from wardbook.functions.ranking import weighted_mode
from wardbook.functions.text import split_clauses, words
from wardbook.models.decision_list import is_training_case, predict_labels
from wardbook.models.evaluation import Predictions, accuracy, held_out
from wardbook.storage.scratch import materialize

# Grid resolutions, with cell sizes from about 4 km down to about 140 m.
BOROUGH_CELLS_PER_DEGREE = (25, 50, 100, 200, 800)


def classify_complaint_type(requests: DataFrame) -> Predictions:
    """Predict the complaint type from each non-empty descriptor's full text, clauses and words.

    The baseline matches exact descriptors only and predicts the most frequent type for unseen ones.
    """
    with_descriptor = requests.filter(col("descriptor") != "")
    label = when(col("complaint_type") != "", col("complaint_type")).alias("label")
    cases = with_descriptor.groupBy("descriptor", label, held_out()).agg(
        count("*").alias("weight")
    )
    # Use a hash as the key to avoid shuffling the full text once per word.
    text_id = unhex(md5("descriptor"))
    cases = materialize(cases.withColumn("text_id", text_id), "cases")

    text = col("descriptor")
    features = concat(
        transform(split_clauses(text), lambda clause: xxhash64(lit("clause"), clause)),
        transform(words(text), lambda word: xxhash64(lit("word"), word)),
    )
    predictions = materialize(
        predict_labels(cases, ["text_id"], features, doubt=0.5), "guesses"
    )

    training = cases.filter(is_training_case())
    label_by_text = training.groupBy("text_id").agg(
        weighted_mode("label", "weight").alias("by_text")
    )
    label_totals = training.groupBy("label").agg(F.sum("weight").alias("weight"))
    baseline = coalesce(
        "by_text", label_totals.agg(weighted_mode("label", "weight")).scalar()
    )
    eval_cases = cases.join(predictions, "text_id").join(
        label_by_text, "text_id", "left"
    )

    rows = with_descriptor.join(predictions, text_id == col("text_id")).select(
        "unique_key",
        held_out(),
        "complaint_type",
        col("predicted").alias("predicted_type"),
    )
    return Predictions.scored(
        rows, "accuracy", accuracy(eval_cases.withColumn("baseline", baseline))
    )


def impute_borough(requests: DataFrame) -> Predictions:
    """Predict the borough from the coordinates of each request with a valid location.

    The baseline is the borough with the nearest centroid. The model overrides it in grid cells,
    at any resolution, where the training data reliably indicates a different borough.
    """
    with_location = requests.filter(has_valid_location())
    cases = with_location.groupBy(
        *ADDRESS_COLUMNS, col("borough").alias("label"), held_out()
    )
    cases = cases.agg(count("*").alias("weight"))

    training = with_location.filter(~held_out() & col("borough").isNotNull())
    centroids = training.groupBy("borough").agg(
        *(avg(name).alias(name) for name in ADDRESS_COLUMNS)
    )
    centroid_array = centroids.agg(
        collect_list(struct("borough", *ADDRESS_COLUMNS))
    ).scalar()

    def distance_to(centroid):
        deltas = (centroid[name] - col(name) for name in ADDRESS_COLUMNS)
        return struct(hypot(*deltas), centroid.borough.alias("borough"))

    nearest = array_min(transform("centres", distance_to)).borough
    cases = (
        cases.withColumn("centres", centroid_array)
        .withColumn("baseline", nearest)
        .drop("centres")
    )
    cases = materialize(cases, "cases")

    cell_features = (
        xxhash64("baseline", lit(resolution), *grid_cell_columns(resolution).values())
        for resolution in BOROUGH_CELLS_PER_DEGREE
    )
    features = array(xxhash64("baseline"), *cell_features)
    predictions = materialize(
        predict_labels(cases, list(ADDRESS_COLUMNS), features, doubt=1.0), "guesses"
    )
    rows = with_location.join(predictions, list(ADDRESS_COLUMNS)).select(
        "unique_key", held_out(), "borough", col("predicted").alias("predicted_borough")
    )
    return Predictions.scored(
        rows, "accuracy", accuracy(cases.join(predictions, list(ADDRESS_COLUMNS)))
    )
