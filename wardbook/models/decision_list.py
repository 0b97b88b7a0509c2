"""A decision list classifier (Yarowsky, ACL 1994) that predicts from the most reliable feature.

Training takes two aggregations and prediction takes one join, so neither the features nor the
labels have to fit on one machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    concat,
    explode,
    struct,
    when,
    xxhash64,
)

from wardbook.functions.ranking import weighted_mode
from wardbook.storage.scratch import materialize

# Inputs seen at least this often in training get their most frequent label, ignoring other features.
MIN_SUPPORT_WEIGHT = 20


def is_training_case() -> Column:
    """Check whether a case is labelled and not held out."""
    return ~col("held_out") & col("label").isNotNull()


def predict_labels(
    cases: DataFrame, input_cols: list[str], features: Column, doubt: float
) -> DataFrame:
    """Return the ``predicted`` label for each distinct input, or null if there is no training data.

    ``cases`` must have ``input_cols``, ``label``, ``weight`` and ``held_out``. ``features`` is an
    array of hashed input features. A feature's reliability is the relative frequency of its top
    label, with ``doubt`` added to the denominator as a pseudo-count to downweight rare features.
    """
    input_hash = xxhash64(*input_cols)
    training = cases.filter(is_training_case())
    feature = explode(array_distinct(concat(array(input_hash), features))).alias(
        "feature"
    )
    top_label = weighted_mode("label", "weight").alias("label")
    confidence = F.max("weight") / (F.sum("weight") + doubt)
    is_frequent_input = bool_or("is_whole") & (F.sum("weight") >= MIN_SUPPORT_WEIGHT)
    reliability = when(is_frequent_input, 1.0).otherwise(confidence)
    rules = (
        training.select(input_hash.alias("whole"), feature, "label", "weight")
        .groupBy("feature", (col("feature") == col("whole")).alias("is_whole"), "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("feature")
        .agg(top_label, reliability.alias("reliability"))
    )
    matches = cases.select(*input_cols, feature).join(
        materialize(rules, "rules"), "feature", "left"
    )
    # Add the majority class as another candidate rule. As a scalar subquery, it needs no join key.
    label_totals = training.groupBy("label").agg(F.sum("weight").alias("weight"))
    default_rule = label_totals.agg(
        struct(top_label, confidence.alias("reliability"))
    ).scalar()
    fallback = cases.select(*input_cols, default_rule.alias("default")).select(
        *input_cols, "default.*"
    )
    candidates = (
        matches.drop("feature").unionByName(fallback).fillna(0.0, ["reliability"])
    )
    return candidates.groupBy(input_cols).agg(
        weighted_mode("label", "reliability").alias("predicted")
    )
