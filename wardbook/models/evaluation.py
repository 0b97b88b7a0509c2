"""Shared train/test split and evaluation metrics for the models."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

log = logging.getLogger(__name__)

HOLD_OUT_EVERY = 5


def held_out() -> Column:
    """Return a boolean column that marks the requests in the held-out test set."""
    return (col("unique_key") % HOLD_OUT_EVERY == 0).alias("held_out")


@dataclass(frozen=True)
class Predictions:
    """Model predictions, with test set scores for the model and a simple baseline."""

    rows: DataFrame
    measure: str
    test_cases: int
    model_score: float | None
    baseline_score: float | None

    @classmethod
    def scored(cls, rows: DataFrame, metric: str, scores: DataFrame) -> "Predictions":
        """Collect and log ``scores``: one row of test case count, model score and baseline score."""
        test_count, model_score, baseline_score = scores.first()
        log.info(
            "%s on %d test cases: model %s, baseline %s",
            metric,
            test_count or 0,
            model_score,
            baseline_score,
        )
        return cls(rows, metric, test_count or 0, model_score, baseline_score)


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return the test set's total weight and weighted accuracy of ``predicted`` and ``baseline``."""
    weight = col("weight")
    accuracies = (
        F.sum(when(col(prediction_col) == col("label"), weight).otherwise(0))
        / F.sum(weight)
        for prediction_col in ("predicted", "baseline")
    )
    return predictions.filter(col("held_out") & col("label").isNotNull()).agg(
        F.sum(weight), *accuracies
    )
