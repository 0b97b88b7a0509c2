"""A random forest trained with Spark aggregations and evaluated as a single SQL expression.

Features are small non-negative integers, so all candidate splits of all active nodes are scored
from one histogram. The trees are trained together, level by level, and only the selected splits
are collected to the driver.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    dense_rank,
    expr,
    lit,
    pmod,
    posexplode,
    row_number,
    xxhash64,
)


@dataclass
class DecisionTree:
    """A binary decision tree rooted at node 1.

    Rows at or below a node's threshold go to ``2 * node``, and the rest to ``2 * node + 1``.
    """

    splits: dict[int, tuple[str, int]] = field(default_factory=dict)
    shares: dict[int, float] = field(default_factory=dict)

    def sql(self, leaf_to_sql: Callable[[int], str], node: int = 1) -> str:
        """Build a SQL expression that routes a row to its leaf, rendered by ``leaf_to_sql``."""
        if node not in self.splits:
            return leaf_to_sql(node)
        feature, threshold = self.splits[node]
        left_sql = self.sql(leaf_to_sql, 2 * node)
        right_sql = self.sql(leaf_to_sql, 2 * node + 1)
        return f"if(`{feature}` <= {threshold}, {left_sql}, {right_sql})"

    def vote(self) -> Column:
        """Return the fraction of positive training examples in each row's leaf."""
        return expr(self.sql(lambda node: f"{self.shares[node]!r}D"))


@dataclass
class RandomForest:
    """An ensemble of trees trained on different bootstrap samples and feature subsets."""

    trees: list[DecisionTree]

    def probability(self) -> Column:
        """Return the mean prediction across trees. The input must have the feature columns."""
        votes = array(*(tree.vote() for tree in self.trees))
        return aggregate(votes, lit(0.0), lambda acc, vote: acc + vote) / len(
            self.trees
        )


def train_forest(
    train_df: DataFrame, features: Sequence[str], n_trees: int = 24, depth: int = 8
) -> RandomForest:
    """Train on materialised rows with the features, a boolean ``label`` and a random ``draw``.

    Bootstrap samples and per-node feature subsets are derived from hashes, so training is
    deterministic and retried tasks produce the same counts. With no training rows, every tree
    predicts 0.5.
    """
    positive_rate = train_df.agg(avg(col("label").cast("double"))).first()[0]
    trees = [
        DecisionTree(shares={1: 0.5 if positive_rate is None else positive_rate})
        for _ in range(n_trees)
    ]
    for level in range(depth):
        node_ids = array(*(expr(tree.sql(str)) for tree in trees))
        routed_df = train_df.select("*", posexplode(node_ids).alias("tree", "node"))
        splits = _find_best_splits(routed_df.filter(col("node") >= 2**level), features)
        if not splits:
            break
        for split in splits:
            tree = trees[split.tree]
            tree.splits[split.node] = features[split.feature], split.value
            tree.shares |= {
                2 * split.node: split.low_share,
                2 * split.node + 1: split.high_share,
            }
    return RandomForest(trees)


def _bootstrap_weight() -> Column:
    """Return a row's count in a tree's bootstrap sample, drawn from Poisson(1)."""
    uniform = pmod(xxhash64("draw", "tree"), lit(2**30)) / 2**30
    poisson_cdf = accumulate(math.exp(-1) / math.factorial(k) for k in range(8))
    return sum((uniform >= threshold).cast("int") for threshold in poisson_cdf)


def _find_best_splits(routed_df: DataFrame, features: Sequence[str]) -> list[Row]:
    """Find each impure node's minimum-Gini split over a random subset of splittable features."""
    bootstrap_df = routed_df.withColumn("times", _bootstrap_weight()).filter(
        col("times") > 0
    )
    feature_values = bootstrap_df.select(
        "tree",
        "node",
        "times",
        "label",
        posexplode(array(*features)).alias("feature", "value"),
    )
    histogram = feature_values.groupBy("tree", "node", "feature", "value").agg(
        F.sum("times").alias("rows"),
        F.sum(col("times") * col("label").cast("int")).alias("positives"),
    )
    node_window = Window.partitionBy("tree", "node")
    feature_window = Window.partitionBy("tree", "node", "feature")
    split_counts = histogram.repartition("tree", "node").withColumns(
        {
            f"{side}_{name}": F.sum(name).over(
                feature_window.orderBy("value").rowsBetween(*frame)
            )
            for side, frame in (
                ("low", (Window.unboundedPreceding, 0)),
                ("high", (1, Window.unboundedFollowing)),
            )
            for name in ("rows", "positives")
        }
    )
    split_rates = split_counts.filter(col("high_rows") > 0).withColumns(
        {
            f"{side}_share": expr(f"{side}_positives / {side}_rows")
            for side in ("low", "high")
        }
    )
    p_left = col("low_share")
    p_right = col("high_share")
    feature_rank = dense_rank().over(
        node_window.orderBy(xxhash64("tree", "node", "feature"))
    )
    impure_df = split_rates.filter(
        (p_left + p_right > 0) & (p_left + p_right < 2)
    ).withColumn("lot", feature_rank)
    candidates = impure_df.filter(col("lot") <= math.ceil(math.sqrt(len(features))))
    impurity = col("low_rows") * p_left * (1 - p_left) + col("high_rows") * p_right * (
        1 - p_right
    )
    rank = row_number().over(node_window.orderBy(impurity, "feature", "value"))
    best_splits = candidates.withColumn("rank", rank).filter(col("rank") == 1)
    return best_splits.select(
        "tree", "node", "feature", "value", "low_share", "high_share"
    ).collect()
