"""Connected components of a graph of any size and diameter."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from wardbook.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the bigint edges ``(a, b)`` with its ``component``'s representative.

    Uses randomised contraction (Boegeholz, Brand and Todor, ICDE 2020), repeated until no edges
    remain: every node merges into its *leader*, the lowest-hash node it is known to be connected
    to. Each iteration removes a constant fraction of the nodes, so even a long chain needs only
    O(log n) iterations, and no component has to be collected into a single task.
    """
    edges = materialize(edges.select("a", "b"), "edges")
    contractions = []
    while not contractions or not edges.isEmpty():
        leaders = materialize(_choose_leaders(edges, seed=len(contractions)), "leaders")
        edges = materialize(_contract_edges(edges, leaders), "edges")
        contractions.append(leaders)

    labels = contractions.pop().withColumnRenamed("leader", "component")
    for leaders in reversed(contractions):
        joined = leaders.join(
            labels.withColumnRenamed("node", "leader"), "leader", "left"
        )
        component = coalesce("component", "leader").alias("component")
        labels = materialize(joined.select("node", component), "labels")
    return labels


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's lowest-hash leader from the candidates found within each Arrow batch."""

    # Nested functions are serialized by value, so executors do not need the package installed.
    def find_local_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranks = np.concatenate([batch["rank_a"], batch["rank_b"]])
            ranks, first_indices, inverse_indices = np.unique(
                ranks, return_index=True, return_inverse=True
            )
            nodes = np.concatenate([batch["a"], batch["b"]])[first_indices]
            (a, b), parent = np.split(inverse_indices, 2), np.arange(len(nodes))
            while (parent[a] != parent[b]).any():
                np.minimum.at(
                    parent,
                    np.maximum(parent[a], parent[b]),
                    np.minimum(parent[a], parent[b]),
                )
                while (parent[parent] != parent).any():
                    parent = parent[parent]
            yield pa.record_batch(
                {"node": nodes, "leader": nodes[parent], "rank": ranks[parent]}
            )

    # For a given seed this hash is a permutation of the bigints, so each node has a unique rank.
    ranks = {
        f"rank_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in ("a", "b")
    }
    candidates = edges.withColumns(ranks).mapInArrow(
        find_local_leaders, "node bigint, leader bigint, rank bigint"
    )
    return candidates.groupBy("node").agg(min_by("leader", "rank").alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        joined = edges.join(leaders.withColumnRenamed("node", endpoint), endpoint)
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    without_self_loops = edges.filter(col("a") != col("b"))
    sorted_endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return without_self_loops.select(*sorted_endpoints).distinct()
