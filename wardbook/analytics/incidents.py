"""Group requests into incidents, as several callers often report one event under different keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_micros

from wardbook.operators.components import connected_components
from wardbook.operators.proximity import (
    PATCH,
    ProximityThresholds,
    to_points,
    find_earlier_matches,
    build_patch_edges,
    aggregate_point_groups,
)
from wardbook.storage.scratch import materialize

INCIDENT_PROXIMITY = ProximityThresholds(metres=100.0, seconds=3600)


def nearby_duplicates(
    requests: DataFrame, thresholds: ProximityThresholds = INCIDENT_PROXIMITY
) -> DataFrame:
    """Return the match count and earliest match for requests near earlier ones of the same type."""
    return find_earlier_matches(to_points(requests, thresholds), thresholds)


def incident_clusters(
    requests: DataFrame, thresholds: ProximityThresholds = INCIDENT_PROXIMITY
) -> DataFrame:
    """Assign each request with a valid location to an incident, using connected components.

    Requests in the same patch (grid cell and time bucket) are all within the proximity thresholds,
    so the graph has one node per patch rather than one per request.
    """
    points = to_points(requests, thresholds)
    patches = materialize(
        aggregate_point_groups(points, PATCH, "unique_key"), "patches"
    )
    edges = build_patch_edges(points, patches, thresholds)
    # Most incidents have a single request and need no row on the right side of the final join.
    nodes = patches.select(
        *PATCH, "stack.size", "stack.start", col("stack.first").alias("node")
    )
    labelled_nodes = nodes.join(connected_components(edges), "node", "left")
    clustered_nodes = labelled_nodes.filter(
        col("component").isNotNull() | (col("size") > 1)
    )
    clustered_nodes = materialize(
        clustered_nodes.withColumn("component", coalesce("component", "node")), "shared"
    )
    incidents = clustered_nodes.groupBy("component").agg(
        F.min("node").alias("key"),
        F.sum("size").alias("requests"),
        F.min("start").alias("began"),
    )
    # One very large incident can skew this join. Spark can only split it if neither side aggregates.
    membership = clustered_nodes.join(materialize(incidents, "incidents"), "component")
    return points.join(membership, PATCH, "left").select(
        "unique_key",
        coalesce("key", "unique_key").alias("incident_key"),
        coalesce("requests", lit(1)).alias("incident_size"),
        timestamp_micros(coalesce("began", "micros")).alias("incident_start"),
    )
