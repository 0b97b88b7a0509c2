"""Geospatial reports on request locations.

The city's bounding box contains fewer than 30,000 grid cells. This bounds the size of every
per-type window over cells and every broadcast with one row per cell.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    struct,
)
from pyspark.sql.types import IntegerType

from wardbook.functions.geo import (
    ADDRESS_COLUMNS,
    CELL_COLUMNS,
    has_valid_location,
    grid_cell_columns,
)
from wardbook.functions.ranking import weighted_mode
from wardbook.operators.components import connected_components
from wardbook.schemas import BIGINT, DOUBLE, build_schema
from wardbook.session import from_records
from wardbook.storage.scratch import materialize

# Length of a degree of longitude relative to a degree of latitude, at the city's latitude.
LONGITUDE_SCALE = 0.76
ZONE_SEED_CELLS_PER_DEGREE = 50
ZONE_SCHEMA = build_schema(
    zone_no=IntegerType(), latitude=DOUBLE, longitude=DOUBLE, request_count=BIGINT
)


def _with_grid_cells(requests: DataFrame) -> DataFrame:
    return requests.filter(has_valid_location()).withColumns(grid_cell_columns())


def location_heatmap(requests: DataFrame) -> DataFrame:
    """Return each grid cell's request, open request and distinct address counts, and top type."""
    gridded_df = _with_grid_cells(requests)
    cell_stats = (
        gridded_df.groupBy(*CELL_COLUMNS, "complaint_type")
        .agg(count("*").alias("requests"), count("closed_at").alias("closed"))
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.sum("requests").alias("complaint_count"),
            F.sum(col("requests") - col("closed")).alias("open_count"),
            weighted_mode("complaint_type", "requests").alias("top_type"),
            F.max("requests").alias("top_type_count"),
        )
    )
    address_counts = gridded_df.groupBy(*CELL_COLUMNS).agg(
        count_distinct(*ADDRESS_COLUMNS).alias("address_count")
    )
    return cell_stats.join(address_counts, list(CELL_COLUMNS)).select(
        *CELL_COLUMNS,
        "complaint_count",
        "open_count",
        "address_count",
        "top_type",
        "top_type_count",
    )


def borough_location_audit(requests: DataFrame) -> DataFrame:
    """Find requests whose borough differs from the majority borough of their grid cell."""
    known_borough_df = _with_grid_cells(requests).filter(col("borough").isNotNull())
    majority_boroughs = (
        known_borough_df.groupBy(*CELL_COLUMNS, "borough")
        .agg(count("*").alias("requests"))
        .groupBy(*CELL_COLUMNS)
        .agg(
            weighted_mode("borough", "requests").alias("majority_borough"),
            F.sum("requests").alias("cell_requests"),
            F.max("requests").alias("majority"),
        )
        .filter(col("majority") * 2 > col("cell_requests"))
    )
    majority_share = (col("majority") / col("cell_requests")).alias("majority_share")
    return (
        known_borough_df.join(broadcast(majority_boroughs), list(CELL_COLUMNS))
        .filter(col("borough") != col("majority_borough"))
        .select(
            "unique_key", "borough", "majority_borough", "cell_requests", majority_share
        )
    )


def hotspot_regions(requests: DataFrame, multiplier: int = 2) -> DataFrame:
    """Cluster each type's adjacent grid cells with at least ``multiplier`` times its mean count."""
    type_window = Window.partitionBy("complaint_type")
    cells = _with_grid_cells(requests).groupBy("complaint_type", *CELL_COLUMNS)
    cells = cells.agg(count("*").alias("requests"), F.min("unique_key").alias("node"))
    scaled_count = col("requests") * count("*").over(type_window)
    is_hot = scaled_count >= multiplier * F.sum("requests").over(type_window)
    hot_cells = materialize(
        cells.withColumn("is_hot", is_hot).filter("is_hot"), "hot_cells"
    )

    # Four of the eight neighbour offsets cover every adjacent pair exactly once.
    offsets = explode(lit([[0, 1], [1, -1], [1, 0], [1, 1]]))
    neighbours = hot_cells.withColumn("step", offsets).select(
        "complaint_type",
        *(
            (col(name) + col("step")[axis]).alias(name)
            for axis, name in enumerate(CELL_COLUMNS)
        ),
        col("node").alias("a"),
    )
    edges = neighbours.join(
        hot_cells.withColumnRenamed("node", "b"), ["complaint_type", *CELL_COLUMNS]
    )
    labelled_cells = hot_cells.join(connected_components(edges), "node", "left")
    regions = labelled_cells.groupBy("complaint_type", coalesce("component", "node"))
    return regions.agg(
        F.min(struct(*CELL_COLUMNS)).alias("least_cell"),
        count("*").alias("cell_count"),
        F.sum("requests").alias("complaint_count"),
        F.max("requests").alias("peak_count"),
    ).select(
        "complaint_type", "least_cell.*", "cell_count", "complaint_count", "peak_count"
    )


def service_zones(
    requests: DataFrame, zone_count: int = 20, iterations: int = 10
) -> DataFrame:
    """Compute zone centroids with Lloyd's k-means, seeded from the busiest cells of a coarse grid.

    Iterations run over distinct addresses weighted by request count and collect only the centroids.
    """
    address_weights = (
        requests.filter(has_valid_location())
        .groupBy(*ADDRESS_COLUMNS)
        .agg(count("*").alias("weight"))
    )
    addresses = materialize(address_weights, "addresses")
    centroid_aggs = [
        *(
            (F.sum(col(name) * col("weight")) / F.sum("weight")).alias(name)
            for name in ADDRESS_COLUMNS
        ),
        F.sum("weight").alias("request_count"),
    ]
    cells = (
        addresses.withColumns(grid_cell_columns(ZONE_SEED_CELLS_PER_DEGREE))
        .groupBy(*CELL_COLUMNS)
        .agg(*centroid_aggs)
    )
    seeds = (
        cells.orderBy(desc("request_count"), *CELL_COLUMNS)
        .drop(*CELL_COLUMNS)
        .take(zone_count)
    )
    zones = [
        {"zone_no": zone_no, **seed.asDict()} for zone_no, seed in enumerate(seeds, 1)
    ]

    for _ in range(iterations if zones else 0):
        distances_df = addresses.withColumn("gaps", _squared_distances(zones))
        nearest_zone = array_position("gaps", array_min("gaps")).alias("zone_no")
        centroids = distances_df.groupBy(nearest_zone).agg(*centroid_aggs).collect()
        updated_zones = {row.zone_no: row.asDict() for row in centroids}
        zones = [
            updated_zones.get(zone["zone_no"], {**zone, "request_count": 0})
            for zone in zones
        ]
    return from_records(requests.sparkSession, zones, ZONE_SCHEMA)


def _squared_distances(zones: list[dict]) -> Column:
    """Return an array of squared distances from an address to each centroid, in zone order."""
    distance_exprs = (
        f"pow(latitude - {zone['latitude']!r}D, 2)"
        f" + pow({LONGITUDE_SCALE}D * (longitude - {zone['longitude']!r}D), 2)"
        for zone in zones
    )
    return expr(f"array({', '.join(distance_exprs)})")
