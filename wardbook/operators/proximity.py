"""Find requests of the same type that are close in space and time, without an all-pairs join.

Time is bucketed into *periods* the length of the time threshold, so a match lies in a request's
own period or the previous one. Space is divided into grid cells (*patches*) whose diagonal is just
under the distance threshold, so all points in a patch are in range of each other and a match lies
at most two patches away.

Requests with the same type, period and location form a *point group*, whose size, time range and
bounding box are stored in the ``stack`` column. Requests are compared with groups rather than with
each other, so a burst of requests from one location takes linear rather than quadratic work.
Groups only partly within the distance threshold are searched with a tree (see ``range_count``).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from wardbook.functions.geo import (
    CITY_BOUNDS,
    EARTH_RADIUS_METRES,
    has_valid_location,
    haversine_metres,
)
from wardbook.functions.times import MICROS_PER_SECOND, floor_div
from wardbook.operators.ordering import with_row_index, with_running_total
from wardbook.operators.range_count import count_matches_in_tile
from wardbook.storage.scratch import materialize

# The period comes first because Spark sorts fastest on a high-cardinality numeric leading key.
PATCH = ["period", "patch_row", "patch_col", "complaint_type"]
_SITE = [*PATCH, "latitude", "longitude"]
_REACH = ["latitude", "longitude", "stack_patch", "stack", "is_covered"]


class _Axis(NamedTuple):
    """A point group's backward and forward match range along an axis, and the join block size."""

    back: int
    ahead: int
    block: int


_AXES = {
    "period": _Axis(0, 1, 4),
    "patch_row": _Axis(2, 2, 12),
    "patch_col": _Axis(2, 2, 12),
}

# Bounding box checks use a planar approximation; this relative tolerance covers the error.
_SLACK = 0.001

# Approximate cap on a group's points per tile. The probe (query point) limit per tile equals its
# point count, subject to the minimum below.
POINTS_PER_TILE = 250_000
LEAST_PROBES_PER_TILE = 2000


@dataclass(frozen=True)
class ProximityThresholds:
    """Maximum distance and time between two matching requests, inclusive."""

    metres: float = 100.0
    seconds: int = 3600

    @property
    def micros(self) -> int:
        return self.seconds * MICROS_PER_SECOND


def to_points(requests: DataFrame, thresholds: ProximityThresholds) -> DataFrame:
    """Return requests with a valid location, adding ``PATCH`` and creation time as ``micros``."""
    patch_height = math.degrees(thresholds.metres * 2 / 3 / EARTH_RADIUS_METRES)
    patch_width = patch_height / math.cos(math.radians(CITY_BOUNDS.south))
    micros = unix_micros("created_at")
    return requests.filter(has_valid_location()).select(
        "unique_key",
        "complaint_type",
        "latitude",
        "longitude",
        micros.alias("micros"),
        floor_div(micros, thresholds.micros).alias("period"),
        floor(col("latitude") / patch_height).alias("patch_row"),
        floor(col("longitude") / patch_width).alias("patch_col"),
    )


def aggregate_point_groups(
    points: DataFrame, place: list[str], label: str
) -> DataFrame:
    """Aggregate by ``place`` into ``stack``, with min and max ``label`` as ``first`` and ``last``."""
    group_stats = struct(
        count("*").alias("size"),
        F.min(label).alias("first"),
        F.max(label).alias("last"),
        F.min("micros").alias("start"),
        F.max("micros").alias("end"),
        F.min("latitude").alias("south"),
        F.max("latitude").alias("north"),
        F.min("longitude").alias("west"),
        F.max("longitude").alias("east"),
    )
    return points.groupBy(place).agg(group_stats.alias("stack"))


def build_patch_edges(
    points: DataFrame, patches: DataFrame, thresholds: ProximityThresholds
) -> DataFrame:
    """Build edges ``(a, b)`` between the first labels of patches that contain matching requests.

    A patch has at most 49 neighbours. Two patches are linked if any site (distinct location) in one
    has the other's entire bounding box in range. Otherwise, sites with part of the box in range are
    checked against the neighbour's individual points.
    """
    own_group = col("own")
    other_group = col("stack")
    in_time_range = own_group.start - other_group.end <= thresholds.micros
    is_canonical_pair = (col("stack_patch.period") < col("period")) | (
        other_group.first < own_group.first
    )
    neighbours = _join_nearby_patches(
        patches.withColumnRenamed("stack", "own"), patches
    )
    neighbours = neighbours.filter(is_canonical_pair & in_time_range)
    neighbours = neighbours.withColumns(
        {"a": own_group.first, "b": other_group.first}
    ).drop("own")

    sites = aggregate_point_groups(points, _SITE, "unique_key")
    site_neighbours = neighbours.join(sites.withColumnRenamed("stack", "own"), PATCH)
    candidates = _filter_in_range(
        site_neighbours.filter(in_time_range), thresholds
    ).select(
        "a",
        "b",
        monotonically_increasing_id().alias("probe"),
        own_group.start.alias("micros"),
        (other_group.end + 1).alias("number"),
        *_REACH,
    )
    candidates = materialize(candidates, "reaching")
    confirmed_edges = candidates.filter("is_covered").select("a", "b").distinct()
    probes = candidates.filter(~col("is_covered")).join(
        confirmed_edges, ["a", "b"], "left_anti"
    )
    matches = _count_matches_in_groups(
        probes, points.withColumn("number", col("micros")), thresholds
    )
    return confirmed_edges.union(
        candidates.join(matches, "probe", "left_semi").select("a", "b").distinct()
    )


def find_earlier_matches(
    points: DataFrame, thresholds: ProximityThresholds
) -> DataFrame:
    """Return the match count and the earliest match's key for each point with earlier matches.

    Points are indexed by time and key, so the earliest match is a plain minimum, which Spark
    aggregates without sorting. A group entirely within a point's time range contributes its size.
    A partially overlapping group is counted by ranking the range bounds among its members.
    """
    points = with_row_index(points, ["micros", "unique_key"], "number")
    group = col("stack")
    is_partial_overlap = (group.last >= col("number")) | (
        group.start < col("micros") - thresholds.micros
    )
    partial_group_key = when(is_partial_overlap, col("stack_patch")).alias("place")
    in_time_range = (group.first < col("number")) & (
        group.end >= col("micros") - thresholds.micros
    )
    candidates = _filter_in_range(
        _join_nearby_patches(
            points, aggregate_point_groups(points, PATCH, "number")
        ).filter(in_time_range),
        thresholds,
    )
    candidates = materialize(
        candidates.select("unique_key", "number", "micros", *_REACH), "reaching"
    )
    covered_counts = materialize(
        candidates.filter("is_covered")
        .groupBy("unique_key", "number", "micros", partial_group_key)
        .agg(F.sum(group.size).alias("matches"), F.min(group.first).alias("first")),
        "tallies",
    )
    full_group_counts = covered_counts.filter(col("place").isNull()).select(
        "unique_key", "matches", "first"
    )
    time_range_counts = _count_matches_in_time_ranges(
        points, covered_counts.filter(col("place").isNotNull()), thresholds
    )
    probes = candidates.filter(~col("is_covered")).withColumnRenamed(
        "unique_key", "probe"
    )
    spatial_counts = _count_matches_in_groups(
        probes, points, thresholds
    ).withColumnRenamed("probe", "unique_key")
    return (
        full_group_counts.unionByName(time_range_counts)
        .unionByName(spatial_counts)
        .groupBy("unique_key")
        .agg(F.sum("matches").alias("match_count"), F.min("first").alias("number"))
        .join(
            points.select("number", col("unique_key").alias("original_key")), "number"
        )
        .drop("number")
    )


def _join_nearby_patches(rows: DataFrame, patches: DataFrame) -> DataFrame:
    """Join each row to the ``stack`` and ``stack_patch`` of every patch in its search range.

    The join key is a block of patches. Groups near a block boundary are replicated to both sides.
    """
    replicated = patches.select(
        "complaint_type", "stack", struct(*PATCH).alias("stack_patch")
    )
    block_cols, in_range = {}, lit(True)
    for name, axis in _AXES.items():
        low = col("stack_patch")[name] - axis.back
        high = col("stack_patch")[name] + axis.ahead
        block_ids = sequence(floor_div(low, axis.block), floor_div(high, axis.block))
        replicated = replicated.withColumn(f"{name}_block", explode(block_ids))
        block_cols[f"{name}_block"] = floor_div(col(name), axis.block)
        in_range &= col(name).between(low, high)
    return (
        rows.withColumns(block_cols)
        .join(replicated, [*block_cols, "complaint_type"])
        .filter(in_range)
    )


def _clamp(value: Column, low: Column, high: Column) -> Column:
    return greatest(low, least(value, high))


def _farthest_bound(value: Column, low: Column, high: Column) -> Column:
    return when(value - low > high - value, low).otherwise(high)


def _distance_to_box_metres(
    group: Column, side: Callable[[Column, Column, Column], Column]
) -> Column:
    """Return the distance from the row to the nearest or farthest point of a group's bounding box."""
    latitude = col("latitude")
    longitude = col("longitude")
    point = side(latitude, group.south, group.north), side(
        longitude, group.west, group.east
    )
    return haversine_metres(latitude, longitude, *point)


def _filter_in_range(pairs: DataFrame, thresholds: ProximityThresholds) -> DataFrame:
    """Keep rows whose ``stack`` box is at least partly in range; set ``is_covered`` if fully."""
    group = col("stack")
    candidates = pairs.filter(
        _distance_to_box_metres(group, _clamp) <= thresholds.metres * (1 + _SLACK)
    )
    is_covered = _distance_to_box_metres(
        group, _farthest_bound
    ) <= thresholds.metres * (1 - _SLACK)
    return candidates.withColumn("is_covered", is_covered)


def _count_matches_in_groups(
    probes: DataFrame, points: DataFrame, thresholds: ProximityThresholds
) -> DataFrame:
    """Count earlier nearby points in each probe's groups. Sum ``matches`` by ``probe`` for totals.

    Each group's probes and points are salted into tiles of bounded size. Tiles are explicitly
    spread across all shuffle partitions, since their byte size is a poor estimate of compute cost.
    """
    group_size = F.max("stack.size")
    points_per_tile = least(group_size, lit(POINTS_PER_TILE))
    probes_per_tile = greatest(points_per_tile, lit(LEAST_PROBES_PER_TILE))
    salt_counts = probes.groupBy("stack_patch").agg(
        ceil(count("*") / probes_per_tile).alias("salts"),
        ceil(group_size / POINTS_PER_TILE).alias("slices"),
    )
    salt_counts = materialize(salt_counts, "grids")

    def assign_tiles(
        rows: DataFrame, key_col: str, salt_col: str, replication_col: str
    ) -> DataFrame:
        return rows.join(salt_counts, "stack_patch").select(
            "stack_patch",
            pmod(xxhash64(key_col), salt_col).alias(salt_col),
            explode(sequence(lit(0), col(replication_col) - 1)).alias(replication_col),
            *("probe", "number", "micros", "latitude", "longitude"),
        )

    probes_with_start = probes.withColumn("micros", col("micros") - thresholds.micros)
    members = points.withColumns({"stack_patch": struct(*PATCH), "probe": lit(None)})
    tiled_rows = assign_tiles(probes_with_start, "probe", "salts", "slices")
    tiled_rows = tiled_rows.unionByName(
        assign_tiles(members, "unique_key", "slices", "salts")
    )
    chord = 2 * math.sin(thresholds.metres / EARTH_RADIUS_METRES / 2)

    def count_matches(tile: pa.Table) -> pa.Table:
        return count_matches_in_tile(tile, chord)

    tile_cols = ["stack_patch", "salts", "slices"]
    num_partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = tiled_rows.repartition(num_partitions, *tile_cols).groupBy(tile_cols)
    return tiles.applyInArrow(
        count_matches, "probe bigint, matches bigint, first bigint"
    )


def _count_matches_in_time_ranges(
    points: DataFrame, partial_overlaps: DataFrame, thresholds: ProximityThresholds
) -> DataFrame:
    """Count matches in groups that partially overlap each key's time range.

    Both bounds of each time range are sorted together with the group's members. The count is the
    number of members before the upper bound minus the number before the lower bound. Each bound
    yields one signed row, so sum ``matches`` by key for totals.
    """
    group_key = struct(*PATCH).alias("place")
    members = points.select(group_key, "micros", "number", lit(1).alias("is_member"))
    partial_groups = materialize(
        partial_overlaps.select("place").distinct(), "cut_stacks"
    )
    members = members.join(partial_groups, "place", "left_semi")

    is_lower_bound = col("sign") == -1
    bounds = partial_overlaps.withColumn("sign", explode(lit([-1, 1]))).select(
        "place",
        "unique_key",
        "sign",
        (col("micros") - when(is_lower_bound, thresholds.micros).otherwise(0)).alias(
            "micros"
        ),
        when(is_lower_bound, -1).otherwise(col("number")).alias("number"),
        lit(0).alias("is_member"),
    )
    merged = members.unionByName(bounds, allowMissingColumns=True)
    order_cols = ["place", "micros", "number", "is_member"]
    ranked = with_running_total(merged, order_cols, "is_member", "rank")

    signed_counts = ranked.filter("is_member = 0").withColumn(
        "matches", col("sign") * col("rank")
    )
    next_members = ranked.filter("is_member = 1").select(
        (col("rank") - 1).alias("rank"), col("number").alias("following")
    )
    first_match = when(is_lower_bound, col("following")).alias("first")
    return signed_counts.join(next_members, "rank", "left").select(
        "unique_key", "matches", first_match
    )
