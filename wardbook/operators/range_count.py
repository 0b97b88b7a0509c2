"""Count points within a given distance and sequence range using a per-task k-d tree.

A subtree fully inside the search radius is counted with two binary searches, so a query visits
only the subtrees that cross the radius boundary: roughly sqrt(n) for n points.
"""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VISIT_BATCH_SIZE = 1 << 17


class _TreeLevel(NamedTuple):
    """One tree level: node bounding boxes and sorted ``node * num_points + point`` member keys."""

    lows: np.ndarray
    highs: np.ndarray
    members: np.ndarray


def count_matches_in_tile(tile: pa.Table, chord: float) -> pa.Table:
    """Return the match count and lowest matching ``number`` for each ``probe`` with matches.

    Rows with a null ``probe`` are the points to search. A point matches if it is within ``chord``
    of the probe on the unit sphere, has a lower ``number`` and has an equal or greater ``micros``.
    ``number`` must increase with time.
    """
    points = tile.filter(tile["probe"].is_null()).sort_by("number")
    probes = tile.filter(tile["probe"].is_valid())
    point_numbers = points["number"].to_numpy()
    probe_vectors = _to_unit_vectors(probes)
    starts = np.searchsorted(points["micros"].to_numpy(), probes["micros"].to_numpy())
    ends = np.searchsorted(point_numbers, probes["number"].to_numpy())
    match_counts = np.zeros(len(probes), np.int64)
    first_match_idx = ends.copy()

    levels = _build_kd_tree(_to_unit_vectors(points))
    batch_size = int(_VISIT_BATCH_SIZE / (1 + len(points) ** 0.5)) + 1
    for batch_start in range(0, len(probes), batch_size):
        probe_idx = np.arange(batch_start, min(batch_start + batch_size, len(probes)))
        node_idx = np.zeros_like(probe_idx)
        for lows, highs, members in levels:
            left = np.searchsorted(members, node_idx * len(points) + starts[probe_idx])
            right = np.searchsorted(members, node_idx * len(points) + ends[probe_idx])
            probe_idx, node_idx, left, right = (
                values[right > left] for values in (probe_idx, node_idx, left, right)
            )
            below = lows[node_idx] - probe_vectors[probe_idx]
            above = probe_vectors[probe_idx] - highs[node_idx]
            intersects = _vector_norms(np.maximum(np.maximum(below, above), 0)) <= chord
            is_contained = _vector_norms(np.minimum(below, above)) <= chord
            np.add.at(
                match_counts, probe_idx[is_contained], (right - left)[is_contained]
            )
            np.minimum.at(
                first_match_idx,
                probe_idx[is_contained],
                members[left[is_contained]] % len(points),
            )
            is_partial = intersects & ~is_contained
            probe_idx, node_idx = (
                np.repeat(probe_idx[is_partial], 2),
                (2 * node_idx[is_partial, None] + [0, 1]).ravel(),
            )

    matched_idx = np.flatnonzero(match_counts)
    columns = (
        probes["probe"].take(matched_idx),
        match_counts[matched_idx],
        point_numbers[first_match_idx[matched_idx]],
    )
    return pa.table(columns, ["probe", "matches", "first"])


def _vector_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _to_unit_vectors(table: pa.Table) -> np.ndarray:
    latitude, longitude = (
        np.radians(table[name].to_numpy()) for name in ("latitude", "longitude")
    )
    cos_latitude = np.cos(latitude)
    return np.column_stack(
        [
            cos_latitude * np.cos(longitude),
            cos_latitude * np.sin(longitude),
            np.sin(latitude),
        ]
    )


def _build_kd_tree(points: np.ndarray) -> list[_TreeLevel]:
    """Split each node at the median of its longest axis until no node has more than one point."""
    num_points = len(points)
    order = np.arange(len(points))
    levels = []
    for depth in range((2 * num_points - 1).bit_length() if num_points else 0):
        bounds = np.arange(2**depth + 1) * num_points >> depth
        node_idx = np.repeat(np.arange(2**depth), np.diff(bounds))
        lows = np.minimum.reduceat(points[order], bounds[:-1])
        highs = np.maximum.reduceat(points[order], bounds[:-1])
        levels.append(_TreeLevel(lows, highs, np.sort(node_idx * num_points + order)))
        order = order[
            np.lexsort(
                [points[order, (highs - lows).argmax(axis=1)[node_idx]], node_idx]
            )
        ]
    return levels
