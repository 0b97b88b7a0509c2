"""Test ordering, connected components and proximity against brute force and under heavy skew."""

import random
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import collect_list, spark_partition_id

from tests.comparison import assert_matches_sql
from tests.samples import held, requests_of, values
from wardbook.analytics.incidents import incident_clusters, nearby_duplicates
from wardbook.operators import proximity
from wardbook.operators.components import connected_components
from wardbook.operators.ordering import (
    with_row_index,
    with_previous_row,
    with_running_total,
)
from wardbook.operators.proximity import ProximityThresholds
from wardbook.queries import places
from wardbook.session import defaults_in_force


def test_global_order_is_preserved_across_partitions(spark):
    keys = random.Random(1).sample(range(-(10**15), 10**15), 3000)
    df = spark.createDataFrame(pa.table({"key": keys})).selectExpr(
        "key", "pmod(key, 7) AS size"
    )
    keys.sort()

    def collect_sorted(result_df, column):
        return [value for _, value in sorted(result_df.select("key", column).collect())]

    assert collect_sorted(with_row_index(df, ["key"], "n"), "n") == list(range(3000))
    assert collect_sorted(with_previous_row(df, ["key"]), "previous.key") == [
        None,
        *keys[:-1],
    ]
    totals_df = with_running_total(df, ["key"], "size", "total")
    assert collect_sorted(totals_df, "total") == list(
        accumulate(key % 7 for key in keys)
    )
    partition_sizes = values(totals_df.groupBy(spark_partition_id()).count(), "count")
    assert len(partition_sizes) == 4 and partition_sizes[-1] < 1000


@pytest.mark.parametrize("edges_per_batch", ["7", "10000"])
def test_connected_components_on_chain_star_and_random_edges(spark, edges_per_batch):
    rng = random.Random(2)
    node_ids = rng.sample(range(-(2**61), 2**61), 3000)
    pairs = [(i, i + 1) for i in range(1500)] + [(1600, i) for i in range(1600, 2000)]
    pairs += [
        (rng.randrange(2000, 3000), rng.randrange(2000, 3000)) for _ in range(450)
    ]
    expected = {}
    for pair in pairs:
        members = frozenset().union(
            *(expected.get(node_ids[idx], [node_ids[idx]]) for idx in pair)
        )
        expected.update(dict.fromkeys(members, members))

    edges = pa.table(
        {"a": [node_ids[a] for a, _ in pairs], "b": [node_ids[b] for _, b in pairs]}
    )
    arrow_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_batch}
    with defaults_in_force(spark, arrow_conf):
        labels_df = connected_components(spark.createDataFrame(edges))
    components = labels_df.groupBy("component").agg(collect_list("node")).collect()
    assert {frozenset(nodes) for _, nodes in components} == set(expected.values())
    assert all(component in nodes for component, nodes in components)


@pytest.mark.parametrize("jitter", [0, 1e-9])
def test_single_location_burst_is_counted_without_pair_explosion(spark, jitter):
    burst_df = spark.range(1, 50_001).selectExpr(
        "id AS unique_key",
        "timestamp_seconds(id DIV 10) AS created_at",
        "'Noise' AS complaint_type",
        f"40.7001D + id * {jitter}D AS latitude",
        "-73.9D AS longitude",
    )
    original_key_expr = "greatest(1, (unique_key DIV 10 - 3600) * 10)"
    match_filter = f"original_key = {original_key_expr} AND match_count = unique_key - original_key"
    assert nearby_duplicates(burst_df).filter(match_filter).count() == 49_999
    incident_filter = "incident_key = 1 AND incident_size = 50000"
    assert incident_clusters(burst_df).filter(incident_filter).count() == 50_000


@pytest.mark.parametrize(("metres", "calls"), [(220, 400), (1500, 500)])
def test_dispersed_burst_matches_brute_force(
    spark, tmp_path, monkeypatch, metres, calls
):
    monkeypatch.setattr(proximity, "POINTS_PER_TILE", 9)
    monkeypatch.setattr(proximity, "LEAST_PROBES_PER_TILE", 30)
    rng = random.Random(metres)

    def make_request(key):
        lat_offset = rng.uniform(0, metres / 111_195)
        lon_offset = rng.uniform(0, metres / 84_300)
        created_at = f"2024-03-04 {rng.randint(8, 9):02d}:{rng.randrange(60):02d}"
        return held(
            key, created_at, latitude=40.7 + lat_offset, longitude=-73.9 + lon_offset
        )

    burst_df = requests_of(spark, *map(make_request, range(calls)))
    pq.write_table(burst_df.toArrow(), tmp_path / "service_requests.parquet")
    assert_matches_sql(
        nearby_duplicates(burst_df), tmp_path, places.NEARBY_DUPLICATES_SQL
    )
    assert_matches_sql(
        incident_clusters(burst_df), tmp_path, places.INCIDENT_CLUSTERS_SQL
    )


def test_custom_distance_and_time_thresholds(spark):
    def make_request(key, minute, metres_north):
        location = {"latitude": 40.7 + metres_north / 111_195, "longitude": -73.9}
        return held(key, f"2024-03-04 08:{minute:02d}", **location)

    df = requests_of(
        spark,
        make_request(1, 0, 0),
        make_request(2, 5, 499),
        make_request(3, 6, 0),
        make_request(4, 6, 1000),
    )
    matches = nearby_duplicates(
        df, ProximityThresholds(metres=500, seconds=300)
    ).collect()
    assert sorted(map(tuple, matches)) == [(2, 1, 1), (3, 1, 2)]
