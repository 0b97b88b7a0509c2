"""Boundary tests for the analytics reports, with hand-calculated expected values."""

from datetime import timedelta

from tests.samples import held, requests_of, utc, values
from wardbook.analytics.addresses import frequent_addresses, repeat_complaints
from wardbook.analytics.maps import (
    borough_location_audit,
    hotspot_regions,
    service_zones,
)
from wardbook.analytics.summaries import (
    complaints_by_day_borough,
    complaints_by_type_month,
)
from wardbook.analytics.volume import daily_volume_spikes
from wardbook.quality.stored import canonicalise_complaint_types

DEFAULT_LOCATION = {"latitude": 40.7, "longitude": -73.9}


def numbered(spark, rows: list[dict]):
    return requests_of(spark, *(held(key, **row) for key, row in enumerate(rows, 1)))


def as_tuples(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def test_summaries_are_sorted_by_date_descending(spark):
    rats_row = {"created": "2024-04-01", "complaint_type": "Rats", "borough": "QUEENS"}
    requests_df = numbered(
        spark,
        [{"created": "2024-03-31"}, rats_row, rats_row, {"created": "2024-04-01"}],
    )
    daily_df = complaints_by_day_borough(requests_df).drop("complaint_date")
    assert as_tuples(daily_df) == [("BRONX", 1), ("QUEENS", 2), ("BRONX", 1)]
    monthly_df = complaints_by_type_month(requests_df).drop("month")
    assert as_tuples(monthly_df) == [
        ("Rats", 2, None),
        ("Heating", 1, None),
        ("Heating", 1, None),
    ]


def test_count_equal_to_threshold_is_not_a_spike(spark):
    # Four requests every other day give a mean and standard deviation of 2, so the threshold is 8.
    rows = []
    for complaint_type, final_count in (("on the limit", 8), ("above it", 9)):
        days = list(range(1, 29, 2)) * 4 + [29] * final_count
        rows += [
            {"created": f"2024-03-{day:02d}", "complaint_type": complaint_type}
            for day in days
        ]
    spikes_df = daily_volume_spikes(numbered(spark, rows)).drop("complaint_date")
    assert as_tuples(spikes_df) == [("above it", 9, 2.0, 2.0)]


def test_repeat_complaint_window_is_0_to_720_hours_after_closure(spark):
    rows, created_at = [], utc("2024-01-01")
    for gap in (
        timedelta(0),
        timedelta(hours=720),
        timedelta(hours=720, microseconds=1),
        None,
    ):
        closed_at = created_at + timedelta(hours=1)
        rows.append(
            {"created_at": created_at, "closed_at": closed_at, **DEFAULT_LOCATION}
        )
        created_at = closed_at + (gap or timedelta(0))
    repeats_df = repeat_complaints(numbered(spark, rows)).drop("complaint_type")
    assert sorted(as_tuples(repeats_df)) == [(2, 1, 0.0), (3, 2, 720.0)]


def test_centroid_distance_tie_resolves_to_lower_zone_id(spark):
    latitudes = [41.0] * 3 + [40.5] * 2 + [40.75]
    requests_df = numbered(
        spark, [{"latitude": value, "longitude": -74.0} for value in latitudes]
    )
    zones_df = service_zones(requests_df, zone_count=2, iterations=1)
    assert as_tuples(zones_df) == [(1, 40.9375, -74.0, 4), (2, 40.5, -74.0, 2)]


def test_borough_audit_requires_strict_majority_in_cell(spark):
    tied_rows = [DEFAULT_LOCATION, DEFAULT_LOCATION | {"borough": "QUEENS"}]
    assert borough_location_audit(numbered(spark, tied_rows)).isEmpty()
    assert values(
        borough_location_audit(numbered(spark, [*tied_rows, DEFAULT_LOCATION]))
    ) == [2]


def test_hotspot_cells_at_exactly_twice_the_mean_merge_diagonally(spark):
    hotspot_cells = [(0, 1), (1, 0), (3, 0)]
    background_cells = [(9, column) for column in range(6)]
    rows = [
        {"latitude": (8140.5 + row) / 200, "longitude": (-14779.5 + column) / 200}
        for row, column in hotspot_cells * 4 + background_cells
    ]
    regions_df = hotspot_regions(numbered(spark, rows)).drop("complaint_type")
    assert sorted(as_tuples(regions_df)) == [
        (8140, -14779, 2, 8, 4),
        (8143, -14780, 1, 4, 4),
    ]


def test_finds_address_at_frequency_threshold_in_long_tail(spark):
    address_expr = "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 500 = 1 AND id > 1 THEN -2 ELSE id END"
    requests_df = spark.range(0, 50_000, numPartitions=7).selectExpr(
        f"40.7D + {address_expr} * 1e-6 AS latitude", "-73.9D AS longitude"
    )
    assert as_tuples(frequent_addresses(requests_df)) == [
        (40.7 - 1e-6, -73.9, 100, 50_000)
    ]


def test_canonicalisation_is_limited_to_edit_distance_one(spark):
    spellings = ["Rats"] * 4 + ["Rat"] * 2 + ["RAT ", "At", "Rtas"]
    requests_df = numbered(
        spark, [{"complaint_type": spelling} for spelling in spellings]
    )
    mapping = dict(
        canonicalise_complaint_types(requests_df).drop("request_count").collect()
    )
    assert mapping == {
        "Rats": "Rats",
        "Rat": "Rats",
        "RAT ": "Rats",
        "At": "Rat",
        "Rtas": "Rtas",
    }
