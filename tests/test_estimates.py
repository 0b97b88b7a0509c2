"""Check sketches and samples against exact results, within their documented error bounds."""

import math

import pytest

from tests.comparison import assert_matches_sql, run_sql
from tests.samples import values
from wardbook.quality.feed import draw_audit_sample
from wardbook.queries import audits, places, reports
from wardbook.queries import shared_sql as sql
from wardbook.sources.dataset import Dataset


@pytest.fixture(params=["medium", "odd", "empty"])
def folder(request, folders) -> str:
    return folders[request.param]


def index_by_first_two_columns(table) -> dict:
    rows = [list(row.values()) for row in table.to_pylist()]
    return {tuple(row[:2]): row[2:] for row in rows}


def test_distinct_address_counts_are_within_three_percent(spark, folder):
    exact_sql = f"""
        SELECT borough, date_trunc('month', created_at) AS month, count(*),
               count(DISTINCT (latitude, longitude))
        FROM service_requests WHERE {sql.IN_BOUNDING_BOX} GROUP BY borough, ROLLUP (month)"""
    expected = {
        group: [row_count, pytest.approx(address_count, rel=0.03)]
        for group, (row_count, address_count) in index_by_first_two_columns(
            run_sql(folder, exact_sql)
        ).items()
    }
    assert (
        index_by_first_two_columns(
            places.approx_distinct_addresses(spark, folder).toArrow()
        )
        == expected
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    exact_sql = f"""
        SELECT date_trunc('month', created_at), complaint_type, list_sort(list({sql.RESOLUTION_HOURS}))
        FROM service_requests WHERE closed_at >= created_at GROUP BY ALL"""
    hours_by_group = index_by_first_two_columns(run_sql(folder, exact_sql))
    estimates_by_group = index_by_first_two_columns(
        reports.approx_resolution_quantiles(spark, folder).toArrow()
    )
    assert estimates_by_group.keys() == hours_by_group.keys()
    for group, (count, *estimates) in estimates_by_group.items():
        (hours,) = hours_by_group[group]
        assert count == len(hours) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            assert (
                hours[min_rank - 1]
                <= estimate
                <= hours[math.ceil((quantile + 0.005) * count) - 1]
            )


def test_stored_key_check_has_no_false_negatives_and_few_false_positives(spark, folder):
    exact_sql = f"""
        WITH {sql.FEED_CTES}
        SELECT DISTINCT unique_key, unique_key IN (SELECT unique_key FROM service_requests)
        FROM typed WHERE fault IS NULL"""
    is_stored = dict(row.values() for row in run_sql(folder, exact_sql).to_pylist())
    results = audits.approx_stored_key_check(spark, folder).collect()
    assert sorted(key for key, _ in results) == sorted(is_stored)
    assert all(maybe_stored for key, maybe_stored in results if is_stored[key])
    false_positive_flags = [
        maybe_stored for key, maybe_stored in results if not is_stored[key]
    ]
    assert sum(false_positive_flags) <= max(3, 0.01 * len(false_positive_flags))


def test_audit_sample_is_full_size_unmodified_uniform_and_deterministic(spark, folder):
    sample_df = audits.audit_sample(spark, folder)
    sampled_positions = values(sample_df, "source_pos")
    strata_sql = f"""
        WITH {sql.FEED_CTES}
        SELECT source_pos, coalesce(fault, 'valid') AS stratum,
               count(*) OVER (PARTITION BY fault) AS stratum_size,
               raw.* EXCLUDE (source_pos, delivered_on)
        FROM typed JOIN raw_requests raw USING (source_pos)"""
    assert_matches_sql(
        sample_df, folder, f"{strata_sql} QUALIFY source_pos IN {sampled_positions}"
    )
    for _, stratum in run_sql(folder, strata_sql).to_pandas().groupby("stratum"):
        is_sampled = stratum.source_pos.sort_values().isin(sampled_positions)
        assert is_sampled.sum() == min(len(stratum), 50)
        assert (
            len(stratum) < 100 or 10 <= is_sampled.iloc[: len(stratum) // 2].sum() <= 40
        )
    repartitioned_df = Dataset(spark, folder).feed().repartition(3, "borough")
    assert (
        values(draw_audit_sample(repartitioned_df), "source_pos") == sampled_positions
    )
