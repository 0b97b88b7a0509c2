"""Edge-case tests for reports, using synthetic rows and hand-computed expected results."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import date_format

from tests.samples import feed_of, held, requests_of, sent, utc
from wardbook.analytics.resolution import resolution_percentiles, resolution_survival
from wardbook.analytics.volume import daily_backlog, year_over_year
from wardbook.plans.corrections import request_history
from wardbook.quality.feed import find_duplicate_conflicts
from wardbook.quality.reconciliation import summarise_resent_changes
from wardbook.quality.stored import find_key_gaps


def rows(df, *columns) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()))


def make_requests_from_spans(spark, *spans: tuple[str, str | None]):
    """Build a DataFrame with one request per (created_at, closed_at) pair."""
    records = (
        held(key, start, closed_at=end and utc(end))
        for key, (start, end) in enumerate(spans, 1)
    )
    return requests_of(spark, *records)


def test_backlog_handles_midnight_boundaries_and_days_without_activity(spark):
    requests = make_requests_from_spans(
        spark,
        ("2024-02-28 00:00:00", "2024-02-28 23:59:59"),
        ("2024-02-28 23:59:59", "2024-03-01 00:00:00"),
        ("2024-03-01 12:00:00", "2024-03-02 00:00:00"),
        ("2024-03-05 12:00:00", "2024-03-05 11:59:59"),
    )
    assert rows(daily_backlog(requests), "*") == [
        (date(2024, 2, 28), "BRONX", 2, 1, 1),
        (date(2024, 2, 29), "BRONX", 0, 0, 1),
        (date(2024, 3, 1), "BRONX", 1, 1, 1),
    ]


def test_year_over_year_uses_calendar_months_not_row_offsets(spark):
    requests = make_requests_from_spans(
        spark,
        ("2023-01-31 23:00", "2023-01-31 21:00"),
        ("2023-12-31 23:59:59", None),
        ("2024-01-01 00:00", "2024-01-01 01:30"),
        ("2024-01-15 00:00", None),
        ("2024-03-01 00:00", None),
    )
    yoy_df = year_over_year(requests).withColumn("month", date_format("month", "yy-MM"))
    assert rows(yoy_df.drop("complaint_type"), "*") == [
        ("23-01", 1, -2.0, 0, 0, None, None),
        ("23-12", 1, None, 0, 0, None, None),
        ("24-01", 2, 1.5, 1, 1, -2.0, 2.0),
        ("24-03", 1, None, 0, 0, None, None),
    ]


def test_survival_censors_open_requests_at_latest_timestamp(spark):
    requests = make_requests_from_spans(
        spark,
        ("2024-03-01 08:00", "2024-03-02 07:59:59"),
        ("2024-03-01 08:00", "2024-03-02 08:00:00"),
        ("2024-03-03 08:00", None),
        ("2024-03-01 08:00", "2024-03-04 08:00:00"),
    )
    open_share = F.round("still_open_share", 9)
    assert rows(
        resolution_survival(requests), "age_days", "at_risk", "closed_count", open_share
    ) == [
        (0, 4, 1, 0.75),
        (1, 3, 1, 0.5),
        (3, 1, 1, 0.0),
    ]


def test_percentiles_interpolate_and_count_duplicate_durations(spark):
    end_times = ["10:00", "11:00", "11:00", "13:00", "23:00", "09:00"]
    requests = make_requests_from_spans(
        spark, *(("2024-03-01 10:00", f"2024-03-01 {end}") for end in end_times)
    )
    assert resolution_percentiles(requests).first()[2:] == pytest.approx(
        (5, 1, 9, 12.6, 13)
    )


def test_history_ignores_formatting_and_records_reverts_as_new_versions(spark):
    feed = feed_of(
        spark,
        sent(1, descriptor="overtaken the same day"),
        sent(1, latitude="nan"),
        sent("+01", "03/04/2024 08:00:00 AM", night=2, latitude=" NaN "),
        sent(1, night=3, borough="?"),
        sent(1, night=4, descriptor="edited"),
        sent(1, night=6, latitude="nan"),
    )
    day_columns = F.day("valid_from"), F.day("valid_to")
    assert rows(request_history(feed), "version_no", "descriptor", *day_columns) == [
        (1, None, 1, 4),
        (2, "edited", 4, 6),
        (3, None, 6, None),
    ]


def test_finds_gaps_between_positive_keys_up_to_max_bigint(spark):
    keys = [-5, 0, 3, 4, 6, 2**63 - 1]
    records = (held(key, f"2024-03-0{day}") for day, key in enumerate(keys, 1))
    day_columns = F.day("created_before"), F.day("created_after")
    gaps = find_key_gaps(requests_of(spark, *records))
    assert rows(gaps, "gap_start", "gap_end", "missing_count", *day_columns) == [
        (5, 5, 1, 4, 5),
        (7, 2**63 - 2, 2**63 - 8, 5, 6),
    ]


def test_resent_summary_counts_each_change_in_latest_valid_record(spark):
    closed = {"closed_at": utc("2024-03-05")}
    stored = requests_of(
        spark, held(1), held(2), held(3, **closed), held(4, **closed), held(5)
    )
    feed = feed_of(
        spark,
        sent(1, descriptor="taken back"),
        sent(1, borough=" bronx "),
        sent(2, closed_date="2024-03-05", complaint_type="heating"),
        sent(3, latitude="40.7"),
        sent(4, closed_date="2024-03-05 00:00:01"),
        sent(5, borough="?"),
        sent(6),
    )
    assert rows(summarise_resent_changes(feed, stored), "*") == [
        ("Heating", 4, 1, 1, 1, 1, 1, 1)
    ]


def test_conflicts_distinguish_null_from_blank_and_flag_dropped_valid_record(spark):
    feed = feed_of(
        spark,
        sent(1, latitude="nan"),
        sent("001", "2024-3-4T8:0:0", latitude="NaN", borough="bronx"),
        sent(2, borough="?"),
        sent(2, descriptor=" "),
        sent(2, "never"),
        sent(3),
    )
    assert rows(find_duplicate_conflicts(feed), "*") == [
        (1, 2, 1, 0, "", False),
        (2, 2, 2, 2, "borough,descriptor", True),
    ]
