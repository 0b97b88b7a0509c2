"""Tests for streaming jobs across restarts, batch replays and crashes between writes."""

from datetime import date
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException

from tests.samples import (
    feed_of,
    held,
    make_failing_stub,
    requests_of,
    sent,
    utc,
    values,
)
from wardbook.storage.table import Table
from wardbook.streaming.aggregates import (
    alert_on_surges,
    update_monthly_summary,
    monitor_quality,
)
from wardbook.streaming.inbox import Inbox
from wardbook.streaming.ingest import ingest_exports, ingest_feed
from wardbook.streaming.sessions import update_sessions
from wardbook.streaming.tracking import alert_on_overdue, track_status


def make_file_writer(inbox: Inbox, build_df):
    def write_batch(*rows: dict):
        folder = f"{inbox.folder}/{uuid4().hex}"
        build_df(inbox.spark, *rows).write.save(
            folder, inbox.file_format, **inbox.options
        )
        return inbox.stream()

    return write_batch


@pytest.fixture
def deliver(spark, tmp_path):
    return make_file_writer(Inbox.of_feed(spark, tmp_path / "inbox"), feed_of)


@pytest.fixture
def append(spark, tmp_path):
    return make_file_writer(Inbox.of_requests(spark, tmp_path / "inbox"), requests_of)


def delete_last_commit(table: Table) -> None:
    """Delete the last checkpoint commit to force a replay, as if the job crashed after writing."""
    commits_dir = Path(table.path, "_checkpoint/commits")
    last_commit = max(commits_dir.glob("[0-9]*"))
    for path in (last_commit, *commits_dir.glob(f".{last_commit.name}.crc")):
        path.unlink()


def test_ingest_reads_each_file_once_and_replay_is_idempotent(
    warehouse, deliver, tmp_path
):
    def ingest(*rows: dict) -> None:
        ingest_feed(deliver(*rows), warehouse, warehouse.daily)

    first_batch = sent(1), sent(2, borough="?"), sent(2)
    ingest(*first_batch)
    delete_last_commit(warehouse.requests)
    ingest(sent(1, "2020-01-01", night=2), sent(2, night=2))
    for path in tmp_path.glob("inbox/*/part-*"):
        path.write_text("must not be read again")
    ingest(*first_batch)
    assert values(warehouse.requests.read()) == [1, 2]
    assert values(warehouse.daily.read(), "complaint_count") == [2]
    assert values(warehouse.quarantine.read(), "outcome") == [
        "bad_borough",
        "duplicate",
    ]


@pytest.mark.parametrize("batches", [("AB", "A"), ("AA", "BB")])
def test_rejected_row_is_quarantined_once_despite_redelivery(
    warehouse, deliver, batches
):
    rows = [
        sent(1),
        sent(2, borough="?"),
        sent(3, night=2),
        sent(4, night=2, borough="?"),
    ]
    rows = [row | {"source_pos": position} for position, row in enumerate(rows)]
    deliveries = {"A": rows[:2], "B": rows[2:]}
    for batch in batches:
        ingest_feed([deliver(*deliveries[name]) for name in batch][-1], warehouse)
    assert values(warehouse.requests.read()) == [1, 3]
    assert values(warehouse.quarantine.read()) == ["2", "4"]


def test_csv_exports_are_ingested_once_using_per_file_headers(warehouse, tmp_path):
    def write_and_ingest(files: dict[str, str]) -> list[str]:
        for name, text in files.items():
            (landing_dir / name).write_bytes(text.encode())
        return ingest_exports(landing_dir, warehouse)

    (landing_dir := tmp_path / "landing").mkdir()
    header = "unique_key,created_date,complaint_type"
    # Synthetic test data: a blank type, a truncated record and a header missing required fields.
    initial_files = {
        "a [1].csv": f'{header}\r\n1,2024-3-4,"a\n\nb"\r\n2,2024-3-4,\r\n3',
        "b.csv": "x\n1",
    }
    assert write_and_ingest(initial_files) == ["b.csv"]
    delete_last_commit(warehouse.landed_files)
    write_and_ingest(
        {
            "c%20.csv": "complaint_type,unique_key,created_date\nRats,2,2024-3-4\nRats,1,2024-3-4"
        }
    )
    later_files = {
        "a [1].csv": f"{header}\n9,2024-3-4,must not be read",
        "_d.csv": header,
    }
    assert write_and_ingest(later_files) == [f"file:{landing_dir}/_d.csv"]

    stored_df = warehouse.requests.read()["unique_key", "complaint_type"]
    assert sorted(map(tuple, stored_df.collect())) == [(1, "a\n\nb"), (2, "Rats")]
    assert values(warehouse.quarantine.read(), "outcome") == [
        "blank_type",
        *["malformed_row"] * 2,
    ]
    assert values(warehouse.landed_files.read(), "accepted") == [False, True, True]


def test_surge_window_is_start_inclusive_and_end_exclusive(append, tmp_path):
    times = ["08:00:00", "08:10:00", "08:20:00", "08:59:59", "09:00:00"]
    rows = [held(key, f"2024-03-04 {time}") for key, time in enumerate(times)]
    assert alert_on_surges(append(*rows), tmp_path / "t").read().isEmpty()
    alerts_df = alert_on_surges(
        append(held(9, "2024-03-04 08:14:59")), tmp_path / "t"
    ).read()
    assert values(alerts_df, "window_start") == [utc("2024-03-04 08:00")]
    assert values(alerts_df, "complaint_count") == [5]


def test_replayed_batch_is_not_double_counted(append, tmp_path):
    delete_last_commit(
        update_monthly_summary(append(held(1), held(2, "2020-01-01")), tmp_path / "t")
    )
    summary = update_monthly_summary(append(held(3)), tmp_path / "t")
    assert values(summary.read(), "complaint_count") == [1, 2]


def test_quality_alert_clears_when_rest_of_delivery_is_valid(deliver, tmp_path):
    assert values(
        monitor_quality(deliver(sent("x")), tmp_path / "t").read(), "alert"
    ) == [True]
    metrics = monitor_quality(deliver(*map(sent, range(1, 5))), tmp_path / "t")
    assert tuple(metrics.read().first())[1:] == (5, 1, 0, 0.2, False, "bad_key")


def test_status_follows_delivery_order_rather_than_arrival_order(deliver, tmp_path):
    track_status(deliver(sent(1)), tmp_path / "t")
    close_event = sent(1, closed_date="2024-03-05", delivered_on=date(2024, 4, 30))
    statuses = track_status(deliver(close_event), tmp_path / "t").contents().collect()
    assert list(map(tuple, statuses)) == [
        (1, "reopened", None, 2, date(2024, 4, 30), date(2024, 5, 1))
    ]


def test_overdue_alerts_fire_once_after_crash_recovery(deliver, tmp_path, monkeypatch):
    path = str(tmp_path / "t")
    closed_fields = {"closed_date": "2024-03-05"}
    first_week_df = deliver(
        sent(1), sent(2), sent(3, night=2), sent(2, night=8, **closed_fields)
    )
    assert alert_on_overdue(first_week_df, path).read().isEmpty()

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "overwrite", make_failing_stub(OSError))
        alert_on_overdue(deliver(sent("x", night=9)), path)
    later_df = deliver(
        sent(1, night=10), sent(2, night=10), sent(3, night=10, **closed_fields)
    )
    assert values(alert_on_overdue(later_df, path).read()) == [1, 3]


def test_late_request_merges_two_existing_sessions(append, tmp_path):
    def make_request(key, created_at):
        return held(key, created_at, latitude=40.7, longitude=-73.9)

    initial_df = append(
        make_request(1, "2023-12-31 23:00"), make_request(2, "2024-01-01 01:00")
    )
    sessions = update_sessions(initial_df, tmp_path / "t")
    assert sessions.bursts().isEmpty()
    delete_last_commit(sessions)
    late_df = append(
        make_request(3, "2024-01-01 00:00"), make_request(4, "2024-01-01 02:00:01")
    )
    update_sessions(late_df, tmp_path / "t")
    assert values(sessions.contents(), "request_count") == [1, 3]
    assert values(sessions.bursts(), "last_created_at") == [utc("2024-01-01 01:00")]


def test_session_update_rewrites_only_affected_partitions(append, tmp_path):
    def upsert_sessions(*times: str) -> list[int]:
        rows = (
            held(1, f"2024-03-{time}", latitude=40.7, longitude=-73.9) for time in times
        )
        sessions = update_sessions(append(*rows), tmp_path / "t", days_per_partition=1)
        return values(sessions.read_writes([sessions.last_write()]), "request_count")

    assert upsert_sessions("01 08:00", "02 08:00", "02 20:00", "03 08:00") == [
        1,
        1,
        1,
        1,
    ]
    assert upsert_sessions("01 12:00") == [1]
    assert upsert_sessions("02 08:30") == [1, 2]
