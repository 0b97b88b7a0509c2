"""Tests for batch loads: row counts, idempotency, bookmarks and failure recovery."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext

from tests.samples import (
    SimulatedCrash,
    feed_of,
    make_failing_stub,
    requests_of,
    sent,
    utc,
    values,
)
from wardbook.functions.rules import LEGACY_RULES
from wardbook.plans.load import LoadJob, run_load
from wardbook.plans.nightly import backfill_nightly_loads, get_completed_nights
from wardbook.plans.rollback import roll_back
from wardbook.quality.bookmarks import measure_bookmark_loss
from wardbook.quality.runs import reconcile_ledger
from wardbook.schemas import FEED_SCHEMA
from wardbook.storage import key_digest

# Synthetic test data: one row per edge case or type of invalid record.
EDGE_CASE_CSV = '''\
unique_key,created_date,closed_date,complaint_type,descriptor,borough,latitude,longitude
501,2024-03-04 08:00:00,2024-03-04 11:00:00,Heating,"No heat, ""urgent""",BRONX,40.85,-73.88
502,2024-03-04T09:00:00,, Heating ,   , queens ,40.4,-74.3
503,03/04/2024 09:30:00 AM,03/04/2024 09:30:00 AM,Rodent,,BRONX,41.2,-73.4
504,03/04/2024 01:30:00 PM,,Rodent,,BRONX,,
505,03/04/2024 13:30:00 PM,,Rodent,,BRONX,,
506,03/05/2024 12:15:00 AM,,Rodent,,QUEENS,,
507,2024-03-05,,Rodent,,QUEENS,,
508,2024-03-05 10:00:00,pending,Heating,,QUEENS,,
5.0,2024-03-05 10:00:00,,Heating,,QUEENS,,
0,2024-03-05 10:00:00,,Heating,,QUEENS,,
511,2024-03-05 10:00:00,,Heating,,Unspecified,,
511,2024-03-05 11:00:00,,Heating,,QUEENS,,
513,2024-03-05 10:00:00,,Heating,,   ,,
514,2024-04-01 00:00:00,2024-04-01 01:30:00,Heating,,,,
515,2024-04-01 07:00:00,,Heating,,BROOKLYN,40.2,-73.9
516,2024-04-01 07:00:00,,Heating,,BROOKLYN,99.0,
517,2024-04-01 07:00:00,,Elevator,,BROOKLYN,40.7d,-73.9
518,2024-04-01 07:00:00,,Elevator,,BROOKLYN,NaN,-73.9
519,2024-04-02 07:00:00,2024-04-02 06:59:59,Elevator,,MANHATTAN,,
520,2024-04-02 07:00:00,,,,STATEN ISLAND,,
501,2024-04-03 07:00:00,,Elevator,,MANHATTAN,,
522,2024-04-03 07:00:00,,Elevator
523,2024-04-03 07:00:00,,Elevator,,MANHATTAN,,,surplus
524,2024-02-30 07:00:00,,Elevator,,MANHATTAN,,
'''


@pytest.fixture
def edge_file(tmp_path) -> str:
    (tmp_path / "edge.csv").write_text(EDGE_CASE_CSV)
    return str(tmp_path / "edge.csv")


def get_run_statuses(warehouse) -> list[str]:
    return [run.status for run in warehouse.ledger.contents().orderBy("id").collect()]


def load_reports(warehouse) -> list[dict]:
    return [
        json.loads(path.read_text())
        for path in Path(warehouse.report_folder).glob("*.json")
    ]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, (5, 19, 9, 10)),
        ({"rules": LEGACY_RULES}, (8, 16, 8, 8)),
        ({"rules": LEGACY_RULES, "chunk_size": 6}, (8, 16, 6, 10)),
    ],
)
def test_dry_run_reports_counts_without_writing(
    warehouse, edge_file, options, expected
):
    counts = run_load(warehouse, edge_file, dry_run=True, **options).counts
    assert (
        counts.parse_errors,
        counts.extracted,
        counts.rejected,
        counts.clean,
    ) == expected
    assert not Path(warehouse.root).exists()


def test_reload_is_idempotent_for_table_and_quarantine(warehouse, edge_file):
    first = run_load(warehouse, edge_file)
    second = run_load(warehouse, edge_file)
    assert (first.counts.inserted, second.counts.inserted) == (10, 0)
    assert second.counts.already_stored == 10
    assert (
        values(warehouse.requests.read(), "ingested_at") == [first.run.started_at] * 10
    )
    assert get_run_statuses(warehouse) == ["completed", "completed"]

    quarantine_df = warehouse.quarantine.read()
    assert values(quarantine_df, "run_date") == [first.run.started_at.date()] * 14
    malformed_df = quarantine_df.filter("outcome = 'malformed_row'")
    assert values(malformed_df, "record_text") == EDGE_CASE_CSV.splitlines()[22:24]

    assert warehouse.daily.read().isEmpty()
    warehouse.refresh()
    assert values(warehouse.daily.read(), "complaint_count") == [1, 2, 2, 4]
    monthly_df = (
        warehouse.monthly.contents().orderBy("month", "complaint_type").drop("month")
    )
    assert [tuple(row) for row in monthly_df.collect()] == [
        ("Heating", 2, 3.0),
        ("Rodent", 5, 0.0),
        ("Elevator", 1, None),
        ("Heating", 2, 1.5),
    ]


def test_later_chunk_can_insert_key_rejected_in_earlier_chunk(spark, warehouse):
    rows = (
        sent(1, borough="?"),
        sent(2),
        sent(1, descriptor="kept"),
        sent(2, descriptor="late"),
    )
    load = run_load(warehouse, feed_of(spark, *rows), chunk_size=2)
    assert dict(load.added["unique_key", "descriptor"].collect()) == {
        1: "kept",
        2: None,
    }


def test_reloading_landing_folder_quarantines_each_row_once(warehouse, tmp_path):
    def write_and_load(name: str, *keys: str) -> list[tuple]:
        lines = [
            "unique_key,created_date,complaint_type",
            *(f"{k},2024-3-4,Rats" for k in keys),
        ]
        (tmp_path / "landing" / name).write_text("\n".join(lines))
        run_load(warehouse, str(tmp_path / "landing"))
        quarantine_df = warehouse.quarantine.read()[
            "file_name", "line_no", "unique_key"
        ]
        return sorted(map(tuple, quarantine_df.collect()))

    (tmp_path / "landing").mkdir()
    b_rejects = [("b.csv", 3, "x"), ("b.csv", 4, "x")]
    assert write_and_load("b.csv", "1", "x", "x") == b_rejects
    assert write_and_load("a.csv", "y", "1") == [
        ("a.csv", 2, "y"),
        ("b.csv", 2, "1"),
        *b_rejects,
    ]
    assert write_and_load("a.csv", "z")[:3] == [
        ("a.csv", 2, "y"),
        ("a.csv", 2, "z"),
        ("b.csv", 2, "1"),
    ]


def test_chunked_load_resumes_from_last_commit_after_crash(spark, warehouse):
    feed_df = feed_of(spark, *map(sent, [1, 2, 2, 3, 1, 4, 5, 5, 6, 7, 3]))
    with pytest.raises(SimulatedCrash):
        run_load(
            warehouse,
            feed_df,
            chunk_size=2,
            commits=3,
            on_commit=make_failing_stub(SimulatedCrash),
        )
    assert values(warehouse.requests.read()) == [1, 2, 3]
    assert tuple(warehouse.ledger.contents()["status", "rows_inserted"].first()) == (
        "running",
        3,
    )

    commits = []
    rerun = run_load(
        warehouse, feed_df, chunk_size=2, commits=1, on_commit=commits.append
    )
    assert [commit[:2] for commit in commits] == [(3, 6)] and values(rerun.added) == [
        4,
        5,
        6,
        7,
    ]
    progress_df = warehouse.progress.contents().drop("input_id").orderBy("chunk_no")
    assert list(map(tuple, progress_df.collect())) == [
        (1, 1, 2, 0, 2, 0, 2),
        (1, 2, 2, 0, 1, 1, 3),
        (2, 3, 2, 0, 1, 1, 4),
        (2, 4, 2, 1, 1, 0, 5),
        (2, 5, 2, 0, 2, 0, 7),
        (2, 6, 1, 0, 0, 1, 7),
    ]


def test_full_load_reprocesses_chunks_committed_by_incremental_load(spark, warehouse):
    run_load(warehouse, feed_of(spark, sent(2)))
    late_df = feed_of(spark, sent(1))
    assert values(run_load(warehouse, late_df, "incremental", chunk_size=5).added) == []
    assert values(run_load(warehouse, late_df, "full", chunk_size=5).added) == [1]


def test_rollback_recovers_from_crash_and_allows_reload(spark, warehouse, monkeypatch):
    run_load(warehouse, feed_of(spark, sent(1)))
    feed_df = feed_of(spark, sent(2), sent(3))
    with pytest.raises(SimulatedCrash):
        run_load(
            warehouse,
            feed_df,
            chunk_size=1,
            on_commit=make_failing_stub(SimulatedCrash),
        )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(warehouse.requests, "delete", make_failing_stub(SimulatedCrash))
        roll_back(warehouse)
    for _ in range(2):
        assert roll_back(warehouse)["unique_key", "undone_run"].collect() == [(2, 2)]
    assert values(warehouse.requests.read()) == [1]
    assert get_run_statuses(warehouse) == ["completed", "failed"]
    assert warehouse.ledger.next_run("full").last_unique_key == 1
    assert values(run_load(warehouse, feed_df, chunk_size=1, commits=1).added) == [2, 3]


def test_reports_files_with_invalid_headers(warehouse, tmp_path, caplog):
    (tmp_path / "a.csv").write_text("unique_key,complaint_type\n1,Heating")
    assert run_load(warehouse, str(tmp_path / "a.csv")).counts.parse_errors == 1
    assert load_reports(warehouse)[0]["refused_files"] == ["a.csv"]
    assert "a.csv" in caplog.text


@pytest.mark.parametrize("options", [{"mode": "weekly"}, {"chunk_size": 0}])
def test_invalid_options_raise_before_any_write(warehouse, edge_file, options):
    with pytest.raises(ValueError):
        run_load(warehouse, edge_file, **options)
    assert not Path(warehouse.root).exists()


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_bookmark_skips_late_rows_until_full_load(
    spark, warehouse, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(key_digest, "BROADCAST_KEY_LIMIT", broadcast_limit)
    run_load(warehouse, feed_of(spark, sent(5)), "incremental")
    late_rows = sent(4), sent(9, "2020-01-01")
    incremental_load = run_load(
        warehouse, feed_of(spark, *late_rows, sent(6)), "incremental"
    )
    assert (
        values(incremental_load.added),
        incremental_load.counts.behind_watermark,
    ) == ([6], 2)
    assert values(warehouse.daily.read(), "complaint_count") == [2]

    full_load = run_load(
        warehouse, feed_of(spark, *late_rows, sent(5, "2019-01-01")), "full"
    )
    assert values(full_load.added) == [4, 9]
    assert (full_load.run.last_created_at, full_load.run.last_unique_key) == (
        utc("2024-03-04 08:00"),
        6,
    )


def test_write_failure_fails_run_without_advancing_bookmark(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse.requests, "append", make_failing_stub(OSError))
    with pytest.raises(OSError):
        run_load(warehouse, feed_of(spark, sent(1)))
    assert (
        get_run_statuses(warehouse)
        == [load_reports(warehouse)[0]["status"]]
        == ["failed"]
    )
    assert warehouse.ledger.next_run("incremental").bookmark is None


def test_restart_after_crash_catches_up_without_duplicates(
    spark, warehouse, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(LoadJob, "end", make_failing_stub(SimulatedCrash))
        run_load(warehouse, feed_of(spark, sent(2)), "incremental")
    restart = run_load(warehouse, feed_of(spark, sent(1), sent(2)), "incremental")
    assert values(warehouse.requests.read()) == [1, 2]
    assert values(warehouse.monthly.read(), "complaint_count") == [2]
    assert (get_run_statuses(warehouse), restart.run.last_unique_key) == (
        ["running", "completed"],
        2,
    )


@pytest.mark.parametrize(("chunk_size", "duplicates"), [(None, 10), (20, 0)])
def test_task_retries_do_not_affect_counts(spark, warehouse, chunk_size, duplicates):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")

    feed_df = feed_of(spark, *(sent(i % 20) for i in range(30))).repartition(
        3, "source_pos"
    )
    load = run_load(
        warehouse,
        feed_df.mapInArrow(fail_first_attempt, FEED_SCHEMA),
        chunk_size=chunk_size,
    )
    assert (load.counts.rows_read, load.counts.duplicates) == (30, duplicates)
    assert values(warehouse.requests.read()) == list(range(1, 20))
    assert warehouse.quarantine.read().count() == load.counts.rejected


NIGHTLY_BATCHES = {
    1: [sent(1, "2024-04-30"), sent(1, "2024-04-30"), sent("x")],
    2: [sent(1, "2024-05-01"), sent(2, "2024-04-01"), sent(3, "2024-05-01")],
    3: [sent(2, "2034-05-02"), sent(4, borough="?")],
    4: [sent(5, "2024-05-03")],
}


def make_feed_through(spark, last_night: int):
    rows = [
        row | {"delivered_on": date(2024, 5, night)}
        for night in range(1, last_night + 1)
        for row in NIGHTLY_BATCHES[night]
    ]
    return feed_of(spark, *rows)


def test_backfill_resumes_after_last_completed_night(spark, warehouse, monkeypatch):
    backfill_nightly_loads(warehouse, make_feed_through(spark, 2))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse.requests, "append", make_failing_stub(OSError))
        backfill_nightly_loads(warehouse, make_feed_through(spark, 4))
    for _ in range(2):
        backfill_nightly_loads(warehouse, make_feed_through(spark, 4))

    nights_df = get_completed_nights(warehouse).orderBy("delivered_on")
    assert [
        tuple(row)
        for row in nights_df.drop("delivered_on", "last_created_at").collect()
    ] == [
        (3, 2, 0, 0, 1, 1),
        (3, 0, 1, 1, 1, 3),
        (2, 1, 0, 0, 1, 2),
        (1, 0, 1, 0, 0, 2),
    ]
    assert get_run_statuses(warehouse) == [
        "completed",
        "completed",
        "failed",
        "completed",
        "completed",
    ]
    assert values(warehouse.requests.read()) == [1, 2, 3]
    reconciled_df = reconcile_ledger(
        warehouse.requests.read(), warehouse.ledger.contents()
    )
    assert values(reconciled_df, "difference") == [0] * 5
    assert values(warehouse.daily.read(), "complaint_count") == [1, 1, 1]


def test_interrupted_backfill_preserves_committed_nights(spark, warehouse, monkeypatch):
    append_fns = iter([warehouse.requests.append, make_failing_stub(SimulatedCrash)])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(warehouse.requests, "append", lambda df: next(append_fns)(df))
        backfill_nightly_loads(warehouse, make_feed_through(spark, 4), commits=2)
    assert values(warehouse.requests.read()) == [1, 3]
    assert get_run_statuses(warehouse) == ["completed", "completed", "running"]

    backfill_nightly_loads(warehouse, make_feed_through(spark, 4), commits=1)
    assert values(warehouse.requests.read_writes(warehouse.requests.writes()[1:])) == [
        2
    ]
    assert values(get_completed_nights(warehouse), "inserted") == [0, 1, 1, 1]


def test_bookmark_loss_is_attributed_to_future_dated_row(spark):
    loss_df = measure_bookmark_loss(
        make_feed_through(spark, 4), requests_of(spark), None
    )
    assert [tuple(row)[1:] for row in sorted(loss_df.collect())] == [
        (0, 0, None),
        (0, 0, None),
        (1, 0, None),
        (0, 1, 2),
    ]
