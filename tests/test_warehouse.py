"""Tests for warehouse tables: atomic writes, file layout, summaries, upserts and maintenance."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    lit,
    raise_error,
    sequence,
    to_date,
)

from tests.comparison import assert_matches_sql, run_sql
from tests.samples import (
    feed_of,
    held,
    get_physical_plan,
    make_failing_stub,
    requests_of,
    sent,
    utc,
    values,
)
from wardbook.functions.rules import LEGACY_RULES
from wardbook.operators.cleaning import get_rejected_rows, label_outcomes
from wardbook.plans import maintenance
from wardbook.plans.corrections import replay_quarantine, upsert_latest
from wardbook.plans.load import append_clean_rows, run_load
from wardbook.queries import upkeep
from wardbook.sources.dataset import Dataset
from wardbook.storage import files, key_digest
from wardbook.storage.quarantine import Quarantine
from wardbook.storage.scratch import job_scratch, materialize, scratch_path
from wardbook.storage.warehouse import Warehouse


def delete_last_success_marker(table) -> None:
    """Simulate a crash just before the latest write created its _SUCCESS marker."""
    Path(table.writes()[-1].folder.removeprefix("file:"), "_SUCCESS").unlink()


def test_uncommitted_write_is_invisible_and_readers_keep_their_snapshot(
    spark, warehouse
):
    table = warehouse.initialize().requests
    table.append(requests_of(spark, held(1)))
    snapshot_df = table.read()
    table.append(requests_of(spark, held(2), held(3, "2023-01-01")))
    delete_last_success_marker(table)
    table.append(requests_of(spark, held(4)))
    assert values(snapshot_df) == [1]
    assert values(Warehouse(spark, warehouse.root).initialize().requests.read()) == [
        1,
        4,
    ]


def test_tagged_append_is_idempotent(spark, warehouse):
    for key in (1, 2):
        warehouse.requests.append(requests_of(spark, held(key)), tag="batch-0")
    assert values(warehouse.requests.read()) == [1]


def test_filters_use_partition_pruning_and_predicate_pushdown(spark, warehouse, capsys):
    table = warehouse.requests
    table.append(
        requests_of(spark, held(1, "2023-12-31 23:59:59"), held(2, "2024-01-01"))
    )
    next(Path(table.path).glob("*/created_year=2024/part-*")).write_text(
        "must not be opened"
    )
    filtered_df = table.created_between(utc("2023-01-01"), utc("2024-01-01")).filter(
        "borough = 'BRONX'"
    )
    assert values(filtered_df) == [1]
    assert "EqualTo(borough,BRONX)" in get_physical_plan(filtered_df, capsys)


def test_every_file_is_sorted_by_borough_and_type(spark, warehouse, folders):
    warehouse.requests.append(Dataset(spark, folders["small"]).requests())
    parts = [
        pq.read_table(path) for path in Path(warehouse.requests.path).rglob("part-*")
    ]
    sort_keys = [
        (name, "ascending") for name in ("borough", "complaint_type", "created_at")
    ]
    assert len(parts) > 1
    for part in parts:
        assert (
            part.sort_by(sort_keys, null_placement="at_start")["unique_key"]
            == part["unique_key"]
        )


@pytest.mark.parametrize("concurrently", [False, True])
def test_failed_refresh_preserves_previous_summary(
    spark, warehouse, monkeypatch, concurrently
):
    warehouse.initialize().requests.append(requests_of(spark, held(1)))
    warehouse.refresh(concurrently)
    warehouse.requests.append(requests_of(spark, held(2)))
    failing_df = warehouse.daily.read().withColumn(
        "borough", raise_error("made-up failure")
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(warehouse.daily, "summarise", lambda requests: failing_df)
        warehouse.refresh(concurrently)
    snapshot_df = warehouse.daily.read()
    warehouse.refresh(concurrently)
    assert values(snapshot_df, "complaint_count") == [1]
    assert values(warehouse.daily.read(), "complaint_count") == [2]


def test_incremental_refresh_is_idempotent_and_detects_rewrites(spark, warehouse):
    table = warehouse.initialize().requests
    summary = warehouse.monthly
    table.append(requests_of(spark, held(1), held(2, "2023-01-01")))
    summary.refresh(table)
    for _ in range(2):
        append_clean_rows(table, feed_of(spark, sent(3)))
        summary.catch_up(table)
    assert summary.catch_up(table).isEmpty()
    assert values(summary.read(), "complaint_count") == [1, 2]

    upsert_latest(table, feed_of(spark, sent(2)))
    assert summary.catch_up(table) is None
    assert values(summary.read(), "complaint_count") == [3]


def test_upsert_moves_rows_between_partitions_and_recovers_from_crash(
    spark, warehouse, tmp_path
):
    ingested_at = utc("2024-04-01")
    rows = held(1, "2022-01-01"), held(2, "2023-01-01"), held(3), held(4, "2021-01-01")
    original_df = requests_of(
        spark, *(row | {"ingested_at": ingested_at} for row in rows)
    )
    original_df.write.parquet(str(tmp_path / "old"))
    table = warehouse.initialize(requests=str(tmp_path / "old")).requests
    feed = feed_of(spark, sent(1), sent(3), sent(5), sent(2, borough="?"))

    upsert_latest(table, feed)
    delete_last_success_marker(table)
    assert sorted(table.contents().collect()) == sorted(original_df.collect())

    changes = upsert_latest(table, feed)
    assert dict(changes["unique_key", "action"].collect()) == {
        1: "updated",
        5: "inserted",
    }
    assert values(table.read(), "created_year") == [2021, 2023, 2024, 2024, 2024]
    assert values(table.read().filter(col("ingested_at") == ingested_at)) == [2, 3, 4]
    assert sorted(maintenance.get_file_stats_by_year(table)) == [2024]
    assert upsert_latest(table, feed).isEmpty()
    assert values(table.read()) == [1, 2, 3, 4, 5]


def test_upserting_new_key_does_not_read_or_rewrite_existing_rows(spark, warehouse):
    table = warehouse.initialize().requests
    table.append(requests_of(spark, held(1), held(3)))
    table.key_digest.catch_up(table)
    for path in Path(table.path).glob("write=*/*/part-*"):
        path.write_text("must not be opened")
    upsert_latest(table, feed_of(spark, sent(2)))
    assert table.last_write().kind == "append"
    assert values(table.read_writes([table.last_write()])) == [2]


def test_read_skips_file_listing_for_overwritten_versions(
    spark, warehouse, monkeypatch
):
    table = warehouse.requests
    listed_paths = []
    list_children = files.children
    for version in range(1, 2001):
        Path(table.path, f"write={version:08d}.append/_SUCCESS").mkdir(parents=True)
    table.overwrite(requests_of(spark, held(1)))
    monkeypatch.setattr(
        files,
        "children",
        lambda *args: listed_paths.extend(args[1]) or list_children(*args),
    )
    assert values(table.read()) == [1] and len(listed_paths) == 2


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_key_digest_is_compact_exact_and_updated_incrementally(
    spark, warehouse, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(key_digest, "BROADCAST_KEY_LIMIT", broadcast_limit)
    table = warehouse.requests
    digest = warehouse.requests.key_digest
    keys = explode(sequence(lit(1), lit(200_000)))
    requests = requests_of(spark, held(0)).withColumn("unique_key", keys)
    table.append(requests.filter("hash(unique_key) > 0"))
    digest.catch_up(table)
    parts = Path(digest.path).rglob("part-*")
    data_bytes = sum(
        p.stat().st_size - pq.read_metadata(p).serialized_size for p in parts
    )
    assert data_bytes < 200_000 / 7

    existing_key = table.read().first().unique_key
    table.append(requests_of(spark, held(-1), held(2**63 - 1)))
    incoming_df = requests_of(
        spark, *map(held, [existing_key, -1, -65, 63 + 2**40, 2**63 - 1, -(2**63)])
    )
    assert values(table.new_rows(incoming_df)) == [-(2**63), -65, 63 + 2**40]
    assert digest.last_write().kind == "append"
    assert digest.read_writes([digest.last_write()]).count() == 2


def test_committed_loads_are_visible_via_sql_in_another_session(
    spark, warehouse, tmp_path
):
    original_df = requests_of(spark, held(1, "2022-01-01"), held(2, "2023-01-01"))
    original_df.write.parquet(f"{tmp_path}/old")
    warehouse.initialize(requests=f"{tmp_path}/old")
    other_session = Warehouse(spark.newSession(), warehouse.root).connect()
    assert other_session.sql("SELECT * FROM mv_complaints_by_type_month").isEmpty()

    run_load(warehouse, feed_of(spark, sent(3)), "incremental")
    run_load(warehouse, feed_of(spark, sent(4)), "incremental")
    assert values(other_session.table("etl_watermarks"), "status") == ["completed"] * 2
    assert values(
        other_session.table("mv_complaints_by_day_borough"), "complaint_count"
    ) == [1, 1, 2]
    key_stats = other_session.sql(
        "SELECT * FROM column_statistics WHERE column_name = 'unique_key'"
    ).first()
    assert tuple(key_stats)[1:] == (4, 0, 4, 1.0, 4.0, None)

    upsert_latest(
        warehouse.requests, feed_of(spark, sent(1), sent(3, descriptor="edited"))
    )
    assert values(other_session.table("service_requests"), "created_year") == [
        2023,
        2024,
        2024,
        2024,
    ]


def test_sql_filter_on_created_at_skips_other_years(spark, warehouse):
    table = warehouse.initialize().requests
    table.append(
        requests_of(spark, held(1, "2023-12-31 23:59:59"), held(2, "2024-01-01"))
    )
    part = next(Path(table.path).glob("*/created_year=2024/part-*"))
    # Deliberately corrupt the 2024 file so that only its Parquet footer stays readable.
    part.write_bytes(b"PAR1" + b"\xff" * 200 + part.read_bytes()[204:])
    part.with_name(f".{part.name}.crc").unlink()
    other_session = Warehouse(spark.newSession(), warehouse.root).connect()
    assert values(
        other_session.table("service_requests").filter("created_at < '2024-01-01'")
    ) == [1]


def test_overwriting_quarantine_partition_does_not_duplicate_rows(spark, tmp_path):
    quarantine = Quarantine.by_delivery(spark, tmp_path)
    for rows in ([sent("a"), sent("b", night=2)], [sent("b", night=2)]):
        quarantine.replace_partitions(
            get_rejected_rows(label_outcomes(feed_of(spark, *rows)))
        )
    assert values(quarantine.read()) == ["a", "b"]


def test_quarantine_replay_recovers_rows_exactly_once_after_failure(
    warehouse, tmp_path, monkeypatch
):
    replay_rejects = Quarantine.by_run_date(warehouse.spark, tmp_path / "still_bad")

    def replay() -> list[int]:
        return values(
            replay_quarantine(
                warehouse.requests, warehouse.quarantine.read(), replay_rejects
            )
        )

    # Synthetic rows: a date that the legacy rules reject, an invalid key and a truncated record.
    lines = [
        "unique_key,created_date,complaint_type",
        "1,2024-03-04,Rats",
        "x,y,Rats",
        "3",
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    run_load(warehouse, str(tmp_path / "a.csv"), rules=LEGACY_RULES)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse.requests, "append", make_failing_stub(OSError))
        replay()
    assert [replay(), replay()] == [[1], []]
    assert values(replay_rejects.read(), "outcome") == ["bad_key", "malformed_row"]


def test_compaction_rewrites_external_data_under_table_path(spark, warehouse, folders):
    with pytest.raises(FileNotFoundError):
        warehouse.initialize(requests=f"{warehouse.root}/nowhere")
    table = warehouse.initialize(
        Dataset(spark, folders["odd"]).path("service_requests")
    ).requests
    maintenance.compact(table)
    assert all(table.path in path for path in table.read().inputFiles())
    assert_matches_sql(table.contents(), folders["odd"], "FROM service_requests")


def test_interrupted_compaction_preserves_rows_and_completes_on_retry(
    spark, warehouse, folders
):
    table = warehouse.requests
    maintenance.restore_nightly_files(table, Dataset(spark, folders["odd"]).requests())
    day_count = count_distinct(array(to_date("ingested_at")))
    assert set(
        values(
            table.read().groupBy("_metadata.file_path").agg(day_count.alias("n")), "n"
        )
    ) == {1}

    before = maintenance.get_file_stats_by_year(table)
    fragmented_folders = set(table.snapshot().folders)
    target_bytes = before[1970].size // 2 + 1
    maintenance.compact(table, target_bytes)
    delete_last_success_marker(table)
    assert_matches_sql(table.contents(), folders["odd"], "FROM service_requests")
    maintenance.compact(table, target_bytes)
    assert_matches_sql(table.contents(), folders["odd"], "FROM service_requests")
    after = maintenance.get_file_stats_by_year(table)
    assert after[1970].count == 2 and all(
        after[y].count < before[y].count for y in before
    )
    assert fragmented_folders <= set(table.superseded())
    assert set(table.superseded()).isdisjoint(table.snapshot().folders)


@pytest.mark.parametrize("data", ["odd", "empty"])
def test_small_year_partitions_compact_to_one_file(spark, folders, data):
    yearly_stats = upkeep.compact_nightly_files(spark, folders[data])
    expected_sql = """
        SELECT year(created_at)::INT AS created_year, count(*) AS request_count,
               count(closed_at) AS closed_count, min(unique_key) AS min_key,
               max(unique_key) AS max_key, count(DISTINCT [ingested_at::DATE]) AS files_before,
               1::BIGINT AS files_after
        FROM service_requests GROUP BY 1"""
    assert_matches_sql(yearly_stats, folders[data], expected_sql)


@pytest.mark.parametrize("data", ["medium", "odd", "empty"])
def test_statistics_are_exact_except_for_distinct_count(spark, folders, data):
    dtypes = dict(Dataset(spark, folders[data]).requests().dtypes)
    statistics = upkeep.table_statistics(spark, folders[data]).collect()
    assert [row.column_name for row in statistics] == list(dtypes)
    for name, row_count, null_count, approx_distinct, *min_max_stats in statistics:
        numeric_expr = {"string": "NULL", "timestamp": f"epoch_us({name}) / 1e6"}.get(
            dtypes[name], name
        )
        length_expr = f"length({name})" if dtypes[name] == "string" else "NULL"
        expected_sql = f"""
            SELECT count(DISTINCT {name}), count(*), count(*) - count({name}),
                   min(n) FILTER (isfinite(n)), max(n) FILTER (isfinite(n)), max({length_expr})
            FROM (SELECT *, ({numeric_expr})::DOUBLE AS n FROM service_requests)"""
        exact_distinct, *expected = (
            run_sql(folders[data], expected_sql).to_pylist()[0].values()
        )
        assert [row_count, null_count, *min_max_stats] == expected
        assert approx_distinct == pytest.approx(exact_distinct, rel=0.05)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or "/"
    assert scratch_path(spark, "a").startswith(checkpoint_dir)
    assert scratch_path(spark, "a") != scratch_path(spark, "a")


def test_job_cleans_up_only_its_own_scratch_files(spark):
    earlier_df = materialize(spark.range(3), "earlier")
    with job_scratch(spark):
        job_file = materialize(spark.range(3), "own").inputFiles()[0]
        assert files.exists(spark, job_file)
    assert not files.exists(spark, job_file) and earlier_df.count() == 3
