"""End-to-end CLI tests, from warehouse initialisation to queries. All CSV rows are synthetic."""

import pytest

from tests.samples import values
from wardbook.cli import main
from wardbook.schemas import FEED_SCHEMA


@pytest.fixture
def wardbook(spark, capsys):
    def run_cli(*arguments: str) -> str:
        main(arguments)
        return capsys.readouterr().out.replace(" ", "")

    yield run_cli
    spark.catalog.setCurrentDatabase("default")


def test_warehouse_lifecycle_from_initial_load_to_upsert(wardbook, tmp_path):
    def write_export(file_name: str, *records: str) -> str:
        header = "unique_key,created_date,complaint_type,borough"
        (tmp_path / file_name).write_text("\n".join([header, *records]))
        return f"--input={tmp_path / file_name}"

    warehouse_arg = f"--warehouse={tmp_path}/warehouse"
    input_arg = write_export(
        "first.csv", "1,2024-03-04 08:00:00,Rats,bronx", "2,2024-03-04,Rats,bronx"
    )
    assert "|etl_watermarks|status|string|0|" in wardbook("init", warehouse_arg)
    assert "|closed_date,descriptor,latitude,longitude|" in wardbook("check", input_arg)
    run_output = wardbook("run", warehouse_arg, input_arg, "--legacy-rules")
    assert "parseerrors:1\nextracted:1\nrejected:0\nloaded:1" in run_output
    assert "|full|completed|" in wardbook("last-run", warehouse_arg)
    assert "recovered:1" in wardbook("replay", warehouse_arg)
    assert "|updated|1|" in wardbook(
        "upsert", warehouse_arg, write_export("second.csv", "1,2024-03-04,Wasps,bronx")
    )
    assert "|complaint_type|2|0|2|NULL|NULL|5|" in wardbook("optimize", warehouse_arg)
    wardbook("refresh", warehouse_arg, "--concurrently")
    daily_summary = wardbook(
        "sql", warehouse_arg, "--statement=SELECT * FROM mv_complaints_by_day_borough"
    )
    assert "|2024-03-04|BRONX|2|" in daily_summary


def test_replay_keeps_conflicting_duplicate_in_quarantine(
    wardbook, warehouse, tmp_path
):
    (tmp_path / "landing").mkdir()
    csv_text = (
        "unique_key,created_date,complaint_type\n1,2024-3-4,Rats\n1,2024-3-4,Wasps"
    )
    (tmp_path / "landing/a.csv").write_text(csv_text)
    warehouse_arg = f"--warehouse={warehouse.root}"
    wardbook("watch", warehouse_arg, f"--input={tmp_path}/landing")
    assert "recovered:0" in wardbook("replay", warehouse_arg)
    assert values(warehouse.quarantine.read(), "complaint_type") == ["Wasps"]
    assert "|undone_run|" in wardbook(
        "rollback", warehouse_arg
    ) and "|chunk_no|" in wardbook("progress", warehouse_arg)
    assert values(warehouse.requests.read(), "complaint_type") == ["Rats"]


def test_lists_and_runs_named_queries(spark, wardbook, folders, tmp_path):
    assert "record_countThenumberofstoredrequests." in wardbook("queries")
    wardbook(
        f"--output={tmp_path}/out",
        "query",
        "--name=record_count",
        f"--data={folders['odd']}",
    )
    assert values(spark.read.parquet(f"{tmp_path}/out"), "record_count") == [900]


@pytest.mark.parametrize(
    "arguments", [["run", "--input=a.csv", "--mode=weekly"], ["refresh"]]
)
def test_rejects_unknown_mode_and_missing_warehouse(wardbook, tmp_path, arguments):
    with pytest.raises(SystemExit):
        wardbook(*arguments, f"--warehouse={tmp_path}")
    assert not any(tmp_path.iterdir())
