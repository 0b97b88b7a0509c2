"""Tests for reading CSV exports. The malformed files are synthetic."""

import csv
import gzip
import random

import pytest

from wardbook.schemas import RAW_FIELDS
from wardbook.sources import csv_records
from wardbook.sources.csv_exports import Exports

HEADER = "unique_key,created_date,complaint_type"


@pytest.fixture
def tiny_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "150")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    return session


def read_record_texts(spark, path) -> list[str]:
    records_df = Exports.read(spark, str(path)).records
    return [row.record_text for row in sorted(records_df.collect())]


def test_preserves_record_content_and_order_across_splits(tiny_splits, tmp_path):
    rng = random.Random(3)
    fragments = ["a", ",", '"', "\n", "\n", "\r\n", " ", "\\", "é"]
    rows = [
        ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in RAW_FIELDS]
        for _ in range(60)
    ]
    rows[20][4] = "longer than several splits\n" * 20
    with open(tmp_path / "a.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([RAW_FIELDS, *rows])
    actual_rows = (
        Exports.read(tiny_splits, str(tmp_path / "a.csv")).raw_rows().collect()
    )
    assert [
        [row[name] or "" for name in RAW_FIELDS] for row in sorted(actual_rows)
    ] == rows


def test_stray_and_unclosed_quotes_do_not_affect_other_lines(spark, tmp_path):
    records = [
        HEADER,
        '1,a 5" pipe,x',
        '2,pipe 5",x',
        '3,y,"cut',
        "4,y,x",
        '5,y,"a\nb"',
        '6,"cut',
    ]
    (tmp_path / "a.csv").write_text("\n".join(records))
    (tmp_path / "b.csv").write_text('next",file')
    assert read_record_texts(spark, tmp_path) == [*records, 'next",file']


def test_reads_150000_line_quoted_field_across_splits(tiny_splits, tmp_path):
    tiny_splits.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    field = "\n" * 120_000 + "77,y,inside the quotes" + "\n" * 30_000
    (tmp_path / "a.csv").write_text(f'{HEADER}\n1,y,"{field}"\n2,y,x')
    raw_df = Exports.read(tiny_splits, str(tmp_path)).raw_rows()
    actual_rows = sorted(
        map(tuple, raw_df["unique_key", "complaint_type", "line_no"].collect())
    )
    assert actual_rows == [("1", field, 2), ("2", "x", 150_003)]


def test_matches_quotes_across_blocks_within_a_split(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_records, "_BLOCK_LINES", 3)
    rng = random.Random(5)
    fields = ("".join(rng.choices(["\n", ",", '""', "a"], k=n % 9)) for n in range(400))
    records = [
        HEADER,
        *(f'{n},"{field}","{field[::-1]}"' for n, field in enumerate(fields)),
    ]
    (tmp_path / "a.csv").write_text("\n".join(records))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    assert read_record_texts(session, tmp_path) == records


def test_reports_hidden_files_skipped_by_spark(spark, tmp_path, caplog):
    (tmp_path / "day").mkdir()
    for name in ("a.csv", "_c.csv", "day/.d.csv", "_SUCCESS"):
        (tmp_path / name).write_text(f"{HEADER}\n1,y,x")
    skipped_files = Exports.read(spark, str(tmp_path)).refused_files()
    assert skipped_files == [
        f"file:{tmp_path}/{name}" for name in ("_c.csv", "day/.d.csv")
    ]
    assert "_c.csv" in caplog.text


def test_supports_globs_subdirectories_compression_and_byte_order_marks(
    spark, tmp_path
):
    for subdir in ("day 1", "day+2"):
        (tmp_path / subdir).mkdir()
    (tmp_path / "day 1/a.csv").write_text(
        f"\ufeff{HEADER}\r\n1,y,x\r\n", encoding="utf-8"
    )
    (tmp_path / "day+2/a.csv").write_text(
        "\n\ncomplaint_type,created_date,unique_key\nx,y,2"
    )
    (tmp_path / "day+2/b.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n3,y,x".encode())
    )
    (tmp_path / "day+2/notes.txt").write_text("not an export")
    raw_df = (
        Exports.read(spark, f"{tmp_path}/day*/*.csv*").raw_rows().orderBy("source_pos")
    )
    assert [
        tuple(row)
        for row in raw_df["file_name", "unique_key", "complaint_type"].collect()
    ] == [
        ("day 1/a.csv", "1", "x"),
        ("day+2/a.csv", "2", "x"),
        ("day+2/b.csv.gz", "3", "x"),
    ]


@pytest.mark.parametrize("size", ["20", "1m"])
def test_read_fails_if_splits_change_between_passes(tiny_splits, tmp_path, size):
    (tmp_path / "a.csv").write_text("\n".join([HEADER] + ["1,y,x"] * 60))
    exports = Exports.read(tiny_splits, str(tmp_path))
    tiny_splits.conf.set("spark.sql.files.maxPartitionBytes", size)
    tiny_splits.conf.set("spark.sql.files.openCostInBytes", size)
    with pytest.raises(Exception, match="changed between two passes"):
        exports.raw_rows().collect()
