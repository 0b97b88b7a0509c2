"""Tests for field parsing, validation rules and deduplication."""

import math
import re

import pytest
from pyspark.sql.functions import explode, lit, sequence, spark_partition_id

from tests.samples import feed_of, get_physical_plan, sent, utc, values
from wardbook.functions.geo import BoundingBox
from wardbook.functions.rules import LEGACY_RULES, STANDARD_RULES, ValidationRules
from wardbook.functions.text import WHITE_SPACE
from wardbook.functions.times import utc_date, hour_of_day, utc_month_start
from wardbook.operators.cleaning import clean_rows, label_outcomes, parse_rows
from wardbook.sources.csv_exports import Exports
from wardbook.sources.dataset import Dataset

# (input text, expected timestamp, whether the stricter legacy rules also accept it)
VALID_TIMES = [
    ("2024-03-04 08:05:09", "2024-03-04 08:05:09", True),
    ("2024-3-4T8:5:9", "2024-03-04 08:05:09", True),
    ("2024-03-10 02:30:00", "2024-03-10 02:30:00", True),
    ("03/04/2024 00:30:00 AM", "2024-03-04 00:30:00", True),
    ("3/4/2024 12:15:00 pm", "2024-03-04 12:15:00", True),
    ("03/04/2024 13:30:00 PM", "2024-03-04 13:30:00", True),
    ("03/04/2024 01:12:00 PM", "2024-03-04 13:12:00", False),
    ("03/04/2024 12:15:00 AM", "2024-03-04 00:15:00", False),
    ("2024-02-29", "2024-02-29 00:00:00", False),
]
INVALID_TIMES = [
    "2023-02-29",
    "0000-01-01",
    "24-03-04",
    "2024-03-04 24:00:00",
    "2024-03-04 08:00:60",
    "2024-03-04 08:00",
    "2024-03-04  08:00:00",
    "2024-03-04t08:00:00",
    "2024-03-04 08:00:00.5",
    "2024-03-04 08:00:00Z",
    "03/04/2024 13:00:00 AM",
    "03/04/2024 00:00:00 PM",
    "03/04/2024 24:00:00 PM",
    "13/04/2024 01:00:00 PM",
    "03/04/2024 01:00:00",
    "today",
]


def parse_field_values(
    spark,
    field: str,
    texts: list,
    column: str = "",
    rules: ValidationRules = STANDARD_RULES,
) -> list:
    parsed_df = parse_rows(
        feed_of(spark, *(sent(1) | {field: text} for text in texts)), rules
    )
    return parsed_df.orderBy("source_pos").toArrow().column(column or field).to_pylist()


def get_outcomes(spark, *rows: dict, **options) -> list[str]:
    labelled_df = label_outcomes(feed_of(spark, *rows), **options)
    return [row.outcome for row in labelled_df.orderBy("source_pos").collect()]


@pytest.mark.parametrize(
    "rules", [STANDARD_RULES, LEGACY_RULES], ids=["standard", "legacy"]
)
def test_parses_timestamp_formats(spark, rules):
    texts = [text for text, _, _ in VALID_TIMES] + INVALID_TIMES
    expected = [
        utc(ts) if legacy_valid or rules is STANDARD_RULES else None
        for _, ts, legacy_valid in VALID_TIMES
    ]
    assert (
        parse_field_values(spark, "created_date", texts, "created_at", rules)
        == expected + [None] * 16
    )


def test_timestamps_are_utc_regardless_of_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    parsed_df = parse_rows(feed_of(session, sent(1, "2024-03-01 02:30:00")))
    date_parts_df = parsed_df.select(
        utc_date("created_at"), hour_of_day("created_at"), utc_month_start("created_at")
    )
    month_start = utc("2024-03-01")
    assert [column[0].as_py() for column in date_parts_df.toArrow().columns] == [
        month_start.date(),
        2,
        month_start,
    ]


def test_parses_keys(spark):
    valid_keys = {"+5": 5, "007": 7, "\t-3 ": -3, str(2**63 - 1): 2**63 - 1}
    invalid_keys = ["1.0", "1e3", "5 5", "\x005", "\uff15", "+", "", None, str(2**63)]
    parsed_keys = parse_field_values(spark, "unique_key", [*valid_keys, *invalid_keys])
    assert parsed_keys == [*valid_keys.values()] + [None] * len(invalid_keys)


def test_parses_coordinates(spark):
    valid_inputs = {
        "40.": 40.0,
        ".5": 0.5,
        "+4.07E1": 40.7,
        "-INF": -math.inf,
        "Infinity": math.inf,
    }
    invalid_inputs = ["40.7d", "40.7f", "0x1p3", "40,7", ".", "1e", " ", None]
    *parsed_values, nan_value = parse_field_values(
        spark, "latitude", [*valid_inputs, *invalid_inputs, "-nan"]
    )
    assert parsed_values == [*valid_inputs.values()] + [None] * len(invalid_inputs)
    assert math.isnan(nan_value)


def test_trims_only_leading_and_trailing_whitespace(spark):
    texts = [
        "  test  ",
        f"{WHITE_SPACE}a  B{WHITE_SPACE}",
        "\u200bx\x1f",
        "~é ",
        " ",
        "",
        None,
    ]
    expected = ["test", "a  B", "\u200bx\x1f", "~é", "", None, None]
    assert parse_field_values(spark, "descriptor", texts) == expected


def test_validation_rule_boundaries(spark):
    cases = [
        ({"borough": "MANHATTAN"}, "ok"),
        ({"borough": "manhattan"}, "ok"),
        ({"borough": "  BROOKLYN  "}, "ok"),
        ({"borough": ""}, "ok"),
        ({"borough": " "}, "bad_borough"),
        ({"borough": "INVALID"}, "bad_borough"),
        ({"latitude": "40.7580", "longitude": "-73.9855"}, "ok"),
        ({"latitude": "40.4", "longitude": "-73.4"}, "ok"),
        ({"latitude": "99"}, "ok"),
        ({"latitude": "42.0", "longitude": "-73.0"}, "out_of_bounds"),
        ({"latitude": "NaN", "longitude": "-73.9"}, "out_of_bounds"),
        ({"closed_date": "2024-03-04 08:00:00"}, "ok"),
        ({"closed_date": "2024-03-04 07:59:59"}, "closed_before_created"),
        ({"closed_date": " "}, "ok"),
        ({"closed_date": "pending"}, "bad_closed"),
        ({"complaint_type": "\t"}, "blank_type"),
        ({"unique_key": "0", "borough": "?"}, "nonpositive_key"),
    ]
    rows = [sent(key) | fields for key, (fields, _) in enumerate(cases, 1)]
    assert get_outcomes(spark, *rows) == [outcome for _, outcome in cases]


def test_supports_custom_boroughs_and_bounding_box(spark):
    rules = ValidationRules(
        boroughs=("CAMDEN",), box=BoundingBox(51.2, 51.7, -0.6, 0.4)
    )
    rows = sent(1, borough="Camden", latitude="51.5", longitude="-0.1"), sent(2)
    assert get_outcomes(spark, *rows, rules=rules) == ["ok", "bad_borough"]


def test_deduplication_includes_invalid_rows_but_not_unparseable_rows(spark):
    rows = (
        sent("7", borough="?"),
        sent("+007"),
        sent(8, "never"),
        sent(8),
        sent(7, night=2),
    )
    assert get_outcomes(spark, *rows) == [
        "bad_borough",
        "duplicate",
        "bad_created",
        "ok",
        "duplicate",
    ]
    assert get_outcomes(spark, *rows, scope=["delivered_on"])[-1] == "ok"
    assert values(clean_rows(feed_of(spark, *rows))) == [8]


def test_unparseable_rows_do_not_count_towards_chunk_size(spark):
    rows = sent(1), sent("x"), sent(1), sent(1)
    assert get_outcomes(spark, *rows, chunk_size=2) == [
        "ok",
        "bad_key",
        "duplicate",
        "ok",
    ]


def test_hot_key_does_not_cause_partition_skew(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    positions = explode(sequence(lit(1), lit(20_000)))
    duplicates_df = feed_of(session, sent(1)).withColumn("source_pos", positions)
    labelled_df = label_outcomes(duplicates_df.repartition(2))
    task_outcomes = labelled_df.select(
        spark_partition_id().alias("task"), "outcome"
    ).toPandas()
    assert task_outcomes.task.value_counts().max() < 6000
    assert (task_outcomes.outcome == "ok").sum() == 1


def test_labelling_scans_text_once_and_shuffles_full_rows_once(spark, tmp_path, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    (tmp_path / "a.csv").write_text(
        "unique_key,created_date,complaint_type\n1,2024-3-4,Rats"
    )
    exports = Exports.read(session, str(tmp_path))
    plan = get_physical_plan(
        label_outcomes(exports.raw_rows(), sample=exports.sampled_rows()), capsys
    )
    assert len(re.findall(r"^\(\d+\) Scan text", plan, re.MULTILINE)) == 1

    plan = get_physical_plan(
        label_outcomes(feed_of(session, sent(1)).repartition(2)), capsys
    )
    assert "SortMergeJoin" not in plan and plan.count("try_cast(latitude") == 1
    assert len(re.findall(r"^\(\d+\) Exchange\nInput .*raw#", plan, re.MULTILINE)) == 1


def test_cleaning_parses_each_field_once_and_shuffles_once(spark, folders, capsys):
    plan = get_physical_plan(
        clean_rows(Dataset(spark, folders["small"]).feed()), capsys
    )
    assert plan.count("try_cast(") == 5
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert "Partial" in plan


def test_parsing_codegen_stays_below_jit_method_size_limit(spark, folders, capsys):
    exports = Exports.from_records(Dataset(spark, folders["small"]).export_records())
    labelled_df = label_outcomes(exports.raw_rows())
    labelled_df.collect()
    labelled_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8000
