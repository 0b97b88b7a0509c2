"""Read and write nested JSON run reports, stored as one dated file per run."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    schema_of_variant,
    sha2,
    struct,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType, StructType

from wardbook.schemas import BIGINT, STRING, build_schema
from wardbook.storage import files
from wardbook.storage.ledger import COMPLETED, Run

STAGES = ("extract", "transform", "load", "refresh_mv")
ROW_COUNTERS = (
    "in",
    "clean",
    "dupe",
    "bad",
    "parse_errors",
    "behind_watermark",
    "already_stored",
    "inserted",
)

REPORT_SCHEMA = build_schema(
    run_id=STRING,
    mode=STRING,
    input=STRING,
    rows=build_schema(**dict.fromkeys(ROW_COUNTERS, BIGINT)),
    durations_ms=build_schema(**dict.fromkeys(STAGES, BIGINT)),
    watermarks=build_schema(last_created_at=STRING, last_unique_key=BIGINT),
    status=STRING,
)


def write_report(spark: SparkSession, folder: str, run: Run, **details) -> None:
    """Write a finished run's report as ``<start date>-<run id>.json``."""
    watermarks = run.bookmark and {
        "last_created_at": run.last_created_at.isoformat().replace("+00:00", "Z"),
        "last_unique_key": run.last_unique_key,
    }
    report = {
        "run_id": run.run_id,
        "mode": run.run_mode,
        **details,
        "watermarks": watermarks,
        "status": "success" if run.status == COMPLETED else "failed",
    }
    path = f"{folder}/{run.started_at:%Y%m%d}-{run.run_id}.json"
    files.write_text(spark, path, json.dumps(report, indent=2))


def read_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each non-empty report file in a directory as ``file_name`` and ``report_json``."""
    return spark.read.text(folder, wholetext=True).select(
        col("_metadata.file_name").alias("file_name"), col("value").alias("report_json")
    )


def parse_reports(report_files: DataFrame) -> DataFrame:
    """Parse each report into ``file_name``, ``is_readable`` and the ``REPORT_SCHEMA`` columns.

    Fields that are missing or have the wrong JSON type are null. If a report is not exactly one
    complete JSON object, all of its fields are null.
    """
    # Spark's JSON parsers stop after the first value. To detect trailing content, append a sentinel
    # that the text cannot contain: its own hash.
    sentinel = sha2("report_json", 256)
    wrapped_json = concat(lit("["), "report_json", lit(',"'), sentinel, lit('"]'))
    parsed_df = report_files.withColumn("json", try_parse_json(wrapped_json))
    is_object = _json_type("$[0]").startswith("OBJECT")
    is_single_value = _extract_json_field("$[1]", STRING) == sentinel
    validated_df = parsed_df.withColumn(
        "is_readable", coalesce(is_object & is_single_value, lit(False))
    )
    cleaned_df = validated_df.withColumn("json", when(col("is_readable"), col("json")))
    report_cols = (
        _extract_json_field(f"$[0].{field.name}", field.dataType).alias(field.name)
        for field in REPORT_SCHEMA
    )
    return cleaned_df.select("file_name", "is_readable", *report_cols)


def _json_type(path: str) -> Column:
    return schema_of_variant(try_variant_get("json", path, "variant"))


def _extract_json_field(path: str, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return struct(
            *(
                _extract_json_field(f"{path}.{f.name}", f.dataType).alias(f.name)
                for f in data_type
            )
        )
    type_name = data_type.simpleString()
    return when(
        _json_type(path) == type_name.upper(), try_variant_get("json", path, type_name)
    )
