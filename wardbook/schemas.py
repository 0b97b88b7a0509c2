"""Column lists and table schemas shared by every job."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
DATE = DateType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in keyword argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Raw request: eight string fields, three of which are required in a CSV header.
RAW_FIELDS = (
    "unique_key",
    "created_date",
    "closed_date",
    "complaint_type",
    "descriptor",
    "borough",
    "latitude",
    "longitude",
)
REQUIRED_FIELDS = ("unique_key", "created_date", "complaint_type")
RAW_TYPES = dict.fromkeys(RAW_FIELDS, STRING)

# Column types of a parsed request.
REQUEST_TYPES = {
    "unique_key": BIGINT,
    "created_at": TIMESTAMP,
    "closed_at": TIMESTAMP,
    "complaint_type": STRING,
    "descriptor": STRING,
    "borough": STRING,
    "latitude": DOUBLE,
    "longitude": DOUBLE,
}
REQUEST_COLUMNS = tuple(REQUEST_TYPES)
VALUE_COLUMNS = REQUEST_COLUMNS[1:]

# The nightly feed. source_pos is unique and gives the input order.
FEED_SCHEMA = build_schema(source_pos=BIGINT, delivered_on=DATE, **RAW_TYPES)

STORED_REQUESTS_SCHEMA = build_schema(**REQUEST_TYPES, ingested_at=TIMESTAMP)

LEDGER_SCHEMA = build_schema(
    id=BIGINT,
    run_id=STRING,
    last_created_at=TIMESTAMP,
    last_unique_key=BIGINT,
    run_mode=STRING,
    rows_processed=BIGINT,
    rows_inserted=BIGINT,
    rows_skipped=BIGINT,
    started_at=TIMESTAMP,
    completed_at=TIMESTAMP,
    status=STRING,
)

# One row per CSV export record. record_id is unique and orders the records within a file.
EXPORT_RECORDS_SCHEMA = build_schema(
    record_id=BIGINT, file_name=STRING, record_text=STRING
)

# Export files streamed from a landing folder, with their header validation results.
LANDED_FILES_SCHEMA = build_schema(
    file_name=STRING,
    accepted=BooleanType(),
    missing_columns=STRING,
    extra_columns=STRING,
)

# One row per run report file, with its raw JSON.
REPORT_FILES_SCHEMA = build_schema(file_name=STRING, report_json=STRING)

# The subset of quarantine columns needed for a replay.
BAD_ROWS_SCHEMA = build_schema(run_date=DATE, **RAW_TYPES)

# Rows rejected by a load, with their feed position or source file and line number. record_text is
# populated for CSV records that could not be split into fields.
QUARANTINE_SCHEMA = build_schema(
    run_date=DATE,
    source_pos=BIGINT,
    delivered_on=DATE,
    file_name=STRING,
    line_no=BIGINT,
    **RAW_TYPES,
    record_text=STRING,
    outcome=STRING,
)
