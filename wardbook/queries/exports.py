"""Inspect CSV exports before loading them."""

from pyspark.sql import DataFrame, SparkSession

from wardbook.queries import shared_sql as sql
from wardbook.queries.workspace import create_export_folder
from wardbook.sources.csv_exports import Exports
from wardbook.sources.dataset import Dataset


def csv_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the raw fields of every well-formed record from the export files."""
    return Exports.read(
        spark, create_export_folder(Dataset(spark, sf_dir))
    ).well_formed()


CSV_SCAN_SQL = (
    f"WITH {sql.EXPORT_RECORDS_CTES} SELECT file_name, {sql.RAW_COLUMNS} FROM exported"
)


def csv_malformed_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return malformed CSV records so the data provider can fix them."""
    return Exports.from_records(Dataset(spark, sf_dir).export_records()).malformed()


CSV_MALFORMED_ROWS_SQL = f"""
WITH {sql.EXPORT_RECORDS_CTES}
SELECT file_name, record_text, len(fields)::INT AS field_count, len(names)::INT AS expected_count,
       reason
FROM records WHERE reason IS NOT NULL
"""


def csv_header_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each export's missing and extra columns to detect schema drift."""
    return Exports.from_records(Dataset(spark, sf_dir).export_records()).header_report()


CSV_HEADER_CHECK_SQL = f"""
WITH {sql.EXPORT_RECORDS_CTES},
compared AS (
    SELECT *, list_sort([n FOR n IN {sql.RAW_COLUMN_NAMES} IF n NOT IN names]) AS missing,
           list_sort(list_distinct([n FOR n IN names IF n NOT IN {sql.RAW_COLUMN_NAMES}])) AS extra
    FROM headers)
SELECT file_name, len(names)::INT AS column_count,
       coalesce(array_to_string(missing, ','), '') AS missing_columns,
       coalesce(array_to_string(extra, ','), '') AS extra_columns, accepted,
       (SELECT count(*) FROM records r WHERE r.file_name = c.file_name) AS data_records,
       (SELECT count(reason) FROM records r WHERE r.file_name = c.file_name) AS malformed_records
FROM compared c
"""
