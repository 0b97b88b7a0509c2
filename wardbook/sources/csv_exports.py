"""Read CSV exports, mapping fields to columns by each file's own header."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_position,
    col,
    count,
    get,
    lit,
    nullif,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from wardbook.functions.csv_text import field_value, split_fields
from wardbook.operators.cleaning import optimizer_barrier
from wardbook.schemas import RAW_FIELDS, REQUIRED_FIELDS
from wardbook.sources.csv_records import read_records
from wardbook.storage import files
from wardbook.storage.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Exports:
    """Records from a set of CSV files, a ``sample`` of them, and one header row per file.

    A file's header is its first non-empty record. It is rejected if a required field is missing or
    a raw field is duplicated. A data record is malformed if its header is rejected or its field
    count differs from the header's.
    """

    records: DataFrame
    sample: DataFrame
    headers: DataFrame
    hidden_files: Sequence[str] = ()

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, only: Sequence[str] = ()
    ) -> "Exports":
        """Read exports from a file, directory or glob, or ``only`` the listed files under it."""
        hidden_files = [] if only else report_hidden_files(spark, path)
        records, sample = read_records(spark, path, only)
        return cls(records, sample, _read_headers(sample), hidden_files)

    @classmethod
    def from_records(cls, records: DataFrame) -> "Exports":
        """Build exports from archived rows of ``record_id``, ``file_name`` and ``record_text``."""
        records = records.withColumn("line_no", lit(None).cast("bigint"))
        return cls(records, records, _read_headers(records))

    def refused_files(self, limit: int = 1000) -> list[str]:
        """Return the names of skipped files for reporting, logging a warning per rejected header.

        Includes the hidden files and the first ``limit`` files with a rejected header. Use
        ``header_report`` to get every rejected header.
        """
        rejected_df = (
            self.headers.filter(~col("accepted"))
            .select("file_name")
            .orderBy("file_name")
        )
        file_names = [row.file_name for row in rejected_df.take(limit)]
        for name in file_names:
            log.warning(
                "the header of %s is refused; none of its records is loaded", name
            )
        return [*self.hidden_files, *file_names]

    def sampled_rows(self) -> DataFrame:
        """Return ``raw_rows`` for the sampled records only."""
        return replace(self, records=self.sample).raw_rows()

    def raw_rows(self) -> DataFrame:
        """Parse data records into raw rows. Malformed ones have ``record_text`` and null fields."""
        is_valid = col("reason").isNull()
        records = self._data_records().withColumn(
            "fields", when(is_valid, col("fields"))
        )
        return records.withColumns(_raw_fields()).select(
            "file_name",
            col("record_id").alias("source_pos"),
            "line_no",
            optimizer_barrier(when(~is_valid, col("record_text"))).alias("record_text"),
            *RAW_FIELDS,
        )

    def well_formed(self) -> DataFrame:
        """Return the raw fields of well-formed records. Empty and missing fields are null."""
        return (
            self.raw_rows()
            .filter(col("record_text").isNull())
            .select("file_name", *RAW_FIELDS)
        )

    def malformed(self) -> DataFrame:
        """Return malformed records verbatim, with their field counts and rejection reason."""
        malformed_df = self._data_records().filter(col("reason").isNotNull())
        return malformed_df.select(
            "file_name",
            "record_text",
            size("fields").alias("field_count"),
            col("column_count").alias("expected_count"),
            "reason",
        )

    def header_report(self) -> DataFrame:
        """Return each file's missing and extra columns, with total and malformed record counts."""
        counts = (
            self._data_records()
            .groupBy("file_name")
            .agg(
                count("*").alias("data_records"),
                count("reason").alias("malformed_records"),
            )
        )
        report = self.headers.drop("header_id", "places").join(
            counts, "file_name", "left"
        )
        return report.fillna(0, ["data_records", "malformed_records"])

    def _data_records(self) -> DataFrame:
        # The headers are materialized, so Spark broadcasts them if, and only if, they are small.
        joined_df = self.records.join(self.headers, "file_name")
        data_df = joined_df.filter(
            (col("record_id") > col("header_id")) & (col("record_text") != "")
        )
        reason = (
            when(~col("accepted"), "refused_header")
            .when(size("fields") < col("column_count"), "too_few_fields")
            .when(size("fields") > col("column_count"), "too_many_fields")
        )
        parsed_df = data_df.withColumn("fields", split_fields(col("record_text")))
        return parsed_df.withColumn("reason", optimizer_barrier(reason))


def report_hidden_files(spark: SparkSession, path: str) -> list[str]:
    """Return the hidden paths under ``path`` that Spark skips, logging a warning for each."""
    hidden_files = files.list_hidden_paths(spark, path)
    for name in hidden_files:
        log.warning(
            "%s is refused: Spark reads no name that starts with '_' or '.'", name
        )
    return hidden_files


@cache
def _raw_fields() -> dict[str, Column]:
    """Build expressions that extract each raw field from ``fields`` by its index in ``places``."""
    field_cols = (
        get("fields", col("places")[index]) for index in range(len(RAW_FIELDS))
    )
    return dict(
        zip(RAW_FIELDS, (field_value(nullif(field, lit(""))) for field in field_cols))
    )


def _read_headers(records: DataFrame) -> DataFrame:
    """Return one header row per file. ``places`` holds each raw field's index, or -1 if missing."""
    first_records = (
        records.filter(col("record_text") != "")
        .groupBy("file_name")
        .agg(F.min(struct("record_id", "record_text")).alias("header"))
    )
    names = col("names")
    expected = lit(list(RAW_FIELDS))
    matched_names = F.filter(names, lambda name: name.isin(*RAW_FIELDS))
    has_required = size(array_except(lit(list(REQUIRED_FIELDS)), names)) == 0
    indices = transform(
        expected, lambda name: array_position(names, name).cast("int") - 1
    )
    fields = split_fields(col("header.record_text"))
    parsed_df = first_records.withColumn("names", transform(fields, field_value))
    headers = parsed_df.select(
        "file_name",
        col("header.record_id").alias("header_id"),
        indices.alias("places"),
        size(names).alias("column_count"),
        array_join(sort_array(array_except(expected, names)), ",").alias(
            "missing_columns"
        ),
        array_join(sort_array(array_except(names, expected)), ",").alias(
            "extra_columns"
        ),
        (has_required & (array_distinct(matched_names) == matched_names)).alias(
            "accepted"
        ),
    )
    return materialize(headers, "headers")
