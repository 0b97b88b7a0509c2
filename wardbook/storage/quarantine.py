"""Date-partitioned CSV storage for rejected rows, so data providers can inspect and fix them."""

from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    md5,
    nullif,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from wardbook.schemas import (
    BIGINT,
    FEED_SCHEMA,
    QUARANTINE_SCHEMA,
    RAW_FIELDS,
    STRING,
    build_schema,
)
from wardbook.storage.table import Table

# CSV with a header that round-trips text exactly, except that empty strings are read back as null.
LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # Defaults to U+0000, which the reader would then strip from the text.
    "charToEscapeQuoteEscaping": '"',
    "quoteAll": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Multi-line CSV files are not splittable, so keep them small.
    "maxRecordsPerFile": "500000",
}


class Quarantine(Table):
    """Rejected rows with their raw text and ``outcome``, partitioned by date."""

    file_format = "csv"
    file_options = LOSSLESS_CSV_OPTIONS
    # One date may hold all of a load's rows. Cluster by position range to parallelize the write.
    cluster_by = ("source_pos DIV 20000",)

    @classmethod
    def by_run_date(cls, spark: SparkSession, path: str) -> "Quarantine":
        """Return a quarantine partitioned by the date on which each row was rejected."""
        return cls(spark, path, QUARANTINE_SCHEMA, partition_by="run_date")

    @classmethod
    def by_delivery(cls, spark: SparkSession, path: str) -> "Quarantine":
        """Return a quarantine for the nightly feed, partitioned by delivery date."""
        schema = StructType([*FEED_SCHEMA, *build_schema(outcome=STRING)])
        return cls(spark, path, schema, partition_by="delivered_on")

    def admit(self, rejected_df: DataFrame, run_date: date) -> None:
        """Append rejected rows to a ``by_run_date`` quarantine, skipping those already stored.

        A row is a duplicate if it has the same text at the same position in its file or delivery,
        regardless of what else was loaded with it. The receipts table maps files and deliveries to
        the writes that contain their rows, so only those writes are scanned. Receipts are written
        before the data because an orphaned receipt is harmless.
        """
        rows = rejected_df.withColumn("run_date", lit(run_date)).to(self.schema)
        origins = rows.select(
            xxhash64("file_name", "delivered_on").alias("origin")
        ).distinct()
        receipts = Table(
            self.spark, f"{self.path}/receipts", build_schema(origin=BIGINT, tag=STRING)
        )
        if writes := self.writes():
            tags_df = (
                receipts.read()
                .join(origins, "origin", "left_semi")
                .select("tag")
                .distinct()
            )
            tags = {receipt.tag for receipt in tags_df.collect()}
            existing_df = self.read_writes(
                write for write in writes if write.tag in tags
            )
            rows = rows.select("*", _record_id()).join(
                existing_df.select(_record_id()), "id", "left_anti"
            )
        tag = uuid4().hex
        receipts.append(origins.withColumn("tag", lit(tag)))
        self.append(rows, tag)


def _record_id() -> Column:
    position = coalesce("line_no", "source_pos")
    text_cols = (
        nullif(name, lit("")) for name in ("file_name", *RAW_FIELDS, "record_text")
    )
    key_parts = array(
        col("delivered_on").cast("string"), position.cast("string"), *text_cols
    )
    return md5(to_json(key_parts)).alias("id")
