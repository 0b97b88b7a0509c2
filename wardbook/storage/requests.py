"""The service request table: one row per unique key, partitioned by creation year."""

from collections.abc import Mapping
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.types import DataType, IntegerType

from wardbook.functions.times import timestamp_literal, utc_year
from wardbook.schemas import REQUEST_TYPES, TIMESTAMP, build_schema
from wardbook.storage.key_digest import KeyDigest, KeySpan
from wardbook.storage.statistics import ColumnStatistics
from wardbook.storage.table import Table


class RequestTable(Table):
    """Service requests, sorted within each file so that borough and type filters skip row groups.

    ``lineage`` maps additional input columns to store, such as ``delivered_on``, to their types.
    """

    helper_columns = ("created_year",)
    partition_sql = "year(created_at)"
    cluster_by = ("borough", "complaint_type")
    sort_order = ("created_year", "borough", "complaint_type", "created_at")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lineage: Mapping[str, DataType] | None = None,
    ):
        schema = build_schema(
            **REQUEST_TYPES,
            ingested_at=TIMESTAMP,
            **(lineage or {}),
            created_year=IntegerType(),
        )
        super().__init__(spark, path, schema, partition_by="created_year")
        self.key_digest = KeyDigest(spark, f"{self.path}/key_digest")
        self.statistics = ColumnStatistics(spark, f"{self.path}/column_statistics")

    def with_derived(self, df: DataFrame) -> DataFrame:
        return df.withColumn("created_year", utc_year("created_at"))

    def created_between(self, start: datetime, end: datetime) -> DataFrame:
        """Return requests created in ``[start, end)``, pruning the partitions of other years."""
        inclusive_end = end - timedelta(microseconds=1)
        year_range = start.astimezone(UTC).year, inclusive_end.astimezone(UTC).year
        in_range = col("created_at").between(
            timestamp_literal(start), timestamp_literal(inclusive_end)
        )
        return self.read().filter(col("created_year").between(*year_range) & in_range)

    def analyze(self) -> DataFrame:
        """Update the stored column statistics and return them."""
        self.statistics.catch_up(self)
        return self.statistics.contents()

    def screen(self, df: DataFrame, key_range: KeySpan | None = None) -> DataFrame:
        """Update the key digest, then use it to add an ``is_stored`` flag to each row."""
        self.key_digest.catch_up(self)
        return self.key_digest.screen(df, key_range)

    def new_rows(self, df: DataFrame, key_range: KeySpan | None = None) -> DataFrame:
        """Return rows with new keys. Existing rows take precedence, so loads are idempotent."""
        return self.screen(df, key_range).filter(~col("is_stored")).drop("is_stored")

    def sharing_keys_with(self, df: DataFrame) -> DataFrame:
        """Return a subset of the table containing at least every request whose key is in ``df``.

        Only existing keys are looked up, so new keys require no scan. A small set of keys is
        broadcast to filter the scan, so joining with the result avoids shuffling the table.
        """
        existing_keys_df = self.screen(df.select("unique_key")).filter("is_stored")
        key_range = KeySpan.of(existing_keys_df)
        in_range = col("unique_key").between(key_range.low, key_range.high) & lit(
            key_range.keys > 0
        )
        candidates_df = self.read().filter(in_range)
        if key_range.has_few_keys:
            return candidates_df.join(
                broadcast(existing_keys_df), "unique_key", "left_semi"
            )
        return candidates_df

    def insert(
        self, new_df: DataFrame, ingested_at: datetime, tag: str = ""
    ) -> DataFrame:
        """Append rows with the run's ``ingested_at`` timestamp and return them as written.

        Keys must be distinct and not already in the table.
        """
        write = self.append(
            new_df.withColumn("ingested_at", timestamp_literal(ingested_at)), tag
        )
        return self.read_writes([write])
