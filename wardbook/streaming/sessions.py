"""Sessionize service requests by address and complaint type.

Spark's session windows require a watermark, which would drop late rows, and send all rows for a
hot address to one task. Here the session table serves as the state: each micro-batch is merged
into the sessions it could affect, so a late request may extend a session or merge two.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, timestamp_micros, unix_micros

from wardbook.functions.geo import ADDRESS_COLUMNS, has_valid_location
from wardbook.functions.times import (
    MICROS_PER_SECOND,
    floor_div,
    micros_between,
    period_index,
)
from wardbook.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, build_schema
from wardbook.storage.scratch import materialize
from wardbook.storage.table import Table
from wardbook.streaming.runner import process_available_batches

_SESSION_KEY_COLUMNS = [*ADDRESS_COLUMNS, "complaint_type"]
_FIRST = "first_created_at"
_LAST = "last_created_at"


class SessionTable(Table):
    """All sessions, including single-request ones, since any session may still be extended.

    Sessions are partitioned by their start period, and a new request rewrites only the partitions
    of the sessions it is merged into.
    """

    helper_columns = ("period",)

    def __init__(self, spark: SparkSession, path: str, days_per_partition: int = 7):
        schema = build_schema(
            latitude=DOUBLE,
            longitude=DOUBLE,
            complaint_type=STRING,
            first_created_at=TIMESTAMP,
            last_created_at=TIMESTAMP,
            request_count=BIGINT,
            period=BIGINT,
        )
        super().__init__(spark, path, schema, partition_by="period")
        self.days_per_partition = days_per_partition

    def with_derived(self, df: DataFrame) -> DataFrame:
        return df.withColumn("period", period_index(_FIRST, self.days_per_partition))

    def bursts(self, min_requests: int = 2) -> DataFrame:
        """Return the sessions with at least ``min_requests`` requests."""
        return self.contents().filter(col("request_count") >= min_requests)


def update_sessions(
    requests_df: DataFrame,
    path: str,
    gap_seconds: int = 3600,
    days_per_partition: int = 7,
) -> SessionTable:
    """Update the session table, grouping consecutive requests at most ``gap_seconds`` apart."""
    session_table = SessionTable(requests_df.sparkSession, path, days_per_partition)
    gap_micros = gap_seconds * MICROS_PER_SECOND

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        event_time = col("created_at")
        spans_df = batch_df.withColumns(
            {_FIRST: event_time, _LAST: event_time, "request_count": lit(1)}
        )
        # A key's requests within one gap-sized time bucket always share a session, so pre-aggregate
        # to one span per key and bucket before applying window functions.
        spans_df = _aggregate_spans(
            spans_df.withColumn("part", floor_div(unix_micros(event_time), gap_micros))
        )
        spans_df = materialize(spans_df, "spans", session_table.spark)
        bounds_df = spans_df.agg(
            unix_micros(F.min(_FIRST)) - gap_micros,
            unix_micros(F.max(_LAST)) + gap_micros,
        )
        lower_bound, upper_bound = (
            timestamp_micros(lit(bound).cast("bigint")) for bound in bounds_df.first()
        )
        candidates_df = session_table.read().filter(
            (col(_LAST) >= lower_bound) & (col(_FIRST) <= upper_bound)
        )
        candidates_df = candidates_df.join(
            spans_df.select(_SESSION_KEY_COLUMNS).distinct(),
            _SESSION_KEY_COLUMNS,
            "left_semi",
        )
        merged_df = materialize(
            _merge_spans(
                spans_df.unionByName(candidates_df.drop("period")), gap_micros
            ),
            "sessions",
        )
        # Sessions with no new requests are unchanged by the merge, so exclude them from the upsert.
        updates_df = merged_df.join(candidates_df, merged_df.columns, "left_anti")
        superseded_df = materialize(
            candidates_df.join(merged_df, merged_df.columns, "left_anti"), "absorbed"
        )
        session_table.merge(
            updates_df, [*_SESSION_KEY_COLUMNS, _FIRST], tag, retire=superseded_df
        )

    process_available_batches(
        requests_df.filter(has_valid_location()).select(
            *_SESSION_KEY_COLUMNS, "created_at"
        ),
        session_table,
        process_batch,
        "append",
    )
    return session_table


def _aggregate_spans(spans_df: DataFrame) -> DataFrame:
    """Aggregate to one span per session key and ``part``."""
    aggregated_df = spans_df.groupBy(*_SESSION_KEY_COLUMNS, "part").agg(
        F.min(_FIRST).alias(_FIRST),
        F.max(_LAST).alias(_LAST),
        F.sum("request_count").alias("request_count"),
    )
    return aggregated_df.drop("part")


def _merge_spans(spans_df: DataFrame, gap_micros: int) -> DataFrame:
    """Merge spans with the same session key that overlap or are at most ``gap_micros`` apart."""
    window_spec = Window.partitionBy(_SESSION_KEY_COLUMNS).orderBy(_FIRST)
    previous_max_end = F.max(_LAST).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans_df.withColumn(
        "starts_anew", micros_between(previous_max_end, _FIRST) > gap_micros
    )
    return _aggregate_spans(
        flagged_df.withColumn("part", count_if("starts_anew").over(window_spec))
    )
