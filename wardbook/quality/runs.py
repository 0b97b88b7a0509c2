"""Pipeline run metrics derived from the run ledger and the JSON run reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from wardbook.analytics.summaries import record_count
from wardbook.functions.times import utc_date
from wardbook.sources.run_reports import STAGES, parse_reports


def get_high_watermark(requests: DataFrame) -> DataFrame:
    """Return the table's high watermark: the latest creation time and the highest key at that time."""
    watermark_df = requests.agg(
        F.max(struct("created_at", "unique_key")).alias("newest")
    )
    return watermark_df.select("newest.*").toDF("last_created_at", "last_unique_key")


def build_last_run_report(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row with the stored request count and the latest run, regardless of status."""
    run_details = struct(
        "run_id",
        "run_mode",
        "status",
        "started_at",
        "completed_at",
        "rows_processed",
        "rows_inserted",
        "rows_skipped",
        "last_created_at",
        "last_unique_key",
    )
    latest_run = runs.agg(max_by(run_details, struct("started_at", "id"))).scalar()
    return (
        record_count(requests)
        .withColumn("latest", latest_run)
        .select("record_count", "latest.*")
    )


def reconcile_ledger(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare each run's reported inserts with the rows ingested from its start until the next run.

    Rows that match no run are grouped under a null id. Each run interval is exploded into one row
    per day, which turns the timestamp range join into an equi-join on the day.
    """
    next_start = lead("started_at").over(Window.orderBy("started_at", "id"))
    run_days = sequence(
        utc_date("started_at"), utc_date(coalesce("until", "started_at"))
    )
    intervals_df = runs.select("id", "started_at", next_start.alias("until"))
    intervals_df = intervals_df.withColumn("run_day", explode(run_days))

    last_run_day = runs.agg(utc_date(F.max("started_at"))).scalar()
    ingest_counts_df = requests.groupBy("ingested_at").agg(
        count("*").alias("rows_found")
    )
    ingest_counts_df = ingest_counts_df.withColumn(
        "day", least(utc_date("ingested_at"), last_run_day)
    )
    ingested_at = col("ingested_at")
    interval_end = col("until")
    in_interval = (ingested_at >= col("started_at")) & (
        interval_end.isNull() | (ingested_at < interval_end)
    )
    actual_df = ingest_counts_df.join(
        intervals_df, (col("day") == col("run_day")) & in_interval, "left"
    )

    reported_df = runs.select("id", "status", "rows_inserted")
    combined_df = reported_df.unionByName(
        actual_df.select("id", "rows_found"), allowMissingColumns=True
    )
    totals_df = combined_df.groupBy("id").agg(
        F.max("status").alias("status"),
        *(
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("rows_inserted", "rows_found")
        ),
    )
    return totals_df.withColumn("difference", col("rows_found") - col("rows_inserted"))


def compute_run_throughput(report_files: DataFrame) -> DataFrame:
    """Return each report's stage durations and rows per second, with nulls for malformed reports."""
    stage_ms = {
        f"{stage.removesuffix('_mv')}_ms": col("durations_ms")[stage]
        for stage in STAGES
    }
    total_ms = sum(coalesce(ms.cast("double"), lit(0.0)) for ms in stage_ms.values())
    rows_in = col("rows")["in"]
    return parse_reports(report_files).select(
        "file_name",
        "is_readable",
        "run_id",
        col("mode").alias("run_mode"),
        "status",
        rows_in.alias("rows_in"),
        *(ms.alias(name) for name, ms in stage_ms.items()),
        when(total_ms > 0, rows_in * 1000.0 / total_ms).alias("rows_per_second"),
    )
