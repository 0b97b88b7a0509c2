"""Queries that run the streaming jobs by replaying a table as a file source.

Files arrive in two batches. Each stream stops after the first and restarts from its checkpoint
for the second. The result is read from the stream's sink table.
"""

from pyspark.sql import DataFrame, SparkSession

from wardbook.queries import shared_sql as sql
from wardbook.queries.workspace import create_empty_warehouse, create_seeded_warehouse
from wardbook.schemas import DATE, REQUEST_COLUMNS, STRING
from wardbook.sources.dataset import Dataset
from wardbook.storage.scratch import scratch_path
from wardbook.streaming.aggregates import (
    alert_on_surges,
    update_monthly_summary,
    monitor_quality,
)
from wardbook.streaming.inbox import replay_exports, replay_feed, replay_requests
from wardbook.streaming.ingest import ingest_exports, ingest_feed
from wardbook.streaming.sessions import update_sessions
from wardbook.streaming.tracking import alert_on_overdue, track_status

_EARLIEST_CLEAN_CTE = """earliest AS (
    FROM clean QUALIFY delivered_on = min(delivered_on) OVER (PARTITION BY unique_key))"""


def stream_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the feed and return the inserted requests with their delivery dates."""
    dataset = Dataset(spark, sf_dir)
    warehouse = create_seeded_warehouse(dataset, delivered_on=DATE)
    for feed in replay_feed(dataset.feed()):
        ingest_feed(feed, warehouse)
    inserted_df = warehouse.requests.read_writes(warehouse.requests.writes())
    return inserted_df.select(*REQUEST_COLUMNS, "delivered_on")


STREAM_INGEST_SQL = f"""
WITH {sql.STORED_CTE}, {sql.FEED_BY_DELIVERY_CTES}, {_EARLIEST_CLEAN_CTE}
SELECT {sql.COLUMNS}, delivered_on FROM earliest ANTI JOIN stored USING (unique_key)
"""


def stream_export_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream CSV exports from a landing folder and return inserted requests with file names."""
    dataset = Dataset(spark, sf_dir)
    warehouse = create_seeded_warehouse(dataset, file_name=STRING)
    for landing_folder in replay_exports(dataset.export_records()):
        ingest_exports(landing_folder, warehouse)
    inserted_df = warehouse.requests.read_writes(warehouse.requests.writes())
    return inserted_df.select(*REQUEST_COLUMNS, "file_name")


STREAM_EXPORT_FILES_SQL = f"""
WITH {sql.STORED_CTE}, {sql.EXPORT_RECORDS_CTES}, {sql.typed("exported")}, {sql.labelled("file_name")}
SELECT {sql.COLUMNS}, file_name FROM clean ANTI JOIN stored USING (unique_key)
QUALIFY file_name = min(file_name) OVER (PARTITION BY unique_key)
"""


def stream_daily_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the feed into an empty warehouse, incrementally updating the daily summary."""
    dataset = Dataset(spark, sf_dir)
    warehouse = create_empty_warehouse(dataset)
    for feed in replay_feed(dataset.feed()):
        ingest_feed(feed, warehouse, warehouse.daily)
    return warehouse.daily.contents()


STREAM_DAILY_SUMMARY_SQL = f"""
WITH {sql.FEED_BY_DELIVERY_CTES}, {_EARLIEST_CLEAN_CTE}
SELECT created_at::DATE AS complaint_date, borough, count(*) AS complaint_count
FROM earliest WHERE borough IS NOT NULL GROUP BY ALL
"""


def stream_monthly_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the stored requests, incrementally updating the monthly summary."""
    path = scratch_path(spark, "monthly_summary")
    for requests in replay_requests(Dataset(spark, sf_dir).requests()):
        summary = update_monthly_summary(requests, path)
    return summary.read().drop("resolution_seconds")


STREAM_MONTHLY_SUMMARY_SQL = f"""
WITH {sql.STORED_CTE}
SELECT date_trunc('month', created_at)::TIMESTAMP AS month, complaint_type,
       count(*) AS complaint_count, count(closed_at) AS closed_count,
       avg({sql.RESOLUTION_HOURS}) AS avg_resolution_hours
FROM stored GROUP BY ALL
"""


def stream_quality_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bad rows per delivery and flag deliveries whose error rate exceeds 20%."""
    path = scratch_path(spark, "delivery_quality")
    for feed in replay_feed(Dataset(spark, sf_dir).feed()):
        quality_metrics = monitor_quality(feed, path)
    return quality_metrics.contents()


STREAM_QUALITY_MONITOR_SQL = f"""
WITH {sql.FEED_CTES}
SELECT delivered_on, count(*) AS rows_in, count(parse_fault) AS unreadable,
       count(fault) - count(parse_fault) AS invalid, count(fault) / count(*) AS bad_share,
       count(fault) * 5 > count(*) AS alert, first(fault ORDER BY n DESC, fault) AS top_fault
FROM (SELECT *, count(fault) OVER (PARTITION BY delivered_on, fault) AS n FROM typed)
GROUP BY ALL
"""


def stream_request_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest status of each request in the streamed feed."""
    path = scratch_path(spark, "request_status")
    for feed in replay_feed(Dataset(spark, sf_dir).feed()):
        statuses = track_status(feed, path)
    return statuses.contents()


STREAM_REQUEST_STATUS_SQL = f"""
WITH {sql.FEED_CTES}
SELECT unique_key,
       CASE WHEN closed_at IS NOT NULL THEN 'closed'
            WHEN count(closed_at) OVER copies > 0 THEN 'reopened' ELSE 'open' END AS status,
       closed_at, count(*) OVER copies AS times_sent,
       min(delivered_on) OVER copies AS first_delivered, delivered_on AS last_delivered
FROM typed WHERE fault IS NULL
WINDOW copies AS (PARTITION BY unique_key)
QUALIFY (delivered_on, source_pos) = max((delivered_on, source_pos)) OVER copies
"""


def stream_overdue_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one alert per request that stays open for over a week in the streamed feed."""
    path = scratch_path(spark, "overdue_alerts")
    for feed in replay_feed(Dataset(spark, sf_dir).feed()):
        alerts = alert_on_overdue(feed, path)
    return alerts.contents()


STREAM_OVERDUE_ALERTS_SQL = f"""
WITH {sql.FEED_CTES},
deadlines AS (
    SELECT unique_key, min(delivered_on) AS opened_on, min(delivered_on) + 7 AS due_on
    FROM typed WHERE fault IS NULL AND closed_at IS NULL GROUP BY ALL)
SELECT * FROM deadlines d
WHERE due_on < (SELECT max(delivered_on) FROM typed) AND NOT EXISTS (
    FROM typed t
    WHERE t.unique_key = d.unique_key AND fault IS NULL AND closed_at IS NOT NULL
      AND delivered_on <= due_on)
"""


def stream_surge_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one-hour sliding windows with at least five requests for a borough and type."""
    path = scratch_path(spark, "surge_alerts")
    for requests in replay_requests(Dataset(spark, sf_dir).requests()):
        alerts = alert_on_surges(requests, path)
    return alerts.contents()


STREAM_SURGE_ALERTS_SQL = f"""
WITH {sql.STORED_CTE}
SELECT time_bucket(INTERVAL 15 MINUTE, created_at) - to_minutes(15 * step) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, borough, complaint_type,
       count(*) AS complaint_count
FROM stored, range(4) steps (step) WHERE borough IS NOT NULL GROUP BY ALL HAVING count(*) >= 5
"""


def stream_address_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return sessions of two or more requests per address and type, with gaps up to one hour."""
    path = scratch_path(spark, "address_sessions")
    for requests in replay_requests(Dataset(spark, sf_dir).requests()):
        sessions = update_sessions(requests, path)
    return sessions.bursts()


STREAM_ADDRESS_SESSIONS_SQL = f"""
WITH {sql.STORED_CTE},
marked AS (
    SELECT *, created_at > lag(created_at) OVER site + INTERVAL 1 HOUR AS starts_anew
    FROM located
    WINDOW site AS (PARTITION BY latitude, longitude, complaint_type ORDER BY created_at)),
numbered AS (
    SELECT *, count(*) FILTER (starts_anew) OVER site AS session
    FROM marked
    WINDOW site AS (PARTITION BY latitude, longitude, complaint_type ORDER BY created_at))
SELECT latitude, longitude, complaint_type, min(created_at) AS first_created_at,
       max(created_at) AS last_created_at, count(*) AS request_count
FROM numbered GROUP BY latitude, longitude, complaint_type, session HAVING count(*) >= 2
"""
