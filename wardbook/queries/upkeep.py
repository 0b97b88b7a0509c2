"""Warehouse setup, correction, summary and maintenance queries. Each uses isolated storage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, map_from_arrays

from wardbook.analytics import summaries
from wardbook.functions.times import utc_date
from wardbook.plans import corrections, maintenance
from wardbook.plans.load import append_clean_rows, run_load
from wardbook.plans.rollback import roll_back
from wardbook.queries import shared_sql as sql
from wardbook.queries.workspace import (
    create_empty_warehouse,
    create_export_folder,
    create_seeded_warehouse,
)
from wardbook.schemas import BIGINT, DATE, REQUEST_COLUMNS, STRING
from wardbook.session import run_concurrently
from wardbook.sources.dataset import Dataset
from wardbook.storage.requests import RequestTable
from wardbook.storage.scratch import scratch_path
from wardbook.storage.table import save_as_table
from wardbook.storage.warehouse import Warehouse

_LATEST_VALID_CTE = """latest AS (
    FROM typed WHERE fault IS NULL
    QUALIFY source_pos = max(source_pos) OVER (PARTITION BY unique_key))"""

_STORED_AND_NEW_CTES = f"""{sql.STORED_CTE}, {sql.FEED_CTES}, {sql.NEW_ROWS_CTE},
loaded AS (
    SELECT {sql.COLUMNS}, false AS is_new FROM stored
    UNION ALL SELECT {sql.COLUMNS}, true FROM fresh)"""


def warehouse_init(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Initialize, populate and reinitialize a warehouse, then describe its tables."""
    dataset = Dataset(spark, sf_dir)
    warehouse = create_empty_warehouse(dataset).initialize()
    run_concurrently(
        spark,
        lambda: warehouse.requests.append(dataset.requests()),
        lambda: warehouse.ledger.append(dataset.ledger()),
    )
    return warehouse.initialize().describe()


WAREHOUSE_INIT_SQL = """
WITH tables (table_name, row_count, layout) AS (VALUES
    ('service_requests', (SELECT count(*) FROM service_requests),
     'unique_key bigint, created_at timestamp, closed_at timestamp, complaint_type string, '
     'descriptor string, borough string, latitude double, longitude double, ingested_at timestamp'),
    ('etl_watermarks', (SELECT count(*) FROM etl_watermarks),
     'id bigint, run_id string, last_created_at timestamp, last_unique_key bigint, '
     'run_mode string, rows_processed bigint, rows_inserted bigint, rows_skipped bigint, '
     'started_at timestamp, completed_at timestamp, status string'),
    ('mv_complaints_by_day_borough', 0,
     'complaint_date date, borough string, complaint_count bigint'),
    ('mv_complaints_by_type_month', 0,
     'month timestamp, complaint_type string, complaint_count bigint, avg_resolution_hours double'))
SELECT table_name, split_part(entry, ' ', 1) AS column_name, split_part(entry, ' ', 2) AS data_type,
       row_count
FROM (SELECT *, unnest(string_split(layout, ', ')) AS entry FROM tables)
"""


def refresh_summaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return both summaries after a load and refresh, joined to their stale pre-refresh counts."""
    dataset = Dataset(spark, sf_dir)
    warehouse = create_seeded_warehouse(dataset)
    warehouse.refresh(concurrently=True)
    append_clean_rows(warehouse.requests, dataset.feed())
    join_keys = ["summary", "period_start", "group_value"]
    stale_df = _union_summaries(warehouse).select(
        *join_keys, col("complaint_count").alias("stale_count")
    )
    warehouse.refresh(concurrently=True)
    return stale_df.join(_union_summaries(warehouse), join_keys, "right")


def _union_summaries(warehouse: Warehouse) -> DataFrame:
    daily_df = warehouse.daily.contents().select(
        lit("day_borough").alias("summary"),
        col("complaint_date").alias("period_start"),
        col("borough").alias("group_value"),
        "complaint_count",
    )
    monthly_df = warehouse.monthly.contents().select(
        lit("type_month").alias("summary"),
        utc_date("month").alias("period_start"),
        col("complaint_type").alias("group_value"),
        "complaint_count",
        "avg_resolution_hours",
    )
    return daily_df.unionByName(monthly_df, allowMissingColumns=True)


REFRESH_SUMMARIES_SQL = f"""
WITH {_STORED_AND_NEW_CTES}
SELECT 'day_borough' AS summary, created_at::DATE AS period_start, borough AS group_value,
       nullif(count(*) FILTER (NOT is_new), 0) AS stale_count, count(*) AS complaint_count,
       NULL::DOUBLE AS avg_resolution_hours
FROM loaded WHERE borough IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'type_month', date_trunc('month', created_at)::DATE, complaint_type,
       nullif(count(*) FILTER (NOT is_new), 0), count(*), avg({sql.RESOLUTION_HOURS})
FROM loaded GROUP BY ALL
"""


def summary_delta_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally refresh the monthly summary after a load and return the affected groups."""
    dataset = Dataset(spark, sf_dir)
    warehouse = create_seeded_warehouse(dataset)
    warehouse.monthly.refresh(warehouse.requests)
    append_clean_rows(warehouse.requests, dataset.feed())
    group_keys = list(warehouse.monthly.groups)
    delta_df = warehouse.monthly.catch_up(warehouse.requests)
    affected_groups_df = delta_df.select(
        *group_keys, col("complaint_count").alias("added_count")
    )
    return affected_groups_df.join(warehouse.monthly.contents(), group_keys)


SUMMARY_DELTA_REFRESH_SQL = f"""
WITH {_STORED_AND_NEW_CTES}
SELECT date_trunc('month', created_at)::TIMESTAMP AS month, complaint_type,
       count(*) FILTER (is_new) AS added_count, count(*) AS complaint_count,
       avg({sql.RESOLUTION_HOURS}) AS avg_resolution_hours
FROM loaded GROUP BY ALL HAVING added_count > 0
"""


def summary_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first ten rows of the materialized daily summary."""
    warehouse = create_seeded_warehouse(Dataset(spark, sf_dir))
    warehouse.daily.refresh(warehouse.requests)
    return summaries.sort_daily_summary(warehouse.daily.contents()).limit(10)


SUMMARY_PREVIEW_SQL = f"""
WITH {sql.STORED_CTE}
SELECT created_at::DATE AS complaint_date, borough, count(*) AS complaint_count
FROM stored WHERE borough IS NOT NULL GROUP BY ALL ORDER BY 1 DESC, 2 LIMIT 10
"""


def request_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize and return the dashboard cube over month, borough and complaint type."""
    cube_df = summaries.request_cube(Dataset(spark, sf_dir).requests())
    return save_as_table(cube_df, scratch_path(spark, "request_cube")).read()


REQUEST_CUBE_SQL = f"""
WITH {sql.STORED_CTE}
SELECT grouping(month, borough, complaint_type)::INT AS rollup_level, month, borough,
       complaint_type, count(*) AS complaint_count, count(*) - count(closed_at) AS open_count,
       avg({sql.RESOLUTION_HOURS}) AS avg_resolution_hours
FROM (SELECT *, date_trunc('month', created_at)::TIMESTAMP AS month FROM stored)
GROUP BY CUBE (month, borough, complaint_type) HAVING count(*) > 0
"""


def upsert_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the feed's latest valid row per key and return the request table."""
    dataset = Dataset(spark, sf_dir)
    request_table = create_seeded_warehouse(dataset, action=STRING).requests
    corrections.upsert_latest(request_table, dataset.feed())
    return (
        request_table.read()
        .select(*REQUEST_COLUMNS, "action")
        .fillna({"action": "unchanged"})
    )


UPSERT_LATEST_SQL = f"""
WITH {sql.STORED_CTE}, {sql.FEED_CTES}, {_LATEST_VALID_CTE},
changes AS (SELECT {sql.COLUMNS} FROM latest EXCEPT SELECT {sql.COLUMNS} FROM stored)
SELECT *, if(unique_key IN (SELECT unique_key FROM stored), 'updated', 'inserted') AS action
FROM changes
UNION ALL SELECT {sql.COLUMNS}, 'unchanged' FROM stored ANTI JOIN changes USING (unique_key)
"""


def request_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize and return the SCD Type 2 history of each request in the feed."""
    history_df = corrections.request_history(Dataset(spark, sf_dir).feed())
    return save_as_table(history_df, scratch_path(spark, "request_history")).read()


REQUEST_HISTORY_SQL = f"""
WITH {sql.FEED_CTES},
states AS (
    FROM typed WHERE fault IS NULL
    QUALIFY source_pos = max(source_pos) OVER (PARTITION BY unique_key, delivered_on)),
changes AS (
    FROM states
    QUALIFY ({sql.VALUE_COLUMNS}) IS DISTINCT FROM
            lag(({sql.VALUE_COLUMNS})) OVER (PARTITION BY unique_key ORDER BY delivered_on))
SELECT {sql.COLUMNS}, (row_number() OVER by_date)::INT AS version_no, delivered_on AS valid_from,
       lead(delivered_on) OVER by_date AS valid_to
FROM changes WINDOW by_date AS (PARTITION BY unique_key ORDER BY delivered_on)
"""


def quarantine_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reprocess quarantined rows with the current validation rules and return those recovered."""
    dataset = Dataset(spark, sf_dir)
    warehouse = create_seeded_warehouse(dataset, run_date=DATE, valid_copies=BIGINT)
    recovered_df = corrections.replay_quarantine(
        warehouse.requests, dataset.bad_rows(), warehouse.quarantine
    )
    return recovered_df.select(*REQUEST_COLUMNS, "run_date", "valid_copies")


QUARANTINE_REPLAY_SQL = f"""
WITH {sql.STORED_CTE}, {sql.typed("bad_rows")}
SELECT {sql.COLUMNS}, run_date, count(*) OVER (PARTITION BY unique_key) AS valid_copies
FROM typed ANTI JOIN stored USING (unique_key)
WHERE fault IS NULL
QUALIFY row_number() OVER (
    PARTITION BY unique_key
    ORDER BY run_date, {sql.VALUE_COLUMNS.replace(",", " NULLS FIRST,")} NULLS FIRST) = 1
"""


def partitioned_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write requests partitioned by creation year and return control totals by year and borough."""
    dataset = Dataset(spark, sf_dir)
    request_table = create_empty_warehouse(dataset).requests.create()
    request_table.overwrite(dataset.requests())
    by_year_borough = request_table.read().groupBy("created_year", "borough")
    return by_year_borough.agg(
        count("*").alias("request_count"),
        count("closed_at").alias("closed_count"),
        count_distinct("complaint_type").alias("type_count"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    )


PARTITIONED_LAYOUT_SQL = f"""
WITH {sql.STORED_CTE}
SELECT year(created_at)::INT AS created_year, borough, count(*) AS request_count,
       count(closed_at) AS closed_count, count(DISTINCT complaint_type) AS type_count,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM stored GROUP BY ALL
"""


def compact_nightly_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact nightly files and return control totals and before/after file counts by year."""
    dataset = Dataset(spark, sf_dir)
    request_table = create_empty_warehouse(dataset).requests.create()
    maintenance.restore_nightly_files(request_table, dataset.requests())
    files_before = _file_counts(request_table).alias("files_before")
    maintenance.compact(request_table)
    by_year = request_table.read().groupBy("created_year")
    return by_year.agg(
        count("*").alias("request_count"),
        count("closed_at").alias("closed_count"),
        F.min("unique_key").alias("min_key"),
        F.max("unique_key").alias("max_key"),
    ).select("*", files_before, _file_counts(request_table).alias("files_after"))


def _file_counts(request_table: RequestTable) -> Column:
    stats_by_year = maintenance.get_file_stats_by_year(request_table)
    counts = lit([stats.count for stats in stats_by_year.values()]).cast(
        "array<bigint>"
    )
    return map_from_arrays(lit(list(stats_by_year)).cast("array<int>"), counts)[
        col("created_year")
    ]


def table_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Analyze the request table and return its stored column statistics."""
    return create_seeded_warehouse(Dataset(spark, sf_dir)).requests.analyze()


def rollback_unfinished_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll back runs after the last completed one and return retained and rolled-back requests."""
    warehouse = create_seeded_warehouse(Dataset(spark, sf_dir), with_ledger=True)
    rolled_back_df = roll_back(warehouse)
    return warehouse.requests.contents().unionByName(
        rolled_back_df, allowMissingColumns=True
    )


ROLLBACK_UNFINISHED_RUNS_SQL = f"""
WITH {sql.STORED_CTE}, {sql.RUNS_CTE},
undone AS (
    SELECT id FROM runs r WHERE NOT EXISTS (
        FROM runs c WHERE status = 'completed' AND (c.started_at, c.id) >= (r.started_at, r.id))),
owned AS (
    SELECT *,
           (SELECT arg_max(id, (started_at, id)) FROM runs WHERE started_at <= ingested_at) AS run
    FROM stored)
SELECT {sql.COLUMNS}, ingested_at, id AS undone_run FROM owned LEFT JOIN undone ON id = run
"""


def warehouse_sql(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Query counts by table and year from a separate SQL session after a load and refresh."""
    dataset = Dataset(spark, sf_dir)
    warehouse = create_empty_warehouse(dataset).initialize()
    warehouse.requests.append(dataset.requests())
    run_concurrently(spark, warehouse.requests.analyze, warehouse.catch_up)
    run_load(warehouse, create_export_folder(dataset))
    warehouse.catch_up()

    analyst_session = Warehouse(spark.newSession(), warehouse.root).connect()
    return analyst_session.sql("""
        SELECT 'service_requests' AS table_name, year(created_at) AS created_year,
               count(*) AS row_count, count(*) AS complaint_count,
               (SELECT max(row_count) FROM column_statistics) AS analyzed_rows
        FROM service_requests GROUP BY 2
        UNION ALL
        SELECT 'mv_complaints_by_day_borough', year(complaint_date), count(*),
               sum(complaint_count), NULL
        FROM mv_complaints_by_day_borough GROUP BY 2
        UNION ALL
        SELECT 'mv_complaints_by_type_month', year(month), count(*), sum(complaint_count), NULL
        FROM mv_complaints_by_type_month GROUP BY 2""")


WAREHOUSE_SQL_SQL = f"""
WITH {sql.STORED_CTE}, {sql.EXPORTS_CTES}, {sql.NEW_ROWS_CTE},
loaded AS (SELECT {sql.COLUMNS} FROM stored UNION ALL SELECT {sql.COLUMNS} FROM fresh)
SELECT 'service_requests' AS table_name, year(created_at)::INT AS created_year,
       count(*) AS row_count, count(*) AS complaint_count,
       (SELECT count(*) FROM loaded) AS analyzed_rows
FROM loaded GROUP BY 2
UNION ALL
SELECT 'mv_complaints_by_day_borough', year(created_at)::INT,
       count(DISTINCT (created_at::DATE, borough)), count(*), NULL
FROM loaded WHERE borough IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'mv_complaints_by_type_month', year(created_at)::INT,
       count(DISTINCT (month(created_at), complaint_type)), count(*), NULL
FROM loaded GROUP BY 2
"""
