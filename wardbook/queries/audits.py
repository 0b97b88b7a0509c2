"""Data-quality reports about the feed, the stored table and past runs."""

from pyspark.sql import DataFrame, SparkSession

from wardbook.operators.cleaning import get_valid_rows
from wardbook.quality import bookmarks, feed, reconciliation, runs, stored
from wardbook.queries import shared_sql as sql
from wardbook.queries.workspace import create_seeded_warehouse
from wardbook.sources.dataset import Dataset
from wardbook.storage.ledger import get_current_bookmark
from wardbook.storage.scratch import materialize


def quality_by_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each delivery's rows by cleaning outcome."""
    return feed.quality_by_delivery(Dataset(spark, sf_dir).feed())


QUALITY_BY_DELIVERY_SQL = f"""
WITH {sql.FEED_BY_DELIVERY_CTES}
SELECT delivered_on, outcome, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY delivered_on) AS share,
       min(source_pos) AS first_pos
FROM labelled GROUP BY 1, 2
"""


def rule_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows that fail each validation rule, and those that fail only that rule."""
    return feed.measure_rule_impact(Dataset(spark, sf_dir).feed())


RULE_IMPACT_SQL = f"WITH {sql.FEED_CTES}" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS rule_name, count(*) AS rows_checked, count(*) FILTER ({predicate}) AS failing,
           count(*) FILTER (fault = '{name}') AS failing_first,
           count(*) FILTER ({predicate} AND list_sum([{", ".join(sql.VIOLATION_PREDICATES.values())}]) = 1)
               AS failing_alone
    FROM labelled WHERE parse_fault IS NULL AND outcome <> 'duplicate'"""
    for name, predicate in sql.VIOLATION_PREDICATES.items()
)


def dedup_per_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows kept and dropped when cleaning the feed in batches of 100 parseable rows."""
    return feed.dedup_per_batch(Dataset(spark, sf_dir).feed())


DEDUP_PER_BATCH_SQL = f"""
WITH {sql.FEED_CTES}, {sql.batched_cte(100)},
marked AS (
    SELECT *, is_first AND fault IS NULL AS is_kept,
           min(batch_no) FILTER (is_first AND fault IS NULL) OVER (PARTITION BY unique_key) AS debut
    FROM batched)
SELECT batch_no, min(source_pos) AS first_pos, max(source_pos) AS last_pos, count(*) AS row_count,
       count(*) FILTER (NOT is_first) AS duplicates,
       count(*) FILTER (is_first AND NOT is_kept) AS invalid, count(*) FILTER (is_kept) AS kept,
       count(*) FILTER (is_kept AND debut < batch_no) AS kept_before
FROM marked GROUP BY ALL
"""


def timestamp_layout_census(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each delivery's rows by timestamp format."""
    return feed.count_timestamp_formats(Dataset(spark, sf_dir).feed())


TIMESTAMP_LAYOUT_CENSUS_SQL = f"""
WITH {sql.FEED_CTES}
SELECT delivered_on,
       CASE WHEN coalesce(created_date, '') = '' THEN 'blank'
            WHEN created_at IS NULL THEN 'unreadable'
            WHEN created_date NOT LIKE '%:%' THEN 'date_only'
            WHEN created_date LIKE '%T%' THEN 't'
            WHEN created_date LIKE '%-%' THEN 'space'
            WHEN regexp_extract(created_date, ' ([0-9]+):', 1)::INT = hour(created_at) THEN 'us_24'
            ELSE 'us_12' END AS layout,
       count(*) AS row_count, min(created_at) AS earliest, max(created_at) AS latest
FROM typed GROUP BY ALL
"""


def raw_field_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each field of the raw feed."""
    return feed.profile_raw_fields(Dataset(spark, sf_dir).feed())


RAW_FIELD_PROFILE_SQL = f"""
WITH cells AS (
    SELECT field_name, value, nullif({sql.trim("value")}, '') AS text
    FROM raw_requests UNPIVOT INCLUDE NULLS (value FOR field_name IN ({sql.RAW_COLUMNS}))),
counted AS (SELECT *, count(text) OVER (PARTITION BY field_name, text) AS n FROM cells)
SELECT field_name, count(*) FILTER (coalesce(value, '') = '') AS null_count,
       count(*) FILTER (value <> '' AND text IS NULL) AS blank_count, count(text) AS filled_count,
       count(*) FILTER (text <> value) AS padded_count, count(DISTINCT text) AS distinct_count,
       max(length(text))::INT AS max_length, first(text ORDER BY n DESC, text) AS top_value,
       nullif(max(n), 0) AS top_count
FROM counted GROUP BY ALL
"""


def duplicate_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate keys and report whether their rows conflict."""
    return feed.find_duplicate_conflicts(Dataset(spark, sf_dir).feed())


_DIFFERING_COLUMNS_SQL = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in sorted(sql.VALUE_COLUMNS.split(", "))
)

DUPLICATE_CONFLICTS_SQL = f"""
WITH {sql.FEED_CTES}
SELECT unique_key, count(*) AS copies, count(DISTINCT ({sql.VALUE_COLUMNS})) AS versions,
       min(source_pos) AS first_pos, concat_ws(',', {_DIFFERING_COLUMNS_SQL}) AS differing_columns,
       coalesce(min(source_pos) FILTER (fault IS NULL) > first_pos, false) AS valid_copy_lost
FROM typed WHERE parse_fault IS NULL GROUP BY unique_key HAVING count(*) > 1
"""


def audit_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a deterministic sample of 50 raw rows per error type."""
    return feed.draw_audit_sample(Dataset(spark, sf_dir).feed())


def resent_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise the closures and updates in the feed that insert-only loading ignores."""
    dataset = Dataset(spark, sf_dir)
    return reconciliation.summarise_resent_changes(dataset.feed(), dataset.requests())


RESENT_CHANGES_SQL = f"""
WITH {sql.STORED_CTE}, {sql.FEED_CTES},
sent AS (
    FROM typed WHERE fault IS NULL
    QUALIFY source_pos = max(source_pos) OVER (PARTITION BY unique_key)),
kinds AS (
    SELECT h.complaint_type, h.closed_at IS NULL AND s.closed_at IS NOT NULL AS closes,
           h.closed_at IS NOT NULL AND s.closed_at IS NULL AS reopens,
           h.created_at <> s.created_at OR coalesce(h.closed_at <> s.closed_at, false) AS retimes,
           h.complaint_type <> s.complaint_type OR h.descriptor IS DISTINCT FROM s.descriptor
               AS rewords,
           (h.borough, h.latitude, h.longitude)
               IS DISTINCT FROM (s.borough, s.latitude, s.longitude) AS moves
    FROM stored h JOIN sent s USING (unique_key))
SELECT complaint_type, count(*) AS resent,
       count(*) FILTER (NOT (closes OR reopens OR retimes OR rewords OR moves)) AS identical,
       count(*) FILTER (closes) AS newly_closed, count(*) FILTER (reopens) AS reopened,
       count(*) FILTER (retimes) AS retimed, count(*) FILTER (rewords) AS reworded,
       count(*) FILTER (moves) AS moved
FROM kinds GROUP BY ALL
"""


def arrival_lateness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how many days late new requests arrive."""
    dataset = Dataset(spark, sf_dir)
    return reconciliation.measure_arrival_lateness(dataset.feed(), dataset.requests())


ARRIVAL_LATENESS_SQL = f"""
WITH {sql.STORED_CTE}, {sql.FEED_CTES}, {sql.NEW_ROWS_CTE}
SELECT days_late, count(*) AS request_count, max(share) AS cumulative_share
FROM (SELECT (delivered_on - created_at::DATE)::INT AS days_late,
             cume_dist() OVER (ORDER BY delivered_on - created_at::DATE) AS share
      FROM fresh)
GROUP BY ALL
"""


def feed_type_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the complaint type distributions of new and stored requests."""
    dataset = Dataset(spark, sf_dir)
    return reconciliation.measure_feed_type_drift(dataset.feed(), dataset.requests())


FEED_TYPE_DRIFT_SQL = f"""
WITH {sql.STORED_CTE}, {sql.FEED_CTES}, {sql.NEW_ROWS_CTE},
shares AS (
    SELECT complaint_type, coalesce(s.n, 0) AS stored_count, coalesce(f.n, 0) AS new_count,
           coalesce(s.n / sum(s.n) OVER (), 0) AS stored_share,
           coalesce(f.n / sum(f.n) OVER (), 0) AS new_share
    FROM (SELECT complaint_type, count(*) AS n FROM stored GROUP BY ALL) s
    FULL JOIN (SELECT complaint_type, count(*) AS n FROM fresh GROUP BY ALL) f
    USING (complaint_type))
SELECT *, new_share / nullif(stored_share, 0) AS share_ratio FROM shares
"""


def approx_stored_key_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test each valid feed key for approximate membership in a stored digest of the table's keys."""
    dataset = Dataset(spark, sf_dir)
    keys_df = materialize(
        get_valid_rows(dataset.feed()).select("unique_key").distinct(), "keys"
    )
    membership_df = create_seeded_warehouse(dataset).requests.screen(keys_df)
    return membership_df.withColumnRenamed("is_stored", "maybe_stored")


APPROX_STORED_KEY_CHECK_SQL = f"""
WITH {sql.FEED_CTES}
SELECT DISTINCT unique_key, unique_key IN (SELECT unique_key FROM service_requests) AS maybe_stored
FROM typed WHERE fault IS NULL
"""


def bookmark_damage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count requests each nightly load skips only because a future-dated row advanced the bookmark."""
    dataset = Dataset(spark, sf_dir)
    return bookmarks.measure_bookmark_loss(
        dataset.feed(), dataset.requests(), get_current_bookmark(dataset.ledger())
    )


BOOKMARK_DAMAGE_SQL = f"""
WITH {sql.STORED_CTE}, {sql.RUNS_CTE}, {sql.FEED_BY_DELIVERY_CTES},
marks AS (
    SELECT DATE '-infinity' AS since, false AS is_future,
           {{'time': created_at, 'key': unique_key}} AS mark
    FROM bookmark
    UNION ALL
    SELECT delivered_on, created_at::DATE > delivered_on, {{'time': created_at, 'key': unique_key}}
    FROM clean),
nights AS (
    SELECT delivered_on,
           (SELECT count(*) FROM marks WHERE since = delivered_on AND is_future) AS future_rows,
           (SELECT max(mark) FROM marks WHERE since < delivered_on) AS ordinary,
           (SELECT max(mark) FROM marks WHERE since < delivered_on AND NOT is_future) AS guarded
    FROM (SELECT DISTINCT delivered_on FROM typed)),
offered AS (
    SELECT delivered_on, mark.key AS key, ordinary IS NULL OR mark > ordinary AS by_ordinary,
           guarded IS NULL OR mark > guarded AS by_guarded
    FROM marks JOIN nights ON since = delivered_on
    WHERE mark.key NOT IN (SELECT unique_key FROM stored)),
skipped AS (
    SELECT min(delivered_on) FILTER (by_guarded) AS night
    FROM offered GROUP BY key HAVING NOT bool_or(by_ordinary))
SELECT delivered_on, future_rows,
       (SELECT count(*) FROM skipped WHERE night = delivered_on) AS skipped_count,
       CASE WHEN ordinary IS DISTINCT FROM guarded THEN ordinary.key END AS blocking_key
FROM nights
"""


def stored_table_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the stored rows that violate each table rule."""
    return stored.audit_stored_table(Dataset(spark, sf_dir).requests())


_TABLE_RULES = sql.VIOLATION_PREDICATES | {
    "blank_type": f"{sql.trim('complaint_type')} = ''",
    "lone_coordinate": "(latitude IS NULL) <> (longitude IS NULL)",
    "repeated_key": (
        "unique_key IN (SELECT unique_key FROM service_requests GROUP BY 1 HAVING count(*) > 1)"
    ),
}

STORED_TABLE_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS rule_name, count(*) AS rows_checked, count(*) FILTER (broken) AS violations,
           min(unique_key) FILTER (broken) AS first_key
    FROM (SELECT unique_key, {predicate} AS broken FROM service_requests)"""
    for name, predicate in _TABLE_RULES.items()
)


def key_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the key ranges missing from the stored table."""
    return stored.find_key_gaps(Dataset(spark, sf_dir).requests())


KEY_GAPS_SQL = f"""
WITH {sql.STORED_CTE}
SELECT lag(unique_key) OVER keys + 1 AS gap_start, unique_key - 1 AS gap_end,
       unique_key - lag(unique_key) OVER keys - 1 AS missing_count,
       lag(created_at) OVER keys AS created_before, created_at AS created_after
FROM stored WHERE unique_key > 0 WINDOW keys AS (ORDER BY unique_key) QUALIFY missing_count > 0
"""


def canonical_complaint_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each stored spelling of a complaint type to one canonical spelling."""
    return stored.canonicalise_complaint_types(Dataset(spark, sf_dir).requests())


CANONICAL_COMPLAINT_TYPES_SQL = f"""
WITH spellings AS (
    SELECT complaint_type, count(*) AS request_count,
           regexp_replace(lower({sql.trim("complaint_type")}), '{sql.WHITESPACE_PATTERN}+', ' ', 'g') AS form
    FROM service_requests GROUP BY complaint_type),
forms AS (
    SELECT form, sum(request_count) AS weight,
           first(complaint_type ORDER BY request_count DESC, complaint_type) AS spelling,
           [form[:i - 1] || form[i + 1:] FOR i IN range(1, length(form) + 1)] AS shortened
    FROM spellings WHERE form <> '' GROUP BY form),
targets AS (
    SELECT a.form, first(b.spelling ORDER BY b.weight DESC, b.form) AS canonical_type
    FROM forms a, forms b
    WHERE a.form IN b.shortened OR b.form IN a.shortened
       OR list_bool_or([pair[1] = pair[2] FOR pair IN list_zip(a.shortened, b.shortened)])
    GROUP BY a.form)
SELECT complaint_type, request_count, canonical_type FROM spellings JOIN targets USING (form)
"""


def high_watermark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recover the bookmark from the request table's high watermark."""
    return runs.get_high_watermark(Dataset(spark, sf_dir).requests())


HIGH_WATERMARK_SQL = f"""
WITH {sql.STORED_CTE}
SELECT max(created_at) AS last_created_at, max(unique_key) AS last_unique_key
FROM stored WHERE created_at = (SELECT max(created_at) FROM stored)
"""


def last_run_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored request count and the latest run in the ledger."""
    dataset = Dataset(spark, sf_dir)
    return runs.build_last_run_report(dataset.requests(), dataset.ledger())


LAST_RUN_REPORT_SQL = f"""
WITH {sql.RUNS_CTE}
SELECT record_count, run_id, run_mode, status, started_at, completed_at, rows_processed,
       rows_inserted, rows_skipped, last_created_at, last_unique_key
FROM (SELECT count(*) AS record_count FROM service_requests)
LEFT JOIN (FROM runs ORDER BY started_at DESC, id DESC LIMIT 1) ON true
"""


def ledger_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each run's reported insert count with its actual row count in the table."""
    dataset = Dataset(spark, sf_dir)
    return runs.reconcile_ledger(dataset.requests(), dataset.ledger())


LEDGER_RECONCILIATION_SQL = f"""
WITH {sql.STORED_CTE}, {sql.RUNS_CTE},
attributed AS (
    SELECT (SELECT id FROM runs WHERE started_at <= ingested_at
            ORDER BY started_at DESC, id DESC LIMIT 1) AS id, n
    FROM (SELECT ingested_at, count(*) AS n FROM stored GROUP BY ALL))
SELECT id, status, coalesce(rows_inserted, 0) AS rows_inserted, coalesce(n, 0) AS rows_found,
       coalesce(n, 0) - coalesce(rows_inserted, 0) AS difference
FROM runs FULL JOIN (SELECT id, sum(n)::BIGINT AS n FROM attributed GROUP BY id) USING (id)
"""


def run_throughput(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return stage durations and rows per second from the JSON run reports."""
    return runs.compute_run_throughput(Dataset(spark, sf_dir).report_files())


def _json_text(path: str) -> str:
    return (
        f"CASE WHEN json_type(doc, '$.{path}') = 'VARCHAR' THEN doc ->> '$.{path}' END"
    )


def _json_integer(path: str) -> str:
    cast_expr = f"try_cast(doc ->> '$.{path}' AS BIGINT)"
    return f"CASE WHEN json_type(doc, '$.{path}') LIKE '%BIGINT' THEN {cast_expr} END"


RUN_THROUGHPUT_SQL = f"""
WITH documents AS (
    SELECT file_name, CASE WHEN json_valid(report_json) THEN report_json END AS doc
    FROM run_reports),
members AS (
    SELECT file_name, coalesce(json_type(doc) = 'OBJECT', false) AS is_readable,
           {_json_text("run_id")} AS run_id, {_json_text("mode")} AS run_mode,
           {_json_text("status")} AS status, {_json_integer("rows.in")} AS rows_in,
           {_json_integer("durations_ms.extract")} AS extract_ms,
           {_json_integer("durations_ms.transform")} AS transform_ms,
           {_json_integer("durations_ms.load")} AS load_ms,
           {_json_integer("durations_ms.refresh_mv")} AS refresh_ms,
           list_sum([extract_ms, transform_ms, load_ms, refresh_ms]) AS total
    FROM documents)
SELECT * EXCLUDE (total), CASE WHEN total > 0 THEN 1e3 * rows_in / total END AS rows_per_second
FROM members
"""
