"""Request volume and resolution time reports, computed from the stored requests."""

from pyspark.sql import DataFrame, SparkSession

from wardbook.analytics import resolution, summaries, volume
from wardbook.queries import shared_sql as sql
from wardbook.sources.dataset import Dataset

_MONTHLY_CTE = f"""monthly AS (
    SELECT date_trunc('month', created_at)::TIMESTAMP AS month, complaint_type,
           count(*) AS complaint_count, avg({sql.RESOLUTION_HOURS}) AS avg_resolution_hours
    FROM stored GROUP BY ALL)"""

_DATE_SPINE_CTE = """days AS (
    SELECT unnest(generate_series(min(created_at::DATE), max(created_at::DATE), INTERVAL 1 DAY))
           ::DATE AS day
    FROM used)"""


def complaints_by_day_borough(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count complaints by day and borough."""
    return summaries.complaints_by_day_borough(Dataset(spark, sf_dir).requests())


COMPLAINTS_BY_DAY_BOROUGH_SQL = f"""
WITH {sql.STORED_CTE}
SELECT created_at::DATE AS complaint_date, borough, count(*) AS complaint_count
FROM stored WHERE borough IS NOT NULL GROUP BY ALL ORDER BY 1 DESC, 2
"""


def complaints_by_type_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return complaint counts and average resolution hours by month and complaint type."""
    return summaries.complaints_by_type_month(Dataset(spark, sf_dir).requests())


COMPLAINTS_BY_TYPE_MONTH_SQL = f"""
WITH {sql.STORED_CTE}, {_MONTHLY_CTE} SELECT * FROM monthly ORDER BY month DESC, complaint_count DESC
"""


def complaints_by_borough(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count complaints by borough."""
    return summaries.complaints_by_borough(Dataset(spark, sf_dir).requests())


COMPLAINTS_BY_BOROUGH_SQL = """
SELECT borough, count(*) AS complaint_count FROM service_requests GROUP BY ALL ORDER BY 2 DESC
"""


def recent_complaints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most recently created requests."""
    return summaries.recent_complaints(Dataset(spark, sf_dir).requests())


RECENT_COMPLAINTS_SQL = f"""
WITH {sql.STORED_CTE}
SELECT unique_key, created_at, complaint_type, borough
FROM stored ORDER BY created_at DESC, unique_key DESC LIMIT 10
"""


def record_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The number of stored requests."""
    return summaries.record_count(Dataset(spark, sf_dir).requests())


RECORD_COUNT_SQL = "SELECT count(*) AS record_count FROM service_requests"


def top_complaint_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five complaint types by count for each month and borough."""
    return volume.top_complaint_types(Dataset(spark, sf_dir).requests())


TOP_COMPLAINT_TYPES_SQL = f"""
WITH {sql.STORED_CTE},
counts AS (
    SELECT date_trunc('month', created_at)::TIMESTAMP AS month, borough, complaint_type,
           count(*) AS complaint_count
    FROM stored WHERE borough IS NOT NULL GROUP BY ALL)
SELECT month, borough,
       (row_number() OVER (PARTITION BY month, borough
                           ORDER BY complaint_count DESC, complaint_type))::INT AS type_rank,
       complaint_type, complaint_count,
       complaint_count / sum(complaint_count) OVER (PARTITION BY month, borough) AS share
FROM counts QUALIFY type_rank <= 5
"""


def daily_volume_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return gap-filled daily counts and moving averages for each borough."""
    return volume.daily_volume_trend(Dataset(spark, sf_dir).requests())


DAILY_VOLUME_TREND_SQL = f"""
WITH {sql.STORED_CTE}, used AS (FROM stored WHERE borough IS NOT NULL), {_DATE_SPINE_CTE},
series AS (
    SELECT day, b.borough, count(unique_key) AS n
    FROM days CROSS JOIN (SELECT DISTINCT borough FROM used) b
    LEFT JOIN used ON used.borough = b.borough AND created_at::DATE = day GROUP BY ALL)
SELECT day AS complaint_date, borough, n AS complaint_count,
       CASE WHEN count(*) OVER week = 7 THEN avg(n) OVER week END AS avg_7d,
       CASE WHEN count(*) OVER four_weeks = 28 THEN avg(n) OVER four_weeks END AS avg_28d,
       (sum(n) OVER (PARTITION BY borough, year(day) ORDER BY day))::BIGINT AS year_to_date
FROM series
WINDOW week AS (PARTITION BY borough ORDER BY day ROWS 6 PRECEDING),
       four_weeks AS (PARTITION BY borough ORDER BY day ROWS 27 PRECEDING)
"""


def daily_backlog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily opened, closed and backlog counts for each borough."""
    return volume.daily_backlog(Dataset(spark, sf_dir).requests())


DAILY_BACKLOG_SQL = f"""
WITH {sql.STORED_CTE}, used AS (FROM stored WHERE closed_at IS NULL OR closed_at >= created_at),
{_DATE_SPINE_CTE}
SELECT day AS backlog_date, borough,
       count(*) FILTER (created_at::DATE = day) AS opened_count,
       count(*) FILTER (closed_at::DATE = day) AS closed_count,
       count(*) FILTER (created_at::DATE <= day AND (closed_at IS NULL OR closed_at::DATE > day))
           AS backlog
FROM days, used GROUP BY ALL
"""


def daily_volume_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect daily volume spikes per complaint type against a trailing 28-day baseline."""
    return volume.daily_volume_spikes(Dataset(spark, sf_dir).requests())


DAILY_VOLUME_SPIKES_SQL = f"""
WITH {sql.STORED_CTE},
counts AS (SELECT created_at::DATE AS day, complaint_type, count(*) AS n FROM stored GROUP BY ALL),
baselines AS (
    SELECT c.day, c.complaint_type, c.n, coalesce(sum(b.n), 0) AS total,
           28 * coalesce(sum(b.n * b.n), 0) - total * total AS spread
    FROM counts c LEFT JOIN counts b
      ON b.complaint_type = c.complaint_type AND c.day - b.day BETWEEN 1 AND 28
    WHERE c.n >= 5 AND c.day >= (SELECT min(day) + 28 FROM counts) GROUP BY 1, 2, 3)
SELECT day AS complaint_date, complaint_type, n AS complaint_count, total / 28 AS baseline_mean,
       sqrt(spread) / 28 AS baseline_sd
FROM baselines WHERE 28 * n > total AND (28 * n - total) * (28 * n - total) > 9 * spread
"""


def year_over_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each complaint type's metrics month over month and year over year."""
    return volume.year_over_year(Dataset(spark, sf_dir).requests())


YEAR_OVER_YEAR_SQL = f"""
WITH {sql.STORED_CTE}, {_MONTHLY_CTE}
SELECT m.*, coalesce(p.complaint_count, 0) AS prior_month_count,
       coalesce(y.complaint_count, 0) AS prior_year_count,
       y.avg_resolution_hours AS prior_year_hours,
       m.complaint_count / y.complaint_count AS year_ratio
FROM monthly m
LEFT JOIN monthly p ON p.complaint_type = m.complaint_type AND p.month = m.month - INTERVAL 1 MONTH
LEFT JOIN monthly y ON y.complaint_type = m.complaint_type AND y.month = m.month - INTERVAL 1 YEAR
"""


def hour_of_week_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each complaint type's distribution by day of week and hour of day."""
    return volume.hour_of_week_profile(Dataset(spark, sf_dir).requests())


HOUR_OF_WEEK_PROFILE_SQL = f"""
WITH {sql.STORED_CTE}
SELECT complaint_type, d::INT AS day_of_week, h::INT AS hour_of_day,
       count(*) FILTER (isodow(created_at) = d AND hour(created_at) = h) AS complaint_count,
       complaint_count / count(*) AS share
FROM stored, range(1, 8) days (d), range(24) hours (h) GROUP BY 1, 2, 3
"""


def resolution_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return exact median and tail resolution hours by complaint type and borough."""
    return resolution.resolution_percentiles(Dataset(spark, sf_dir).requests())


RESOLUTION_PERCENTILES_SQL = f"""
SELECT complaint_type, borough, count(*) AS closed_count,
       quantile_cont({sql.RESOLUTION_HOURS}, 0.5) AS p50_hours, quantile_cont({sql.RESOLUTION_HOURS}, 0.9) AS p90_hours,
       quantile_cont({sql.RESOLUTION_HOURS}, 0.99) AS p99_hours, max({sql.RESOLUTION_HOURS}) AS max_hours
FROM service_requests WHERE closed_at >= created_at GROUP BY ALL
"""


def approx_resolution_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return approximate median and tail resolution hours by month and complaint type."""
    return resolution.approx_resolution_quantiles(Dataset(spark, sf_dir).requests())


def resolution_survival(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each complaint type's survival curve: the share still open by age in days."""
    return resolution.resolution_survival(Dataset(spark, sf_dir).requests())


RESOLUTION_SURVIVAL_SQL = f"""
WITH {sql.STORED_CTE},
aged AS (
    SELECT complaint_type, closed_at,
           (epoch_us(coalesce(closed_at, (SELECT max(greatest(created_at, closed_at)) FROM stored)))
            - epoch_us(created_at)) // 86400000000 AS age
    FROM stored WHERE closed_at IS NULL OR closed_at >= created_at),
steps AS (
    SELECT complaint_type, age::INT AS age_days,
           (SELECT count(*) FROM aged o
            WHERE o.complaint_type = a.complaint_type AND o.age >= a.age) AS at_risk,
           count(*) AS closed_count
    FROM aged a WHERE closed_at IS NOT NULL GROUP BY complaint_type, age)
SELECT *, product(1 - closed_count / at_risk) OVER (PARTITION BY complaint_type ORDER BY age_days)
          AS still_open_share
FROM steps
"""


def open_request_aging(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count open requests by age bucket for each borough and complaint type."""
    return resolution.open_request_aging(Dataset(spark, sf_dir).requests())


OPEN_REQUEST_AGING_SQL = f"""
WITH {sql.STORED_CTE},
aged AS (
    SELECT *, (epoch_us(max(created_at) OVER ()) - epoch_us(created_at)) // 86400000000 AS age
    FROM stored)
SELECT borough, complaint_type, count(*) AS open_count, count(*) FILTER (age < 7) AS days_0_6,
       count(*) FILTER (age BETWEEN 7 AND 29) AS days_7_29,
       count(*) FILTER (age BETWEEN 30 AND 89) AS days_30_89,
       count(*) FILTER (age >= 90) AS days_90_plus,
       first(unique_key ORDER BY created_at, unique_key) AS oldest_key,
       max(age)::INT AS oldest_age_days
FROM aged WHERE closed_at IS NULL GROUP BY ALL
"""
