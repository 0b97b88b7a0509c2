"""Address, grid cell and incident queries over geolocated requests."""

from pyspark.sql import DataFrame, SparkSession

from wardbook.analytics import addresses, incidents, maps
from wardbook.queries import shared_sql as sql
from wardbook.sources.dataset import Dataset

_NEAR_PAIRS_CTE = """near AS (
    SELECT a.unique_key AS a, a.created_at AS a_time, b.unique_key AS b, b.created_at AS b_time
    FROM located a JOIN located b
      ON a.complaint_type = b.complaint_type
     AND a.created_at BETWEEN b.created_at - INTERVAL 1 HOUR AND b.created_at + INTERVAL 1 HOUR
    WHERE 2 * 6371000 * asin(sqrt(
        sin(radians(b.latitude - a.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
          * sin(radians(b.longitude - a.longitude) / 2) ** 2)) <= 100)"""


def location_heatmap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count complaints per grid cell and report each cell's most frequent type."""
    return maps.location_heatmap(Dataset(spark, sf_dir).requests())


LOCATION_HEATMAP_SQL = f"""
WITH {sql.STORED_CTE}
SELECT cell_row, cell_col, count(*) AS complaint_count, count(*) - count(closed_at) AS open_count,
       count(DISTINCT (latitude, longitude)) AS address_count,
       first(complaint_type ORDER BY n DESC, complaint_type) AS top_type, max(n) AS top_type_count
FROM (SELECT *, count(*) OVER (PARTITION BY cell_row, cell_col, complaint_type) AS n FROM located)
GROUP BY ALL
"""


def borough_location_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find requests whose borough differs from the majority borough of their grid cell."""
    return maps.borough_location_audit(Dataset(spark, sf_dir).requests())


BOROUGH_LOCATION_AUDIT_SQL = f"""
WITH {sql.STORED_CTE},
shares AS (
    SELECT cell_row, cell_col, borough AS majority_borough, count(*) AS n,
           (sum(count(*)) OVER (PARTITION BY cell_row, cell_col))::BIGINT AS cell_requests
    FROM located WHERE borough IS NOT NULL GROUP BY 1, 2, 3)
SELECT unique_key, borough, majority_borough, cell_requests, n / cell_requests AS majority_share
FROM located JOIN shares USING (cell_row, cell_col)
WHERE 2 * n > cell_requests AND borough <> majority_borough
"""


def hotspot_regions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find contiguous regions of high-volume grid cells for each complaint type."""
    return maps.hotspot_regions(Dataset(spark, sf_dir).requests())


HOTSPOT_REGIONS_SQL = f"""
WITH RECURSIVE {sql.STORED_CTE},
hot AS (
    FROM (SELECT complaint_type, [cell_row, cell_col] AS cell, count(*) AS n
          FROM located GROUP BY ALL)
    WINDOW of_type AS (PARTITION BY complaint_type)
    QUALIFY n * count(*) OVER of_type >= 2 * sum(n) OVER of_type),
touching AS (
    SELECT complaint_type, a.cell, b.cell AS other FROM hot a JOIN hot b USING (complaint_type)
    WHERE abs(a.cell[1] - b.cell[1]) <= 1 AND abs(a.cell[2] - b.cell[2]) <= 1),
reach AS (
    SELECT complaint_type, cell AS origin, n, cell FROM hot
    UNION
    SELECT complaint_type, origin, n, other FROM reach JOIN touching USING (complaint_type, cell))
SELECT complaint_type, least_cell[1] AS cell_row, least_cell[2] AS cell_col, count(*) AS cell_count,
       sum(n)::BIGINT AS complaint_count, max(n) AS peak_count
FROM (SELECT complaint_type, origin, n, min(cell) AS least_cell FROM reach GROUP BY ALL)
GROUP BY ALL
"""


def service_zones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster requests into 20 service zones with k-means and return their centroids and sizes."""
    return maps.service_zones(Dataset(spark, sf_dir).requests())


_LLOYD_STEP = """
zones_{after} AS MATERIALIZED (
    SELECT zone_no, coalesce(avg(p.latitude), z.latitude) AS latitude,
           coalesce(avg(p.longitude), z.longitude) AS longitude, count(unique_key) AS request_count
    FROM zones_{before} z LEFT JOIN (
        SELECT unique_key, l.latitude, l.longitude,
               min(((l.latitude - c.latitude) ** 2 + (0.76 * (l.longitude - c.longitude)) ** 2,
                    zone_no))[2] AS zone_no
        FROM located l, zones_{before} c GROUP BY 1, 2, 3) p USING (zone_no)
    GROUP BY zone_no, z.latitude, z.longitude)"""

SERVICE_ZONES_SQL = f"""
WITH {sql.STORED_CTE},
zones_0 AS (
    SELECT (row_number() OVER (ORDER BY n DESC, y, x))::INT AS zone_no, latitude, longitude
    FROM (SELECT floor(latitude * 50) AS y, floor(longitude * 50) AS x, count(*) AS n,
                 avg(latitude) AS latitude, avg(longitude) AS longitude
          FROM located GROUP BY 1, 2)
    QUALIFY zone_no <= 20),
{",".join(_LLOYD_STEP.format(before=step, after=step + 1) for step in range(10))}
SELECT * FROM zones_10
"""


def repeat_complaints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find complaints that recur at an address within 30 days of the previous one's closure."""
    return addresses.repeat_complaints(Dataset(spark, sf_dir).requests())


REPEAT_COMPLAINTS_SQL = f"""
WITH {sql.STORED_CTE}
SELECT unique_key, complaint_type, lag(unique_key) OVER site AS previous_key,
       (epoch_us(created_at) - epoch_us(lag(closed_at) OVER site)) / 1e6 / 3600 AS hours_since_close
FROM located
WINDOW site AS (PARTITION BY latitude, longitude, complaint_type ORDER BY created_at, unique_key)
QUALIFY hours_since_close BETWEEN 0 AND 720 AND lag(closed_at >= created_at) OVER site
"""


def chronic_addresses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive months with complaints at the same address."""
    return addresses.chronic_addresses(Dataset(spark, sf_dir).requests())


CHRONIC_ADDRESSES_SQL = f"""
WITH {sql.STORED_CTE},
dated AS (SELECT *, date_trunc('month', created_at)::DATE AS month FROM located),
streaks AS (
    SELECT *, month - to_months(
        (dense_rank() OVER (PARTITION BY latitude, longitude ORDER BY month))::INT) AS streak
    FROM dated)
SELECT latitude, longitude, min(month) AS first_month, max(month) AS last_month,
       count(DISTINCT month)::INT AS month_count, count(*) AS complaint_count,
       count(DISTINCT complaint_type) AS type_count
FROM streaks GROUP BY latitude, longitude, streak HAVING month_count >= 3
"""


def type_cooccurrence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the lift of complaint type pairs that co-occur at five or more addresses."""
    return addresses.type_cooccurrence(Dataset(spark, sf_dir).requests())


TYPE_COOCCURRENCE_SQL = f"""
WITH {sql.STORED_CTE},
presence AS (
    SELECT *, count(*) OVER (PARTITION BY complaint_type) AS addresses
    FROM (SELECT DISTINCT latitude, longitude, complaint_type FROM located)
    WHERE complaint_type <> ''),
pairs AS (
    SELECT a.complaint_type AS type_a, b.complaint_type AS type_b, count(*) AS shared_addresses,
           a.addresses AS addresses_a, b.addresses AS addresses_b
    FROM presence a JOIN presence b USING (latitude, longitude)
    WHERE type_a < type_b GROUP BY ALL HAVING count(*) >= 5)
SELECT *, shared_addresses * (SELECT count(DISTINCT (latitude, longitude)) FROM presence)
          / (addresses_a * addresses_b) AS lift
FROM pairs
"""


def approx_distinct_addresses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distinct address count per borough, by month and overall."""
    return addresses.approx_distinct_addresses(Dataset(spark, sf_dir).requests())


def frequent_addresses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find addresses that each account for at least 0.2% of all geolocated requests."""
    return addresses.frequent_addresses(Dataset(spark, sf_dir).requests())


FREQUENT_ADDRESSES_SQL = f"""
WITH {sql.STORED_CTE}
SELECT latitude, longitude, count(*) AS request_estimate,
       (sum(count(*)) OVER ())::BIGINT AS located_total
FROM located GROUP BY 1, 2 QUALIFY request_estimate * 500 >= located_total
"""


def nearby_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find requests within one hour and 100 metres of an earlier request of the same type."""
    return incidents.nearby_duplicates(Dataset(spark, sf_dir).requests())


NEARBY_DUPLICATES_SQL = f"""
WITH {sql.STORED_CTE}, {_NEAR_PAIRS_CTE}
SELECT b AS unique_key, count(*) AS match_count, first(a ORDER BY a_time, a) AS original_key
FROM near WHERE (a_time, a) < (b_time, b) GROUP BY b
"""


def incident_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each geolocated request to an incident: a connected component of nearby requests."""
    return incidents.incident_clusters(Dataset(spark, sf_dir).requests())


INCIDENT_CLUSTERS_SQL = f"""
WITH RECURSIVE {sql.STORED_CTE}, {_NEAR_PAIRS_CTE},
reach AS (
    SELECT unique_key, unique_key AS member, created_at FROM located
    UNION SELECT unique_key, b, b_time FROM reach JOIN near ON a = member)
SELECT unique_key, min(member) AS incident_key, count(*) AS incident_size,
       min(created_at) AS incident_start
FROM reach GROUP BY ALL
"""
