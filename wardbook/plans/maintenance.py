"""Request table maintenance: compact the small files produced by nightly loads."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    lit,
    pmod,
    unix_date,
    xxhash64,
)

from wardbook.functions.times import utc_date
from wardbook.storage import files
from wardbook.storage.requests import RequestTable
from wardbook.storage.scratch import materialize

TARGET_FILE_BYTES = 256 * 1024 * 1024
ROWS_PER_NIGHTLY_FILE = 500_000


class YearFileStats(NamedTuple):
    """File count and total size in bytes of one ``created_year`` partition."""

    count: int
    size: int


def get_file_stats_by_year(requests: RequestTable) -> dict[int, YearFileStats]:
    """Return the file count and total size of each year partition, excluding adopted data."""
    stats_by_year = {}
    for folder in requests.snapshot().folders:
        year = int(folder.rpartition("=")[2])
        part_files = files.glob(requests.spark, f"{folder}/part-*")
        count, size = stats_by_year.get(year, (0, 0))
        stats_by_year[year] = YearFileStats(
            count + len(part_files), size + sum(file.size for file in part_files)
        )
    return stats_by_year


def compact(requests: RequestTable, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact each year partition that has at least twice its target number of files.

    Each write replaces whole partitions atomically, so an interruption loses no data and a rerun
    compacts the rest. Large years are range-partitioned by the sort order to keep each file's
    min/max statistics narrow. Adopted data has no per-year sizes, so it is first rewritten into
    the table's own layout.
    """
    if requests.snapshot().adopted:
        requests.overwrite(requests.read())
    requests_df = requests.read()
    year_col = col("created_year")
    target_file_counts = {
        year: file_count
        for year, stats in sorted(get_file_stats_by_year(requests).items())
        if 0 < (file_count := math.ceil(stats.size / target_bytes)) <= stats.count / 2
    }
    if single_file_years := [
        year for year, file_count in target_file_counts.items() if file_count == 1
    ]:
        compacted_df = requests_df.filter(year_col.isin(single_file_years)).repartition(
            year_col
        )
        requests.replace_partitions(compacted_df, keep_tasks=True)
    for year, file_count in target_file_counts.items():
        if file_count > 1:
            sort_columns = (*requests.sort_order, "unique_key")
            compacted_df = requests_df.filter(year_col == year).repartitionByRange(
                file_count, *sort_columns
            )
            requests.replace_partitions(compacted_df, keep_tasks=True)


def restore_nightly_files(requests: RequestTable, df: DataFrame) -> None:
    """Overwrite the table using the file layout of nightly loads: one ingestion day per file.

    Each day gets its own Spark partitions, in proportion to its row count. There is only one row
    per calendar day to window and broadcast, so both stay small.
    """
    day = coalesce(unix_date(utc_date("ingested_at")), lit(-(2**31))).alias("day")
    days_df = df.groupBy(day).agg(
        ceil(F.count("*") / ROWS_PER_NIGHTLY_FILE).alias("tasks")
    )
    days_df = materialize(
        days_df.withColumn("end", F.sum("tasks").over(Window.orderBy("day"))), "days"
    )
    num_partitions = days_df.agg(F.max("end")).first()[0] or 1
    partition_id = col("end") - 1 - pmod(xxhash64("unique_key"), col("tasks"))
    joined_df = df.select("*", day).join(broadcast(days_df), "day")
    requests.overwrite(
        joined_df.repartitionById(num_partitions, partition_id.cast("int")),
        keep_tasks=True,
    )
