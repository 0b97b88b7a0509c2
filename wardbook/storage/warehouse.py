"""The warehouse: the request table, run ledger and both summaries under one root directory."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, lit, map_from_arrays
from pyspark.sql.types import DataType

from wardbook.schemas import LANDED_FILES_SCHEMA
from wardbook.session import configure_session, run_concurrently
from wardbook.storage.catalog import Catalog
from wardbook.storage.ledger import RunLedger
from wardbook.storage.progress import ProgressLog
from wardbook.storage.quarantine import Quarantine
from wardbook.storage.requests import RequestTable
from wardbook.storage.summary_tables import DailySummary, MonthlySummary
from wardbook.storage.table import Table


class Warehouse:
    """Entry point to the tables under ``root``. Constructing it reads and writes no data."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        lineage: Mapping[str, DataType] | None = None,
    ):
        self.spark = configure_session(spark)
        self.root = root = str(root).rstrip("/")
        self.requests = RequestTable(spark, f"{root}/service_requests", lineage)
        self.ledger = RunLedger(spark, f"{root}/etl_watermarks")
        self.daily = DailySummary(spark, f"{root}/mv_complaints_by_day_borough")
        self.monthly = MonthlySummary(spark, f"{root}/mv_complaints_by_type_month")
        self.quarantine = Quarantine.by_run_date(spark, f"{root}/bad_rows")
        self.progress = ProgressLog(spark, f"{root}/load_progress", self.requests)
        self.landed_files = Table(spark, f"{root}/landed_files", LANDED_FILES_SCHEMA)
        self.report_folder = f"{root}/runs"
        self.summaries = (self.daily, self.monthly)
        self.tables = (self.requests, self.ledger, *self.summaries)
        self.catalog = Catalog(spark, root)
        self._named_in_sql = (*self.tables, self.requests.statistics)
        for table in self._named_in_sql:
            table.after_write = self.catalog.publish

    def initialize(
        self, requests: str | None = None, ledger: str | None = None
    ) -> "Warehouse":
        """Create any missing tables, leaving existing tables and their data unchanged.

        ``requests`` and ``ledger`` are Parquet paths that seed new tables without being copied.
        """
        self.requests.create(adopt=requests)
        self.ledger.create(adopt=ledger)
        for summary in self.summaries:
            summary.create()
        return self

    def refresh(self, concurrently: bool = False) -> None:
        """Fully refresh both summaries, sequentially or concurrently.

        Each refresh is atomic and never blocks readers: they see either the old or the new
        summary, and a failed refresh leaves the old one in place.
        """
        refresh_tasks = [
            partial(summary.refresh, self.requests) for summary in self.summaries
        ]
        if concurrently:
            run_concurrently(self.spark, *refresh_tasks)
        else:
            for refresh in refresh_tasks:
                refresh()

    def catch_up(self) -> None:
        """Update both summaries, incrementally from newly loaded files where possible."""
        run_concurrently(
            self.spark, *(partial(s.catch_up, self.requests) for s in self.summaries)
        )

    def connect(self) -> SparkSession:
        """Register the tables in the catalog and set their database as the current database.

        The entries are persistent and are updated on each write from a session using that catalog.
        """
        self.catalog.create()
        for table in self._named_in_sql:
            self.catalog.publish(table)
        self.spark.catalog.setCurrentDatabase(self.catalog.database)
        return self.spark

    def describe(self) -> DataFrame:
        """Return one row per table and column, with its stored type and the table's row count."""
        return reduce(DataFrame.unionByName, map(self._describe, self.tables))

    def _describe(self, table: Table) -> DataFrame:
        fields = [
            f for f in table.stored_schema() if f.name not in table.helper_columns
        ]
        column_types = map_from_arrays(
            lit([field.name for field in fields]),
            lit([field.dataType.simpleString() for field in fields]),
        )
        row_count_df = table.contents().agg(count("*").alias("row_count"))
        return row_count_df.select(
            lit(table.name).alias("table_name"),
            explode(column_types).alias("column_name", "data_type"),
            "row_count",
        )
