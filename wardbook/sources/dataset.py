"""Readers for the six Parquet tables that queries run on, each stored as ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardbook import schemas
from wardbook.session import configure_session


class Dataset:
    """Reads the tables in a data directory using explicit schemas, without schema inference."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_session(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, table_name: str) -> str:
        """Return the path of the given table."""
        return f"{self.folder}/{table_name}.parquet"

    def requests(self) -> DataFrame:
        """Read the stored service requests."""
        return self._read("service_requests", schemas.STORED_REQUESTS_SCHEMA)

    def feed(self) -> DataFrame:
        """Read the nightly deliveries that have not been loaded yet."""
        return self._read("raw_requests", schemas.FEED_SCHEMA)

    def ledger(self) -> DataFrame:
        """Read the run ledger, which has one row per previous run."""
        return self._read("etl_watermarks", schemas.LEDGER_SCHEMA)

    def export_records(self) -> DataFrame:
        """Read the records of archived CSV exports."""
        return self._read("export_records", schemas.EXPORT_RECORDS_SCHEMA)

    def bad_rows(self) -> DataFrame:
        """Read the raw rows quarantined by previous runs."""
        return self._read("bad_rows", schemas.BAD_ROWS_SCHEMA)

    def report_files(self) -> DataFrame:
        """Read the unparsed JSON reports of previous runs."""
        return self._read("run_reports", schemas.REPORT_FILES_SCHEMA)

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table_name))
