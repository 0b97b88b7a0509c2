"""Streaming file sources, and helpers that replay a table through them in batches."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, pmod, unix_date, xxhash64
from pyspark.sql.types import StructType

from wardbook.schemas import FEED_SCHEMA, STORED_REQUESTS_SCHEMA
from wardbook.sources.csv_records import export_name, write_records
from wardbook.storage import files
from wardbook.storage.quarantine import LOSSLESS_CSV_OPTIONS
from wardbook.storage.scratch import scratch_path


@dataclass(frozen=True)
class Inbox:
    """An input directory for a streaming file source.

    A multi-file delivery must arrive atomically, by renaming a subdirectory into place.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    file_format: str
    options: Mapping[str, str]

    @classmethod
    def of_feed(cls, spark: SparkSession, input_dir: str) -> "Inbox":
        """Create an inbox for feed CSV files with a header row.

        The columns are ``source_pos``, ``delivered_on`` and the raw fields, in that order.
        """
        return cls(
            spark,
            str(input_dir),
            FEED_SCHEMA,
            "csv",
            {**LOSSLESS_CSV_OPTIONS, "enforceSchema": "false"},
        )

    @classmethod
    def of_requests(cls, spark: SparkSession, input_dir: str) -> "Inbox":
        """Create an inbox for Parquet files of newly stored requests."""
        return cls(spark, str(input_dir), STORED_REQUESTS_SCHEMA, "parquet", {})

    def stream(self) -> DataFrame:
        """Return a stream that reads each file in the directory and its subdirectories once."""
        reader = self.spark.readStream.option("recursiveFileLookup", "true")
        return reader.load(self.folder, self.file_format, self.schema, **self.options)

    def replay(
        self, df: DataFrame, batch_col: Column, num_batches: int
    ) -> Iterator[DataFrame]:
        """Move rows into the inbox in ``batch_col`` order, yielding the stream after each batch."""
        staging_dir = f"{self.folder}-held-back"
        writer = df.to(self.schema).withColumn("portion", batch_col).write
        writer.save(
            staging_dir, self.file_format, partitionBy="portion", **self.options
        )
        files.make_folder(self.spark, self.folder)
        for batch_id in range(num_batches):
            if files.exists(
                self.spark, batch_dir := f"{staging_dir}/portion={batch_id}"
            ):
                files.rename(self.spark, batch_dir, f"{self.folder}/{batch_id:05d}")
            yield self.stream()


def replay_feed(feed_df: DataFrame, num_batches: int = 2) -> Iterator[DataFrame]:
    """Replay the feed as a stream of whole deliveries, in equal date ranges, oldest first."""
    spark = feed_df.sparkSession
    epoch_day = unix_date("delivered_on")
    first_day, last_day = (
        feed_df.agg(F.min(epoch_day).alias("first"), F.max(epoch_day).alias("last"))
        .fillna(0)
        .first()
    )
    batch_col = floor(
        (epoch_day - first_day) * num_batches / (last_day - first_day + 1)
    )
    return Inbox.of_feed(spark, scratch_path(spark, "inbox")).replay(
        feed_df, batch_col, num_batches
    )


def replay_requests(
    requests_df: DataFrame, num_batches: int = 2
) -> Iterator[DataFrame]:
    """Replay requests as a stream batched by key hash, not event time, so most rows arrive late."""
    spark = requests_df.sparkSession
    batch_col = pmod(xxhash64("unique_key"), lit(num_batches))
    inbox = Inbox.of_requests(spark, scratch_path(spark, "inbox"))
    return inbox.replay(requests_df, batch_col, num_batches)


def replay_exports(records_df: DataFrame, num_batches: int = 2) -> Iterator[str]:
    """Replay whole archived exports in name order, yielding the landing directory per batch."""
    spark = records_df.sparkSession
    landing_dir = scratch_path(spark, "landing")
    staging_dir = scratch_path(spark, "exports")
    write_records(records_df, staging_dir)
    files.make_folder(spark, landing_dir)
    export_paths = sorted(
        (entry.path for entry in files.glob(spark, f"{staging_dir}/*=*")),
        key=export_name,
    )
    for batch_id in range(num_batches):
        start, end = (
            len(export_paths) * boundary // num_batches
            for boundary in (batch_id, batch_id + 1)
        )
        for export_path in export_paths[start:end]:
            files.rename(
                spark, export_path, f"{landing_dir}/{export_path.rpartition('/')[2]}"
            )
        yield landing_dir
