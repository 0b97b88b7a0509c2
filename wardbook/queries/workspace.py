"""Scratch locations on shared storage, so queries can write without modifying the input dataset."""

from pyspark.sql.types import DataType

from wardbook.sources.csv_records import write_records
from wardbook.sources.dataset import Dataset
from wardbook.storage.scratch import scratch_path
from wardbook.storage.warehouse import Warehouse


def create_empty_warehouse(data: Dataset, **lineage: DataType) -> Warehouse:
    """Return an uninitialized warehouse at a new scratch path."""
    return Warehouse(data.spark, scratch_path(data.spark, "warehouse"), lineage)


def create_seeded_warehouse(
    data: Dataset, with_ledger: bool = False, **lineage: DataType
) -> Warehouse:
    """Create a warehouse seeded with the dataset's requests and, optionally, its run ledger."""
    ledger_path = data.path("etl_watermarks") if with_ledger else None
    return create_empty_warehouse(data, **lineage).initialize(
        data.path("service_requests"), ledger_path
    )


def create_export_folder(data: Dataset) -> str:
    """Write the archived CSV exports to a scratch folder and return its path."""
    folder = scratch_path(data.spark, "exports")
    write_records(data.export_records(), folder)
    return folder
