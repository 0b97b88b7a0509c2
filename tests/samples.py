"""Builders for small synthetic test datasets, and shared test helpers."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from wardbook.schemas import FEED_SCHEMA, STORED_REQUESTS_SCHEMA
from wardbook.session import from_records


def utc(text: str) -> datetime:
    """Parse an ISO timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def sent(
    key: object, created: str = "2024-03-04 08:00:00", night: int = 1, **fields
) -> dict:
    """Build a feed row with valid defaults. ``night`` is the delivery day in May 2024."""
    required = {
        "unique_key": str(key),
        "created_date": created,
        "complaint_type": "Heating",
    }
    return {
        "delivered_on": date(2024, 5, night),
        "borough": "BRONX",
        **required,
        **fields,
    }


def feed_of(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a feed DataFrame, assigning ``source_pos`` in argument order."""
    return from_records(
        spark, [{"source_pos": n, **row} for n, row in enumerate(rows)], FEED_SCHEMA
    )


def held(key: int, created: str = "2024-03-04 08:00:00", **columns) -> dict:
    """Build a stored request row with optional column overrides."""
    required = {
        "unique_key": key,
        "created_at": utc(created),
        "complaint_type": "Heating",
    }
    return {"borough": "BRONX", **required, **columns}


def requests_of(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a DataFrame of stored requests."""
    return from_records(spark, list(rows), STORED_REQUESTS_SCHEMA)


def values(rows: DataFrame, column: str = "unique_key") -> list:
    """Collect a column's values into a sorted list."""
    return sorted(rows.select(column).toArrow().column(0).to_pylist())


def get_physical_plan(rows: DataFrame, capsys) -> str:
    """Return the formatted physical plan as a string."""
    rows.explain("formatted")
    return capsys.readouterr().out


class SimulatedCrash(BaseException):
    """Simulates a killed process. No exception handler in the library catches it."""


def make_failing_stub(error_type: type[BaseException]):
    """Return a stub that accepts any arguments and raises ``error_type``."""

    def fail(*args, **kwargs):
        raise error_type("made-up failure")

    return fail
