"""Materialized summaries of the request table, which change only when refreshed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from wardbook.analytics.summaries import daily_counts, mean_hours, monthly_totals
from wardbook.schemas import BIGINT, DATE, DOUBLE, STRING, TIMESTAMP, build_schema
from wardbook.storage.derived import DerivedTable
from wardbook.storage.scratch import materialize


class SummaryTable(DerivedTable):
    """Aggregated totals per group. An incremental load updates only the affected groups."""

    groups: dict[str, DataType]
    totals: dict[str, DataType]
    derived: dict[str, DataType] = {}

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, build_schema(**self.groups, **self.totals, **self.derived)
        )

    def absorb(self, increment_df: DataFrame, tag: str) -> None:
        increment_df = materialize(increment_df, "totals")
        group_keys = list(self.groups)
        existing_df = (
            self.read()
            .join(increment_df, group_keys, "left_semi")
            .select(increment_df.columns)
        )
        sum_exprs = [F.sum(name).alias(name) for name in self.totals]
        self.merge(
            existing_df.unionByName(increment_df).groupBy(group_keys).agg(*sum_exprs),
            group_keys,
            tag,
        )


class DailySummary(SummaryTable):
    """Complaint counts by day and borough."""

    groups = {"complaint_date": DATE, "borough": STRING}
    totals = {"complaint_count": BIGINT}

    def summarise(self, requests_df: DataFrame) -> DataFrame:
        return daily_counts(requests_df)


class MonthlySummary(SummaryTable):
    """Complaint counts and mean resolution hours by month and type, with the underlying totals."""

    groups = {"month": TIMESTAMP, "complaint_type": STRING}
    totals = {
        "complaint_count": BIGINT,
        "closed_count": BIGINT,
        "resolution_seconds": DOUBLE,
    }
    derived = {"avg_resolution_hours": DOUBLE}
    helper_columns = ("closed_count", "resolution_seconds")

    def summarise(self, requests_df: DataFrame) -> DataFrame:
        return monthly_totals(requests_df)

    def with_derived(self, df: DataFrame) -> DataFrame:
        return df.withColumn("avg_resolution_hours", mean_hours())
