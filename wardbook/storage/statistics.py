"""Incrementally maintained row and column statistics for the request table."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, StructField

from wardbook.schemas import (
    BIGINT,
    DOUBLE,
    STORED_REQUESTS_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from wardbook.storage.derived import DerivedTable


class ColumnStatistics(DerivedTable):
    """Per-column null count, approximate distinct count, finite min/max and max string length."""

    helper_columns = ("sketch",)

    def __init__(self, spark: SparkSession, path: str):
        schema = build_schema(
            column_name=STRING,
            row_count=BIGINT,
            null_count=BIGINT,
            distinct_count=BIGINT,
            min_value=DOUBLE,
            max_value=DOUBLE,
            max_length=BIGINT,
            sketch=BinaryType(),
        )
        super().__init__(spark, path, schema)

    def with_derived(self, df: DataFrame) -> DataFrame:
        return df.withColumn("distinct_count", hll_sketch_estimate("sketch"))

    def summarise(self, source_df: DataFrame) -> DataFrame:
        stats_df = source_df.agg(
            array(*map(_build_column_statistics, STORED_REQUESTS_SCHEMA)).alias(
                "columns"
            )
        )
        return stats_df.select(inline("columns"))

    def absorb(self, increment_df: DataFrame, tag: str) -> None:
        grouped_stats = (
            self.read()
            .select(increment_df.columns)
            .union(increment_df)
            .groupBy("column_name")
        )
        merged_df = grouped_stats.agg(
            *(F.sum(name).alias(name) for name in ("row_count", "null_count")),
            F.min("min_value").alias("min_value"),
            *(F.max(name).alias(name) for name in ("max_value", "max_length")),
            hll_union_agg("sketch").alias("sketch"),
        )
        self.overwrite(merged_df, tag)


def _build_column_statistics(column: StructField) -> Column:
    value = col(column.name)
    numeric_value = lit(None).cast("double")
    length = lit(None)
    if column.dataType == STRING:
        length = F.length(value)
    elif column.dataType == TIMESTAMP:
        numeric_value = unix_micros(value) / 1e6
    else:
        numeric_value = when(
            F.abs(value.cast("double")) < math.inf, value.cast("double")
        )
    return struct(
        lit(column.name).alias("column_name"),
        count("*").alias("row_count"),
        count_if(value.isNull()).alias("null_count"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
        F.max(length).cast("bigint").alias("max_length"),
        hll_sketch_agg(when(value.isNotNull(), xxhash64(value))).alias("sketch"),
    )
