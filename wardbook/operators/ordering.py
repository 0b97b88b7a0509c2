"""Window functions over a global ordering that avoid moving all rows to a single task.

``Window.orderBy`` with no partition, or with a skewed one, sends all its rows to a single task.
These operators range-partition the rows evenly, compute within each partition, and carry one
value per partition across the boundaries. There are at most ``spark.sql.shuffle.partitions``
partitions, which bounds both the window over the per-partition values and their broadcast.

The sort columns must uniquely identify each row, or tie only where order does not affect the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from wardbook.storage.scratch import materialize

_PARTITION_ID = "_slice"


def _range_partition(rows: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    return rows.repartitionByRange(*order_cols).withColumn(
        _PARTITION_ID, spark_partition_id()
    )


def _repartition_by_id(partitioned: DataFrame) -> DataFrame:
    """Assign each materialized partition its own task. Hashing the IDs would cause collisions."""
    return partitioned.repartitionById(
        max(1, len(partitioned.inputFiles())), _PARTITION_ID
    )


def _preceding_partitions_window() -> WindowSpec:
    return Window.orderBy(_PARTITION_ID).rowsBetween(Window.unboundedPreceding, -1)


def with_row_index(
    rows: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row index in the given order."""
    sorted_rows = _range_partition(rows, order_cols).sortWithinPartitions(*order_cols)
    indexed = materialize(
        sorted_rows.withColumn(output_col, monotonically_increasing_id()), "slices"
    )
    sizes = indexed.groupBy(_PARTITION_ID).agg(
        count("*").alias("size"), F.min(output_col).alias("first")
    )
    preceding_count = coalesce(
        F.sum("size").over(_preceding_partitions_window()), lit(0)
    )
    offsets = sizes.select(
        _PARTITION_ID, (preceding_count - col("first")).alias("_shift")
    )
    joined = indexed.join(broadcast(offsets), _PARTITION_ID)
    return joined.withColumn(output_col, col(output_col) + col("_shift")).drop(
        _PARTITION_ID, "_shift"
    )


def with_running_total(
    rows: DataFrame, order_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``value_col``, including the current row."""
    partitioned = materialize(_range_partition(rows, order_cols), "slices")
    totals = partitioned.groupBy(_PARTITION_ID).agg(F.sum(value_col).alias("total"))
    preceding_total = coalesce(
        F.sum("total").over(_preceding_partitions_window()), lit(0)
    )
    offsets = totals.select(_PARTITION_ID, preceding_total.alias("_carried"))
    cumulative_window = (
        Window.partitionBy(_PARTITION_ID)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = _repartition_by_id(partitioned).withColumn(
        output_col, F.sum(value_col).over(cumulative_window)
    )
    joined = local_totals.join(broadcast(offsets), _PARTITION_ID)
    return joined.withColumn(output_col, col(output_col) + col("_carried")).drop(
        _PARTITION_ID, "_carried"
    )


def with_previous_row(
    rows: DataFrame, order_cols: Sequence[str], output_col: str = "previous"
) -> DataFrame:
    """Add the previous row as a struct column, which is null for the first row."""
    row = struct(
        *order_cols, *(column for column in rows.columns if column not in order_cols)
    )
    partitioned = materialize(_range_partition(rows, order_cols), "slices")
    last_rows = partitioned.groupBy(_PARTITION_ID).agg(F.max(row).alias("last"))
    boundary_rows = last_rows.select(
        _PARTITION_ID,
        F.max("last").over(_preceding_partitions_window()).alias("_carried"),
    )
    partition_window = Window.partitionBy(_PARTITION_ID).orderBy(*order_cols)
    lagged = _repartition_by_id(partitioned).withColumn(
        output_col, lag(row).over(partition_window)
    )
    joined = lagged.join(broadcast(boundary_rows), _PARTITION_ID)
    return joined.withColumn(output_col, coalesce(output_col, "_carried")).drop(
        _PARTITION_ID, "_carried"
    )
