"""Run streaming queries with the ``availableNow`` trigger: process all new input, then stop."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from wardbook.session import defaults_in_force
from wardbook.storage.scratch import job_scratch, materialize
from wardbook.storage.table import Table

# Keep state on disk with changelog checkpointing, since several streams never evict keys.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def process_available_batches(
    stream_df: DataFrame,
    sink: Table,
    process_batch: Callable[[DataFrame, str], None],
    output_mode: str,
) -> None:
    """Call ``process_batch(df, tag)`` for each new micro-batch until no input remains.

    The checkpoint is stored in the sink's directory to keep the two in sync. After a crash, the
    last batch is replayed with the same tag, and table writes with a committed tag are skipped.
    """
    spark = sink.spark

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with job_scratch(spark):
            # Materialize stateful batches so their state is not updated twice. Reading them back
            # in the main session lets the sink's joins use adaptive query execution.
            df = (
                materialize(batch_df, "batch", spark)
                if output_mode == "update"
                else batch_df
            )
            process_batch(df, f"batch-{batch_id}")

    shuffle_config = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with defaults_in_force(spark, _STATE_STORE_CONFIG | shuffle_config):
        query = (
            stream_df.writeStream.foreachBatch(on_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", f"{sink.create().path}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def upsert_stream(aggregate_df: DataFrame, sink: Table, merge_keys: list[str]) -> Table:
    """Keep ``sink`` in sync with a streaming aggregation by upserting the updated groups."""
    process_available_batches(
        aggregate_df,
        sink,
        lambda updates_df, tag: sink.merge(updates_df, merge_keys, tag),
        "update",
    )
    return sink
