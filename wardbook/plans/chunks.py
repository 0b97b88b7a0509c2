"""Commit a chunked load in groups so that a restart resumes after the last committed chunk."""

import math
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, count_if, lit, xxhash64

from wardbook.operators.cleaning import OK
from wardbook.operators.ordering import with_running_total
from wardbook.plans.staging import StagedInput
from wardbook.storage.ledger import Run
from wardbook.storage.scratch import materialize
from wardbook.storage.warehouse import Warehouse


class Commit(NamedTuple):
    """A committed range of chunks and the rows it inserted."""

    first_chunk: int
    last_chunk: int
    added: DataFrame


def commit_chunks(
    warehouse: Warehouse, staged: StagedInput, run: Run, commits: int
) -> Iterator[Commit]:
    """Write the uncommitted chunks in at most ``commits`` writes, yielding after each one.

    Each chunk's new rows are computed before the first write, so the grouping does not affect the
    resulting rows or counts.
    """
    input_hash, chunk_count = staged.rows.agg(
        F.hex(bit_xor(xxhash64(*staged.rows.columns))), F.max("chunk_no")
    ).first()
    input_id = f"{run.run_mode}-{input_hash}"
    pending_chunks = range(
        warehouse.progress.last_chunk(input_id) + 1, (chunk_count or 0) + 1
    )
    if not pending_chunks:
        return
    is_pending = col("chunk_no") >= pending_chunks.start
    new_rows_df = staged.new_rows(warehouse.requests).filter(is_pending)
    new_rows_df = materialize(new_rows_df.sortWithinPartitions("chunk_no"), "new-rows")
    stats_df = _compute_chunk_stats(
        staged.rows.filter(is_pending), new_rows_df, warehouse.requests.read().count()
    )
    stats_df = stats_df.withColumns({"input_id": lit(input_id), "run": lit(run.id)})

    group_size = math.ceil(len(pending_chunks) / commits)
    for first_chunk in pending_chunks[::group_size]:
        last_chunk = min(first_chunk + group_size - 1, chunk_count)
        tag = f"{run.run_id}-{first_chunk}"
        in_group = col("chunk_no").between(first_chunk, last_chunk)
        warehouse.progress.append(stats_df.filter(in_group).withColumn("tag", lit(tag)))
        inserted_df = warehouse.requests.insert(
            new_rows_df.filter(in_group), run.started_at, tag
        )
        yield Commit(first_chunk, last_chunk, inserted_df)


def _compute_chunk_stats(
    labelled_df: DataFrame, new_rows_df: DataFrame, existing_count: int
) -> DataFrame:
    """Compute each chunk's row counts by outcome and the table's row count after that chunk."""
    chunks_df = labelled_df.groupBy("chunk_no").agg(
        count("*").alias("extracted"), count_if(col("outcome") != OK).alias("rejected")
    )
    insert_counts_df = new_rows_df.groupBy("chunk_no").agg(count("*").alias("inserted"))
    counts_df = chunks_df.join(insert_counts_df, "chunk_no", "left").fillna(0)
    derived_columns = {
        "already_stored": col("extracted") - col("rejected") - col("inserted"),
        "record_count": col("so_far") + existing_count,
    }
    running_totals_df = with_running_total(
        counts_df, ["chunk_no"], "inserted", "so_far"
    )
    return materialize(running_totals_df.withColumns(derived_columns), "chunk-accounts")
