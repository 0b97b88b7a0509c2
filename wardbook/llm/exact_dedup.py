"""Sort-based exact deduplication.

Normalised texts are range-partitioned on boundaries sampled from the data. Spark's external sort
makes duplicates adjacent, and each text is compared in full with the previous one, so hash
collisions cannot cause false matches. A large duplicate group may span several partitions, and is
merged again using the first and last text of each partition.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    lower,
    min_by,
    spark_partition_id,
    substring,
    when,
)

from wardbook.llm.batches import arrow_schema, map_batches
from wardbook.llm.rows import ROW, ROW_SCHEMA, store, select_texts

_WHITE_SPACE = b" \t\n\v\f\r"
_SORT_PREFIX_BYTES = 16
_POSITION_BITS = 40


def find_exact_duplicates(docs: DataFrame, prefer_longest: bool = False) -> DataFrame:
    """Group rows whose texts are identical after removing ASCII whitespace.

    Keeps the row with the smallest id, nulls last. With ``prefer_longest``, the longest original
    text in code points takes priority and the id breaks ties. Returns ``ROW``, ``keep_id``,
    ``group_size``, ``kept`` and the normalised text's ``text_sha256``, one row per input row.
    Null, empty and blank texts form one group. Exactly one row per group is marked ``kept``, even
    among fully identical rows.
    """
    normalised_df = map_batches(
        select_texts(docs),
        _normalise,
        f"{ROW_SCHEMA}, content binary, digest binary, length int",
    )
    schema = f"{ROW_SCHEMA}, digest binary, position bigint, run bigint, border binary"
    mark_runs = partial(_mark_duplicate_runs, arrow_schema(schema))
    runs = store(
        _sort_by_content(normalised_df, prefer_longest).mapInArrow(mark_runs, schema),
        "runs",
    )

    # At most two boundary rows per partition, which keeps the window and the broadcast small.
    boundaries = runs.filter(col("border").isNotNull())
    first_run = F.min("run").over(Window.partitionBy("border"))
    run_mapping = boundaries.select("run", first_run.alias("first_run")).distinct()
    rows = runs.filter(col("border").isNull()).join(
        broadcast(run_mapping), "run", "left"
    )
    rows = rows.withColumn("group", coalesce("first_run", "run"))

    groups = rows.groupBy("group").agg(
        min_by("doc_id", "position").alias("first_id"), count("*").alias("size")
    )
    joined_df = rows.join(
        store(groups.filter(col("size") > 1), "groups"), "group", "left"
    )
    return joined_df.select(
        *ROW,
        when(col("size") > 1, col("first_id"))
        .otherwise(col("doc_id"))
        .alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        (col("position") == col("group")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def _normalise(batch: pa.RecordBatch) -> dict:
    texts = batch["text"].cast(pa.binary()).to_pylist()
    contents = [text.translate(None, _WHITE_SPACE) for text in texts]
    return {
        "content": contents,
        "digest": [hashlib.sha256(content).digest() for content in contents],
        "length": pc.utf8_length(batch["text"]),
    }


def _sort_by_content(normalised_df: DataFrame, prefer_longest: bool) -> DataFrame:
    """Sort rows so that duplicates are adjacent and the row to keep comes first.

    The partition key uses a prefix and digest instead of the full text, so the range partitioner's
    sample stays small regardless of text length. It ends with the source partition id so that even
    identical rows can be split across partitions.
    """
    prefix = substring("content", 1, _SORT_PREFIX_BYTES)
    tiebreakers = [asc_nulls_last("doc_id"), "text_hash"]
    if prefer_longest:
        tiebreakers.insert(0, desc("length"))
    salted_df = normalised_df.withColumn("origin", spark_partition_id())
    partitioned_df = salted_df.repartitionByRange(
        prefix, "digest", *tiebreakers, "origin"
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        prefix, "digest", "content", *tiebreakers
    )
    return sorted_df.select(*ROW, "digest", "content")


def _mark_duplicate_runs(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tag each row of a sorted partition with its position and the start of its duplicate run.

    Appends two boundary rows, whose ``border`` holds the content of the first and last run.
    """
    position = TaskContext.get().partitionId() << _POSITION_BITS
    first_run = last_run = None
    for batch in batches:
        contents = batch["content"]
        positions = position + np.arange(len(batch))
        if first_run is None:
            first_run = last_run = {"run": position, "border": contents[0].as_py()}
        differs_from_prev = pc.not_equal(contents[1:], contents[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_run_start = np.append(
            contents[0].as_py() != last_run["border"], differs_from_prev
        )
        run_ids = np.maximum.accumulate(
            np.where(is_run_start, positions, last_run["run"])
        )
        passthrough_cols = [batch[name] for name in (*ROW, "digest")]
        null_boundaries = pa.nulls(len(batch), pa.binary())
        yield pa.record_batch(
            [*passthrough_cols, positions, run_ids, null_boundaries], schema
        )
        position += len(batch)
        last_run = {"run": int(run_ids[-1]), "border": contents[-1].as_py()}
    if first_run is not None:
        yield pa.RecordBatch.from_pylist([first_run, last_run], schema)
