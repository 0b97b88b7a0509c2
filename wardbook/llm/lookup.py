"""Look up every token of a corpus in a table that grows with the corpus.

Token frequencies are heavily skewed. The most frequent entries (the head) are broadcast, up to a
fixed byte budget, and serve most lookups map-side. The remaining entries (the tail) use a shuffle
join, which is small and balanced because the hot keys have been removed.
"""

from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from wardbook.llm.batches import Tokens, map_batches, release_memory, sum_segments
from wardbook.llm.rows import ROW, ROW_SCHEMA, hint_shuffle_join, store

HEAD_BYTES = 48 * 1024 * 1024
_MAX_HEAD_ENTRY_BYTES = 1024

Splitter = Callable[[pa.Array], Tokens]


class BroadcastTable:
    """A table broadcast in compressed chunks. Each task decompresses only the columns it reads."""

    def __init__(self, chunks: list[Broadcast], schema: pa.Schema):
        self._pieces, self._schema = chunks, schema
        self._columns: dict[str, pa.Array] = {}

    def column(self, name: str) -> pa.Array:
        """Return a column's values in row order."""
        if name not in self._columns:
            self._columns[name] = self._unpack(self._schema.names.index(name))
            release_memory()
        return self._columns[name]

    def _unpack(self, field_index: int) -> pa.Array:
        options = pa.ipc.IpcReadOptions(
            use_threads=False, included_fields=[field_index]
        )
        streams = (
            pa.ipc.open_stream(chunk.value, options=options) for chunk in self._pieces
        )
        arrays = [batch[0] for stream in streams for batch in stream]
        return (
            pa.concat_arrays(arrays)
            if arrays
            else pa.array([], self._schema.types[field_index])
        )


def _share(df: DataFrame) -> BroadcastTable:
    """Compress partitions on the executors and broadcast the chunks, preserving row order.

    The driver holds only a few chunks in memory at a time.
    """
    compressed = df.mapInArrow(_compress_partition, "piece binary")
    chunks = store(
        compressed.withColumn("place", monotonically_increasing_id()), "head"
    )
    broadcast = df.sparkSession.sparkContext.broadcast
    broadcasts = {index: broadcast(chunk) for chunk, index in chunks.toLocalIterator()}
    return BroadcastTable(
        [broadcasts[index] for index in sorted(broadcasts)], to_arrow_schema(df.schema)
    )


def _compress_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the partition as one compressed Arrow IPC stream, or nothing if it is empty."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, first_batch.schema, options=options) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
    yield pa.RecordBatch.from_pydict({"piece": [sink.getvalue().to_pybytes()]})


class SplitTable(NamedTuple):
    """A lookup table split into a broadcast ``head``, most frequent entry first, and a ``tail``."""

    head: BroadcastTable
    tail: DataFrame


def count_tokens(
    texts: DataFrame, tokenize: Splitter, token_type: str, **subsets: Column
) -> DataFrame:
    """Count occurrences of each ``token`` in all texts (``uses``) and in each named subset."""
    flags = {"uses": lit(True), **subsets}
    count_cols = list(flags)

    def count_batch(batch):
        tokens = tokenize(batch["text"])
        counts = {"token": tokens.distinct}
        for name in count_cols:
            mask = tokens.spread(
                batch[name].fill_null(False).to_numpy(zero_copy_only=False)
            )
            counts[name] = np.bincount(
                tokens.codes[mask], minlength=len(tokens.distinct)
            )
        return counts

    flagged = texts.select("text", *(flag.alias(name) for name, flag in flags.items()))
    schema = ", ".join(
        [f"token {token_type}", *(f"{name} bigint" for name in count_cols)]
    )
    per_batch = map_batches(flagged, count_batch, schema)
    return per_batch.groupBy("token").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def split_table(table: DataFrame, entry_bytes: Column, head_bytes: int) -> SplitTable:
    """Split a stored table with ``token`` and ``uses`` so that its head fits in ``head_bytes``."""
    # Eight buckets per doubling of frequency gives a few hundred at most, whatever the table size.
    bucket = when(
        entry_bytes <= _MAX_HEAD_ENTRY_BYTES, floor(8 * log2("uses"))
    ).otherwise(-1)
    bucket_sizes = (
        table.where(bucket >= 0).groupBy(bucket).agg(F.sum(entry_bytes)).collect()
    )
    in_head = lit(False)
    remaining_bytes = head_bytes
    for min_bucket, size in sorted(bucket_sizes, reverse=True):
        remaining_bytes -= size
        if remaining_bytes >= 0:
            in_head = bucket >= min_bucket
    head_entries = table.where(in_head).orderBy(desc("uses"), "token").drop("uses")
    return SplitTable(_share(head_entries), table.where(~in_head).drop("uses"))


def lookup_head_indices(head: BroadcastTable, tokens: Tokens) -> np.ndarray:
    """Return the row index in ``head`` of each distinct token in a batch, or -1 if absent."""
    head_tokens = head.column("token")
    # The batch has far fewer tokens than the head, so the hash table is built from the batch.
    batch_indices = pc.index_in(head_tokens, value_set=tokens.distinct).fill_null(
        len(tokens.distinct)
    )
    head_indices = np.full(len(tokens.distinct) + 1, -1, np.int32)
    head_indices[batch_indices.to_numpy()] = np.arange(len(head_tokens), dtype=np.int32)
    return head_indices[:-1]


def sum_over_tokens(
    texts: DataFrame, tokenize: Splitter, table: SplitTable
) -> DataFrame:
    """Return each text's ``ROW``, token count and the sum of each value column over its tokens."""
    head, tail = table
    value_cols = [name for name in tail.columns if name != "token"]

    def sum_head_values(batch):
        tokens = tokenize(batch["text"])
        head_indices = lookup_head_indices(head, tokens)
        sums = {
            "tokens": np.diff(tokens.offsets),
            "rare": tokens.only(head_indices < 0).as_lists(),
        }
        for name in value_cols:
            per_token = np.append(head.column(name).to_numpy(), 0.0)[head_indices][
                tokens.codes
            ]
            sums[name] = sum_segments(per_token, tokens.offsets)
        return sums

    rare_field = f"rare array<{tail.schema['token'].dataType.simpleString()}>"
    schema = ", ".join(
        [
            ROW_SCHEMA,
            "tokens bigint",
            rare_field,
            *(f"{name} double" for name in value_cols),
        ]
    )
    head_sums = map_batches(texts.select(*ROW, "text"), sum_head_values, schema)
    head_sums = store(
        head_sums.withColumn("row", monotonically_increasing_id()), "head-sums"
    )

    rare_tokens = head_sums.select("row", explode("rare").alias("token"))
    tail_values = rare_tokens.join(hint_shuffle_join(tail), "token")
    tail_sums = tail_values.groupBy("row").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in value_cols)
    )
    totals = (
        (col(name) + coalesce(f"rare_{name}", lit(0.0))).alias(name)
        for name in value_cols
    )
    return head_sums.join(hint_shuffle_join(tail_sums), "row", "left").select(
        *ROW, "tokens", *totals
    )
