"""Shared helpers for keying documents, materializing intermediate results and applying verdicts.

A document is any row with ``doc_id`` and ``text``. Ids may be null or duplicated, so results use
the composite key ``ROW``: the id and a hash of the text. Null text is always treated as empty.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    md5,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from wardbook.session import defaults_in_force
from wardbook.storage.scratch import materialize

ROW = ("doc_id", "text_hash")
ROW_SCHEMA = "doc_id bigint, text_hash bigint"

BROADCAST_BYTES = 64 * 1024 * 1024
_BYTES_PER_BROADCAST_ROW = 64

_FREE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only the ``ROW`` key, a non-null ``text`` and ``extra_cols``."""
    text = coalesce("text", lit(""))
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
        *extra_cols,
    )


def store(rows: DataFrame, name: str) -> DataFrame:
    """Materialize ``rows`` to shared storage and let Spark clean up the upstream shuffle files."""
    with defaults_in_force(rows.sparkSession, _FREE_SHUFFLE_FILES):
        return materialize(rows, name)


def broadcast_if_small(rows: DataFrame, payload_bytes: Column | int = 0) -> DataFrame:
    """Add a broadcast hint if the estimated size of ``rows`` is at most ``BROADCAST_BYTES``.

    ``payload_bytes`` is the size of a row's variable-length values.
    """
    size_bytes = rows.agg(F.sum(lit(_BYTES_PER_BROADCAST_ROW) + payload_bytes)).first()[
        0
    ]
    return broadcast(rows) if (size_bytes or 0) <= BROADCAST_BYTES else rows


def hint_shuffle_join(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side of the join is broadcast.

    Spark estimates the size of materialized data from its compressed files, even after an
    ``explode``, and would otherwise broadcast tables that are tens of times larger in memory.
    """
    return rows.hint("merge")


def sample_by_hash(rows: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest values of the 64-bit hash column ``draw``.

    A plain top-k would send ``max_rows`` rows from every partition to a single task. To avoid that,
    prefilter to the hash range expected to contain about twice the sample size.
    """
    row_count = max(1, rows.count())
    max_hash = (2**64 - 1) * min(row_count, 2 * max_rows + 100) // row_count - 2**63
    return rows.filter(col("draw") <= max_hash).orderBy("draw").limit(max_rows)


def join_on_row_key(rows: DataFrame, other: DataFrame, how: str = "left") -> DataFrame:
    """Join on the ``ROW`` key, using null-safe equality for ``doc_id``."""
    other = other.withColumnsRenamed({"doc_id": "their_id", "text_hash": "their_hash"})
    same_id = col("doc_id").eqNullSafe(col("their_id"))
    joined = rows.join(other, same_id & (col("text_hash") == col("their_hash")), how)
    return joined.drop("their_id", "their_hash")


def join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join the document texts with ``labels`` (``doc_id``, ``label`` 0 or 1).

    Null labels and ids are ignored, and multiple labels for the same id are averaged.
    """
    valid_labels = labels.select("doc_id", col("label").cast("double")).dropna()
    mean_labels = store(
        valid_labels.groupBy("doc_id").agg(avg("label").alias("label")), "labels"
    )
    return select_texts(docs).join(broadcast_if_small(mean_labels), "doc_id")


def filter_by_verdicts(
    docs: DataFrame, verdicts: DataFrame, once: bool = False
) -> DataFrame:
    """Drop documents whose ``verdicts`` all have ``kept`` set to false, preserving the schema.

    Rows without a verdict are retained. If ``once`` is set, kept rows are deduplicated on ``ROW``.
    """
    key_verdicts = verdicts.groupBy(*ROW).agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    needs_dedup = lit(once) & (col("rows") > 1)
    affected_keys = store(
        key_verdicts.filter(~col("kept") | needs_dedup).drop("rows"), "verdicts"
    )

    packed = select_texts(docs, struct("*").alias("row"))
    unaffected = join_on_row_key(
        packed, broadcast_if_small(affected_keys), "left_anti"
    ).select("row.*")
    duplicate_keys = affected_keys.filter("kept")
    if duplicate_keys.isEmpty():
        return unaffected
    duplicates = join_on_row_key(
        packed, broadcast_if_small(duplicate_keys), "left_semi"
    )
    deduplicated = duplicates.groupBy(*ROW).agg(
        min_by("row", md5(to_json("row"))).alias("row")
    )
    return unaffected.union(deduplicated.select("row.*"))
