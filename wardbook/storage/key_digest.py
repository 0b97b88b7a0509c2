"""A compact, exact bitmap index of stored keys, which loads query instead of scanning the table.

Keys increase with few gaps, so the bitmap is split into ranges of 64 keys, with one row per
non-empty range. It uses about one bit per possible key and never has more rows than there are
keys. New keys are appended as additional rows, and files are sorted by range, so a lookup reads
only the part of the index that covers its keys.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    shiftright,
    struct,
)

from wardbook.schemas import BIGINT, build_schema
from wardbook.storage.derived import DerivedTable
from wardbook.storage.table import APPEND, MERGE

# Maximum number of keys or key ranges to broadcast in a join (a few tens of megabytes).
BROADCAST_KEY_LIMIT = 2_000_000

_RANGE_BITS = 6


class KeySpan(NamedTuple):
    """The count, minimum and maximum of the keys in a set of rows."""

    keys: int
    low: int
    high: int

    @classmethod
    def of(cls, rows: DataFrame) -> "KeySpan":
        return cls(*rows.agg(key_span(col("unique_key"))).first()[0])

    @property
    def has_few_keys(self) -> bool:
        return self.keys <= BROADCAST_KEY_LIMIT


def key_span(key: Column) -> Column:
    """Build a struct of aggregates that unpacks into a ``KeySpan`` when collected."""
    return struct(
        count(key), *(coalesce(agg_fn(key), lit(0)) for agg_fn in (F.min, F.max))
    )


def _key_range() -> Column:
    return shiftright("unique_key", _RANGE_BITS).alias("key_range")


def _key_bit() -> Column:
    return expr(f"shiftleft(1L, int(unique_key & {2**_RANGE_BITS - 1}))")


class KeyDigest(DerivedTable):
    """Bitmap index of a request table's keys. Merges may replace rows but never remove keys."""

    additive_kinds = (APPEND, MERGE)
    sort_order = ("key_range",)
    # Parquet v2 delta-encodes the ascending range numbers.
    file_options = {"parquet.writer.version": "v2", "compression": "zstd"}

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, build_schema(key_range=BIGINT, bits=BIGINT))

    def summarise(self, source_df: DataFrame) -> DataFrame:
        return source_df.groupBy(_key_range()).agg(bit_or(_key_bit()).alias("bits"))

    def absorb(self, increment_df: DataFrame, tag: str) -> None:
        self.append(increment_df, tag)

    def screen(self, rows: DataFrame, key_stats: KeySpan | None = None) -> DataFrame:
        """Add an ``is_stored`` column indicating whether each row's ``unique_key`` is in the index.

        ``key_stats`` may describe the rows or a superset of them, and is computed if omitted. If it
        shows that few ranges are needed, they are broadcast to avoid shuffling the rows.
        """
        key_stats = key_stats or KeySpan.of(rows)
        min_range = key_stats.low >> _RANGE_BITS
        max_range = key_stats.high >> _RANGE_BITS
        ranges = self.read().filter(col("key_range").between(min_range, max_range))
        has_few_ranges = max_range - min_range < BROADCAST_KEY_LIMIT
        if key_stats.has_few_keys and not has_few_ranges:
            ranges = ranges.join(
                broadcast(rows.select(_key_range())), "key_range", "left_semi"
            )
        ranges = ranges.groupBy("key_range").agg(bit_or("bits").alias("bits"))
        if key_stats.has_few_keys or has_few_ranges:
            ranges = broadcast(ranges)
        joined_df = rows.select("*", _key_range()).join(ranges, "key_range", "left")
        is_stored = col("bits").bitwiseAND(_key_bit()).eqNullSafe(_key_bit())
        return joined_df.select(*rows.columns, is_stored.alias("is_stored"))
