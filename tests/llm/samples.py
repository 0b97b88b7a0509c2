"""Synthetic documents for the corpus tests."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

_RNG = random.Random(0)
VOCABULARY = [
    "".join(_RNG.choices(string.ascii_lowercase, k=3 + n % 6)) for n in range(3000)
]

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "text_hash row score label kept line lines token digest first count keys is_training"

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed: object, n_words: int) -> str:
    """Generate a string of random words, deterministic for a given seed."""
    return " ".join(random.Random(str(seed)).choices(VOCABULARY, k=n_words))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\v\f\r"),
    (None, "A row without an id, twice over."),
    (None, "A row without an id, twice over."),
    (4, "One id with two texts."),
    (4, "The other text of that id.\r\n"),
    (5, "A row that is repeated."),
    (5, "A row that is repeated."),
    (6, "a row  that is REPEATED."),
    (
        -7,
        "ΣΊΣΥΦΟΣ İstanbul cafe\u0301 \u00a0 日本語 😀 nul\x00 \x1c\x85 it's 12 <|endoftext|>",
    ),
    (2**62, random_text("long", 30_000)),
    (8, "x" * 5000),
]


def make_docs(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` rows, adding ``CONFLICTING_COLUMNS``."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    docs = spark.createDataFrame(table).repartition(n_partitions, "doc_id")
    extra = {
        name: when(col("doc_id") % 2 == 0, name) for name in CONFLICTING_COLUMNS.split()
    }
    return docs.withColumns(extra)


def make_labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a labels DataFrame from ``(doc_id, label)`` rows."""
    schema = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def tokenize_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing ASCII letters only."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def sort_rows(rows: Iterable) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns and order the rows with ``sort_rows``."""
    return sort_rows(df.select(*columns).collect())
