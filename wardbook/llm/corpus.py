"""Readers for a corpus folder of Parquet tables: documents, labels, benchmark items and pages."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from wardbook.session import configure_session


def held_out(folds: int = 5, fold: int = 0) -> Column:
    """Return the holdout predicate: ``doc_id`` is null or its CRC-32 maps to the given fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % folds == fold, lit(True))


def get_word_tokenizer_path(folder: str | None = None) -> Path:
    """Return the path of the end-of-word BPE tokenizer (vocabulary size 49,408).

    ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Corpus:
    """Reads the tables in a corpus folder, each stored as ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_session(spark)
        self.folder = str(folder).rstrip("/")

    def documents(self) -> DataFrame:
        """Read the documents (``doc_id``, ``text``, ``source`` and any other columns)."""
        return self._read("documents")

    def benchmark(self) -> DataFrame:
        """Read the benchmark items (``item_id``, ``text``) that must be excluded from training."""
        return self._read("benchmark")

    def pages(self) -> DataFrame:
        """Read the crawled web pages (``page_id``, ``url``, ``html``)."""
        return self._read("pages")

    def training_labels(self, label_col: str) -> DataFrame:
        """Read ``doc_id`` and ``quality`` or ``toxic`` as ``label``, excluding held-out rows."""
        return (
            self._read("labels")
            .filter(~held_out())
            .select("doc_id", col(label_col).alias("label"))
        )

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")
