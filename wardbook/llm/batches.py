"""Vectorised text processing on Arrow batches inside Spark tasks."""

from collections.abc import Callable, Mapping
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardbook.session import set_default_conf

# Keep batches small: a task's arrays use tens of times as much memory as the input text.
_BATCH_BYTES = 4 * 1024 * 1024

# An odd 64-bit multiplier with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def limit_batch_bytes(df: DataFrame) -> DataFrame:
    """Set the session's default Arrow batch size limit, in bytes, to bound worker memory."""
    set_default_conf(
        df.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", str(_BATCH_BYTES)
    )
    return df


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def release_memory() -> None:
    """Release unused memory to the OS. The process would otherwise stay at its peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    df: DataFrame,
    compute_columns: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema: str,
    expansion_factor: int = 1,
) -> DataFrame:
    """Apply ``compute_columns`` to each batch, passing through the other columns in ``schema``.

    ``expansion_factor`` is the approximate output-to-input size ratio. Each batch is processed in
    up to that many slices.
    """
    output_schema = arrow_schema(schema)

    def process_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        computed = compute_columns(batch)
        columns = {
            name: computed[name] if name in computed else batch[name]
            for name in output_schema.names
        }
        return pa.RecordBatch.from_pydict(columns, output_schema)

    def process_partition(batches):
        release_memory()
        for batch in batches:
            step = max(1, -(-len(batch) // expansion_factor))
            yield from (
                process_batch(batch[start : start + step])
                for start in range(0, len(batch), step)
            )
        release_memory()

    return limit_batch_bytes(df).mapInArrow(process_partition, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment, returning 0 for empty segments."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty))
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array with no nulls."""
    texts = texts.cast(pa.binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class Tokens(NamedTuple):
    """Dictionary-encoded tokens for a batch: text ``i`` has ``codes[offsets[i]:offsets[i + 1]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array, offsets: np.ndarray) -> "Tokens":
        encoded = values.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def only(self, mask: np.ndarray) -> "Tokens":
        """Filter the tokens using a boolean mask over ``distinct``."""
        positions = np.flatnonzero(mask[self.codes])
        new_codes = np.cumsum(mask, dtype=np.int32) - 1
        return Tokens(
            self.distinct.filter(mask),
            new_codes[self.codes[positions]],
            np.searchsorted(positions, self.offsets),
        )

    def spread(self, per_text: np.ndarray) -> np.ndarray:
        """Repeat each text's value once per token in that text."""
        return np.repeat(per_text, np.diff(self.offsets))

    def as_lists(self) -> pa.ListArray:
        """Return one list of decoded tokens per text."""
        return pa.ListArray.from_arrays(self.offsets, self.distinct.take(self.codes))


def drop_empty_tokens(tokens: Tokens) -> Tokens:
    """Remove empty-string tokens."""
    return tokens.only(pc.binary_length(tokens.distinct).to_numpy() > 0)


def split_words(texts: pa.Array) -> Tokens:
    """Tokenise each text on ASCII whitespace, dropping empty tokens."""
    token_lists = pc.ascii_split_whitespace(texts)
    return drop_empty_tokens(
        Tokens.of(token_lists.values, token_lists.offsets.to_numpy())
    )


def lower_words(texts: pa.Array) -> Tokens:
    """Lowercase ASCII letters, then tokenise with ``split_words``."""
    return split_words(pc.ascii_lower(texts))


def hash_words(words: Tokens) -> np.ndarray:
    """Compute a 64-bit hash of each word that is stable across batches."""
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return hashes[words.codes]


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Compute a polynomial hash of each word n-gram."""
    ngram_count = max(0, len(word_hashes) - n + 1)
    hashes = word_hashes[:ngram_count]
    for shift in range(1, n):
        hashes = hashes * HASH_MULTIPLIER + word_hashes[shift : shift + ngram_count]
    return hashes
