"""Code lengths under context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions. Each decision, identified by the preceding bits
of the byte, has a tree whose nodes are contexts of 0 to ``depth`` preceding bytes. A node predicts
the next bit with the Krichevsky-Trofimov (KT) estimator, and the estimates along a path are mixed
using the posterior weights of all prunings of the tree. The model is frozen after training, so
scores do not depend on row order.

The tree is stored as one table per depth, and each node has at most 256 children. An *n-gram* packs
a context and its next byte into one integer, oldest byte first. A *node* packs a context and a
decision in the same way, so dropping its most significant byte gives its parent.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    expr,
    getbit,
    greatest,
    lit,
    log,
    log1p,
    log2,
    sequence,
    when,
)

from wardbook.llm.batches import Tokens, get_bytes_and_offsets
from wardbook.llm.lookup import HEAD_BYTES, count_tokens, split_table, sum_over_tokens
from wardbook.llm.rows import ROW, hint_shuffle_join, store, select_texts

# This byte never occurs in UTF-8. It terminates each text and pads the initial context.
BOUNDARY = 0xFF


def compute_code_lengths(
    docs: DataFrame, is_training: Column, depth: int = 4, head_bytes: int = HEAD_BYTES
) -> DataFrame:
    """Train on the rows where ``is_training`` is true and score every row.

    Returns ``ROW``, ``n_bytes``, ``code_bits`` and ``bits_per_byte``, one row per input row.
    The end-of-text marker is coded as an extra byte and counted in ``bits_per_byte``, so empty and
    null texts also have a code length. Training rows are not deduplicated. With no training rows,
    every byte costs 8 bits.
    """
    if not 0 <= depth <= 6:
        raise ValueError("depth must be between 0 and 6 bytes")
    split = partial(_extract_ngrams, depth=depth)
    texts = select_texts(docs, is_training.alias("is_training"))
    ngrams = store(
        count_tokens(texts, split, "bigint", seen=col("is_training")), "grams"
    )

    bit_contexts = _explode_bit_contexts(ngrams)
    predictions = bit_contexts.join(
        hint_shuffle_join(_mix_predictions(_compute_node_weights(bit_contexts, depth))),
        "node",
    )
    bit_prob = when(col("bit") == 1, col("one")).otherwise(1 - col("one"))
    code_lengths = predictions.groupBy("token", "uses").agg(
        F.sum(-log2(bit_prob)).alias("code_bits")
    )

    lookup_table = split_table(store(code_lengths, "gram-costs"), lit(16), head_bytes)
    return sum_over_tokens(texts, split, lookup_table).select(
        *ROW,
        (col("tokens") - 1).alias("n_bytes"),
        "code_bits",
        (col("code_bits") / col("tokens")).alias("bits_per_byte"),
    )


def _extract_ngrams(texts: pa.Array, depth: int) -> Tokens:
    data, offsets = get_bytes_and_offsets(texts)
    symbols = np.insert(data, offsets[1:], BOUNDARY)
    offsets = offsets + np.arange(len(offsets))
    ngrams = np.zeros((len(symbols), 8), np.uint8)
    for lag in range(depth + 1):
        ngrams[:, lag] = symbols
        symbols = np.roll(symbols, 1)
        symbols[offsets[:-1]] = BOUNDARY
    return Tokens.of(pa.array(ngrams.view("<i8").ravel()), offsets)


def _explode_bit_contexts(ngrams: DataFrame) -> DataFrame:
    """Explode each n-gram into one row per ``bit`` of its last byte, with its leaf ``node``."""
    exploded_df = ngrams.withColumn("place", explode(sequence(lit(0), lit(7))))
    return exploded_df.select(
        *ngrams.columns,
        expr("token - token % 256 + shiftright(256 + token % 256, place + 1)").alias(
            "node"
        ),
        getbit("token", col("place")).alias("bit"),
    )


def _compute_node_weights(bit_contexts: DataFrame, depth: int) -> list[DataFrame]:
    """Return each depth's nodes, root first, with the posterior stop probability in ``stops``."""
    leaves = bit_contexts.groupBy("node").agg(
        F.sum(col("seen") * (1 - col("bit"))).alias("zeros"),
        F.sum(col("seen") * col("bit")).alias("ones"),
    )
    kt_log_prob = _log_kt(col("zeros"), col("ones"))
    levels = [
        store(leaves.withColumns({"weighted": kt_log_prob, "stops": lit(1.0)}), "nodes")
    ]
    for parent_depth in reversed(range(depth)):
        parents = (
            levels[0]
            .groupBy(_ancestor(parent_depth).alias("node"))
            .agg(
                F.sum("zeros").alias("zeros"),
                F.sum("ones").alias("ones"),
                F.sum("weighted").alias("deeper"),
            )
        )
        log_stop = col("own")
        log_split = col("deeper")
        log_total = greatest(log_stop, log_split) + log1p(
            exp(-F.abs(log_stop - log_split))
        )
        weighted_df = parents.withColumn("own", kt_log_prob).withColumns(
            {"weighted": log_total - math.log(2), "stops": exp(log_stop - log_total)}
        )
        levels.insert(0, store(weighted_df.drop("own", "deeper"), "nodes"))
    return levels


def _mix_predictions(levels: list[DataFrame]) -> DataFrame:
    """Return each leaf ``node`` with P(bit = 1) as ``one``, mixed along its path from the root."""
    kt_estimate = (col("ones") + 0.5) / (col("zeros") + col("ones") + 1)
    mixture_cols = (
        (col("one") + col("reach") * col("stops") * kt_estimate).alias("one"),
        (col("reach") * (1 - col("stops"))).alias("reach"),
    )
    path_df = (
        levels[0]
        .withColumns({"one": lit(0.0), "reach": lit(1.0)})
        .select("node", *mixture_cols)
    )
    for parent_depth, level in enumerate(levels[1:]):
        children = level.withColumn("parent", _ancestor(parent_depth))
        joined_df = children.join(
            hint_shuffle_join(path_df.withColumnRenamed("node", "parent")), "parent"
        )
        path_df = joined_df.select("node", *mixture_cols)
    return path_df.select("node", "one")


def _ancestor(depth: int) -> Column:
    return col("node") % 256 ** (depth + 1)


def _log_kt(zeros: Column, ones: Column) -> Column:
    """Return the Krichevsky-Trofimov log probability of a bit sequence with the given counts."""
    log_numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return log_numerator - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma via Stirling's series at ``x + 8``, accurate to nine decimal places."""
    z = x + 8
    series = (1 / 12 - (1 / 360 - 1 / (1260 * z * z)) / (z * z)) / z
    rising_factorial = math.prod((x + i for i in range(1, 8)), start=x)
    return (
        (z - 0.5) * log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - log(rising_factorial)
    )
