"""A word unigram model with add-one (Laplace) smoothing, used as a language model baseline."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log10, octet_length

from wardbook.llm.batches import lower_words
from wardbook.llm.lookup import HEAD_BYTES, count_tokens, split_table, sum_over_tokens
from wardbook.llm.rows import ROW, store, select_texts


def compute_unigram_scores(
    docs: DataFrame, is_training: Column, head_bytes: int = HEAD_BYTES
) -> DataFrame:
    """Fit a unigram model on the rows where ``is_training`` is true and score every row.

    Each text is tokenized into ASCII-lowercased words plus an end token; null or empty text has
    only the end token. Returns ``ROW``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` and ``log10_probability``, one row per input row.
    """
    texts = select_texts(docs, is_training.alias("is_training"))
    word_counts = store(
        count_tokens(texts, lower_words, "string", seen=col("is_training")), "words"
    )
    n_end_tokens = texts.filter("is_training").count()
    n_words, n_distinct = word_counts.agg(
        F.sum("seen"), count_if(col("seen") > 0)
    ).first()
    train_tokens = (n_words or 0) + n_end_tokens
    vocab_size = n_distinct + (n_end_tokens > 0)

    token_stats = word_counts.select(
        "token",
        "uses",
        log10(col("seen") + 1).alias("log_counts"),
        (col("seen") > 0).cast("double").alias("known"),
    )
    lookup_table = split_table(token_stats, octet_length("token") + 20, head_bytes)
    n_tokens = col("tokens") + 1
    numerator = col("log_counts") + math.log10(n_end_tokens + 1)
    denominator = n_tokens * math.log10(train_tokens + vocab_size + 1)
    return sum_over_tokens(texts, lower_words, lookup_table).select(
        *ROW,
        n_tokens.alias("n_tokens"),
        (col("known").cast("bigint") + int(n_end_tokens > 0)).alias("n_known"),
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        (numerator - denominator).alias("log10_probability"),
    )
