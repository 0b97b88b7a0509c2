"""Test context-tree weighting and the unigram baseline against their textbook definitions."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.classic.dataframe import DataFrame

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_docs,
    sort_rows,
    random_text,
    collect_sorted,
    tokenize_words,
)
from wardbook.llm.context_tree import BOUNDARY, compute_code_lengths
from wardbook.llm.lookup import split_table
from wardbook.llm.queries import language_model_scores
from wardbook.llm.unigram import compute_unigram_scores


def bit_contexts(text: str | None, depth: int) -> list[tuple]:
    """Return ``(prefix within the byte, context bytes in reverse order, bit)`` for each bit."""
    data = [BOUNDARY] * depth + list((text or "").encode()) + [BOUNDARY]
    return [
        (
            f"{data[i]:08b}"[:bit_pos],
            tuple(data[i - depth : i][::-1]),
            f"{data[i]:08b}"[bit_pos],
        )
        for i in range(depth, len(data))
        for bit_pos in range(8)
    ]


def log_weighted(seen: list[tuple]) -> float:
    """Compute the log weighted probability of ``(context, bit)`` pairs by naive recursion."""
    counts, log_kt = Counter(), 0.0
    for _, bit in seen:
        log_kt += math.log((counts[bit] + 0.5) / (counts.total() + 1))
        counts[bit] += 1
    if not seen or not seen[0][0]:
        return log_kt
    children = defaultdict(list)
    for context, bit in seen:
        children[context[0]].append((context[1:], bit))
    log_children = sum(map(log_weighted, children.values()))
    return max(log_kt, log_children) + math.log(
        (1 + math.exp(-abs(log_kt - log_children))) / 2
    )


@pytest.mark.parametrize(("depth", "head_bytes"), [(0, 0), (2, 200)])
def test_code_lengths_match_weighted_probability_ratios(
    spark, tiny_batches, depth, head_bytes
):
    rows = [
        (0, "abracadabra " * 3),
        (2, "abc é"),
        (2, "abc é"),
        (4, None),
        (6, "cabra"),
    ]
    rows += [(1, "abraxas"), (3, ""), (None, "zzz 😀"), (5, "a")]
    seen = defaultdict(list)
    for _, text in rows[:5]:
        for prefix, context, bit in bit_contexts(text, depth):
            seen[prefix].append((context, bit))

    def compute_code_bits(text):
        nats = sum(
            log_weighted(seen[prefix]) - log_weighted([*seen[prefix], (context, bit)])
            for prefix, context, bit in bit_contexts(text, depth)
        )
        return round(nats / math.log(2), 4)

    scored = compute_code_lengths(
        make_docs(spark, rows), col("doc_id") % 2 == 0, depth, head_bytes
    )
    expected = [
        (doc_id, len((text or "").encode()), compute_code_bits(text))
        for doc_id, text in rows
    ]
    assert collect_sorted(
        scored, "doc_id", "n_bytes", F.round("code_bits", 4)
    ) == sort_rows(expected)


def test_unseen_text_compresses_better_than_reversed_text(spark):
    unseen = random_text("unseen", 200)
    rows = [*EDGE_CASE_ROWS, (100, unseen), (101, unseen[::-1])]
    scored = compute_code_lengths(
        make_docs(spark, rows), ~col("doc_id").isin(100, 101)
    ).collect()
    bits_per_byte = {row.doc_id: row.bits_per_byte for row in scored}
    assert len(scored) == len(rows) and all(row.code_bits > 0 for row in scored)
    assert bits_per_byte[100] < 3 < 5 < bits_per_byte[101]


@pytest.mark.parametrize("head_bytes", [0, 20_000])
def test_unigram_scores_match_smoothed_token_counts(spark, tiny_batches, head_bytes):
    tokenized = [
        (doc_id, [*tokenize_words(text), None]) for doc_id, text in EDGE_CASE_ROWS
    ]
    counts = Counter(
        t for doc_id, tokens in tokenized if doc_id and doc_id % 2 == 0 for t in tokens
    )
    total = counts.total()

    def build_expected_row(doc_id, tokens):
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        return (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            round(score, 3),
        )

    scored = compute_unigram_scores(
        make_docs(spark, EDGE_CASE_ROWS), col("doc_id") % 2 == 0, head_bytes
    )
    columns = (
        "doc_id",
        "n_tokens",
        "n_known",
        "train_tokens",
        F.round("log10_probability", 3),
    )
    assert collect_sorted(scored, *columns) == sort_rows(
        build_expected_row(*row) for row in tokenized
    )


def test_handles_untrained_models_and_empty_input(spark):
    docs = make_docs(spark, [(1, "ab")])
    is_training = lit(False)
    assert compute_code_lengths(
        docs, is_training, depth=1
    ).first().bits_per_byte == pytest.approx(8)
    assert collect_sorted(
        compute_unigram_scores(docs, is_training), "n_known", "log10_probability"
    ) == [(0, 0.0)]
    assert compute_code_lengths(make_docs(spark, []), is_training, depth=1).isEmpty()
    assert compute_unigram_scores(make_docs(spark, []), is_training).isEmpty()


def test_tables_that_scale_with_corpus_are_not_broadcast(
    spark, tmp_path, monkeypatch, capsys
):
    make_docs(spark, EDGE_CASE_ROWS[:10]).write.parquet(f"{tmp_path}/documents.parquet")
    original_write = DataFrame.write.fget

    def write_with_explain(df):
        df.explain()
        return original_write(df)

    monkeypatch.setattr(DataFrame, "write", property(write_with_explain))
    language_model_scores(spark, str(tmp_path)).write.parquet(f"{tmp_path}/scores")
    plans = capsys.readouterr().out
    assert plans.count("Join") > 0 and plans.count("Broadcast") == 0
    assert spark.read.parquet(f"{tmp_path}/scores").count() == 10


def test_split_table_orders_head_by_frequency_without_collecting(spark, monkeypatch):
    monkeypatch.setattr(
        DataFrame, "toArrow", lambda df: pytest.fail("the rows were collected")
    )
    table = spark.range(1, 5001).selectExpr(
        "string(id) AS token", "id AS uses", "-id AS value"
    )
    head, tail = split_table(table, lit(16), head_bytes=16 * 5000)
    assert head.column("token").to_pylist() == [str(n) for n in range(5000, 0, -1)]
    assert head.column("value").to_pylist() == list(range(-5000, 0))
    assert tail.isEmpty()
