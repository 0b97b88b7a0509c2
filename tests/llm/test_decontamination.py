"""Test benchmark contamination detection. All benchmark items and leaks are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_docs,
    sort_rows,
    random_text,
    collect_sorted,
)
from wardbook.llm import rows as row_helpers
from wardbook.llm.alignment import GAP, MATCH, MISMATCH, align
from wardbook.llm.decontamination import MatchConfig, find_contamination
from wardbook.llm.queries import benchmark_leaks


def smith_waterman(item: list, passage: list) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int).tolist()
    for i, item_word in enumerate(item, 1):
        for j, passage_word in enumerate(passage, 1):
            diagonal = scores[i - 1][j - 1] + (
                MATCH if item_word == passage_word else -MISMATCH
            )
            scores[i][j] = max(
                0, diagonal, scores[i - 1][j] - GAP, scores[i][j - 1] - GAP
            )
    return max(map(max, scores))


def make_benchmark(spark, items):
    return make_docs(spark, items).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 4), max_size=30)
)
def test_alignment_matches_reference_smith_waterman(item, passage):
    alignment = align(np.array(item), np.array(passage))
    assert alignment.score == smith_waterman(item, passage)
    assert alignment.score == smith_waterman(
        item, passage[alignment.start : alignment.end]
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 10**7])
def test_leaks_match_brute_force_alignment(
    spark, tiny_batches, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(row_helpers, "BROADCAST_BYTES", broadcast_bytes)
    items = [random_text(("item", n), 12 + 4 * n).split() for n in range(8)]
    perturbations = [
        lambda words: words,
        lambda words: [word if n % 5 else "swapped" for n, word in enumerate(words)],
        lambda words: [word for n, word in enumerate(words) if n % 6],
        lambda words: [*words[:7], "and", "so", "on", *words[7:]],
        lambda words: words[len(words) // 3 :] + words[: len(words) // 3],
        lambda words: words[:6],
        lambda words: words[:14],
        sorted,
    ]
    injected = [" ".join(perturb(item)) for item in items for perturb in perturbations]
    texts = [
        f"{random_text(n, 3 * n)} {leak} {random_text(-n, 40)}"
        for n, leak in enumerate(injected)
    ]
    texts += [random_text(("clean", n), 150) for n in range(10)] + [
        f"{injected[0]} {injected[8]}"
    ]
    expected = [
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if MatchConfig().is_leak(score := smith_waterman(item, text.split()), len(item))
    ]
    docs = make_docs(
        spark, [*enumerate(texts), (999, random_text("background", 50_000))]
    )
    leaks = find_contamination(
        docs, make_benchmark(spark, enumerate(map(" ".join, items)))
    )
    matches = leaks.selectExpr("doc_id", "inline(matches)")
    assert collect_sorted(matches, "doc_id", "item_id", "score") == sort_rows(expected)
    assert 40 < len(expected) < len(injected)


@pytest.mark.parametrize(("n_items", "broadcast_bytes"), [(9, 10**7), (30, 0)])
def test_detects_passage_shared_by_many_items(
    spark, monkeypatch, n_items, broadcast_bytes
):
    monkeypatch.setattr(row_helpers, "BROADCAST_BYTES", broadcast_bytes)
    passage = random_text("reading", 60)
    items = [
        f"{random_text(('lead', n), n % 4)} {passage} {random_text(n, 10)}"
        for n in range(n_items)
    ]
    edited = " ".join(
        word if n % 5 else "swapped" for n, word in enumerate(passage.split())
    )
    injected = [
        passage,
        edited,
        items[3],
        *(" ".join(passage.split()[20:end]) for end in (26, 34)),
    ]
    texts = [
        f"{random_text('before', 200)} {leak} {random_text('after', 20)}"
        for leak in injected
    ]
    expected = [
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(map(str.split, items))
        if MatchConfig().is_leak(score := smith_waterman(item, text.split()), len(item))
    ]
    leaks = find_contamination(
        make_docs(spark, enumerate(texts)), make_benchmark(spark, enumerate(items))
    )
    matches = collect_sorted(
        leaks.selectExpr("doc_id", "inline(matches)"), "doc_id", "item_id", "score"
    )
    assert len(matches) == 4 * n_items
    assert matches == sort_rows(expected)


def test_detects_widely_leaked_item_and_ignores_boilerplate(spark):
    boilerplate = "which of the following is true"
    items = [
        (n, f"{boilerplate} {random_text(('question', n), 20)}") for n in range(20)
    ]
    leaked_rows = [
        (n, f"Quiz {n}: {items[3][1].upper().replace(' ', ', ')}?") for n in range(300)
    ]
    clean_rows = [(n, f"{boilerplate} {random_text(n, 30)}") for n in range(300, 400)]
    leaks = find_contamination(
        make_docs(spark, leaked_rows + clean_rows), make_benchmark(spark, items)
    )
    assert collect_sorted(leaks.filter("contaminated"), "doc_id") == sort_rows(
        [n] for n in range(300)
    )
    assert tuple(leaks.filter("doc_id = 0").first().matches[0]) == (3, 52, 1.0, 2, 28)


def test_query_lists_all_matched_items_per_document(spark, tmp_path):
    items = [(n, random_text(("item", n), 20)) for n in range(2)]
    rows = [(1, f"{items[0][1]} and {items[1][1]}"), (2, random_text("clean", 50))]
    make_docs(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    make_benchmark(spark, items).write.parquet(f"{tmp_path}/benchmark.parquet")
    assert collect_sorted(
        benchmark_leaks(spark, str(tmp_path)), "doc_id", "item_id", "matches"
    ) == [
        (1, 0, [(0, 40, 1.0, 0, 20), (1, 40, 1.0, 21, 41)]),
        (2, None, []),
    ]


def test_handles_edge_cases_and_empty_input(spark):
    items = [(1, None), (2, ""), (3, "A row"), (9, "a row that is repeated")]
    items += [(7, "A row that is repeated!"), (None, "without an id, twice over")]
    docs = make_docs(spark, EDGE_CASE_ROWS)
    benchmark = make_benchmark(spark, items)
    expected = {5: [7], 6: [7], None: [None]}
    assert collect_sorted(
        find_contamination(docs, benchmark), "doc_id", "matches.item_id"
    ) == sort_rows((doc_id, expected.get(doc_id, [])) for doc_id, _ in EDGE_CASE_ROWS)
    assert (
        find_contamination(docs, make_benchmark(spark, []))
        .filter("contaminated")
        .isEmpty()
    )
    assert find_contamination(make_docs(spark, []), benchmark).isEmpty()
