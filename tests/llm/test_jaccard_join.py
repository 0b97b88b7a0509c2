"""Test the parity-sketch Jaccard join against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_matches_sql
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    VOCABULARY,
    make_docs,
    sort_rows,
    random_text,
    collect_sorted,
    tokenize_words,
)
from wardbook.llm import jaccard_join
from wardbook.llm.jaccard_join import link_counts, find_near_duplicates
from wardbook.llm.parity_sketch import (
    SimilarityConfig,
    SizeBands,
    compute_block_keys,
    build_folded_sketches,
    hamming_distances,
)
from wardbook.llm.queries import NEAR_DUPLICATE_CLASSES_SQL, near_duplicate_classes


def build_shingle_graph(
    rows: list[tuple], config: SimilarityConfig
) -> tuple[list[set], list[tuple]]:
    def get_shingles(text):
        words = tokenize_words(text)
        starts = range(max(len(words) - config.words + 1, bool(words)))
        return {tuple(words[start : start + config.words]) for start in starts}

    shingles = [get_shingles(text) for _, text in rows]
    edges = []
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= config.percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            edges.append((a, b))
    return shingles, edges


def brute_force_clusters(rows: list[tuple], config: SimilarityConfig) -> list[tuple]:
    (shingles, edges), clusters = build_shingle_graph(rows, config), [
        {n} for n in range(len(rows))
    ]
    for a, b in edges:
        for member in (merged := clusters[a] | clusters[b]):
            clusters[member] = merged
    ids = [
        [rows[n][0] for n in members if rows[n][0] is not None] for members in clusters
    ]
    return sort_rows(
        (doc_id, len(doc_shingles), min(member_ids, default=None))
        for (doc_id, _), doc_shingles, member_ids in zip(rows, shingles, ids)
    )


def make_near_duplicates(seed: int) -> list[tuple]:
    """Generate groups of incrementally edited texts whose similarities straddle the threshold."""
    rng, texts = random.Random(seed), []
    for length in (1, 4, 9, 20, 33, 47, 66, 90, 130, 400):
        variants = [random_text((seed, length), length).split()]
        for _ in range(24):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(1, 1 + length // 30)):
                pos = rng.choice([rng.randint(0, len(words)), len(words)])
                words[pos : pos + rng.randint(0, 2)] = rng.choices(
                    VOCABULARY, k=rng.randint(0, 2)
                )
            variants.append(words)
        texts += map(" ".join, variants)
    texts += [
        f"{random_text('boilerplate', 60)} {random_text(n, 2 + n // 4)}"
        for n in range(70)
    ]
    return list(zip(rng.sample(range(100, 10_000), len(texts)), texts))


@pytest.mark.parametrize(
    ("rule", "tile_shingles"),
    [
        (SimilarityConfig(4, 85), 10_000),
        (SimilarityConfig(5, 80), 1 << 20),
        (SimilarityConfig(1, 50), 30_000),
    ],
)
def test_clusters_match_brute_force(spark, tiny_batches, rule, tile_shingles):
    rows = EDGE_CASE_ROWS + make_near_duplicates(rule.percent)
    clusters = find_near_duplicates(make_docs(spark, rows), rule, tile_shingles)
    assert collect_sorted(
        clusters, "doc_id", "n_shingles", "component_id"
    ) == brute_force_clusters(rows, rule)


@pytest.mark.parametrize(
    ("rule", "tile_shingles"),
    [(SimilarityConfig(4, 85), 1 << 20), (SimilarityConfig(1, 50), 10_000)],
)
def test_link_counts_match_brute_force(spark, tiny_batches, rule, tile_shingles):
    near_duplicates = make_near_duplicates(rule.percent)
    rows = (
        EDGE_CASE_ROWS
        + near_duplicates
        + [(-doc_id, text) for doc_id, text in near_duplicates[::5]]
    )
    shingles, edges = build_shingle_graph(rows, rule)
    degrees = Counter(node for edge in edges for node in edge)
    expected = sort_rows(
        (row[0], len(shingles[n]), degrees[n]) for n, row in enumerate(rows)
    )
    result = link_counts(make_docs(spark, rows), rule, tile_shingles)
    assert collect_sorted(result, "doc_id", "n_shingles", "n_links") == expected


def test_empty_input_returns_no_link_counts(spark):
    assert link_counts(make_docs(spark, [])).isEmpty()


def test_large_cluster_is_resolved_without_tile_comparisons(spark, monkeypatch):
    def fail_if_called(tile, resemblance):
        raise AssertionError("the crowd should need no comparison but with its hub")

    monkeypatch.setattr(jaccard_join, "_spanning_links", fail_if_called)
    rows = [(n, f"{random_text('crowd', 100)} number{n // 2}") for n in range(1500)]
    clusters = find_near_duplicates(make_docs(spark, rows))
    assert collect_sorted(
        clusters.groupBy("component_id", "is_first").count(), "*"
    ) == [
        (0, False, 1499),
        (0, True, 1),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(make_docs(spark, [])).isEmpty()


def test_query_matches_sql(spark, folders):
    result = near_duplicate_classes(spark, folders["medium"])
    assert_matches_sql(result, folders["medium"], NEAR_DUPLICATE_CLASSES_SQL)


@settings(deadline=None, database=None, max_examples=300)
@given(st.integers(1, 600), st.floats(0, 1), st.sampled_from([30, 80, 85, 100]))
def test_sketches_have_no_false_negatives_at_threshold(overlap, skew, percent):
    config = SimilarityConfig(percent=percent)
    n_diff = overlap * (100 - percent) // percent
    hashes = np.random.default_rng(overlap).integers(
        2**64, size=overlap + n_diff, dtype=np.uint64
    )
    split = round(skew * n_diff)
    left = np.sort(hashes[: overlap + split])
    right = np.sort(hashes[split:])
    assert config.holds(left, right) and n_diff <= config.allowance(
        len(left), len(right)
    )

    sketches = build_folded_sketches([left, right])
    assert hamming_distances(sketches[0], sketches[1:]) <= n_diff
    bands = [
        {band.number: band for band in SizeBands(config).of(len(s))}
        for s in (left, right)
    ]
    left_band, right_band = (side[min(map(max, bands))] for side in bands)
    n_changed = (
        compute_block_keys(left, left_band)[0]
        != compute_block_keys(right, right_band)[0]
    ).sum()
    assert (
        n_changed
        <= n_diff
        <= min(left_band.allowance, right_band.allowance)
        < left_band.blocks
    )
