"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, least, levenshtein, lit

from tests.comparison import run_sql
from tests.llm.samples import EDGE_CASE_ROWS, make_docs, sort_rows, collect_sorted
from wardbook.llm import rows as row_helpers
from wardbook.llm.edit_distance import (
    banded_distance,
    bigram_parity,
    characters,
    may_be_within_distance,
)
from wardbook.llm.line_dedup import deduplicate_lines

LETTERS = "abcé😀 "


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = text[:pos] + rng.choice(["", *LETTERS]) + text[pos + rng.randint(0, 1) :]
    return text


@pytest.mark.parametrize("limit", [0, 1, 2, 5])
def test_banded_distance_matches_levenshtein(spark, limit):
    rng = random.Random(limit)
    originals = [
        "".join(rng.choices(LETTERS[: 2 + n % 5], k=n % 90)) for n in range(1500)
    ]
    variants = [edited(rng, text, rng.randint(0, limit + 3)) for text in originals]
    left = characters(col("one"))
    right = characters(col("other"))
    distances = spark.createDataFrame(
        pa.table({"one": originals, "other": variants})
    ).select(
        banded_distance(left, right, limit),
        least(levenshtein("one", "other"), lit(limit + 1)),
        may_be_within_distance(bigram_parity(left), bigram_parity(right), limit),
    )
    for distance, expected, passes_prefilter in distances.collect():
        assert distance == expected and (passes_prefilter or expected > limit)


@pytest.mark.parametrize(
    ("max_edits", "tile_lines", "broadcast_bytes"),
    [(1, 100, 10**6), (2, 4, 0), (3, 100, 10**6)],
)
def test_dropped_lines_match_brute_force(
    spark, without_python, tmp_path, monkeypatch, max_edits, tile_lines, broadcast_bytes
):
    monkeypatch.setattr(row_helpers, "BROADCAST_BYTES", broadcast_bytes)
    rng, lines = random.Random(max_edits), ["", " ", ""]
    for length in (3, 15, 17, 23, 24, 31, 33, 36, 47, 49, 96):
        variants = ["".join(rng.choices(LETTERS, k=length))]
        for _ in range(25):
            variants.append(
                edited(rng, rng.choice(variants), rng.randint(0, max_edits + 3))
            )
        lines += variants
    rng.shuffle(lines)
    # DuckDB measures edit distance in bytes, so map multibyte characters to ASCII.
    ascii_lines = [line.translate(str.maketrans("é😀", "de")) for line in lines]
    duplicates_sql = f"""
        SELECT DISTINCT b.n FROM lines a JOIN lines b ON a.n < b.n
        WHERE trim(b.line) <> '' AND (a.line = b.line OR (
            least(length(a.line), length(b.line)) >= 16
            AND levenshtein(a.line, b.line) <= {max_edits}))"""
    numbered_lines = pa.table({"n": range(len(lines)), "line": ascii_lines})
    dropped = set(
        run_sql(tmp_path, duplicates_sql, lines=numbered_lines)["n"].to_pylist()
    )

    docs = {
        start: range(start, min(start + 7, len(lines)))
        for start in range(0, len(lines), 7)
    }
    rows = [
        (doc_id, "\n".join(lines[n] for n in line_ids))
        for doc_id, line_ids in docs.items()
    ]
    result = deduplicate_lines(make_docs(spark, rows), max_edits, 16, tile_lines)
    assert collect_sorted(result, "doc_id", "n_dropped", "text") == sort_rows(
        (
            doc_id,
            len(dropped.intersection(line_ids)),
            "\n".join(lines[n] for n in line_ids if n not in dropped),
        )
        for doc_id, line_ids in docs.items()
    )


def test_deduplicates_large_group_without_comparing_all_pairs(spark):
    # 200 million pairs are within the edit distance limit, far too many to verify in a test.
    line = "The same notice stands on every page, but for one sign: "
    rows = [(n, line + chr(0x4E00 + n)) for n in range(20_000)]
    # The first extra row matches only the last member of the group; the second matches none.
    rows += [(20_000, rows[-1][1] + "ab"), (20_001, line + "vwxyz")]
    result = deduplicate_lines(make_docs(spark, rows))
    assert collect_sorted(result.filter("n_dropped = 0"), "doc_id") == [(0,), (20_001,)]


def test_preserves_edge_case_text_and_empties_fully_duplicated_docs(spark):
    rows = [*EDGE_CASE_ROWS, (9, "x" * 4999 + "y"), (10, "A row that is repeated.")]
    result = deduplicate_lines(make_docs(spark, rows))
    expected = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS] + [
        (9, ""),
        (10, ""),
    ]
    assert collect_sorted(result, "doc_id", "text") == sort_rows(expected)
    assert deduplicate_lines(make_docs(spark, [])).isEmpty()
