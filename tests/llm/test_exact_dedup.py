"""Test sort-based exact deduplication against a simple grouping reference."""

import hashlib

import pytest
from pyspark.sql.functions import regexp_replace, spark_partition_id

from tests.comparison import assert_matches_sql, run_sql
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_docs,
    sort_rows,
    random_text,
    collect_sorted,
)
from wardbook.llm import exact_dedup
from wardbook.llm.exact_dedup import find_exact_duplicates
from wardbook.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates

SKEWED_ROWS = [(n, "the same" + " " * (n % 5) + "text") for n in range(100, 1300)]


def test_query_matches_sql(spark, folders):
    result = exact_duplicates(spark, folders["medium"])
    assert_matches_sql(result, folders["medium"], EXACT_DUPLICATES_SQL)


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_ROWS + SKEWED_ROWS], ids=["empty", "odd"]
)
def test_handles_edge_cases_and_group_spanning_partitions(
    spark, tiny_batches, tmp_path, rows
):
    docs = make_docs(spark, rows)
    expected = run_sql(tmp_path, EXACT_DUPLICATES_SQL, documents=docs.toArrow())
    assert collect_sorted(
        find_exact_duplicates(docs, prefer_longest=True), *expected.column_names
    ) == sort_rows(row.values() for row in expected.to_pylist())


def test_keeps_smallest_id_by_default(spark):
    docs = make_docs(
        spark, [(None, "a b"), (9, "a   b"), (3, "ab"), (3, "ab"), (1, "aB")]
    )
    duplicates = find_exact_duplicates(docs)
    assert collect_sorted(duplicates.filter("kept"), "doc_id", "group_size") == [
        (1, 1),
        (3, 4),
    ]
    assert (
        duplicates.filter("keep_id = 3").first().text_sha256
        == hashlib.sha256(b"ab").hexdigest()
    )


def test_skewed_group_is_spread_across_range_partitions(spark):
    content = regexp_replace("text", " ", "").cast("binary")
    docs = make_docs(spark, SKEWED_ROWS).withColumns(
        {"content": content, "digest": content}
    )
    sorted_docs = exact_dedup._sort_by_content(docs, prefer_longest=False)
    assert (
        max(
            size
            for _, size in sorted_docs.groupBy(spark_partition_id()).count().collect()
        )
        < 700
    )


def test_texts_differing_only_in_last_character_are_not_duplicates(spark):
    rows = [(n, random_text("shared", 3000) + str(n % 3)) for n in range(9)]
    assert collect_sorted(
        find_exact_duplicates(make_docs(spark, rows)), "doc_id", "keep_id"
    ) == [(n, n % 3) for n in range(9)]
