"""Test each corpus pipeline stage on synthetic low-quality, duplicate and contaminated docs."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit, replace, trim

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_docs,
    sort_rows,
    make_labels,
    random_text,
    collect_sorted,
)
from wardbook.llm import rows as row_helpers
from wardbook.llm.corpus import Corpus, held_out
from wardbook.llm.rows import store

BENCHMARK_ITEM = random_text("item", 30)
CLEAN_DOCS = [(n, random_text(n, 60 + n)) for n in range(100, 160)]
LOW_QUALITY_DOCS = [
    (n, random_text(n, 80).upper().replace(" ", "$$$ ")) for n in range(200, 220)
]
EXACT_DUPLICATES = [
    (300, CLEAN_DOCS[0][1]),
    (301, CLEAN_DOCS[1][1].replace(" ", "", 1)),
    CLEAN_DOCS[2],
]
NEAR_DUPLICATES = [
    (400, f"{CLEAN_DOCS[3][1]} indeed"),
    (401, f"well {CLEAN_DOCS[3][1]}"),
]
CONTAMINATED_DOCS = [
    (500, f"{random_text('before', 50)} {BENCHMARK_ITEM} {random_text('after', 50)}")
]


def write_corpus(spark, folder, rows, labels) -> str:
    tables = {
        "documents": make_docs(spark, rows),
        "labels": make_labels(spark, labels).withColumnRenamed("label", "quality"),
        "benchmark": make_docs(spark, [(1, BENCHMARK_ITEM)]).withColumnRenamed(
            "doc_id", "item_id"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture
def planted(spark, tmp_path) -> str:
    labels = [(n, 1) for n, _ in CLEAN_DOCS] + [(n, 0) for n, _ in LOW_QUALITY_DOCS]
    return write_corpus(
        spark,
        tmp_path,
        CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + EXACT_DUPLICATES
        + NEAR_DUPLICATES
        + CONTAMINATED_DOCS,
        labels,
    )


def test_each_stage_removes_only_its_target_rows(spark, planted):
    docs = Corpus(spark, planted).documents()
    remaining = [
        LOW_QUALITY_DOCS,
        EXACT_DUPLICATES,
        NEAR_DUPLICATES,
        CONTAMINATED_DOCS,
        CLEAN_DOCS,
    ]
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, planted), name)
        remaining = remaining[1:]
        assert docs.dtypes == input_dtypes
        assert collect_sorted(docs, "*") == collect_sorted(
            make_docs(spark, sum(remaining, [])), "*"
        )


def test_end_to_end_with_optional_broadcasts_disabled(spark, planted, monkeypatch):
    monkeypatch.setattr(row_helpers, "BROADCAST_BYTES", -1)
    encoded = corpus_pipeline.run(spark, planted)
    words = replace(replace("decoded", lit(" ")), lit("</w>"), lit(" "))
    assert collect_sorted(encoded, "doc_id", trim(words)) == sort_rows(CLEAN_DOCS)


@pytest.mark.parametrize(
    ("stage", "lost"),
    list(zip(corpus_pipeline.STAGES, [[], [1, 2, None, 5], [None, 5, 6], [], []])),
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, tmp_path, stage, lost):
    folder, (_, run_stage) = write_corpus(spark, tmp_path, EDGE_CASE_ROWS, []), stage
    docs = Corpus(spark, folder).documents()
    expected = [[doc_id] for doc_id, _ in EDGE_CASE_ROWS]
    for doc_id in lost:
        expected.remove([doc_id])
    assert collect_sorted(run_stage(spark, docs, folder), "doc_id") == sort_rows(
        expected
    )
    assert run_stage(spark, docs.filter("doc_id = 0"), folder).isEmpty()


def test_task_retries_do_not_change_output(spark, planted):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")

    docs = make_docs(spark, CLEAN_DOCS + EXACT_DUPLICATES)
    deduplicated = corpus_pipeline.drop_exact_copies(
        spark, docs.mapInArrow(fail_first_attempt, docs.schema), planted
    )
    assert collect_sorted(deduplicated, "doc_id", "text") == sort_rows(CLEAN_DOCS)


def test_training_labels_exclude_held_out_docs(spark, planted):
    labels = Corpus(spark, planted).training_labels("quality")
    assert labels.filter(held_out()).isEmpty() and 0 < labels.count() < len(
        CLEAN_DOCS + LOW_QUALITY_DOCS
    )
