"""Test the attention-based quality classifier. The low-quality text is synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import avg

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_docs,
    make_labels,
    random_text,
    collect_sorted,
)
from wardbook.llm import quality
from wardbook.llm.attention import Bags, forward, compute_gradients, init_weights
from wardbook.llm.quality import score_quality, train_quality_model
from wardbook.llm.queries import quality_scores


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = init_weights(5, rng)
    weights = {
        name: rng.normal(0, 0.3, value.shape) for name, value in initial_weights.items()
    }
    bags = Bags(rng.normal(size=(9, 5)), np.array([0, 1, 5, 9]))
    labels = np.array([1.0, 0, 1])

    def compute_loss(name, delta):
        scores = forward(weights | {name: weights[name] + delta}, bags).scores
        return -np.log(np.where(labels == 1, scores, 1 - scores)).mean()

    for name, gradient in compute_gradients(weights, bags, labels).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        central_diff = (compute_loss(name, delta) - compute_loss(name, -delta)) / 2
        assert central_diff == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_attention_locates_spam_passage_from_document_labels(spark):
    def make_text(n: int, words_before: int) -> str:
        spam = " BUY$$$ NOW!!!" * 30 if n % 2 else ""
        return f"{random_text(n, words_before)}{spam} {random_text(-n, 100)}"

    docs = make_docs(spark, [(n, make_text(n, 37 * n % 900)) for n in range(120)])
    model = train_quality_model(
        docs, make_labels(spark, [(n, 1 - n % 2) for n in range(120)])
    )
    test_docs = make_docs(spark, [(n, make_text(n, 1500)) for n in range(200, 220)])
    for row in score_quality(test_docs, model).collect():
        assert (row.score < 0.5) == (row.doc_id % 2 == 1)
        if row.doc_id % 2:
            assert (
                row.top_passage >= row.n_passages - 4
                and row.top_attention > 5 / row.n_passages
            )


def test_edge_cases_are_scored_and_untrained_model_is_neutral(spark, tiny_batches):
    docs = make_docs(spark, EDGE_CASE_ROWS)
    labels = make_labels(
        spark, [(1, 0), (4, 1), (4, 0), (5, 1), (6, None), (None, 1), (8, 0)]
    )
    scored = score_quality(docs, train_quality_model(docs, labels)).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[1] == pytest.approx(scores[2]) and scores[8] < 0.5 < scores[5]

    untrained = train_quality_model(make_docs(spark, []), labels)
    assert set(collect_sorted(score_quality(docs, untrained), "score")) == {(0.5,)}
    assert score_quality(make_docs(spark, []), untrained).isEmpty()


@pytest.mark.parametrize(
    ("bound", "bags"), [({"max_documents": 7}, 7), ({"max_bytes": 1250}, 12)]
)
def test_training_sample_respects_size_limits(spark, monkeypatch, bound, bags):
    monkeypatch.setattr(quality, "fit", lambda _, labels: len(labels))
    docs = make_docs(spark, [(n, f"{n:0100}") for n in range(50)])
    assert (
        train_quality_model(
            docs, make_labels(spark, [(n, 1) for n in range(50)]), **bound
        )
        == bags
    )


def test_held_out_accuracy_on_sample_corpus(spark, folders):
    labels = spark.read.parquet(f"{folders['medium']}/labels.parquet")
    predictions = (
        quality_scores(spark, folders["medium"])
        .filter("held_out")
        .join(labels, "doc_id")
    )
    acceptance_rates = dict(
        predictions.groupBy("quality").agg(avg("predicted")).collect()
    )
    assert acceptance_rates[0] < 0.1 and acceptance_rates[1] > 0.98
