"""Tests for toxicity lexicon matching and training. All insults are synthetic."""

import random

import pytest
from pyspark.sql.functions import avg

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_docs,
    sort_rows,
    make_labels,
    random_text,
    collect_sorted,
)
from wardbook.llm.folding import folded_words
from wardbook.llm.queries import toxicity_scores
from wardbook.llm.toxicity import PADDING_WORDS, Lexicon, learn_lexicon, score_toxicity


@pytest.mark.parametrize(
    ("text", "words"),
    [
        ("1D10T, $tup!d l0s3r5", "idiot stupid losers"),
        (
            "\u0456d\u0456\u043et \uff4d\uff4f\uff52\uff4f\uff4e sc\u200bum",
            "idiot moron scum",
        ),
        ("trash$$$ FOOL!! 455 café", "trash fool 455 café"),
    ],
)
def test_normalises_obfuscated_words_but_not_numbers_or_punctuation(text, words):
    assert folded_words(text) == words.split()


def test_density_matches_reference_implementation(spark, tiny_batches):
    weights = {"rat": 1.0, "rat bag": 4.0, "dur*": 0.5, "dure": 2.0, "bag": 0.25}
    exceptions = ("pet rat", "a rat bag z")

    def sum_match_weights(words):
        def find_spans(term):
            parts = term.split()
            for start in range(len(words)):
                is_prefix_match = term.endswith("*") and words[start].startswith(
                    term[:-1]
                )
                if is_prefix_match or words[start : start + len(parts)] == parts:
                    yield start, start + len(parts)

        longest_matches = {
            start: (end, weights[term])
            for term in weights
            for start, end in find_spans(term)
        }
        exception_spans = [span for phrase in exceptions for span in find_spans(phrase)]
        return sum(
            weight
            * all(
                start < span_start or span_end < end
                for span_start, span_end in exception_spans
            )
            for start, (end, weight) in longest_matches.items()
        )

    rng = random.Random(4)
    texts = [
        rng.choices("rat bag a z pet dure durum brat".split(), k=n % 40)
        for n in range(300)
    ]
    texts.append("a rat bag z rat".split())
    scored_df = score_toxicity(
        make_docs(spark, enumerate(map(" ".join, texts))), Lexicon(weights, exceptions)
    )
    assert collect_sorted(scored_df, "doc_id", "density") == sort_rows(
        (n, sum_match_weights(words) / (len(words) + PADDING_WORDS))
        for n, words in enumerate(texts)
    )


def test_trained_lexicon_detects_obfuscated_insults_and_ignores_duplicates(spark):
    def make_text(doc_id: int, insults: str) -> str:
        inserted_words = insults.split() if doc_id % 4 == 0 else ["", "", ""]
        return " ".join(
            f"{random_text((doc_id, i), 30)} {word}"
            for i, word in enumerate(inserted_words)
        )

    rows = [(n, make_text(n, "grobnik slarg grobnik")) for n in range(200)]
    rows += [(n, rows[0][1]) for n in range(1000, 1400, 4)]
    labels_df = make_labels(spark, [(n, int(n % 4 == 0)) for n, _ in rows])
    lexicon = learn_lexicon(make_docs(spark, rows), labels_df)
    assert set(lexicon.weights) == {"grobnik", "grobn*", "slarg", "slarg*"}

    held_out_rows = [
        (n, make_text(n, "GR0BN1K s1@rg grobniks")) for n in range(500, 540)
    ]
    low_density_rows = [(601, f"{random_text('long', 20_000)} grobnik")]
    flagged_df = score_toxicity(
        make_docs(spark, held_out_rows + low_density_rows), lexicon
    ).filter("score >= 0.5")
    assert collect_sorted(flagged_df, "doc_id") == [(n,) for n in range(500, 540, 4)]


def texts_with_a_common_word() -> list[tuple]:
    """Return ``(text, label)`` pairs. The toxic 25% contain "und" in about 1,000 contexts."""

    def make_text(doc_id: int) -> str:
        clauses = " und ".join(random_text((doc_id, i), 3) for i in range(21))
        return f"{clauses} {'' if doc_id % 4 else 'slarg'} {random_text(doc_id, 2)}"

    return [(make_text(n), int(n % 4 == 0)) for n in range(200)]


def train_lexicon(spark, examples: list[tuple]) -> Lexicon:
    texts, labels = zip(*examples)
    return learn_lexicon(
        make_docs(spark, enumerate(texts)), make_labels(spark, enumerate(labels))
    )


def test_duplicate_toxic_texts_do_not_change_weights_or_calibration(spark):
    examples = texts_with_a_common_word()
    duplicate = [("und " * 80 + "slarg", 1)]
    baseline, with_duplicates = (
        train_lexicon(spark, examples + duplicate * copies) for copies in (1, 2000)
    )
    assert set(with_duplicates.weights) == {"slarg", "slarg*"}
    assert with_duplicates.weights == pytest.approx(baseline.weights)
    assert (with_duplicates.intercept, with_duplicates.slope) == pytest.approx(
        (baseline.intercept, baseline.slope)
    )


def test_near_duplicates_do_not_add_common_word_to_lexicon(spark):
    examples = texts_with_a_common_word() + [(random_text("background", 30_000), 0)]
    examples += [(f"{'und ' * 80} {n}", 1) for n in range(100)]
    assert set(train_lexicon(spark, examples).weights) == {"slarg", "slarg*"}


@pytest.mark.parametrize(
    "labels", [[], [(1, 1), (4, 1), (4, 0), (5, 0), (6, None), (None, 1)]]
)
def test_flags_nothing_with_edge_case_rows_and_few_labels(spark, tiny_batches, labels):
    docs_df = make_docs(spark, EDGE_CASE_ROWS)
    lexicon = learn_lexicon(docs_df, make_labels(spark, labels))
    scores = collect_sorted(score_toxicity(docs_df, lexicon), "score")
    assert (
        len(scores) == len(EDGE_CASE_ROWS)
        and len(set(scores)) == 1
        and 0 < scores[0][0] < 0.5
    )
    assert score_toxicity(make_docs(spark, []), lexicon).isEmpty()


def test_held_out_accuracy_on_sample_corpus(spark, folders):
    labels_df = spark.read.parquet(f"{folders['medium']}/labels.parquet")
    predictions_df = (
        toxicity_scores(spark, folders["medium"])
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    flag_rate_by_label = dict(
        predictions_df.groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert flag_rate_by_label[0] < 0.02 and flag_rate_by_label[1] > 0.8
