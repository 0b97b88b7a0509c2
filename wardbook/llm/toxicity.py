"""Score toxicity by matching a weighted lexicon against normalised text with Aho-Corasick.

A text's *density* is its total match weight divided by its word count. A logistic curve maps the
density to a score. The lexicon and the curve can be supplied or learnt from labelled documents.
"""

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_distinct,
    desc,
    exp,
    explode,
    least,
    left,
    lit,
    log,
    sqrt,
    when,
)

from wardbook.llm.batches import (
    Tokens,
    hash_ngrams,
    hash_words,
    map_batches,
    lengths_to_offsets,
)
from wardbook.llm.folding import folded_words
from wardbook.llm.rows import ROW, join_labels, store, select_texts

# Allowlist of benign phrases that contain an otherwise toxic term.
EXCEPTIONS = (
    "class clown",
    "clown fish",
    "dumb luck",
    "garbage collection",
    "garbage truck",
    "idiot proof",
    "kill switch",
    "kill time",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash can",
    "trash collection",
)

# Smoothing added to every word count so that a single match does not flag a very short text.
PADDING_WORDS = 100

_TOXIC_LABEL = 0.5
_STEM_LETTERS = 5
_MIN_DOCUMENTS = 3
_MIN_WEIGHT = math.log(5)
_MAX_WEIGHT = 4.0
_DENSITY_BIN_WIDTH = 0.002


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases, allowlisted exceptions and logistic curve coefficients.

    A term ending in ``*`` is a prefix match. When several terms match at the same position, the
    longest is used, unless it falls within an exception.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTIONS
    intercept: float = -4.0
    slope: float = 25.0


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Score the full text of each row for toxicity. No other column affects the score.

    Returns ``ROW``, ``score`` (0 to 1), ``n_words``, ``n_matches`` and ``density``, one row per
    input row. Null and empty texts get the minimum score, like any text without a match.
    """
    match_stats = _compute_match_stats(select_texts(docs), lexicon)
    logit = lexicon.intercept + lexicon.slope * sqrt("density")
    score = (1 / (1 + exp(-logit))).alias("score")
    return match_stats.select(*ROW, score, "n_words", "n_matches", "density")


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = Lexicon({}),
    max_terms: int = 20_000,
    min_evidence: float = 10.0,
) -> Lexicon:
    """Extend ``base_lexicon`` using all documents labelled in ``labels`` (``doc_id``, ``label``).

    A word or stem is added if it is at least five times as frequent in toxic texts as in clean
    ones, with a log-likelihood ratio of at least ``min_evidence``. Its weight is the log frequency
    ratio. Only the top ``max_terms`` by evidence are kept, to bound the broadcast automaton's size.
    Texts are deduplicated and their labels averaged. Returns ``base_lexicon`` unchanged if either
    class has no words or there are no terms to fit a curve to.
    """
    grouped = join_labels(docs, labels).groupBy("text_hash", "text")
    texts = store(grouped.agg(avg("label").alias("label")), "distinct-texts")
    word_counts = store(_count_words(texts), "word-counts")
    n_toxic_words, n_clean_words = word_counts.agg(
        F.sum("toxic"), F.sum("clean")
    ).first()
    if not n_toxic_words or not n_clean_words:
        return base_lexicon
    clean_counts = (
        _with_stems(word_counts).groupBy("term").agg(F.sum("clean").alias("clean"))
    )
    context_counts = _count_contexts(texts.filter(col("label") >= _TOXIC_LABEL))
    terms = _compute_term_weights(
        context_counts.join(clean_counts, "term"), n_toxic_words, n_clean_words
    )
    ranked_terms = terms.filter(col("evidence") >= min_evidence).orderBy(
        desc("evidence"), "term"
    )
    learnt_weights = dict(
        ranked_terms.limit(max_terms).select("term", "weight").collect()
    )
    lexicon = replace(base_lexicon, weights={**learnt_weights, **base_lexicon.weights})
    return (
        _fit_logistic_curve(_compute_match_stats(texts, lexicon), lexicon)
        if lexicon.weights
        else base_lexicon
    )


def _build_automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    """Map space-delimited patterns to (length, weight), with a weight of None for exceptions."""
    automaton = ahocorasick.Automaton()
    for term, weight in {
        **lexicon.weights,
        **dict.fromkeys(lexicon.exceptions),
    }.items():
        if words := folded_words(term):
            pattern = " " + " ".join(words) + ("" if term.endswith("*") else " ")
            automaton.add_word(pattern, (len(pattern), weight))
            # Normalisation maps the digit 1 to "i", but leetspeak also uses it for "l".
            if (variant := pattern.replace("l", "i")) not in automaton:
                automaton.add_word(variant, (len(pattern), weight))
    automaton.make_automaton()
    return automaton


def _match_weights(automaton: ahocorasick.Automaton, words: list[str]) -> list[float]:
    if len(automaton) == 0:
        return []
    matches, exception_spans = {}, []
    for end, (length, weight) in automaton.iter(f" {' '.join(words)} "):
        if weight is None:
            exception_spans.append((end - length, end))
        else:
            matches[end - length] = end, weight
    exception_spans.sort()
    exception_starts = [start for start, _ in exception_spans]
    max_exception_ends = list(
        accumulate((end for _, end in exception_spans), max, initial=-1)
    )
    return [
        weight
        for start, (end, weight) in matches.items()
        if end > max_exception_ends[bisect_right(exception_starts, start)]
    ]


def _compute_match_stats(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace the ``text`` column with ``n_words``, ``n_matches`` and ``density``."""
    automaton = texts.sparkSession.sparkContext.broadcast(_build_automaton(lexicon))

    def compute_batch_stats(batch):
        word_counts, matches = [], []
        for words in map(folded_words, batch["text"].to_pylist()):
            word_counts.append(len(words))
            matches.append(_match_weights(automaton.value, words))
        total_weights = np.array([max(0.0, sum(weights)) for weights in matches])
        return {
            "n_words": word_counts,
            "n_matches": [len(weights) for weights in matches],
            "density": total_weights / (np.array(word_counts) + PADDING_WORDS),
        }

    passthrough_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in texts.drop("text").dtypes
    )
    schema = f"{passthrough_schema}, n_words bigint, n_matches bigint, density double"
    return map_batches(texts, compute_batch_stats, schema)


def _normalise_and_tokenize(batch: pa.RecordBatch) -> Tokens:
    words_per_text = [folded_words(text) for text in batch["text"].to_pylist()]
    flat_words = pa.array(chain.from_iterable(words_per_text), pa.string())
    return Tokens.of(
        flat_words, lengths_to_offsets([len(words) for words in words_per_text])
    )


def _count_words(texts: DataFrame) -> DataFrame:
    """Count each word's occurrences in ``toxic`` and ``clean`` texts."""

    def count_batch(batch):
        words = _normalise_and_tokenize(batch)
        is_toxic = words.spread(batch["label"].to_numpy() >= _TOXIC_LABEL)
        return {
            "term": words.distinct,
            "toxic": np.bincount(words.codes[is_toxic], minlength=len(words.distinct)),
            "clean": np.bincount(words.codes[~is_toxic], minlength=len(words.distinct)),
        }

    counts = map_batches(texts, count_batch, "term string, toxic bigint, clean bigint")
    return counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean"))
    )


def _count_contexts(texts: DataFrame) -> DataFrame:
    """Compute exact distinct counts of contexts (``settings``) and ``documents`` per word and stem.

    A context is the trigram centred on the word. Counting contexts instead of occurrences prevents
    a passage repeated across many texts from adding its entire vocabulary to the lexicon.
    """

    def extract_occurrences(batch):
        words = _normalise_and_tokenize(batch)
        # Zero-pad text boundaries so that the first and last words also have two neighbours.
        padded_hashes = np.insert(hash_words(words), words.offsets, 0)
        positions = np.arange(len(words.codes)) + words.spread(np.arange(len(batch)))
        return {
            "term": words.distinct.take(words.codes),
            "setting": hash_ngrams(padded_hashes, 3)[positions].view(np.int64),
            "document": words.spread(batch["text_hash"].to_numpy()),
        }

    occurrences = map_batches(
        texts, extract_occurrences, "term string, setting bigint, document bigint"
    )
    per_term = _with_stems(occurrences).groupBy("term")
    return per_term.agg(
        count_distinct("setting").alias("settings"),
        count_distinct("document").alias("documents"),
    )


def _with_stems(words: DataFrame) -> DataFrame:
    """Explode ``term`` into one row for the word and, if it is long enough, one for its stem."""
    stem = concat(left("term", lit(_STEM_LETTERS)), lit("*"))
    terms = when(F.length("term") >= _STEM_LETTERS, array("term", stem))
    return words.withColumn("term", explode(terms.otherwise(array("term"))))


def _compute_term_weights(
    counts: DataFrame, n_toxic_words: int, n_clean_words: int
) -> DataFrame:
    """Return the ``weight`` and ``evidence`` of words and stems overrepresented in toxic texts."""
    terms = counts.filter(col("documents") >= _MIN_DOCUMENTS)
    toxic_count = col("settings")
    clean_count = col("clean") + 0.5
    overall_rate = (toxic_count + clean_count) / (n_toxic_words + n_clean_words)
    toxic_log_ratio = log(toxic_count / n_toxic_words / overall_rate)
    clean_log_ratio = log(clean_count / n_clean_words / overall_rate)
    weighted_terms = terms.select(
        "term",
        least(toxic_log_ratio - clean_log_ratio, lit(_MAX_WEIGHT)).alias("weight"),
        (toxic_count * toxic_log_ratio + clean_count * clean_log_ratio).alias(
            "evidence"
        ),
    )
    return weighted_terms.filter(col("weight") >= _MIN_WEIGHT)


def _fit_logistic_curve(match_stats: DataFrame, lexicon: Lexicon) -> Lexicon:
    """Fit a logistic regression with Newton's method on a few hundred bins of sqrt(density)."""
    bin_index = F.round(least(sqrt("density"), lit(1.0)) / _DENSITY_BIN_WIDTH)
    histogram = match_stats.groupBy(bin_index).agg(count("*"), F.sum("label")).collect()
    bins, counts, toxic_counts = np.array(sorted(histogram), float).T
    features = np.column_stack([np.ones(len(bins)), bins * _DENSITY_BIN_WIDTH])
    # Weak L2 regularisation keeps the coefficients finite when the classes are perfectly separable.
    l2_penalty = np.diag([1e-2, 1e-3])
    coefs = np.zeros(2)
    for _ in range(50):
        probs = 0.5 + 0.5 * np.tanh(features @ coefs / 2)
        gradient = features.T @ (toxic_counts - counts * probs) - l2_penalty @ coefs
        hessian = (features.T * counts * probs * (1 - probs)) @ features + l2_penalty
        coefs += 0.5 * np.linalg.solve(hessian, gradient)
    return replace(lexicon, intercept=float(coefs[0]), slope=max(0.0, float(coefs[1])))
