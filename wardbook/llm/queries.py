"""Queries that run each operator on a corpus directory, with equivalent SQL where possible."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, get, lit, sha2, size

from wardbook.llm import bpe
from wardbook.llm.context_tree import compute_code_lengths
from wardbook.llm.corpus import Corpus, held_out, get_word_tokenizer_path
from wardbook.llm.decontamination import find_contamination
from wardbook.llm.exact_dedup import find_exact_duplicates
from wardbook.llm.jaccard_join import find_near_duplicates
from wardbook.llm.line_dedup import deduplicate_lines
from wardbook.llm.parity_sketch import SimilarityConfig
from wardbook.llm.quality import score_quality, train_quality_model
from wardbook.llm.rows import ROW, hint_shuffle_join, join_on_row_key, store
from wardbook.llm.toxicity import learn_lexicon, score_toxicity
from wardbook.llm.unigram import compute_unigram_scores
from wardbook.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls, mentions_spam

# Favour recall: dropping a good document costs more than keeping a low-quality one.
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's log10 probability with context-tree weighting and a unigram baseline.

    Both models are trained with one of seven folds held out.
    """
    docs = Corpus(spark, sf_dir).documents()
    is_held_out = held_out(folds=7, fold=2)
    baseline = store(
        compute_unigram_scores(docs, ~is_held_out).dropDuplicates(list(ROW)), "baseline"
    )
    return join_on_row_key(
        compute_code_lengths(docs, ~is_held_out), hint_shuffle_join(baseline)
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        col("log10_probability").alias("base_score"),
        (-math.log10(2) * col("code_bits")).alias("score"),
        "n_bytes",
        "bits_per_byte",
    )


def _select_predictions(
    scored: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, *extra_cols
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out 20% of the labels."""
    corpus = Corpus(spark, sf_dir)
    model = train_quality_model(corpus.documents(), corpus.training_labels("quality"))
    scored = score_quality(corpus.documents(), model)
    return _select_predictions(scored, QUALITY_THRESHOLD, "n_passages", "top_passage")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, holding out 20% of the labels."""
    corpus = Corpus(spark, sf_dir)
    lexicon = learn_lexicon(corpus.documents(), corpus.training_labels("toxic"))
    scored = score_toxicity(corpus.documents(), lexicon)
    return _select_predictions(scored, TOXICITY_THRESHOLD, "n_matches")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag, closest match and all ``matches``."""
    corpus = Corpus(spark, sf_dir)
    best_match = get("matches", 0)
    return find_contamination(corpus.documents(), corpus.benchmark()).select(
        "doc_id",
        "contaminated",
        size("matches").alias("n_items"),
        coalesce(best_match["similarity"], lit(0.0)).alias("similarity"),
        *(
            best_match[name].alias(name)
            for name in ("item_id", "start_word", "end_word")
        ),
        "matches",
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents into connected components at 85% Jaccard similarity of 4-word shingles."""
    clusters = find_near_duplicates(
        Corpus(spark, sf_dir).documents(), SimilarityConfig(words=4, percent=85)
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 1) + 1),
        lambda i: array_to_string(words[i:i + 3], ' '))) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), pairs AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM pairs JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 85 * (x.size + y.size - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY ALL
"""


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document any line within edit distance 2 of an earlier line."""
    return deduplicate_lines(Corpus(spark, sf_dir).documents()).drop("text_hash")


def token_round_trip(
    spark: SparkSession, sf_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 of its token ids and decoded text."""
    docs = Corpus(spark, sf_dir).documents()
    return bpe.encode_and_decode(docs, get_word_tokenizer_path(tokenizers)).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each URL by rule, falling back to path templates learnt from page content."""
    return filter_urls(
        Corpus(spark, sf_dir).pages(), mentions_spam(col("html")), URL_RULES
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the longest in each group as kept."""
    return find_exact_duplicates(
        Corpus(spark, sf_dir).documents(), prefer_longest=True
    ).drop("text_hash")


EXACT_DUPLICATES_SQL = r"""
WITH contents AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER best_first = 1 AS kept, sha256(content) AS text_sha256
FROM contents
WINDOW best_first AS (PARTITION BY content ORDER BY size DESC, doc_id NULLS LAST)
"""
