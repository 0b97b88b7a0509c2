"""From raw documents to token ids: filter by quality, deduplicate, decontaminate and encode.

Each stage consumes the full output of the previous one. All but the last preserve every input
column. Null text is treated as an empty string, and rows with null or duplicate ids are each
evaluated on their own text. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from wardbook.llm import bpe
from wardbook.llm.corpus import Corpus, get_word_tokenizer_path
from wardbook.llm.decontamination import find_contamination
from wardbook.llm.exact_dedup import find_exact_duplicates
from wardbook.llm.jaccard_join import find_near_duplicates
from wardbook.llm.parity_sketch import SimilarityConfig
from wardbook.llm.quality import score_quality, train_quality_model
from wardbook.llm.queries import QUALITY_THRESHOLD
from wardbook.llm.rows import filter_by_verdicts, store


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality threshold. Keep all if none has a training label."""
    model = train_quality_model(docs, Corpus(spark, sf_dir).training_labels("quality"))
    scored = score_quality(docs, model)
    return filter_by_verdicts(
        docs, scored.withColumn("kept", col("score") >= QUALITY_THRESHOLD)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep one row: longest text, then smallest id."""
    return filter_by_verdicts(
        docs, find_exact_duplicates(docs, prefer_longest=True), once=True
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row (smallest id) per near-duplicate cluster, plus all rows with no words."""
    clusters = find_near_duplicates(docs, SimilarityConfig(words=5, percent=80))
    verdicts = clusters.filter(col("n_shingles") > 0).withColumnRenamed(
        "is_first", "kept"
    )
    return filter_by_verdicts(docs, verdicts, once=True)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or edited."""
    leaks = find_contamination(docs, Corpus(spark, sf_dir).benchmark())
    return filter_by_verdicts(docs, leaks.withColumn("kept", ~col("contaminated")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids``, ``decoded`` text and ``n_tokens`` for each row."""
    decoded = bpe.encode_and_decode(docs, get_word_tokenizer_path())
    return decoded.withColumn("n_tokens", size("ids").cast("bigint"))


STAGES = [
    ("quality_classifier", drop_poor_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output to Parquet."""
    docs = Corpus(spark, sf_dir).documents()
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
