"""Detect credentials in text, using a random forest to filter out false positives.

A deliberately broad regex extracts *findings*: a ``candidate``, the text ``before`` and ``after``
it, and its document's ``path``. The forest is trained on labelled findings and scores each one by
its length, character transitions, dictionary coverage, path and context words. Only built-in Spark
expressions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    left,
    lit,
    log2,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    right,
    split,
    struct,
    transform,
    xxhash64,
)

from wardbook.llm.forest import RandomForest, train_forest
from wardbook.llm.rows import ROW, sample_by_hash, store, select_texts

FINDING_COLUMNS = ("path", "before", "candidate", "after")
CONTEXT_CHARS = 40

_URL_USER = r"://[^\s/:]{0,256}:"
_URL_PASSWORD = r"""[^\s/"']+(?=@)"""

# An unquoted, whitespace-delimited value without trailing punctuation. The key of a following
# assignment is not matched, because it must remain in the context of its own value.
_SPACED_VALUE = (
    r"""(?<=[=:][ \t]{1,8}|[ \t]=)(?>[^\s"'=]{5,}[^\s"'=.,;]={0,2})"""
    r"(?<!:)(?![ \t]*+=|(?<==)[^\s.,;])"
)

# Matches a password in a URL, otherwise a quoted or unquoted assignment value, or any long run of
# characters typical of keys.
_CANDIDATE = (
    rf"""(?<=["'=: \t])(?:(?<=:)(?<={_URL_USER}){_URL_PASSWORD}"""
    rf"|(?![\w+.:-]*{_URL_USER}{_URL_PASSWORD})"
    r"""(?:(?<=[=:] ?["'])[^\s"']{6,}+|(?<=\w=)[^\s"'&;,=]{6,}+={0,2}"""
    rf"|{_SPACED_VALUE}))"
    r"|(?<![\w+/-])[\w+/-]{16,}+(?:={1,2}+(?![\w\"']))?"
)

# Context and path patterns that indicate either a real secret or a false positive.
_CREDENTIAL_WORDS = "auth|bearer|credential|key|passw|private|pwd|secret|token"
_IDENTIFIER_WORDS = (
    r"\bid\b|_id\b|checksum|commit|digest|etag|hash|md5|revision|sha-?\d|uuid"
)
_PLACEHOLDER_WORDS = (
    "change_?me|dummy|example|fake|placeholder|redacted|sample|xxxx|your"
)
_CONFIG_PATHS = r"\.env|config|credential|deploy|secret|setting"
_SAMPLE_PATHS = r"\.lock|docs?/|example|fixture|mock|readme|sample|test"

# Ratio features are quantized to sixteenths to match the forest's split thresholds.
_STEPS = 16


@dataclass(frozen=True)
class SecretModel:
    """A trained random forest and the dictionary used to compute its features."""

    forest: RandomForest
    dictionary: Sequence[str]


def build_dictionary(docs: DataFrame, size: int = 5000) -> list[str]:
    """Return the ``size`` most frequent words of 3 to 24 ASCII letters, lowercased."""
    words = docs.select(explode(split("text", r"[^A-Za-z]+")).alias("word"))
    grouped = words.filter(octet_length("word").between(3, 24)).groupBy(lower("word"))
    counts = grouped.count().toDF("word", "uses")
    return [
        row.word for row in counts.orderBy(desc("uses"), "word").limit(size).collect()
    ]


def find_candidates(docs: DataFrame, path: Column) -> DataFrame:
    """Return each candidate's ``ROW``, ``FINDING_COLUMNS`` and 0-based character offset ``start``.

    Null or empty text yields no candidates, a null path is treated as empty, and duplicate rows are
    reported once. The context window is truncated at adjacent candidates.
    """
    texts = select_texts(docs, coalesce(path, lit("")).alias("path"))
    parts = texts.select(
        *ROW,
        "path",
        regexp_extract_all("text", lit(_CANDIDATE), 0).alias("candidates"),
        split("text", _CANDIDATE).alias("gaps"),
    )

    def add_context(candidate: Column, index: Column) -> Column:
        gap = get("gaps", index)
        return struct(
            index.alias("number"),
            (F.length(gap) + F.length(candidate)).alias("advance"),
            right(gap, lit(CONTEXT_CHARS)).alias("before"),
            candidate.alias("candidate"),
            left(get("gaps", index + 1), lit(CONTEXT_CHARS)).alias("after"),
        )

    findings = parts.select(
        *ROW, "path", inline(transform("candidates", add_context))
    ).distinct()
    end_offset = F.sum("advance").over(
        Window.partitionBy(*ROW, "path").orderBy("number")
    )
    return findings.select(
        *ROW, *FINDING_COLUMNS, (end_offset - F.length("candidate")).alias("start")
    )


def train_secret_model(
    findings: DataFrame, dictionary: Sequence[str], max_findings: int = 20_000
) -> SecretModel:
    """Train the random forest on findings labelled with a boolean ``is_secret``.

    Up to ``max_findings`` rows are sampled by hash. Rows with a null label or candidate are
    ignored. With no training data, the model predicts 0.5 for every candidate.
    """
    labelled = findings.select(*FINDING_COLUMNS, col("is_secret").alias("label"))
    hashed = labelled.dropna(subset=["candidate", "label"]).withColumn(
        "draw", xxhash64("*")
    )
    sample = store(sample_by_hash(hashed, max_findings), "findings")
    features = _build_features(dictionary)
    n_partitions = findings.sparkSession.sparkContext.defaultParallelism
    featurized = (
        sample.repartition(n_partitions)
        .fillna("")
        .withColumns(features)
        .drop(*FINDING_COLUMNS)
    )
    return SecretModel(
        train_forest(store(featurized, "examples"), list(features)), dictionary
    )


def score_findings(findings: DataFrame, model: SecretModel) -> DataFrame:
    """Add the predicted ``probability`` that each finding is a secret."""
    packed = findings.select(struct("*").alias("finding"), *FINDING_COLUMNS).fillna(
        "", list(FINDING_COLUMNS)
    )
    featurized = packed.withColumns(_build_features(model.dictionary))
    scored_finding = col("finding").withField("probability", model.forest.probability())
    return featurized.select(inline(array(scored_finding)))


def scan_for_secrets(
    docs: DataFrame, path: Column, model: SecretModel, threshold: float = 0.5
) -> DataFrame:
    """Return redacted findings with a probability of at least ``threshold``.

    The output has ``ROW``, ``start``, ``length``, ``probability`` and ``hint`` (the candidate's
    first three characters). See ``find_candidates`` for null and duplicate handling.
    """
    scored = score_findings(find_candidates(docs, path), model)
    return scored.filter(col("probability") >= threshold).select(
        *ROW,
        "start",
        F.length("candidate").alias("length"),
        "probability",
        left("candidate", lit(3)).alias("hint"),
    )


def _build_features(dictionary: Sequence[str]) -> dict[str, Column]:
    candidate = col("candidate")
    length = greatest(F.length("candidate"), lit(1))

    def match_ratio(pattern: str) -> Column:
        return ceil(_STEPS * regexp_count(candidate, lit(pattern)) / length)

    def contains_pattern(text: Column, pattern: str) -> Column:
        return text.rlike(f"(?i){pattern}")

    features = {
        "length": floor(4 * log2(length)),
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "symbols": match_ratio("[^A-Za-z0-9]"),
        "is_hex": candidate.rlike("^[0-9A-Fa-f-]+$"),
        "digit_transitions": match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_transitions": match_ratio("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "vowel_transitions": match_ratio("(?i)[b-df-hj-np-tv-z](?=[aeiou])"),
        "doubled_characters": match_ratio(r"(.)(?=\1)"),
        "dictionary_coverage": ceil(
            _STEPS * _count_dictionary_letters(dictionary) / length
        ),
        "settings_path": contains_pattern(col("path"), _CONFIG_PATHS),
        "sample_path": contains_pattern(col("path"), _SAMPLE_PATHS),
        "is_assigned": col("before").rlike("""[=:] ?["']?$"""),
        "after_credential_word": contains_pattern(
            col("before"), rf"({_CREDENTIAL_WORDS})\w*\W*$|{_URL_USER}$"
        ),
        "after_identifier_word": contains_pattern(
            col("before"), rf"({_IDENTIFIER_WORDS})\w*\W*$"
        ),
        "near_sample_word": contains_pattern(
            concat("before", "candidate", "after"), _PLACEHOLDER_WORDS
        ),
    }
    return {name: feature.cast("int") for name, feature in features.items()}


def _count_dictionary_letters(dictionary: Sequence[str]) -> Column:
    """Count the candidate's letters in dictionary words, splitting at camelCase boundaries."""
    word_literals = ", ".join(
        f"'{word}'" for word in ["", *filter(str.isalpha, dictionary)]
    )
    return expr(f"""aggregate(
            regexp_extract_all(candidate, '[A-Z]?[a-z]+|[A-Z]+(?![a-z])', 0),
            0,
            (letters, word) -> letters + if(lower(word) IN ({word_literals}), length(word), 0)
        )""")
