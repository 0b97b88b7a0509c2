"""Extract themes from descriptor text that span multiple official complaint types."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    get,
    greatest,
    lit,
    lower,
    max_by,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from wardbook.functions.ranking import weighted_mode
from wardbook.functions.text import normalise_nfkc, normalise_text
from wardbook.operators.components import connected_components
from wardbook.storage.scratch import materialize

# English stop words, ignored when comparing phrases and trimmed from the end of each phrase.
STOP_WORDS = "a an and at by for from in is no not of on or the to with".split()

# A phrase is a fragment if the same word follows it in at least this share of its occurrences.
FRAGMENT_SHARE = 0.8

# Minimum Jaccard similarity of content words for two phrases to be related.
RELATED_SHARE = 1 / 3

_NUMBER_TOKEN = "#"
_CLAUSE_END_PATTERN = r'[,;:.!?()\[\]"\n]+'
_WORD_PATTERN = r"[\p{L}\p{M}]+(?:['-]\p{L}+)?|#"
_MAX_EXAMPLES = 5
_PHRASES_PER_SLICE = 256


def extract_descriptor_topics(
    requests: DataFrame, min_requests: int = 5, min_spread: float = 2.5
) -> DataFrame:
    """Return clusters of related phrases that recur across complaint types, most frequent first.

    A term is *recurring* if it appears in at least ``min_requests`` requests and its ``type_spread``
    is at least ``min_spread``. The spread is the effective number of types (inverse Simpson index):
    1 if all of its requests have one type, and n if they are split evenly across n types.
    Overlapping recurring bigrams are merged into phrases of any length. Fragments are dropped, as
    are phrases ending in a number, which indicates a location or size. Each ``theme`` is named
    after its most frequent phrase, and ``phrases`` lists the top five.
    """
    is_recurring = (col("request_count") >= min_requests) & (
        col("type_spread") >= min_spread
    )
    bigrams = materialize(_extract_bigrams(requests), "word-pairs")
    recurring_bigrams = materialize(
        _compute_usage_stats(bigrams, "pair").filter(is_recurring).select("pair"),
        "links",
    )
    occurrences = materialize(
        _merge_overlapping_bigrams(
            bigrams.join(recurring_bigrams, "pair", "left_semi")
        ),
        "phrase-uses",
    )
    phrases = (
        _compute_usage_stats(occurrences, "phrase")
        .filter(is_recurring)
        .join(_find_fragments(occurrences), "phrase", "left_anti")
    )
    clustered = materialize(
        _cluster_related_phrases(materialize(phrases, "phrases")), "themes"
    )

    frequency_window = Window.partitionBy("theme").orderBy(
        desc("request_count"), "phrase"
    )
    ranked = clustered.withColumn("rank", row_number().over(frequency_window))
    sorted_phrases = sort_array(collect_list(struct("rank", "phrase"))).getField(
        "phrase"
    )
    examples = ranked.filter(col("rank") <= _MAX_EXAMPLES).groupBy("theme")
    examples = examples.agg(array_join(sorted_phrases, "; ").alias("phrases"))
    themes = _compute_usage_stats(
        occurrences.join(clustered.select("phrase", "theme"), "phrase"), "theme"
    )
    return themes.join(examples, "theme").orderBy(desc("request_count"), "theme")


def _compute_usage_stats(occurrences: DataFrame, term_col: str) -> DataFrame:
    """Compute each term's request count and its distribution across complaint types."""
    request_count = col("requests")
    per_text = occurrences.select(term_col, "text_id", "form", "requests").distinct()
    per_type = per_text.groupBy(term_col, "form").agg(
        F.sum(request_count).alias("requests")
    )
    return per_type.groupBy(term_col).agg(
        F.sum(request_count).alias("request_count"),
        count("*").alias("type_count"),
        (F.sum(request_count) ** 2 / F.sum(request_count**2)).alias("type_spread"),
        weighted_mode("form", "requests").alias("top_type"),
        (F.max(request_count) / F.sum(request_count)).alias("top_type_share"),
    )


def _extract_bigrams(requests: DataFrame) -> DataFrame:
    """Extract each bigram, or a clause's only word, as ``pair``. Texts are deduplicated first."""
    with_descriptor = requests.filter(col("descriptor") != "")
    texts = with_descriptor.groupBy("descriptor", "complaint_type").agg(
        count("*").alias("requests")
    )
    normalised = regexp_replace(
        lower(normalise_nfkc(col("descriptor"))), r"\p{N}+", f" {_NUMBER_TOKEN} "
    )
    clauses = texts.select(
        xxhash64("descriptor", "complaint_type").alias("text_id"),
        normalise_text(col("complaint_type")).alias("form"),
        "requests",
        posexplode(array_distinct(split(normalised, _CLAUSE_END_PATTERN))).alias(
            "clause", "text"
        ),
    )
    tokenised = clauses.withColumn(
        "words", regexp_extract_all("text", lit(_WORD_PATTERN), 0)
    )
    start_words = F.slice("words", 1, greatest(size("words") - 1, lit(1)))
    exploded = tokenised.select("*", posexplode(start_words).alias("offset", "word"))
    bigram = concat_ws(" ", "word", get("words", col("offset") + 1)).alias("pair")
    next_word = get("words", col("offset") + 2).alias("following")
    return exploded.select(
        "text_id", "form", "requests", "clause", "offset", bigram, next_word
    )


def _merge_overlapping_bigrams(bigrams: DataFrame) -> DataFrame:
    """Merge each run of consecutive bigrams into a ``phrase`` and trim trailing stop words."""
    clause_window = Window.partitionBy("text_id", "clause").orderBy("offset")
    runs = bigrams.withColumn("run", col("offset") - row_number().over(clause_window))
    sorted_bigrams = sort_array(collect_list(struct("offset", "pair"))).getField("pair")
    words = transform(
        sorted_bigrams,
        lambda bigram, i: when(i == 0, bigram).otherwise(
            substring_index(bigram, " ", -1)
        ),
    )
    merged = runs.groupBy("text_id", "clause", "run", "form", "requests").agg(
        split(array_join(words, " "), " ").alias("words"),
        max_by("following", "offset").alias("following"),
    )
    end_positions = transform(
        "words", lambda word, i: when(~word.isin(STOP_WORDS), i + 1)
    )
    phrase = array_join(F.slice("words", 1, array_max(end_positions)), " ").alias(
        "phrase"
    )
    phrases = merged.select("text_id", "form", "requests", phrase, "following")
    return phrases.filter(~col("phrase").endswith(_NUMBER_TOKEN))


def _find_fragments(occurrences: DataFrame) -> DataFrame:
    next_word_counts = occurrences.groupBy("phrase", "following").agg(
        F.sum("requests").alias("requests")
    )
    max_count = F.max(when(col("following").isNotNull(), col("requests")))
    shares = next_word_counts.groupBy("phrase").agg(
        (max_count / F.sum("requests")).alias("share")
    )
    return shares.filter(col("share") >= FRAGMENT_SHARE)


def _content_words(phrase: Column) -> Column:
    return array_except(split(phrase, " "), lit([*STOP_WORDS, _NUMBER_TOKEN]))


def _find_related_pairs(phrases: DataFrame) -> DataFrame:
    """Return the hashes ``a`` and ``b`` of all pairs of related phrases.

    This is a Jaccard similarity self-join with prefix filtering. Two phrases only need to join on
    their rarest shared word, so a phrase is indexed under a word only if that word and its more
    frequent words are enough to reach the threshold. Frequent words are salted to avoid skew.
    """
    tokenised = phrases.select(
        xxhash64("phrase").alias("a"), _content_words(col("phrase")).alias("own")
    )
    postings = tokenised.withColumn("word", explode("own"))
    with_frequency = postings.join(
        postings.groupBy("word").agg(count("*").alias("uses")), "word"
    )
    rarer_word_count = (
        row_number().over(Window.partitionBy("a").orderBy("uses", "word")) - 1
    )
    ranked = with_frequency.withColumn(
        "best_share", (size("own") - rarer_word_count) / size("own")
    )
    prefixes = ranked.filter(col("best_share") >= RELATED_SHARE).select(
        "word", "a", "own"
    )
    prefixes = materialize(prefixes, "prefixes")

    salt_counts = prefixes.groupBy("word").agg(
        ceil(count("*") / _PHRASES_PER_SLICE).alias("slices")
    )
    with_salt_count = prefixes.join(salt_counts, "word")
    salted = with_salt_count.select(
        "word", pmod("a", "slices").alias("slice"), "a", "own"
    )
    all_salts = explode(sequence(lit(0), col("slices") - 1))
    replicated = with_salt_count.select("word", all_salts, "a", "own").toDF(
        "word", "slice", "b", "theirs"
    )
    intersection_size = size(array_intersect("own", "theirs"))
    union_size = size(array_union("own", "theirs"))
    candidates = salted.join(replicated, ["word", "slice"]).filter(col("a") < col("b"))
    return candidates.filter(intersection_size / union_size >= RELATED_SHARE).select(
        "a", "b"
    )


def _cluster_related_phrases(phrases: DataFrame) -> DataFrame:
    """Add each phrase's ``theme``: the most frequent phrase in its connected component."""
    edges = _find_related_pairs(phrases)
    nodes = phrases.select("phrase", "request_count", xxhash64("phrase").alias("node"))
    members = nodes.join(connected_components(edges), "node", "left")
    members = members.withColumn("component", coalesce("component", "node"))
    theme_names = members.groupBy("component").agg(
        weighted_mode("phrase", "request_count").alias("theme")
    )
    return members.join(theme_names, "component").select(
        "phrase", "request_count", "theme"
    )
