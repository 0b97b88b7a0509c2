"""Detect benchmark items in training documents, including edited or reworded copies.

Uses seed-and-extend matching. Each item's rare word n-grams (seeds) are joined with the n-grams of
all documents, and the window around each hit is aligned with the item using Smith-Waterman. Word
comparison ignores case and punctuation. Neither side needs to be small: only two fixed-size tables
have to be broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bit_xor,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wardbook.llm.alignment import GAP, MATCH, Alignment, align
from wardbook.llm.batches import (
    hash_ngrams,
    hash_words,
    map_batches,
    split_words,
    drop_empty_tokens,
)
from wardbook.llm.rows import (
    ROW,
    ROW_SCHEMA,
    broadcast_if_small,
    join_on_row_key,
    store,
    select_texts,
)

_WORD_BINS = 1 << 16
_BLOOM_FILTER_BITS = 1 << 26
_ITEMS_PER_SLICE = 8

_MATCH_TYPE = "struct<item_id: bigint, score: int, similarity: double, start_word: int, end_word: int>"


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for selecting seed n-grams and flagging alignments as contamination.

    An n-gram of ``seed_words`` words is rare if its surprisal is at least ``seed_bits``. Surprisal
    is based on corpus unigram frequencies, so an item stays detectable however often it has leaked.
    The seeds are all rare n-grams, regardless of how many items share them, plus each item's
    ``least_seeds`` rarest. In case those are all boilerplate shared by more than
    ``boilerplate_items`` items, the same number is also taken from the rest of the item.

    An alignment is flagged if it scores the equivalent of ``sure_words`` matching words, or reaches
    both ``least_words`` and the ``similarity`` fraction of the item. Items shorter than
    ``least_words`` must match in full.
    """

    seed_words: int = 3
    seed_bits: float = 30.0
    boilerplate_items: int = 8
    least_seeds: int = 8
    similarity: float = 0.5
    least_words: int = 8
    sure_words: int = 13

    def is_leak(self, score: int, item_length: int) -> bool:
        min_words = max(
            self.similarity * item_length, min(self.least_words, item_length)
        )
        return score >= MATCH * min(min_words, self.sure_words)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Match every document against the ``benchmark`` items (``item_id``, ``text``).

    Returns ``ROW``, ``contaminated`` and ``matches``, one row per input row. Each match has the
    ``item_id``, the alignment ``score``, its ``similarity`` (1 for an exact, full match) and the
    document's word span ``start_word:end_word``. Matches are sorted by descending similarity.
    Items with identical words are deduplicated, keeping the smallest id. Texts and items that are
    null or shorter than a seed never match.
    """
    texts = select_texts(docs)
    broadcast = docs.sparkSession.sparkContext.broadcast
    items = _deduplicate_items(benchmark)
    seeds = store(
        _select_rare_seeds(items, broadcast(_compute_word_surprisal(texts)), matching),
        "seeds",
    )
    hits = map_batches(
        texts,
        partial(
            _prefilter_ngrams,
            broadcast(_build_bloom_filter(seeds)),
            matching.seed_words,
        ),
        f"{ROW_SCHEMA}, seed bigint, position bigint",
    )
    item_starts = _estimate_item_starts(hits, seeds)
    candidates = (
        item_starts.join(items, "item")
        .groupBy(*ROW)
        .agg(
            sort_array(collect_list(struct("item_id", "words", "origins"))).alias(
                "suspects"
            ),
            F.sum(64 + 8 * (size("words") + size("origins"))).alias("bytes"),
        )
    )
    joined_df = join_on_row_key(
        texts, broadcast_if_small(store(candidates, "suspects"), col("bytes"))
    )
    text_to_align = when(col("suspects").isNotNull(), col("text")).otherwise("")
    aligned_df = map_batches(
        joined_df.select(*ROW, "suspects", text_to_align.alias("text")),
        partial(_align_candidates, matching),
        f"{ROW_SCHEMA}, matches array<{_MATCH_TYPE}>",
    )
    return aligned_df.select(
        *ROW, (size("matches") > 0).alias("contaminated"), "matches"
    )


def _hash_normalised_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalise words to lowercase alphanumerics and return their hashes and per-text offsets."""
    words = split_words(texts)
    lowered = pc.utf8_lower(words.distinct)
    has_non_alnum = pc.invert(pc.utf8_is_alnum(lowered))
    stripped = pc.replace_substring_regex(
        lowered.filter(has_non_alnum), r"[^\p{L}\p{N}]+", ""
    )
    words = drop_empty_tokens(
        words._replace(distinct=pc.replace_with_mask(lowered, has_non_alnum, stripped))
    )
    return hash_words(words), words.offsets


def _deduplicate_items(benchmark: DataFrame) -> DataFrame:
    def hash_item_words(batch):
        hashes, offsets = _hash_normalised_words(batch["text"])
        return {"words": pa.ListArray.from_arrays(offsets, hashes.view(np.int64))}

    non_null_df = benchmark.select(col("item_id").cast("bigint"), "text").dropna(
        subset="text"
    )
    items = map_batches(
        non_null_df, hash_item_words, "item_id bigint, words array<bigint>"
    )
    deduplicated_df = items.groupBy("words").agg(F.min("item_id").alias("item_id"))
    return store(
        deduplicated_df.withColumn("item", monotonically_increasing_id()), "items"
    )


def _compute_word_surprisal(texts: DataFrame) -> np.ndarray:
    """Compute word surprisal in bits per hash bucket. Collisions can only underestimate it."""

    def count_buckets(batch):
        buckets = (_hash_normalised_words(batch["text"])[0] % _WORD_BINS).view(np.int64)
        counts = np.bincount(buckets)
        return {"bin": np.flatnonzero(counts), "uses": counts[counts > 0]}

    batch_counts = map_batches(
        texts.select("text"), count_buckets, "bin bigint, uses bigint"
    )
    totals = batch_counts.groupBy("bin").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.full(_WORD_BINS, 0.5)
    counts[totals["bin"].to_numpy()] += totals["uses"].to_numpy()
    return np.log2(counts.sum() / counts)


def _filter_ngram_starts(
    starts: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and text indices of n-grams that do not cross a text boundary."""
    text_indices = np.searchsorted(offsets, starts, side="right") - 1
    in_bounds = starts + n <= offsets[text_indices + 1]
    return starts[in_bounds], text_indices[in_bounds]


def _select_rare_seeds(
    items: DataFrame, surprisal: Broadcast, matching: MatchConfig
) -> DataFrame:
    """Select the ``seed`` n-grams of each ``item``, with their ``offset`` in words."""
    n = matching.seed_words

    def extract_ngrams(batch):
        words = batch["words"].flatten().to_numpy().view(np.uint64)
        offsets = batch["words"].offsets.to_numpy()
        ngrams = hash_ngrams(words, n)
        starts, item_indices = _filter_ngram_starts(np.arange(len(ngrams)), offsets, n)
        word_surprisal = surprisal.value[words % _WORD_BINS]
        return {
            "item": batch["item"].take(item_indices),
            "seed": ngrams[starts].view(np.int64),
            "offset": starts - offsets[item_indices],
            "bits": sum(word_surprisal[starts + shift] for shift in range(n)),
        }

    ngrams = map_batches(
        items, extract_ngrams, "item bigint, seed bigint, offset bigint, bits double"
    )
    item_counts = ngrams.groupBy("seed").agg(count_distinct("item").alias("sharers"))
    boilerplate = item_counts.filter(col("sharers") > matching.boilerplate_items)
    rarest_first = Window.partitionBy("item").orderBy(desc("bits"), "offset")
    boilerplate_last = Window.partitionBy("item").orderBy(
        "sharers", desc("bits"), "offset"
    )
    rank = least(row_number().over(rarest_first), row_number().over(boilerplate_last))
    ranked_df = ngrams.join(
        store(boilerplate, "boilerplate"), "seed", "left"
    ).withColumn("rank", rank)
    is_rare = col("bits") >= matching.seed_bits
    seeds = ranked_df.filter(is_rare | (col("rank") <= matching.least_seeds))
    return seeds.select("seed", "item", "offset")


def _estimate_item_starts(hits: DataFrame, seeds: DataFrame) -> DataFrame:
    """Estimate where each ``item`` starts in a document, assuming no edits before the seed.

    Seeds that occur in the same items at the same relative offsets, as in a shared passage, are
    grouped into a ``bundle``. A document is joined to those items once per bundle instead of once
    per seed. The join key is salted with ``slice`` to spread bundles with many items across tasks.
    """
    seed_stats = seeds.groupBy("seed").agg(
        F.min("offset").alias("base"),
        ceil(count("*") / _ITEMS_PER_SLICE).alias("slices"),
    )
    shifted_df = seeds.join(seed_stats, "seed").withColumn(
        "shift", col("offset") - col("base")
    )
    posting_hash = xxhash64("item", "shift")
    seed_groups = shifted_df.groupBy("seed", "base", "slices").agg(
        bit_xor(posting_hash).alias("bundle")
    )
    seed_groups = broadcast_if_small(store(seed_groups, "bundles"))
    postings = seeds.join(seed_groups, "seed").withColumn(
        "shift", col("offset") - col("base")
    )
    postings = postings.select(
        "bundle", pmod(posting_hash, "slices").alias("slice"), "item", "shift"
    )

    start = (col("position") - col("base")).alias("start")
    group_hits = (
        hits.join(seed_groups, "seed")
        .select(*ROW, "bundle", "slices", start)
        .distinct()
    )
    salted_df = group_hits.withColumn(
        "slice", explode(sequence(lit(0), col("slices") - 1))
    )
    joined_df = salted_df.join(
        broadcast_if_small(store(postings.distinct(), "holders")), ["bundle", "slice"]
    )
    item_starts = sort_array(collect_set(col("start") - col("shift")))
    return joined_df.groupBy(*ROW, "item").agg(item_starts.alias("origins"))


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a fixed-size, single-hash Bloom filter of the seeds, used only to reduce join input."""
    bit_indices = seeds.select(
        pmod("seed", lit(_BLOOM_FILTER_BITS)).cast("int").alias("bit")
    )
    grouped_bits = bit_indices.groupBy(shiftright("bit", 6).alias("word"))
    bitmasks = grouped_bits.agg(
        bit_or(expr("shiftleft(1L, bit % 64)")).alias("bits")
    ).toArrow()
    bloom_filter = np.zeros(_BLOOM_FILTER_BITS // 64, np.int64)
    bloom_filter[bitmasks["word"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bloom_filter


def _prefilter_ngrams(screen: Broadcast, n: int, batch: pa.RecordBatch) -> dict:
    words, offsets = _hash_normalised_words(batch["text"])
    ngrams = hash_ngrams(words, n).view(np.int64)
    bit_indices = ngrams & (_BLOOM_FILTER_BITS - 1)
    candidate_starts = np.flatnonzero(
        screen.value[bit_indices >> 6] >> (bit_indices & 63) & 1
    )
    starts, text_indices = _filter_ngram_starts(candidate_starts, offsets, n)
    row_keys = {name: batch[name].take(text_indices) for name in ROW}
    return {
        **row_keys,
        "seed": ngrams[starts],
        "position": starts - offsets[text_indices],
    }


def _align_candidates(matching: MatchConfig, batch: pa.RecordBatch) -> dict:
    words, offsets = _hash_normalised_words(batch["text"])
    words_per_doc = np.split(words.view(np.int64), offsets[1:-1])
    matches = [
        sorted(
            _find_matches(doc_words, candidates or [], matching),
            key=lambda match: -match[2],
        )
        for doc_words, candidates in zip(words_per_doc, batch["suspects"].to_pylist())
    ]
    return {"matches": matches}


def _find_matches(
    doc_words: np.ndarray, candidates: list[dict], matching: MatchConfig
) -> Iterator[tuple]:
    for candidate in candidates:
        item_words = np.array(candidate["words"])
        best = Alignment(0, 0, 0)
        for start, end in _candidate_windows(candidate["origins"], len(item_words)):
            alignment = align(item_words, doc_words[start:end])
            if alignment.score > best.score:
                best = Alignment(
                    alignment.score, start + alignment.start, start + alignment.end
                )
        if matching.is_leak(best.score, len(item_words)):
            similarity = best.score / (MATCH * len(item_words))
            yield candidate["item_id"], best.score, similarity, best.start, best.end


def _candidate_windows(item_starts: list[int], item_length: int) -> list[list[int]]:
    """Return merged word ranges that cover every alignment through a seed.

    The padding is sufficient because gap penalties cannot exceed the total match score.
    """
    padding, windows = item_length * MATCH // GAP, []
    for item_start in item_starts:
        start = max(0, item_start - padding)
        end = item_start + item_length + padding
        if windows and start <= windows[-1][1]:
            windows[-1][1] = end
        else:
            windows.append([start, end])
    return windows
