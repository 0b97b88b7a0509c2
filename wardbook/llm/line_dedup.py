"""Deduplicate lines across a corpus, by exact match or within a small edit distance.

Near duplicates are found by a segment-partition join (Li, Deng, Wang and Feng, VLDB 2012). A line
is indexed by ``max_edits + 1`` segments, so ``max_edits`` edits leave at least one intact. Other
lines probe the indexes for compatible lengths, at the few offsets that segment can have shifted
to. Lines that share a key form a *bucket*. One earlier match is enough to drop a line, so the
pairs in a bucket are never materialised. Only built-in Spark expressions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exists,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnull,
    lit,
    ltrim,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from wardbook.llm.edit_distance import (
    bigram_parity,
    characters,
    is_within_distance,
    may_be_within_distance,
)
from wardbook.llm.rows import (
    ROW,
    broadcast_if_small,
    join_on_row_key,
    store,
    select_texts,
)

TILE_LINES = 2048

# Segment widths are multiples of this, so lines of similar length usually share one index.
_WIDTH_STEP = 4


def deduplicate_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_length: int = 36,
    tile_lines: int = TILE_LINES,
) -> DataFrame:
    """Drop each line that is within ``max_edits`` single-character edits of an earlier line.

    Lines are split on line feeds and ordered by id (nulls last), then by position in the text.
    Lines shorter than ``min_length`` characters must match exactly, since a few edits can turn any
    short line into another. Blank lines are always kept. Returns one row per input row with
    ``ROW``, ``n_lines``, ``n_dropped`` and the remaining ``text``. A null or empty text counts as
    one blank line. Duplicate rows are treated as one document and all get the same result.
    """
    if min_length < _WIDTH_STEP * (max_edits + 1):
        raise ValueError(
            f"min_length must leave {_WIDTH_STEP} characters for each segment"
        )
    texts = select_texts(docs).select(*ROW, split("text", "\n").alias("lines"))
    lines = texts.select(*ROW, posexplode("lines").alias("number", "line"))
    position = struct(isnull("doc_id").alias("lacks_id"), *ROW, "number")
    distinct = lines.filter(~_is_blank(col("line"))).groupBy("line")
    distinct = store(distinct.agg(F.min(position).alias("place")), "lines")

    with_length = distinct.withColumn("length", F.length("line"))
    long_lines = with_length.filter(col("length") >= min_length)
    near_dups = _find_near_duplicate_lines(
        long_lines, max_edits, min_length, tile_lines
    )
    originals = (
        distinct.select("place").join(near_dups, "place", "left_anti").select("place.*")
    )
    retained = originals.groupBy(*ROW).agg(collect_list("number").alias("staying"))
    retained = store(retained, "staying-lines")

    blank_indices = transform("lines", lambda line, index: when(_is_blank(line), index))
    retained_indices = concat(
        array_compact(blank_indices), coalesce("staying", array())
    )
    joined = join_on_row_key(texts, retained).withColumn(
        "numbers", sort_array(retained_indices)
    )
    retained_lines = transform("numbers", lambda index: get("lines", index))
    return joined.select(
        *ROW,
        size("lines").alias("n_lines"),
        (size("lines") - size("numbers")).alias("n_dropped"),
        array_join(retained_lines, "\n").alias("text"),
    )


def _is_blank(line: Column) -> Column:
    return ltrim(line, lit(" \t\v\f\r")) == ""


def _segment_width(length: Column, max_edits: int) -> Column:
    return floor(length / ((max_edits + 1) * _WIDTH_STEP)).cast("int") * _WIDTH_STEP


def _generate_probe_keys(
    lines: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Return one row per line position (``place``) and probe ``key``, with an ``is_indexed`` flag.

    At least one intact segment has no more edits than segments on either side of it. The first
    half of the segments is therefore anchored to the start of the line and the rest to the end.
    Each can shift by at most one character per segment between it and its anchor.
    """
    length, width = col("length"), col("width")
    index_width = _segment_width(length, max_edits)
    min_match_length = greatest(length - max_edits, lit(min_length))
    widths = sequence(
        _segment_width(min_match_length, max_edits), index_width, lit(_WIDTH_STEP)
    )
    probes = []
    for segment in range(max_edits + 1):
        n_after = max_edits - segment
        start = (
            segment * width if segment <= n_after else length - (n_after + 1) * width
        )
        max_shift = min(segment, n_after)
        for shift in range(-max_shift, max_shift + 1):
            key = xxhash64(lit(segment), substring("line", start + shift + 1, width))
            is_indexed = lit(shift == 0) & (width == index_width)
            probes.append(struct(key.alias("key"), is_indexed.alias("is_indexed")))
    per_width = lines.withColumn("width", explode(widths))
    return per_width.select("place", inline(array(*probes)))


def _find_near_duplicate_lines(
    lines: DataFrame, max_edits: int, min_length: int, tile_lines: int
) -> DataFrame:
    """Return the ``place`` of each distinct line within ``max_edits`` of an earlier line.

    Each line is first compared with the earliest line in each of its buckets, which resolves that
    line's near duplicates in linear time. Only unmatched lines search the rest of their buckets.
    """
    lines = _find_candidate_lines(lines, max_edits, min_length)
    entries = _build_bucket_entries(lines, tile_lines)
    matched = store(_match_earliest_in_bucket(entries, max_edits), "settled-lines")
    unmatched = _build_bucket_entries(
        lines.join(broadcast_if_small(matched), "place", "left_anti"), tile_lines
    )
    needs_search = col("size") > 2
    tile_matches = _find_duplicates_in_tiles(
        unmatched.filter(needs_search),
        entries.filter(needs_search),
        max_edits,
        tile_lines,
    )
    return matched.union(tile_matches)


def _find_candidate_lines(
    lines: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Return lines that share a bucket, with their bucket ``keys`` and ``parity`` sketch."""
    probes = _generate_probe_keys(lines, max_edits, min_length)
    buckets = probes.groupBy("key").agg(
        count("*").alias("size"), bool_or("is_indexed").alias("is_indexed")
    )
    shared_buckets = buckets.filter(col("is_indexed") & (col("size") > 1))
    shared_buckets = store(shared_buckets.select("key", "size"), "buckets")

    hits = probes.join(broadcast_if_small(shared_buckets), "key").groupBy("place")
    hits = hits.agg(collect_set(struct("key", "is_indexed", "size")).alias("keys"))
    candidates = lines.join(
        broadcast_if_small(store(hits, "hits"), 48 * size("keys")), "place"
    )
    sketched = candidates.withColumn("letters", characters(col("line")))
    sketched = sketched.withColumn("parity", bigram_parity(col("letters"))).drop(
        "letters"
    )
    return store(sketched, "probing-lines")


def _build_bucket_entries(lines: DataFrame, tile_lines: int) -> DataFrame:
    """Return one ``entry`` per line and ``key``, salted into one of the bucket's ``slices``."""
    entry = struct("place", "length", "parity", "line").alias("entry")
    entries = lines.select(entry, inline("keys"))
    with_slices = entries.withColumn("slices", ceil(col("size") / tile_lines))
    return with_slices.withColumn("slice", _hash_salt("slices"))


def _hash_salt(count_col: str) -> Column:
    return pmod(xxhash64("entry.place"), count_col)


def _explode_salts(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _is_candidate_pair(entry: Column, earlier: Column, max_edits: int) -> Column:
    """Check whether two entries pass the cheap parity, length and ordering filters."""
    passes_parity = may_be_within_distance(
        entry["parity"], earlier["parity"], max_edits
    )
    passes_length = F.abs(entry["length"] - earlier["length"]) <= max_edits
    return passes_parity & passes_length & (earlier["place"] < entry["place"])


def _match_earliest_in_bucket(entries: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``place`` of each line that matches the earliest line in one of its buckets."""
    entry = col("entry")
    earliest = entries.groupBy("key", "slices").agg(F.min("entry").alias("earlier"))
    salted = earliest.select("key", _explode_salts("slices").alias("slice"), "earlier")
    pairs = entries.join(salted, ["key", "slice"])
    pairs = pairs.filter(_is_candidate_pair(entry, col("earlier"), max_edits))
    candidates = pairs.groupBy("entry").agg(collect_set("earlier.line").alias("others"))
    is_duplicate = exists(
        "others", lambda other: is_within_distance(entry["line"], other, max_edits)
    )
    return candidates.filter(is_duplicate).select("entry.place")


def _find_duplicates_in_tiles(
    probes: DataFrame, entries: DataFrame, max_edits: int, tile_lines: int
) -> DataFrame:
    """Return the ``place`` of each probe line that matches an earlier entry in one of its buckets.

    Each bucket is partitioned into a grid of tiles, with probes salted by row and entries by slice,
    so no task compares more than a tile's lines. Within a tile, a probe stops at its first match.
    """
    skewed_keys = probes.groupBy("key").agg(ceil(count("*") / tile_lines).alias("rows"))
    skewed_keys = broadcast_if_small(
        store(skewed_keys.filter(col("rows") > 1), "tall-buckets")
    )
    probes, entries = (
        side.join(skewed_keys, "key", "left").fillna({"rows": 1})
        for side in (probes, entries)
    )
    tile_id = xxhash64("key", "row", "slice")
    probe_side = probes.withColumn("row", _hash_salt("rows")).withColumn(
        "slice", _explode_salts("slices")
    )
    probe_side = probe_side.select(tile_id.alias("tile"), "is_indexed", "entry")
    candidate_side = entries.withColumn("row", _explode_salts("rows")).select(
        tile_id.alias("earlier_tile"),
        col("is_indexed").alias("earlier_is_indexed"),
        col("entry").alias("earlier"),
    )
    join_conditions = [
        col("tile") == col("earlier_tile"),
        col("is_indexed") | col("earlier_is_indexed"),
        _is_candidate_pair(col("entry"), col("earlier"), max_edits),
        is_within_distance(col("entry.line"), col("earlier.line"), max_edits),
    ]
    return (
        probe_side.join(candidate_side, join_conditions, "left_semi")
        .select("entry.place")
        .distinct()
    )
