"""Near-duplicate clustering using an exact Jaccard self-join on parity sketches.

Similar sets share at least one sketch block within a size band (see ``parity_sketch``). The join
finds every connected component of the similarity graph without enumerating all similar pairs:

1. Deduplicate identical sets, then prune sets with more unique blocks than a match may differ by.
   This eliminates nearly all documents after a single shuffle of narrow rows.
2. Verify each remaining set against one hub, the set that most of its blocks point to. This
   clusters a group of near duplicates of any size with one comparison per member.
3. Compare sets that share one of their rarest blocks but still have different labels in tiles of
   bounded size. Pairs are prefiltered by Hamming distance, and only edges that merge two
   components are emitted.

Counting links skips step 2, and each tile emits one total per set.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    max_by,
    mode,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wardbook.llm.batches import map_batches, lengths_to_offsets
from wardbook.llm.parity_sketch import (
    SimilarityConfig,
    SizeBands,
    compute_block_keys,
    build_folded_sketches,
    hamming_distances,
)
from wardbook.llm.rows import (
    ROW,
    ROW_SCHEMA,
    broadcast_if_small,
    join_on_row_key,
    store,
    select_texts,
)
from wardbook.operators.components import connected_components

# Approximate number of shingles per tile side. Each set counts as at least _LEAST_LOAD shingles.
TILE_SHINGLES = 1 << 20
_LEAST_LOAD = 1024

# Hub clusters with at least this many members are tiled separately from neighbouring sets.
_LARGE_STAR = 32


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Cluster rows into connected components by the Jaccard similarity of their shingle sets.

    Returns one row per input row with ``ROW``, ``n_shingles``, ``component_id`` (the component's
    smallest id, or null if all its ids are null) and ``is_first``. ``is_first`` marks the
    component's representative row and any exact copies of that row. Null, empty and blank texts
    match nothing, and rows that share an id are each evaluated on their own text. Shingles are
    compared by 64-bit hashes.
    """
    texts = select_texts(docs)
    bands = SizeBands(config)
    signatures, distinct = _deduplicate_sets(texts, bands)
    sets = _load_shingle_sets(
        texts, _find_candidate_sets(texts, distinct, bands), config
    )
    nodes = _assign_hub_labels(_select_join_keys(sets, bands), sets, config)
    edges = _find_edges_in_tiles(nodes, sets, config, tile_shingles)
    clustered = sets.select("node", "digest", "first").join(
        _assign_components(nodes, edges), "node"
    )
    clustered = store(clustered, "classes")

    representatives = store(
        clustered.groupBy("class").agg(F.min("first").alias("first")), "firsts"
    )
    near_dups = (
        clustered.drop("first").join(representatives, "class").select("digest", "first")
    )
    exact_dups = distinct.filter(col("rows") > 1).select("digest", "first")
    first_rows = store(
        near_dups.union(exact_dups)
        .groupBy("digest")
        .agg(F.min("first").alias("first")),
        "firsts",
    )
    row_key = _row_sort_key()
    first_key = coalesce("first", row_key)
    return signatures.join(first_rows, "digest", "left").select(
        *ROW,
        "n_shingles",
        first_key["doc_id"].alias("component_id"),
        (first_key == row_key).alias("is_first"),
    )


def link_counts(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Count each row's direct neighbours in the similarity graph.

    Returns one row per input row with ``ROW``, ``n_shingles`` and ``n_links``. Rows with identical
    sets, including duplicate rows, match each other. Null, empty and blank texts match nothing.
    Every edge between distinct sets is verified, so the cost is quadratic in the size of a group
    of near duplicates, distributed across tiles. ``find_near_duplicates`` avoids that cost.
    """
    texts = select_texts(docs)
    bands = SizeBands(config)
    signatures, distinct = _deduplicate_sets(texts, bands)
    sets = _load_shingle_sets(
        texts, _find_candidate_sets(texts, distinct, bands), config
    )
    nodes = _select_join_keys(sets, bands).join(sets.select("node", "size"), "node")
    weighted_sets = sets.join(distinct, "digest").select(
        "node", "digest", "rows", "shingles"
    )

    def count_tile_edges(tile: pa.Table) -> pa.Table:
        return _count_edges(tile, config)

    tiles = _build_tiles(
        nodes.withColumn("label", col("node")), weighted_sets, tile_shingles
    )
    near_counts = tiles.applyInArrow(count_tile_edges, "digest binary, n_links bigint")
    exact_counts = distinct.select("digest", (col("rows") - 1).alias("n_links"))
    edge_counts = near_counts.union(exact_counts).filter(col("n_links") > 0)
    totals = store(
        edge_counts.groupBy("digest").agg(F.sum("n_links").alias("n_links")),
        "link-counts",
    )
    with_counts = signatures.join(totals, "digest", "left").fillna({"n_links": 0})
    return with_counts.select(*ROW, "n_shingles", "n_links")


def _row_sort_key() -> Column:
    return struct(isnull("doc_id").alias("lacks_id"), *ROW)


def _deduplicate_sets(
    texts: DataFrame, bands: SizeBands
) -> tuple[DataFrame, DataFrame]:
    """Return per-row signatures, and the distinct sets with their ``first`` row and row count."""
    signatures = map_batches(
        texts,
        partial(_compute_signatures, bands),
        f"{ROW_SCHEMA}, n_shingles bigint, digest binary,"
        " sketches array<struct<sketch: bigint, allowance: bigint>>",
    )
    signatures = store(signatures, "profiles")
    by_set = signatures.filter(col("n_shingles") > 0).groupBy("digest", "sketches")
    distinct = by_set.agg(
        F.min(_row_sort_key()).alias("first"), count("*").alias("rows")
    )
    return signatures, store(distinct, "sets")


def _sketch_id(shingles: np.ndarray, band_number: int) -> int:
    return xxhash.xxh3_64_intdigest(shingles, band_number) - 2**63


def _to_key_list_array(keys: list[np.ndarray]) -> pa.ListArray:
    flat_keys = np.concatenate([np.empty(0, np.int64), *keys])
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(part) for part in keys]), flat_keys
    )


def _unpack(shingles: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(packed, np.uint64) for packed in shingles.to_pylist()]


def _compute_signatures(bands: SizeBands, batch: pa.RecordBatch) -> dict:
    sets = list(bands.resemblance.sets_of(batch["text"]))
    return {
        "n_shingles": [len(shingles) for shingles in sets],
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        "sketches": [
            [
                (_sketch_id(shingles, band.number), band.allowance)
                for band in bands.of(len(shingles))
            ]
            for shingles in sets
        ],
    }


def _find_candidate_sets(
    texts: DataFrame, distinct: DataFrame, bands: SizeBands
) -> DataFrame:
    """Return the sets that may have a match, with a normalised unique-block count (``oddity``)."""

    def compute_nonempty_block_keys(batch):
        sketch_ids, keys = [], []
        for shingles in bands.resemblance.sets_of(batch["text"]):
            for band in bands.of(len(shingles)):
                all_keys, is_nonempty = compute_block_keys(shingles, band)
                sketch_ids.append(_sketch_id(shingles, band.number))
                keys.append(all_keys[is_nonempty])
        return {"sketch": sketch_ids, "keys": _to_key_list_array(keys)}

    blocks = map_batches(
        texts.select("text"),
        compute_nonempty_block_keys,
        "sketch bigint, keys array<bigint>",
    )
    by_key = blocks.select("sketch", explode("keys").alias("key")).groupBy("key")
    by_key = by_key.agg(F.min("sketch").alias("sketch"), F.max("sketch").alias("last"))
    unique_block_counts = (
        by_key.filter(col("sketch") == col("last")).groupBy("sketch").count()
    )

    sketches = distinct.select("digest", "first", inline("sketches"))
    with_counts = sketches.join(unique_block_counts, "sketch", "left").fillna(
        {"count": 0}
    )
    # If two sketch ids collide, the count is unreliable for both, so neither is pruned.
    has_unique_id = count("*").over(Window.partitionBy("sketch")) == 1
    uniqueness = when(has_unique_id, col("count") / (col("allowance") + 1)).otherwise(
        0.0
    )
    candidates = with_counts.withColumn("oddity", uniqueness).filter(col("oddity") < 1)
    return store(
        candidates.groupBy("digest", "first").agg(F.min("oddity").alias("oddity")),
        "hopeful",
    )


def _load_shingle_sets(
    texts: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each candidate set with a ``node`` id, its ``size`` and its packed ``shingles``."""

    def pack_shingles(batch):
        sets = list(config.sets_of(batch["text"]))
        return {"size": [len(s) for s in sets], "shingles": [s.tobytes() for s in sets]}

    candidates = candidates.select(
        "first.doc_id", "first.text_hash", "digest", "first", "oddity"
    )
    matched = join_on_row_key(
        texts, broadcast_if_small(candidates, 64), "inner"
    ).dropDuplicates(["digest"])
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in matched.drop(*ROW, "text").dtypes
    )
    sets = map_batches(
        matched, pack_shingles, f"{schema}, size bigint, shingles binary"
    )
    return store(sets.withColumn("node", monotonically_increasing_id()), "shingles")


def _select_join_keys(sets: DataFrame, bands: SizeBands) -> DataFrame:
    """Select each set's join ``keys`` by prefix filtering, along with its ``hub`` and ``home``.

    Sketches that differ in at most ``allowance`` blocks share one of the ``allowance + 1`` rarest
    blocks of each. Each shared block points to the set with the lowest ``oddity`` that contains
    it. Of those sets, ``hub`` is the most frequent and ``home`` has the lowest ``oddity``. Both
    affect only performance, not the result.
    """

    def compute_all_block_keys(batch):
        band_keys = [
            (row, band, compute_block_keys(shingles, band)[0])
            for row, shingles in enumerate(_unpack(batch["shingles"]))
            for band in bands.of(len(shingles))
        ]
        row_indices = [row for row, _, _ in band_keys]
        return {
            **{name: batch[name].take(row_indices) for name in ("node", "oddity")},
            "band": [band.number for _, band, _ in band_keys],
            "spare": [band.blocks - band.allowance - 1 for _, band, _ in band_keys],
            "keys": _to_key_list_array([keys for _, _, keys in band_keys]),
        }

    blocks = map_batches(
        sets.select("node", "oddity", "shingles"),
        compute_all_block_keys,
        "node bigint, oddity double, band int, spare int, keys array<bigint>",
    )
    blocks = blocks.select(
        "node", "oddity", "band", "spare", explode("keys").alias("key")
    )
    shared_blocks = blocks.groupBy("key").agg(
        count("*").alias("holders"), F.min(struct("oddity", "node")).alias("centre")
    )
    shared_blocks = store(shared_blocks.filter(col("holders") > 1), "shared-blocks")

    per_band = (
        blocks.join(shared_blocks, "key")
        .repartition("node")
        .groupBy("node", "band", "spare")
        .agg(
            sort_array(collect_list(struct("holders", "key")))
            .getField("key")
            .alias("keys"),
            F.sum("holders").alias("company"),
            mode("centre.node", deterministic=True).alias("hub"),
            F.min("centre").alias("home"),
        )
    )
    prefix_length = size("keys") - col("spare")
    per_set = (
        per_band.filter(prefix_length > 0)
        .groupBy("node")
        .agg(
            flatten(collect_list(F.slice("keys", 1, prefix_length))).alias("keys"),
            max_by("hub", struct("company", "band")).alias("hub"),
            F.min("home").getField("node").alias("home"),
        )
    )
    return store(per_set, "rarest-blocks")


def _assign_hub_labels(
    nodes: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Set each node's ``label`` to its hub if the two are similar, otherwise to its own id."""

    def verify_against_hub(batch):
        pairs = zip(_unpack(batch["shingles"]), _unpack(batch["hub_shingles"]))
        matches_hub = [config.holds(*pair) for pair in pairs]
        return {"label": np.where(matches_hub, batch["hub"], batch["node"])}

    hubs = sets.select(col("node").alias("hub"), col("shingles").alias("hub_shingles"))
    with_hubs = nodes.join(sets.select("node", "size", "shingles"), "node").join(
        hubs, "hub"
    )
    schema = "node bigint, size bigint, keys array<bigint>, home bigint, label bigint"
    return store(map_batches(with_hubs, verify_against_hub, schema), "stars")


def _assign_groups(nodes: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign nodes likely to share blocks to a group (``family``) and count its ``slices``."""
    large_clusters = nodes.groupBy("label").count().filter(col("count") >= _LARGE_STAR)
    with_counts = nodes.join(store(large_clusters, "large-stars"), "label", "left")
    group_id = when(col("count").isNull(), col("home")).otherwise(-1 - col("label"))
    with_groups = with_counts.withColumn("family", group_id)
    n_slices = ceil(F.sum(greatest("size", lit(_LEAST_LOAD))) / tile_shingles)
    large_groups = (
        with_groups.groupBy("family")
        .agg(n_slices.alias("slices"))
        .filter(col("slices") > 1)
    )
    with_slices = with_groups.join(
        store(large_groups, "large-families"), "family", "left"
    ).fillna({"slices": 1})
    return store(
        with_slices.select("node", "label", "keys", "family", "slices"), "families"
    )


def _find_edges_in_tiles(
    nodes: DataFrame, sets: DataFrame, config: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    """Return enough edges ``(a, b)`` between labels to connect all similar sets."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _spanning_links(tile, config)

    tiles = _build_tiles(nodes, sets.select("node", "shingles"), tile_shingles)
    return tiles.applyInArrow(find_tile_edges, "a bigint, b bigint")


def _build_tiles(nodes: DataFrame, sets: DataFrame, tile_shingles: int) -> GroupedData:
    """Group sets into tiles of bounded size.

    Two sets that share a key but have different labels are paired in exactly one tile.
    """
    groups = _assign_groups(nodes, tile_shingles)
    postings = groups.withColumn("key", explode("keys")).drop("keys")
    buckets = postings.groupBy(
        "key", col("family").alias("other_family"), col("slices").alias("other_slices")
    ).agg(F.min("label").alias("lowest"), F.max("label").alias("highest"))
    has_other_label = (col("lowest") != col("label")) | (col("highest") != col("label"))
    matched = postings.join(store(buckets, "buckets"), "key").filter(has_other_label)
    node_group_pairs = matched.drop("key", "lowest", "highest").distinct()

    # A tile pairs two slices, from either the same group or different groups.
    other_slice = explode(sequence(lit(0), col("other_slices") - 1))
    own_side = array("family", pmod(xxhash64("node"), "slices"))
    other_side = array("other_family", "other_slice")
    assignments = node_group_pairs.withColumn("other_slice", other_slice).select(
        concat(least(own_side, other_side), greatest(own_side, other_side)).alias(
            "tile"
        ),
        (own_side <= other_side).alias("is_left"),
        (own_side >= other_side).alias("is_right"),
        "node",
        "label",
    )
    return assignments.join(sets, "node").groupBy("tile")


def _spanning_links(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    sets = _unpack(tile["shingles"])
    labels = tile["label"].to_numpy().copy()
    sizes = np.array([len(shingles) for shingles in sets])
    sketches = build_folded_sketches(sets)
    right_indices = np.flatnonzero(tile["is_right"].to_numpy())
    edges = []
    for i in np.flatnonzero(tile["is_left"].to_numpy()):
        candidates = right_indices[labels[right_indices] != labels[i]]
        distances = hamming_distances(sketches[i], sketches[candidates])
        for j in candidates[distances <= config.allowance(sizes[i], sizes[candidates])]:
            if labels[j] != labels[i] and config.holds(sets[i], sets[j]):
                low, high = sorted((labels[i], labels[j]))
                labels[labels == high] = low
                edges.append((low, high))
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})


def _count_edges(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    sets = _unpack(tile["shingles"])
    row_counts = tile["rows"].to_numpy()
    sizes = np.array([len(shingles) for shingles in sets])
    sketches = build_folded_sketches(sets)
    is_pending = tile["is_right"].to_numpy().copy()
    n_links = np.zeros_like(row_counts)
    for i in np.flatnonzero(tile["is_left"].to_numpy()):
        is_pending[i] = False
        candidates = np.flatnonzero(is_pending)
        distances = hamming_distances(sketches[i], sketches[candidates])
        for j in candidates[distances <= config.allowance(sizes[i], sizes[candidates])]:
            if config.holds(sets[i], sets[j]):
                n_links[i] += row_counts[j]
                n_links[j] += row_counts[i]
    return pa.table({"digest": tile["digest"], "n_links": n_links})


def _assign_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the connected component (``class``) of each ``node``."""
    hub_members = nodes.filter(col("node") != col("label"))
    hubs = hub_members.select(col("label").alias("node")).distinct()
    hub_edges = hub_members.join(hubs, "node").select("node", "label")
    components = connected_components(edges.union(hub_edges)).withColumnRenamed(
        "node", "label"
    )
    joined = nodes.join(components, "label", "left")
    return joined.select("node", coalesce("component", "label").alias("class"))
