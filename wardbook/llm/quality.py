"""Document quality scoring with attention over passages, trained on document-level labels.

Passage features cover character-class transitions, vocabulary and word repetition. The network in
``attention`` encodes and weights the passages to score the document, so one low-quality passage
can determine the score regardless of how much good text surrounds it.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from wardbook.llm.attention import Bags, Weights, fit, forward
from wardbook.llm.batches import (
    get_bytes_and_offsets,
    hash_words,
    lower_words,
    map_batches,
    lengths_to_offsets,
    release_memory,
)
from wardbook.llm.rows import (
    ROW,
    ROW_SCHEMA,
    join_on_row_key,
    join_labels,
    sample_by_hash,
    store,
    select_texts,
)

PASSAGE_BYTES = 400

# Byte classes, numbered from 1. Class 0 holds the control characters.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n\r",
    b".",
    b"!?",
    b",;:'\"()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(128, 256)),
)
_CLASS_OF_BYTE = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(_BYTE_CLASSES, 1)
                if byte in members
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_N_CLASSES = len(_BYTE_CLASSES) + 1
_WORD_BINS = 128
_N_FEATURES = _N_CLASSES**2 + _WORD_BINS + 3


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8000,
    max_bytes: int = 24_000_000,
) -> Weights:
    """Train the model on a sample of the documents in ``labels`` (``doc_id``, ``label``).

    Sampling is hash-based and selects at most ``max_documents`` whole texts totalling at most
    ``max_bytes``. Texts larger than a tenth of ``max_bytes`` are excluded, and duplicate rows count
    once. With no labels, the model scores every text 0.5.
    """
    labelled = join_labels(docs, labels).withColumn("draw", xxhash64(*ROW))
    sizes = labelled.select(*ROW, "draw", octet_length("text").alias("size")).distinct()
    eligible = store(sizes.filter(col("size") <= max_bytes // 10), "eligible")
    candidates = sample_by_hash(eligible, max_documents)
    running_totals = candidates.withColumn(
        "total", F.sum("size").over(Window.orderBy("draw"))
    )
    sample = store(
        running_totals.filter(col("total") <= max_bytes).select(*ROW), "sample"
    )

    def extract_features(batch):
        features, offsets = _extract_passage_features(batch["text"])
        return {
            "features": pa.ListArray.from_arrays(
                offsets * _N_FEATURES, features.ravel()
            )
        }

    texts = join_on_row_key(labelled, broadcast(sample), "left_semi").dropDuplicates(
        list(ROW)
    )
    examples = map_batches(
        texts, extract_features, "draw bigint, label double, features array<float>"
    )
    model = fit(*_collect_bags(store(examples, "examples")))
    release_memory()
    return model


def _collect_bags(examples: DataFrame) -> tuple[Bags, np.ndarray]:
    table = examples.orderBy("draw").toArrow()
    feature_lists = table["features"].combine_chunks()
    features = feature_lists.flatten().to_numpy().reshape(-1, _N_FEATURES)
    bags = Bags(
        features,
        lengths_to_offsets(feature_lists.value_lengths().to_numpy() // _N_FEATURES),
    )
    return bags, table["label"].to_numpy().astype(np.float32)


def score_quality(docs: DataFrame, model: Weights) -> DataFrame:
    """Score each row on its full text. No other column affects the score.

    Returns one row per input row with ``ROW``, ``score`` (the probability of label 1),
    ``n_passages``, ``top_passage`` (the zero-based index of the passage with the highest attention)
    and its weight, ``top_attention``. A null or empty text is scored as one empty passage.
    """

    def score_batch(batch):
        bags = _extract_passage_features(batch["text"])
        result = forward(model, bags)
        n_passages = np.diff(bags.offsets)
        by_attention = np.lexsort(
            [-result.attention, bags.spread(np.arange(len(n_passages)))]
        )
        top_indices = by_attention[bags.offsets[:-1]]
        return {
            "score": result.scores.astype(float),
            "n_passages": n_passages,
            "top_passage": top_indices - bags.offsets[:-1],
            "top_attention": result.attention[top_indices].astype(float),
        }

    schema = "score double, n_passages bigint, top_passage bigint, top_attention double"
    return map_batches(select_texts(docs), score_batch, f"{ROW_SCHEMA}, {schema}")


def _extract_passage_features(texts: pa.Array) -> Bags:
    """Split each text evenly into passages of at most ``PASSAGE_BYTES`` and extract features."""
    data, text_bounds = get_bytes_and_offsets(texts)
    lengths = np.diff(text_bounds)
    counts = np.maximum(1, -(-lengths // PASSAGE_BYTES))
    offsets = lengths_to_offsets(counts)
    text_idx = np.repeat(np.arange(len(texts)), counts)
    passage_idx = np.arange(len(text_idx)) - offsets[text_idx]
    bounds = np.append(
        text_bounds[text_idx] + passage_idx * lengths[text_idx] // counts[text_idx],
        len(data),
    )
    columns = [_transition_features(data, bounds), *_word_features(data, bounds)]
    return Bags(np.column_stack(columns).astype(np.float32), offsets)


def _sqrt_frequencies(bins: np.ndarray, n_bins: int, bounds: np.ndarray) -> np.ndarray:
    """Return the square root of each bin's relative frequency in each passage."""
    sizes = np.diff(bounds)
    flat_indices = np.repeat(np.arange(len(sizes)) * n_bins, sizes) + bins
    counts = np.bincount(flat_indices, minlength=len(sizes) * n_bins).reshape(
        -1, n_bins
    )
    return np.sqrt(counts / np.maximum(1, sizes)[:, None], dtype=np.float32)


def _transition_features(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    classes = _CLASS_OF_BYTE[data]
    prev_classes = np.insert(classes, 0, 0)
    prev_classes[bounds] = _CLASS_OF_BYTE[ord(" ")]
    return _sqrt_frequencies(
        prev_classes[:-1] * _N_CLASSES + classes, _N_CLASSES**2, bounds
    )


def _word_features(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Return hashed word frequencies, overall and consecutive repeat rates, and passage length."""
    n_passages = len(bounds) - 1
    passages = pa.StringArray.from_buffers(
        n_passages, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)
    )
    words = lower_words(passages)
    bins = (hash_words(words) % _WORD_BINS).astype(np.int64)
    passage_word_keys = words.spread(np.arange(n_passages)) << 32 | words.codes

    def compute_adjacent_repeat_rate(keys: np.ndarray) -> np.ndarray:
        repeat_counts = np.bincount(
            keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=n_passages
        )
        return repeat_counts / np.maximum(1, np.diff(words.offsets))

    return [
        # Vocabulary features are the noisiest, so scale them down to require more labelled evidence.
        0.5 * _sqrt_frequencies(bins, _WORD_BINS, words.offsets),
        compute_adjacent_repeat_rate(np.sort(passage_word_keys)),
        compute_adjacent_repeat_rate(passage_word_keys),
        np.diff(bounds) / PASSAGE_BYTES,
    ]
