"""Shingle sets and their parity sketches.

Each shingle flips one sketch bit, selected by its hash. A bit can differ between two sketches only
if a shingle in the symmetric difference flipped it, so their Hamming distance is a lower bound on
the size of that difference. This has two uses:

* Blocking: when split into more blocks than two similar sets can differ by, their sketches match
  on a whole block. Blocks are wide and sparse, so each is stored as the XOR of its set-bit positions.
* Prefiltering: folded to a few bits per shingle, sketches reject most dissimilar pairs cheaply.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wardbook.llm.batches import HASH_MULTIPLIER, hash_ngrams, hash_words, lower_words

_MIN_BAND_RATIO = 1.4
_FOLDED_BITS_PER_SHINGLE = 4


class Band(NamedTuple):
    """A set's size band, with its block count and the most blocks in which a match may differ."""

    number: int
    blocks: int
    allowance: int


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length (``words``) and Jaccard similarity threshold (``percent``)."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the percentage must be from 1 to 100"
            )

    def sets_of(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's sorted, distinct shingle hashes.

        A non-blank text shorter than the shingle length produces a single shingle.
        """
        words = lower_words(texts)
        for hashes in np.split(hash_words(words), words.offsets[1:-1]):
            shingles = np.sort(
                hash_ngrams(hashes, max(1, min(self.words, len(hashes))))
            )
            is_first = np.ones(len(shingles), bool)
            is_first[1:] = shingles[1:] != shingles[:-1]
            yield shingles[is_first]

    def allowance(self, size, other_size):
        """Return the largest symmetric difference at which sets of these sizes are similar."""
        return (100 - self.percent) * (size + other_size) // (100 + self.percent)

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two sets meets the threshold."""
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)


class SizeBands:
    """Size bands wide enough that a set's smaller matches fall in its own or the previous band."""

    def __init__(self, config: SimilarityConfig):
        self.resemblance = config
        self.tops = [1]
        ratio = max(_MIN_BAND_RATIO, 100 / config.percent)
        while self.tops[-1] < 2**31:
            self.tops.append(math.ceil(self.tops[-1] * ratio))

    def of(self, size: int) -> list[Band]:
        """Return the bands to sketch a set in. A pair is compared in the smaller set's band."""
        if size == 0:
            return []
        percent = self.resemblance.percent
        band_number = bisect_left(self.tops, size)
        bands = [self._band(band_number, size, largest_partner=100 * size // percent)]
        if band_number > 0 and 100 * self.tops[band_number - 1] >= percent * size:
            bands.append(
                self._band(
                    band_number - 1, size, largest_partner=self.tops[band_number - 1]
                )
            )
        return bands

    def _band(self, band_number: int, size: int, largest_partner: int) -> Band:
        max_size = self.tops[band_number]
        max_difference = self.resemblance.allowance
        min_blocks = (
            max_difference(max_size, 100 * max_size // self.resemblance.percent) + 1
        )
        # Extra blocks let a set exclude its empty and most frequent blocks from the join.
        return Band(
            band_number,
            min_blocks + min_blocks // 4 + 8,
            max_difference(size, largest_partner),
        )


def compute_block_keys(
    shingles: np.ndarray, band: Band
) -> tuple[np.ndarray, np.ndarray]:
    """Return a join key and a non-empty flag for each block of a set's sketch."""
    block_ids = np.arange(band.blocks + 1, dtype=np.uint64)
    offsets = np.searchsorted(
        (shingles >> 32) * np.uint64(band.blocks) >> 32, block_ids
    )
    prefix_xor = np.zeros(len(shingles) + 1, np.uint64)
    np.bitwise_xor.accumulate(shingles, out=prefix_xor[1:])
    parities = prefix_xor[offsets[1:]] ^ prefix_xor[offsets[:-1]]
    keys = parities + (block_ids[:-1] + np.uint64(band.number << 40)) * HASH_MULTIPLIER
    return keys.view(np.int64), offsets[1:] > offsets[:-1]


def build_folded_sketches(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build sketches folded to a common width, with one row of 64-bit words per set."""
    width = 1 + _FOLDED_BITS_PER_SHINGLE * max(map(len, sets)) // 64
    sketches = np.empty((len(sets), width), np.uint64)
    for row, shingles in zip(sketches, sets):
        flip_counts = np.bincount(
            (shingles % (64 * width)).view(np.int64), minlength=64 * width
        )
        row[:] = np.packbits(flip_counts % 2 == 1).view(np.uint64)
    return sketches


def hamming_distances(sketch: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from ``sketch`` to each candidate sketch."""
    return np.bitwise_count(candidates ^ sketch).sum(axis=1, dtype=np.int64)
