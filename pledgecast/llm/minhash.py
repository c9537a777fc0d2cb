"""Shingle sets and MinHash half keys, computed on the executors."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from pledgecast.llm.batches import lengths_to_offsets, concat_ranges
from pledgecast.llm.words import (
    Words,
    between_whitespace,
    generate_odd_multipliers,
    mix64,
    window_hashes,
)


@dataclass(frozen=True)
class TensoredBanding:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Each document has `halves_per_side` left half keys and as many right ones, each built from
    `hashes_per_half` minhashes. Every left-right pair is the key of one hash table. By default, 144
    minhashes give 576 tables of 6 hashes each, where standard banding would need 3,456 minhashes.

    `first_partners` is the number of top candidates each document is compared with in the first pass.
    It only shifts work between the two passes; the second resolves all remaining candidates exactly.
    """

    shingle_words: int = 5
    min_percent: int = 75
    hashes_per_half: int = 3
    halves_per_side: int = 24
    first_partners: int = 4
    seed: int = 7

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be from 1 to 100")
        if min(self.shingle_words, self.hashes_per_half, self.halves_per_side) < 1:
            raise ValueError(
                "shingles, half keys and their collections cannot be empty"
            )

    def miss_chance(self, similarity: float) -> float:
        """Return the false negative probability at this similarity: by default 4e-6 at 0.75 and 7e-8 at 0.8."""
        side_miss_prob = (1 - similarity**self.hashes_per_half) ** self.halves_per_side
        return side_miss_prob * (2 - side_miss_prob)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with per-text offsets."""
        words = Words.of(texts, between_whitespace())
        padding = self.shingle_words - 1
        # Zero-pad between texts so that a short text yields a single shingle covering all its words.
        padded_offsets = lengths_to_offsets(words.counts + padding)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes
        counts = np.maximum(words.counts - padding, np.minimum(words.counts, 1))
        shingles = window_hashes(padded, self.shingle_words)[
            concat_ranges(padded_offsets[:-1], counts)
        ]
        offsets = lengths_to_offsets(counts)

        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_first_occurrence = shingles != np.roll(shingles, 1)
        is_first_occurrence[offsets[:-1][counts > 0]] = True
        return (
            shingles[is_first_occurrence],
            lengths_to_offsets(is_first_occurrence)[offsets],
        )

    def half_keys(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row per shingle set: left half keys, then right half keys. Empty sets get all zeros."""
        n_halves = 2 * self.halves_per_side
        is_nonempty = np.diff(offsets) > 0
        multipliers = generate_odd_multipliers(
            n_halves * self.hashes_per_half, self.seed
        ).astype(np.uint32)
        values = shingles.astype(np.uint32)
        starts = offsets[:-1][is_nonempty]
        minhashes = np.stack(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ],
            axis=1,
        )

        halves = generate_odd_multipliers(n_halves, self.seed + 1)
        for group in np.split(minhashes, self.hashes_per_half, axis=1):
            halves = mix64(halves + group)
        keys = np.zeros((len(is_nonempty), n_halves), np.int64)
        keys[is_nonempty] = halves.view(np.int64)
        return keys
