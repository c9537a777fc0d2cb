"""Vectorised tokenization and word hashing, without allocating a Python object per word."""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from pledgecast.llm.batches import lengths_to_offsets

WHITESPACE = " \t\n\v\f\r"
SEPARATOR = 0
# Multipliers and increment of the SplitMix64 generator.
_FIRST, _SECOND, _STEP = map(
    np.uint64, (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15)
)
# Cased letters and combining marks that occur in words lie below this code point.
_END_OF_ALPHABETS = 0x1F000


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def generate_odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate pseudorandom odd 64-bit multipliers that are reproducible across machines and NumPy versions."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * _STEP + np.uint64(seed)
    ) | np.uint64(1)


@cache
def between_whitespace() -> np.ndarray:
    """Return an alphabet that splits only on ASCII whitespace and case-folds A-Z to a-z.

    An alphabet is a lookup table from each code point to its normalised symbol or `SEPARATOR`.
    """
    symbols = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    symbols[ord("A") : ord("Z") + 1] = symbols[ord("a") : ord("z") + 1]
    symbols[list(map(ord, WHITESPACE))] = SEPARATOR
    return symbols


@cache
def letters_and_digits() -> np.ndarray:
    """Return a case-insensitive alphabet of Unicode letters, combining marks and digits."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    symbols = np.where(
        np.strings.isalnum(code_points.view("U1")), code_points, np.uint32(SEPARATOR)
    )
    for code_point in range(_END_OF_ALPHABETS):
        category = unicodedata.category(chr(code_point))
        if category in ("Lu", "Lt"):
            symbols[code_point] = ord(chr(code_point).lower()[0])
        elif category in ("Mn", "Mc"):
            symbols[code_point] = code_point
    return symbols


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts, each followed by a space, and return the code points and per-text offsets."""
    strings = texts.to_pylist()
    code_points = np.frombuffer(" ".join([*strings, ""]).encode("utf-32-le"), np.uint32)
    return code_points, lengths_to_offsets(
        np.fromiter(map(len, strings), np.int64, len(strings)) + 1
    )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order. Text `i` has the words from `offsets[i]` to `offsets[i + 1]`."""

    starts: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, alphabet: np.ndarray) -> Words:
        """Tokenize texts into maximal runs of the alphabet's symbols. `texts` must not contain nulls."""
        code_points, text_offsets = to_code_points(texts)
        return cls.from_symbols(alphabet.take(code_points), text_offsets)

    @classmethod
    def from_symbols(cls, symbols: np.ndarray, text_offsets: np.ndarray) -> Words:
        """Hash each word as the sum of its symbols, weighted by a pseudorandom multiplier per position."""
        is_word_start = symbols != SEPARATOR
        is_word_start[1:] &= ~is_word_start[:-1]
        starts = np.flatnonzero(is_word_start)
        offsets = np.searchsorted(starts, text_offsets)
        if not len(starts):
            return cls(starts, np.empty(0, np.uint64), offsets)
        span_lengths = np.diff(starts, append=len(symbols))
        positions = np.arange(starts[0], len(symbols)) - np.repeat(starts, span_lengths)
        products = generate_odd_multipliers(span_lengths.max(), seed=1).take(positions)
        products *= symbols[starts[0] :]
        return cls(
            starts, mix64(np.add.reduceat(products, starts - starts[0])), offsets
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of `width` values starting at each position, zero-padding past the end."""
    total = np.zeros(len(hashes), np.uint64)
    for position, multiplier in enumerate(
        generate_odd_multipliers(min(width, len(hashes)), seed=2)
    ):
        total[: len(hashes) - position] += hashes[position:] * multiplier
    return mix64(total)
