"""Canonical, length-limited Huffman coding of token ids, vectorized across documents."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from pledgecast.llm.batches import lengths_to_offsets, concat_ranges

# Bounds the decoding table, which has 2**n entries when the longest codeword has n bits.
MAX_CODE_BITS = 24
_LENGTH_BITS = 5


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most `max_bits`. Unused ids get length 0.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990). Among ids with equal counts, a
    smaller id never gets a shorter code.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(used_ids):,} ids cannot have codes of at most {max_bits} bits (1 to {MAX_CODE_BITS})"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    levels, packages = [], counts[:0]
    for _ in range(max_bits):
        items = np.concatenate([counts[used_ids], packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(used_ids))
        packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    n_items = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(levels):
        n_leaves = int(is_leaf[:n_items].sum())
        lengths[used_ids[:n_leaves]] += 1
        n_items = 2 * (n_items - n_leaves)
    return lengths


@dataclass(frozen=True)
class EncodedDocuments:
    """Bit-packed documents, most significant bit first. Each starts on a byte boundary given by `byte_offsets`.

    `checkpoints` holds each block's starting bit offset relative to its document, in document order.
    """

    n_tokens: np.ndarray
    data: np.ndarray
    byte_offsets: np.ndarray
    checkpoints: np.ndarray


@dataclass(frozen=True)
class HuffmanCode:
    """A canonical Huffman code. Codewords are assigned by length, then id, so the lengths fully determine the code."""

    lengths: np.ndarray
    block_tokens: int

    @cached_property
    def _width(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def _ids_and_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids in canonical order, and the number of `_width`-bit strings prefixed by each id's codeword."""
        ids = np.flatnonzero(self.lengths)
        ids = ids[np.argsort(self.lengths[ids], kind="stable")]
        return ids, 1 << (self._width - self.lengths[ids].astype(np.int64))

    @cached_property
    def words(self) -> np.ndarray:
        """Each id's codeword, left-aligned in 64 bits."""
        ids, spans = self._ids_and_spans
        codewords = np.zeros(len(self.lengths), np.uint64)
        codewords[ids] = lengths_to_offsets(spans)[:-1].astype(np.uint64) << (
            64 - self._width
        )
        return codewords

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoding table, mapping the next `_width` bits to a token id (high bits) and code length (low bits)."""
        ids, spans = self._ids_and_spans
        table = np.zeros(1 << self._width, np.uint32)
        table[: spans.sum()] = np.repeat(
            (ids << _LENGTH_BITS) | self.lengths[ids], spans
        )
        return table

    def n_blocks(self, n_tokens: np.ndarray) -> np.ndarray:
        """Return each document's number of blocks, which is also its number of checkpoints."""
        return -(-n_tokens // self.block_tokens)

    def _block_starts(self, n_tokens: np.ndarray) -> np.ndarray:
        """Return the index of each block's first token in the concatenated token array."""
        n_blocks = self.n_blocks(n_tokens)
        relative_starts = (
            concat_ranges(np.zeros_like(n_blocks), n_blocks) * self.block_tokens
        )
        return np.repeat(lengths_to_offsets(n_tokens)[:-1], n_blocks) + relative_starts

    def encode(self, ids: np.ndarray, n_tokens: np.ndarray) -> EncodedDocuments:
        """Encode documents from their concatenated token ids and per-document token counts."""
        ids = ids.astype(np.intp)
        lengths = self.lengths.take(ids)
        if not lengths.all():
            raise ValueError(f"id {ids[lengths == 0][0]} has no code word")
        positions = lengths_to_offsets(lengths)
        bit_offsets = positions[lengths_to_offsets(n_tokens)]
        byte_offsets = lengths_to_offsets((np.diff(bit_offsets) + 7) // 8)
        checkpoints = positions[self._block_starts(n_tokens)] - np.repeat(
            bit_offsets[:-1], self.n_blocks(n_tokens)
        )
        positions = positions[:-1] + np.repeat(
            8 * byte_offsets[:-1] - bit_offsets[:-1], n_tokens
        )

        # A codeword spans at most two 32-bit cells, so each cell uses a 64-bit accumulator.
        cells = np.zeros(byte_offsets[-1] // 4 + 1, np.uint64)
        np.add.at(
            cells,
            positions >> 5,
            self.words.take(ids) >> (positions & 31).view(np.uint64),
        )
        packed = cells >> 32
        packed[1:] |= cells[:-1] & 0xFFFFFFFF
        return EncodedDocuments(
            n_tokens,
            packed.astype(">u4").view(np.uint8)[: byte_offsets[-1]],
            byte_offsets,
            checkpoints,
        )

    def decode(self, encoded: EncodedDocuments) -> np.ndarray:
        """Decode the token ids of all documents. Raises `ValueError` unless every block ends where the next begins."""
        n_blocks = self.n_blocks(encoded.n_tokens)
        if len(encoded.checkpoints) != n_blocks.sum():
            raise ValueError(
                "damaged token data: the checkpoints do not fit the number of tokens"
            )
        start_bits = encoded.checkpoints + np.repeat(
            8 * encoded.byte_offsets[:-1], n_blocks
        )
        sizes = np.diff(
            self._block_starts(encoded.n_tokens), append=encoded.n_tokens.sum()
        )
        ids, end_bits = self.decode_blocks(encoded.data, start_bits, sizes)
        last_blocks = lengths_to_offsets(n_blocks)[1:][n_blocks > 0] - 1
        end_bits[last_blocks] += -end_bits[last_blocks] % 8
        if not np.array_equal(
            end_bits, np.append(start_bits, 8 * len(encoded.data))[1:]
        ):
            raise ValueError(
                "damaged token data: a block does not end at the next checkpoint"
            )
        return ids

    def decode_blocks(
        self, data: np.ndarray, start_bits: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode blocks of `sizes` tokens at `start_bits`, returning the ids and each block's exclusive end bit.

        Blocks are independent, so each step decodes the next token of all of them in one vectorized lookup.
        """
        cells = (
            np.concatenate([data, np.zeros(8 - len(data) % 4, np.uint8)])
            .view(">u4")
            .astype(np.uint64)
        )
        cells = (cells[:-1] << 32) | cells[1:]
        longest_first = np.argsort(-sizes, kind="stable")
        positions = start_bits[longest_first]
        output_offsets = lengths_to_offsets(sizes)[:-1][longest_first]
        entries = np.empty(sizes.sum(), np.uint32)
        for step, n_active in enumerate(
            np.searchsorted(-sizes[longest_first], -np.arange(sizes.max(initial=0)))
        ):
            cursors = positions[:n_active]
            lookahead = (
                cells.take(cursors >> 5, mode="clip") << (cursors & 31).view(np.uint64)
            ) >> (64 - self._width)
            step_entries = self._table.take(lookahead.view(np.int64))
            entries[step:][output_offsets[:n_active]] = step_entries
            cursors += step_entries & ((1 << _LENGTH_BITS) - 1)
        end_bits = np.empty_like(positions)
        end_bits[longest_first] = positions
        return entries >> _LENGTH_BITS, end_bits
