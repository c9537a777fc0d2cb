"""Encode text with a `tokenizers` file, caching token ids so each distinct word is tokenised only once."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pledgecast.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
)

# Large enough to cache over a million words.
MAX_CACHE_BYTES = 32 * 1024 * 1024
_CACHE_SCHEMA = pa.schema({"piece": pa.binary(), "ids": pa.binary()})
_PIECES_PER_CALL = 64


def _mark_piece_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where the byte-level pre-tokenizer always splits.

    Splits occur before a space or line feed that follows non-whitespace, and before a comma or
    full stop that follows a-z.
    """
    may_be_space = data <= ord(" ")
    # All non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
    may_be_space[1:] |= data[:-1] == 0xC2
    may_be_space[2:] |= data[:-2] - np.uint8(0xE1) < 3
    current = data[1:]
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = ((current == ord(" ")) | (current == ord("\n"))) & ~may_be_space[
        :-1
    ]
    is_start[1:-1] |= ((current == ord(",")) | (current == ord("."))) & (
        data[:-1] - np.uint8(ord("a")) < 26
    )
    return is_start


def _supports_piecewise_encoding(definition: dict) -> bool:
    """Check for a plain byte-level BPE, whose tokens reproduce the text exactly and never cross a piece boundary."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            token["content"].isascii()
            and not set(token["content"]) & set(" \n,.")
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition["added_tokens"]
        )
    )


class TextEncoder:
    """Batch equivalent of `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    For a byte-level BPE, texts are split at pre-tokenizer boundaries and each piece's token ids are
    cached, up to `max_cache_bytes` in total. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str, max_cache_bytes: int = MAX_CACHE_BYTES) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_pieces = _supports_piecewise_encoding(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level token has one character per byte of text.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._memo = _CACHE_SCHEMA.empty_table()
        self._memo_bytes = max_cache_bytes

    @property
    def n_ids(self) -> int:
        """The maximum token id plus one."""
        return len(self._token_bytes)

    @property
    def id_type(self) -> np.dtype:
        """The smallest unsigned integer dtype that fits every token id."""
        return np.min_scalar_type(self.n_ids - 1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return their concatenated token ids and per-text offsets."""
        if not self._by_pieces:
            encoded = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return np.fromiter(
                chain.from_iterable(encoded), self.id_type
            ), lengths_to_offsets(list(map(len, encoded)))

        data, text_offsets = get_bytes_and_offsets(texts)
        is_start = _mark_piece_starts(data)
        is_start[text_offsets] = True
        piece_offsets = np.flatnonzero(is_start)
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        id_bytes, offsets = get_bytes_and_offsets(
            self._ids_of(pieces.dictionary).take(pieces.indices)
        )
        ids = id_bytes.view(self.id_type)
        return (
            ids,
            offsets[np.searchsorted(piece_offsets, text_offsets)] // ids.itemsize,
        )

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of distinct pieces as a binary array, tokenising only cache misses."""
        if self._memo.nbytes > self._memo_bytes:
            self._memo = _CACHE_SCHEMA.empty_table()
        # Build the hash table from the pieces rather than the cache to keep it small.
        indices = pc.index_in(self._memo["piece"], value_set=pieces)
        cached_ids = self._memo["ids"].filter(indices.is_valid())
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(pieces)), hit_indices)
        new_pieces = pieces.take(miss_indices)
        new_ids = self._tokenise(new_pieces)
        self._memo = pa.concat_tables(
            [self._memo, pa.table([new_pieces, new_ids], schema=_CACHE_SCHEMA)]
        )
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.append(hit_indices, miss_indices))
        )

    def _tokenise(self, pieces: pa.Array) -> pa.Array:
        """Tokenise concatenated runs of pieces, then split the token ids per piece by byte length.

        Pieces are only concatenated where the pre-tokenizer will split them again.
        """
        data, offsets = get_bytes_and_offsets(pieces)
        is_run_start = ~_mark_piece_starts(data)[offsets]
        is_run_start[::_PIECES_PER_CALL] = True
        runs = (
            to_binary_array(data, offsets[is_run_start]).cast(pa.string()).to_pylist()
        )
        encodings = (
            self._tokenizer.encode_batch_fast([run], add_special_tokens=False)[0].ids
            for run in runs
        )
        ids = np.fromiter(chain.from_iterable(encodings), self.id_type)
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> TextEncoder:
    """Return the per-process encoder for a tokenizer, so tasks on the same worker share its cache."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)
