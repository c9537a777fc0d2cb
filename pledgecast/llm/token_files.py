"""Read and write a tokenised corpus as Huffman-coded files, sorted by ascending document id.

The output directory contains three Parquet tables, so it works on any storage that Spark supports:

    shards/     shard, doc_id, offset, n_tokens, ids_crc32, checkpoints, bits: one file per shard
    codebook/   code_lengths, block_tokens: one row
    index/      shard, start: written last, so its absence indicates an incomplete write

`bits` holds a document's codewords. `checkpoints` holds the bit offset of every `block_tokens`-th
codeword, where decoding can start. `start + offset` is the document's global token offset.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, rand
from pyspark.sql.types import StructType

from pledgecast.llm import batches as arrow
from pledgecast.llm.batches import Batches
from pledgecast.llm.huffman import EncodedDocuments, HuffmanCode, code_lengths
from pledgecast.llm.tokenizing import shared_encoder
from pledgecast.operators.joins import LookupTable
from pledgecast.operators.ordering import cumulative_window
from pledgecast.sources import storage
from pledgecast.sources.scratch import materialize, short_lived_results
from pledgecast.sources.tables import create_small_dataframe, write_parquet

# Larger slices deduplicate more words when tokenising and need fewer steps per block when decoding.
_LARGE_SLICE_BYTES = 4 * 1024 * 1024
_SAMPLES_PER_SHARD = 32
_NO_ID = np.iinfo(np.int64).min


@dataclass(frozen=True)
class TokenFormat:
    """Token storage options. `end_id` is appended to each document. Increase `shard_tokens` for fewer, larger files."""

    end_id: int = 0
    max_code_bits: int = 18
    block_tokens: int = 256
    shard_tokens: int = 16_000_000

    def __post_init__(self) -> None:
        if min(self.block_tokens, self.shard_tokens) < 1:
            raise ValueError("block_tokens and shard_tokens must be at least 1")


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    token_format: TokenFormat = TokenFormat(),
) -> None:
    """Tokenise `documents` (`doc_id`, `text`) with a `tokenizers` JSON file and write to a new directory, `path`.

    The Huffman code is built from corpus-wide token frequencies. Texts are never truncated; a null or
    empty text is encoded as just the end id. Every row is written: null document ids sort first, and ties
    are broken by the token id checksum. Empty input produces a directory that reads back as empty.
    """
    spark = documents.sparkSession
    if storage.exists(spark, path):
        raise FileExistsError(path)
    definition = storage.read_small_file(spark, tokenizer_file)
    encoder = shared_encoder(definition)
    if not 0 <= token_format.end_id < encoder.n_ids:
        raise ValueError(f"the end id {token_format.end_id} is not in the vocabulary")

    with short_lived_results(spark):
        tokenised = materialize(
            _tokenise(documents, definition, token_format.end_id),
            "token-ids",
            compression="zstd",
        )
        counts = _count_ids(tokenised, encoder.id_type, encoder.n_ids)
        code = HuffmanCode(
            code_lengths(counts, token_format.max_code_bits), token_format.block_tokens
        )
        bounds = _estimate_shard_bounds(
            tokenised, int(counts.sum()), token_format.shard_tokens
        )
        encoded = _encode_shards(tokenised, encoder.id_type, code, bounds)
        shards = write_parquet(
            encoded, storage.child(path, "shards"), compression="none"
        )

    schema = StructType().add("code_lengths", "binary").add("block_tokens", "integer")
    codebook = create_small_dataframe(
        spark, [(code.lengths.tobytes(), code.block_tokens)], schema
    )
    write_parquet(codebook, storage.child(path, "codebook"))
    shard_sizes = shards.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    start = F.sum("n_tokens").over(cumulative_window([], ["shard"])) - col("n_tokens")
    write_parquet(
        shard_sizes.select("shard", start.alias("start")), storage.child(path, "index")
    )


def read_huffman_code(spark: SparkSession, path: str) -> HuffmanCode:
    """Load the Huffman code from the codebook of a token file directory."""
    lengths, block_tokens = spark.read.parquet(storage.child(path, "codebook")).first()
    return HuffmanCode(np.frombuffer(lengths, np.uint8), block_tokens)


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Decode each document to `doc_id, start, n_tokens, ids_crc32, n_bytes`, plus `ids` if `with_ids` is set.

    `ids_crc32` is computed over the decoded token ids as little-endian 32-bit integers. The read fails
    if it does not match the stored checksum.
    """
    index = LookupTable.stored(
        spark.read.parquet(storage.child(path, "index")), "shard"
    )
    code = read_huffman_code(spark, path)

    def decode(batches: Batches) -> Batches:
        for batch in arrow.split_batches(batches, "bits", _LARGE_SLICE_BYTES):
            n_tokens, (data, byte_offsets) = batch[
                "n_tokens"
            ].to_numpy(), arrow.get_bytes_and_offsets(batch["bits"])
            ids = code.decode(
                EncodedDocuments(
                    n_tokens,
                    data,
                    byte_offsets,
                    batch["checkpoints"].flatten().to_numpy(),
                )
            )
            checksums = _compute_checksums(ids, n_tokens)
            if not np.array_equal(checksums, batch["ids_crc32"].to_numpy()):
                raise ValueError("damaged token data: a document's checksum is wrong")
            columns = {name: batch[name] for name in ("doc_id", "start", "n_tokens")}
            columns |= {"ids_crc32": checksums, "n_bytes": np.diff(byte_offsets)}
            if with_ids:
                columns["ids"] = arrow.to_list_array(
                    ids.view(np.int32), arrow.lengths_to_offsets(n_tokens)
                )
            yield pa.record_batch(columns)

    shards = index.join(spark.read.parquet(storage.child(path, "shards"))).withColumn(
        "start", expr("start + offset")
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long, n_bytes long"
    return arrow.map_batches(
        shards, decode, f"{schema}, ids array<int>" if with_ids else schema
    )


def _compute_checksums(ids: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    ids_uint32 = ids.astype("<u4", copy=False)
    bounds = pairwise(arrow.lengths_to_offsets(n_tokens).tolist())
    return np.array(
        [zlib.crc32(ids_uint32[start:stop]) for start, stop in bounds], np.int64
    )


def _tokenise(documents: DataFrame, definition: str, end_id: int) -> DataFrame:
    def tokenise(batches: Batches) -> Batches:
        encoder = shared_encoder(definition)
        for batch in arrow.split_batches(batches, max_bytes=_LARGE_SLICE_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            n_tokens = np.diff(offsets) + 1
            terminated_ids = arrow.to_binary_array(
                np.insert(ids, offsets[1:], end_id), arrow.lengths_to_offsets(n_tokens)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": n_tokens, "ids": terminated_ids}
            )

    return arrow.map_batches(
        arrow.select_id_and_text(documents),
        tokenise,
        "doc_id long, n_tokens long, ids binary",
    )


def _count_ids(tokenised: DataFrame, id_type: np.dtype, n_ids: int) -> np.ndarray:
    def count_partition_tokens(batches: Batches) -> Batches:
        frequencies = np.zeros(n_ids, np.int64)
        for batch in arrow.split_batches(batches, "ids"):
            frequencies += np.bincount(
                arrow.get_bytes_and_offsets(batch["ids"])[0].view(id_type),
                minlength=n_ids,
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(frequencies), "uses": frequencies[frequencies > 0]}
        )

    partial_counts = arrow.map_batches(
        tokenised.select("ids"), count_partition_tokens, "id long, uses long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(n_ids, np.int64)
    counts[totals["id"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _estimate_shard_bounds(
    tokenised: DataFrame, total_tokens: int, shard_tokens: int
) -> np.ndarray:
    """Estimate the `doc_id` boundaries between shards from a sample weighted by token count."""
    n_shards = math.ceil(total_tokens / shard_tokens)
    if n_shards <= 1:
        return np.empty(0, np.int64)
    draws = floor(
        col("n_tokens") * _SAMPLES_PER_SHARD / shard_tokens + rand(seed=0)
    ).alias("draws")
    sample = tokenised.select("doc_id", draws).filter("draws > 0").toArrow()
    doc_ids = np.sort(
        np.repeat(
            sample["doc_id"].fill_null(_NO_ID).to_numpy(), sample["draws"].to_numpy()
        )
    )
    return (
        doc_ids[np.arange(1, n_shards) * len(doc_ids) // n_shards]
        if len(doc_ids)
        else doc_ids
    )


def _encode_shards(
    tokenised: DataFrame, id_type: np.dtype, code: HuffmanCode, bounds: np.ndarray
) -> DataFrame:
    """Build the `shards/` table. Token ids are Huffman-encoded first so only compressed data is shuffled."""

    def encode(batches: Batches) -> Batches:
        for batch in arrow.split_batches(batches, "ids"):
            ids = arrow.get_bytes_and_offsets(batch["ids"])[0].view(id_type)
            n_tokens = batch["n_tokens"].to_numpy()
            encoded = code.encode(ids, n_tokens)
            checksums = _compute_checksums(ids, n_tokens)
            doc_ids = batch["doc_id"].fill_null(_NO_ID).to_numpy()
            # A skewed doc_id that spans several boundaries is range-partitioned across those shards by checksum.
            first_shard = np.searchsorted(bounds, doc_ids, "left")
            last_shard = np.searchsorted(bounds, doc_ids, "right")
            yield pa.record_batch(
                {
                    "shard": (
                        first_shard
                        + ((checksums * (last_shard - first_shard + 1)) >> 32)
                    ).astype(np.int32),
                    "doc_id": batch["doc_id"],
                    "n_tokens": n_tokens,
                    "ids_crc32": checksums,
                    "checkpoints": arrow.to_list_array(
                        encoded.checkpoints,
                        arrow.lengths_to_offsets(code.n_blocks(n_tokens)),
                    ),
                    "bits": arrow.to_binary_array(encoded.data, encoded.byte_offsets),
                }
            )

    schema = "shard int, doc_id long, n_tokens long, ids_crc32 long, checkpoints array<long>, bits binary"
    sharded = arrow.map_batches(tokenised, encode, schema).repartitionById(
        len(bounds) + 1, "shard"
    )
    offset = F.sum("n_tokens").over(
        cumulative_window(["shard"], ["doc_id", "ids_crc32", "n_tokens"])
    ) - col("n_tokens")
    return sharded.select(
        "shard",
        "doc_id",
        offset.alias("offset"),
        "n_tokens",
        "ids_crc32",
        "checkpoints",
        "bits",
    )
