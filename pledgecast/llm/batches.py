"""Helpers for running NumPy and Arrow code on size-limited batches inside Spark tasks."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

import pledgecast
from pledgecast.sources import storage
from pledgecast.sources.scratch import scratch_path

# Sized so that the arrays built from one slice of text fit in a CPU core's cache.
SLICE_BYTES = 256 * 1024
# Each task holds several copies of an Arrow batch off-heap, where executor memory is limited.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 * 1024 * 1024

Batches = Iterator[pa.RecordBatch]

_initialized_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and limit the Arrow batch size unless it is already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors via the shared scratch directory, once per application."""
    if spark.sparkContext in _initialized_contexts:
        return
    package_dir = Path(pledgecast.__file__).parent
    buffer = io.BytesIO()
    if package_dir.is_dir():
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.write(module, module.relative_to(package_dir.parent))
        path = f"{scratch_path(spark, 'library')}.zip"
        storage.create_small_file(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
    _initialized_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, first making this library available on the executors."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def whole_text(name: str = "text") -> Column:
    """Return the column as valid UTF-8 for Python to decode, replacing null with '' and invalid bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit("")).alias(name)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select `doc_id` cast to long and the text sanitised by `whole_text`."""
    return documents.select(col("doc_id").cast("long"), whole_text())


def slice_bounds(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of at most `max_bytes` over a string or binary array; an oversized value gets its own slice."""
    end_offsets = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + 1
    )
    start = 0
    while start < len(end_offsets):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + max_bytes, side="right")),
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Batches:
    """Split the input into non-empty batches that each hold about `max_bytes` of `column`."""
    for batch in batches:
        for row_slice in slice_bounds(batch[column], max_bytes):
            yield batch[row_slice]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the value offsets of a string or binary array, which must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting `data` at `offsets`, given in elements rather than bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
