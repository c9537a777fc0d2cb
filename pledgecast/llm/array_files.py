"""Read and write a small model's parameters as a single NumPy `.npz` file on any Spark-supported filesystem."""

from __future__ import annotations

import io

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from pledgecast.sources import storage


def write_arrays(spark: SparkSession, path: str, **arrays: ArrayLike) -> None:
    """Atomically write named arrays to a new file."""
    if storage.exists(spark, path):
        raise FileExistsError(path)
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    storage.create_small_file(spark, path, buffer.getvalue())


def read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Read named arrays from a file, preserving dtypes and shapes. Pickle loading is disabled."""
    with np.load(
        io.BytesIO(storage.read_small_bytes(spark, path)), allow_pickle=False
    ) as arrays:
        return dict(arrays)
