"""File system operations missing from the DataFrame API, for any Hadoop-compatible storage."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Parquet readers skip directories whose names start with an underscore.
DRAFT_PREFIX, REPLACED = "_draft-", "_replaced"


def child(folder: str, *names: str) -> str:
    """Join path segments onto `folder`, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def parent(spark: SparkSession, path: str) -> str:
    """Return the fully qualified parent directory of `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).getParent().toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", str(path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def has_entry(spark: SparkSession, folder: str, prefix: str) -> bool:
    """Return whether any entry name in `folder` starts with `prefix`."""
    fs, glob_path = resolve_hadoop_path(spark, child(folder, f"{prefix}*"))
    return bool(fs.globStatus(glob_path))


def find_in_subfolders(
    spark: SparkSession, folder: str, prefix: str, pattern: str
) -> list[tuple[str, str]]:
    """Return sorted `(subdirectory, name)` pairs for `pattern` matches in subdirectories starting with `prefix`."""
    fs, glob_path = resolve_hadoop_path(
        spark, child(escape_glob(folder), f"{prefix}*", pattern)
    )
    return sorted(
        tuple(status.getPath().toString().split("/")[-2:])
        for status in fs.globStatus(glob_path) or []
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory's contents."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash file metadata at or under `path` to detect added, removed or rewritten files without opening them."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    n_files, digest = files_df.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return f"{n_files} files, {digest}"


def read_small_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a file as bytes. The file must fit in driver memory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, such as a manifest or config file."""
    return read_small_bytes(spark, path).decode()


def create_small_file(spark: SparkSession, path: str, content: str | bytes) -> None:
    """Create a new file atomically by writing to a temporary path and renaming it."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content.encode() if isinstance(content, str) else content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to `target`, which must not already exist."""
    (fs, source_path), (_, target_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def archive_existing_output(spark: SparkSession, path: str) -> None:
    """Move any existing output at `path` into the sibling `REPLACED` directory so the path can be reused."""
    if exists(spark, path):
        rename(
            spark,
            path,
            child(
                parent(spark, path),
                REPLACED,
                uuid.uuid4().hex,
                resolve_hadoop_path(spark, path)[1].getName(),
            ),
        )


@contextmanager
def draft_in(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path in `folder` that readers skip. Anything left there is deleted on exit."""
    staging_path = child(folder, f"{DRAFT_PREFIX}{uuid.uuid4().hex}")
    try:
        yield staging_path
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, staging_path)
        fs.delete(hadoop_path, True)
