"""Versioned outputs that are replaced or appended to atomically.

Each version is written to a staging directory that Parquet readers skip, then committed with a rename.
If a job fails midway, the previous version stays current and a rerun needs no cleanup.
A versioned directory supports a single writer at a time and any number of readers.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Container, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

from pledgecast.sources import storage

MANIFEST = "_manifest.json"
PREFIX = "version="


@dataclass
class Version:
    """An output version with its sequence number and directory path."""

    spark: SparkSession = field(compare=False, repr=False)
    number: int
    path: str

    @property
    def name(self) -> str:
        """The directory name, which identifies the version even if its parent directory is moved."""
        return self.path.rsplit("/", 1)[1]

    @cached_property
    def notes(self) -> dict[str, Any]:
        """Metadata recorded by the writer, loaded lazily from the manifest."""
        return json.loads(
            storage.read_small_file(self.spark, storage.child(self.path, MANIFEST))
        )["notes"]


class VersionedFolder:
    """Tracks committed versions under `path`: those found at initialization and those this instance publishes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)
        self.versions = [
            Version(
                spark,
                int(name.removeprefix(PREFIX).split("-")[0]),
                storage.child(path, name),
            )
            for name, _ in storage.find_in_subfolders(
                spark, self.path, PREFIX, MANIFEST
            )
        ]
        self._published: set[str] = set()

    def find(self, version_number: int) -> Version | None:
        """Return the committed version with this number, if any."""
        return next(
            (
                version
                for version in reversed(self.versions)
                if version.number == version_number
            ),
            None,
        )

    def latest(self) -> Version:
        """Return the latest committed version, or raise `FileNotFoundError` if there is none."""
        if not self.versions:
            raise FileNotFoundError(f"no finished version in {self.path}")
        return self.versions[-1]

    @contextmanager
    def publish(self, version_number: int | None = None) -> Iterator[Version]:
        """Yield a staged version for writing data and metadata, and commit it if the block succeeds."""
        next_number = self.versions[-1].number + 1 if self.versions else 0
        version_number = next_number if version_number is None else version_number
        if version_number < next_number:
            raise ValueError(
                f"{self.path} is already at version {next_number - 1}; cannot publish {version_number}"
            )
        final_path = storage.child(
            self.path, f"{PREFIX}{version_number:010d}-{uuid.uuid4().hex[:12]}"
        )
        with storage.draft_in(self.spark, self.path) as staging_path:
            version = Version(self.spark, version_number, staging_path)
            version.notes = {}
            yield version
            storage.create_small_file(
                self.spark,
                storage.child(staging_path, MANIFEST),
                json.dumps({"notes": version.notes}),
            )
            storage.rename(self.spark, staging_path, final_path)
        version.path = final_path
        self.versions.append(version)
        self._published.add(final_path)

    def retire_all_but(self, retained_numbers: Container[int]) -> None:
        """Delete versions this instance published, except `retained_numbers`. Versions from other runs are kept."""
        for version in [
            v
            for v in self.versions
            if v.number not in retained_numbers and v.path in self._published
        ]:
            for path in (storage.child(version.path, MANIFEST), version.path):
                fs, hadoop_path = storage.resolve_hadoop_path(self.spark, path)
                fs.delete(hadoop_path, True)
            self.versions.remove(version)
            self._published.remove(version.path)
