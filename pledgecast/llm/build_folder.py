"""Durable outputs for a long-running job, one directory per step, so an interrupted job can resume.

Each step writes to a staging directory that readers skip, which is renamed on completion. A step's
directory is therefore either complete or absent, and steps whose directory exists can be skipped.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pledgecast.sources import storage
from pledgecast.sources.scratch import short_lived_results

INPUTS_FILE = "_inputs.json"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildFolder:
    """A directory of step outputs built from the same inputs. Concurrent writers are not supported."""

    spark: SparkSession
    path: str

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, inputs: Mapping[str, str]
    ) -> BuildFolder:
        """Start a build from the named input paths in a new or empty directory, or resume the existing build.

        Inputs are fingerprinted by file name, size and modification time. If the directory was built from
        different inputs or is not a build directory, raise an error and leave it unchanged.
        """
        manifest_path = storage.child(path, INPUTS_FILE)
        fingerprints = {
            name: storage.fingerprint(spark, source) for name, source in inputs.items()
        }
        if storage.exists(spark, manifest_path):
            saved = json.loads(storage.read_small_file(spark, manifest_path))
            if changed := sorted(
                name
                for name in saved | fingerprints
                if saved.get(name) != fingerprints.get(name)
            ):
                raise ValueError(
                    f"{path} was begun with other {', '.join(changed)}; choose a new folder"
                )
        elif any(
            not name.startswith(INPUTS_FILE) for name in storage.list_names(spark, path)
        ):
            raise FileExistsError(f"{path} holds files that are not from a build")
        else:
            storage.create_small_file(
                spark, manifest_path, json.dumps(fingerprints, indent=2)
            )
        return cls(spark, str(path))

    def files(self, name: str, write: Callable[[str], object]) -> str:
        """Return a step's output path, first calling `write` with a staging path unless the step is complete.

        Any data the step writes to the shared scratch directory is cleaned up as soon as it ends.
        """
        target = storage.child(self.path, name)
        if storage.exists(self.spark, target):
            log.info("%s is already finished", target)
            return target
        with storage.draft_in(
            self.spark, self.path
        ) as staging_dir, short_lived_results(self.spark):
            write(staging_dir)
            storage.rename(self.spark, staging_dir, target)
        return target

    def table(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read a step's Parquet table, first computing and writing it unless the step is complete."""
        return self.spark.read.parquet(
            self.files(name, lambda staging_dir: compute().write.parquet(staging_dir))
        )
