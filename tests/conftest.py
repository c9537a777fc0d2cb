"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext

import pytest
from pyspark.sql import SparkSession

from pledgecast.sources import storage
from tests import odd_rows, support


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return support.create_spark_session()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf: dict[str, str | None] = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def stopping_before() -> Callable[[str], AbstractContextManager[None]]:
    """Simulate a crash just before a rename to a path containing the given text, and assert that the block fails."""
    original_rename = storage.rename

    @contextmanager
    def inject_failure(path_part: str) -> Iterator[None]:
        def rename_or_fail(spark: SparkSession, source: str, target: str) -> None:
            if path_part in str(target):
                raise OSError("stopped on purpose")
            original_rename(spark, source, target)

        def stage_without_cleanup(
            spark: SparkSession, folder: str
        ) -> AbstractContextManager[str]:
            # Skip cleanup, since a killed process would leave its staging files behind.
            return nullcontext(
                storage.child(folder, f"{storage.DRAFT_PREFIX}{uuid.uuid4().hex}")
            )

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(storage, "rename", rename_or_fail)
            patch.setattr(storage, "draft_in", stage_without_cleanup)
            yield

    return inject_failure


@pytest.fixture(scope="session")
def small_dir() -> str:
    return support.get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return a data directory with enough campaigns to train a meaningful model."""
    return support.get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return a data directory with enough values to exceed a sketch's capacity."""
    return support.get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return support.write_tables(
        tmp_path_factory.mktemp("odd"), odd_rows.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return support.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["small_dir", "odd_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Run a test on both the generated tables and the hand-written edge-case tables."""
    return request.getfixturevalue(request.param)
