"""Tests that build steps are checkpointed, skipped once complete, and never reused for different inputs."""

from __future__ import annotations

from pathlib import Path

import pytest

from pledgecast.llm.build_folder import BuildFolder
from pledgecast.sources import storage
from pledgecast.sources.scratch import materialize
from tests.support import collect_sorted_rows


@pytest.fixture
def inputs(tmp_path):
    (tmp_path / "source.txt").write_text("first")
    return {"source": str(tmp_path / "source.txt")}


@pytest.mark.parametrize("n_rows", [0, 3])
def test_completed_step_is_not_recomputed(spark, tmp_path, inputs, n_rows):
    BuildFolder.open(spark, tmp_path / "out", inputs).table(
        "numbers", lambda: spark.range(n_rows)
    )
    reloaded_df = BuildFolder.open(spark, tmp_path / "out", inputs).table(
        "numbers", pytest.fail
    )
    assert collect_sorted_rows(reloaded_df) == [(n,) for n in range(n_rows)]


def test_interrupted_step_is_rerun_without_duplicate_rows(
    spark, tmp_path, inputs, stopping_before
):
    folder = BuildFolder.open(spark, tmp_path / "out", inputs)
    with stopping_before("numbers"):
        folder.table("numbers", lambda: spark.range(5))
    assert collect_sorted_rows(folder.table("numbers", lambda: spark.range(2))) == [
        (0,),
        (1,),
    ]


def test_step_cleans_up_intermediate_files(spark, tmp_path, inputs):
    scratch_files = []

    def compute():
        intermediate_df = materialize(spark.range(3), "interim")
        scratch_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    assert (
        BuildFolder.open(spark, tmp_path / "out", inputs)
        .table("numbers", compute)
        .count()
        == 3
    )
    assert scratch_files and not any(
        storage.exists(spark, path) for path in scratch_files
    )


def test_rejects_changed_inputs(spark, tmp_path, inputs):
    BuildFolder.open(spark, tmp_path / "out", inputs)
    Path(inputs["source"]).write_text("the second")
    with pytest.raises(ValueError, match="other source"):
        BuildFolder.open(spark, tmp_path / "out", inputs)


def test_rejects_folder_with_unrelated_files_without_modifying_it(
    spark, tmp_path, inputs
):
    with pytest.raises(FileExistsError):
        BuildFolder.open(spark, tmp_path, inputs)
    assert [path.name for path in tmp_path.iterdir()] == ["source.txt"]
