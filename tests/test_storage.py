"""Tests for versioned folders and the shared checkpoint directory."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path
from unittest.mock import Mock

import pytest

from pledgecast.sources import scratch
from pledgecast.sources.versions import MANIFEST, VersionedFolder


def publish(folder, **notes):
    with folder.publish() as version:
        version.notes.update(notes)
    return version


def test_failed_publish_is_rolled_back(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedFolder(spark, tmp_path).latest()
    first = publish(VersionedFolder(spark, tmp_path), by="first")
    with pytest.raises(ZeroDivisionError), VersionedFolder(
        spark, tmp_path
    ).publish() as version:
        spark.range(1).write.parquet(version.path)
        raise ZeroDivisionError

    assert VersionedFolder(spark, tmp_path).versions == [first]
    assert [str(path) for path in tmp_path.iterdir()] == [first.path]
    second = publish(VersionedFolder(spark, tmp_path), by="é")
    assert VersionedFolder(spark, f"{tmp_path}/").versions == [first, second]


def test_versions_sort_numerically_and_must_increase(spark, tmp_path):
    folder = VersionedFolder(spark, tmp_path.as_uri())
    for version_number in (2, 10):
        with folder.publish(version_number):
            pass
    assert VersionedFolder(spark, tmp_path).latest().number == 10
    with pytest.raises(ValueError, match="already at version 10"), folder.publish(10):
        pass


def test_manifests_are_loaded_lazily(spark, tmp_path):
    old, new = (
        publish(VersionedFolder(spark, tmp_path / "[odd] name*"), by=name)
        for name in ("old", "new")
    )
    Path(old.path, MANIFEST).write_text("")
    assert VersionedFolder(spark, tmp_path / "[odd] name*").latest().notes == new.notes


def test_cleanup_only_removes_versions_from_current_run(spark, tmp_path):
    other_run_version = publish(VersionedFolder(spark, tmp_path))
    folder = VersionedFolder(spark, tmp_path)
    old, new = publish(folder), publish(folder)
    folder.retire_all_but({new.number})
    assert [
        Path(version.path).exists() for version in (other_run_version, old, new)
    ] == [True, False, True]


def make_session(master, checkpoint_dir):
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_checkpoint_dir_comes_from_cluster_config():
    session = make_session("yarn", "hdfs:///checkpoints")
    assert scratch.get_checkpoint_dir(session) == "hdfs:///checkpoints"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///checkpoints")


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(scratch.get_checkpoint_dir(make_session("local[2]", None))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_session("yarn", None))


def list_shared_part_files(spark):
    return {
        path
        for path in Path(scratch.get_checkpoint_dir(spark).removeprefix("file:")).rglob(
            "part-*"
        )
    }


def test_temporary_results_are_removed_on_context_exit(spark):
    outer_df = scratch.checkpoint(spark.range(3))
    files_before = list_shared_part_files(spark)
    with scratch.short_lived_results(spark):
        assert scratch.materialize(scratch.checkpoint(outer_df), "copy").count() == 3
        assert list_shared_part_files(spark) - files_before
    assert list_shared_part_files(spark) <= files_before and outer_df.count() == 3


def test_materialize_result_keeps_output_and_removes_intermediates(spark):
    files_before = list_shared_part_files(spark)
    result = scratch.materialize_result(
        spark, lambda: scratch.checkpoint(spark.range(3)), "result"
    )
    assert result.count() == 3
    assert all(
        path.parent.name.startswith("result-")
        for path in list_shared_part_files(spark) - files_before
    )


def test_application_removes_own_scratch_files_on_exit(tmp_path):
    script = f"""
from pledgecast.session import build_session
from pledgecast.sources import scratch
settings = {{"spark.master": "local", "spark.ui.enabled": "false", "spark.checkpoint.dir": "{tmp_path}"}}
spark = build_session(settings=settings)
assert scratch.materialize(scratch.checkpoint(spark.range(3)), "copy").count() == 3
"""
    (tmp_path / "not-ours").write_text("")
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[1],
        check=True,
        capture_output=True,
    )
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == ["not-ours"]
