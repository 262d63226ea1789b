"""Tests for table snapshots, commits and temporary tables in the shared directory."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.helpers import collect_tuples
from tillhouse.operators.frames import materialize, short_lived_work
from tillhouse.session import shared_folder, run_concurrently
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.store import Load, Snapshot


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def test_snapshot_is_isolated_from_concurrent_overwrite(spark, tmp_path):
    load = Load(spark, str(tmp_path), "numbers")
    load.write("numbers", lambda: spark.range(1))
    load.commit()
    previous = Snapshot(spark, str(tmp_path))

    load.write("numbers", lambda: spark.range(5, 6))
    assert Snapshot(spark, str(tmp_path)).tables == previous.tables
    load.commit()
    current = Snapshot(spark, str(tmp_path))
    assert (
        collect_tuples(previous.read("numbers")),
        collect_tuples(current.read("numbers")),
    ) == ([(0,)], [(5,)])
    assert current.superseded_folders() == previous.folders("numbers")


def test_snapshot_resolves_latest_commit(spark, tmp_path):
    load = Load(spark, str(tmp_path), "counting")
    for commit_number in range(1, 19):
        load.commit(number=commit_number)
        assert Snapshot(spark, str(tmp_path)).properties == {"number": commit_number}


def test_commit_from_stale_snapshot_is_rejected(spark, tmp_path):
    first_load, second_load = (
        Load(spark, str(tmp_path), job) for job in ("first", "second")
    )
    first_load.commit(winner="first")
    with pytest.raises(FileExistsError, match="another run"):
        second_load.commit(winner="second")
    assert Snapshot(spark, str(tmp_path)).properties == {"winner": "first"}


def test_cleanup_removes_only_temp_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_work(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        file = local_path(scoped_df.inputFiles()[0])
        assert file.exists() and file.is_relative_to(local_path(shared_folder(spark)))
    assert not file.parent.exists() and outer_df.count() == 3


def test_cleanup_skips_directories_that_are_not_temp_tables(spark, tmp_path):
    HadoopFileSystem(spark, str(tmp_path)).remove_early(str(tmp_path))
    assert tmp_path.exists()


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock(conf={"spark.checkpoint.dir": "hdfs:///shared/"})
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    assert shared_folder(mock_spark) == "hdfs:///shared"
    mock_spark.conf.clear()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)
