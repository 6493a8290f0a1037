"""Tests for intermediate storage paths, shipping code to executors and concurrent execution."""

import zipfile
from unittest.mock import Mock

import pytest
from pyspark import SparkFiles

from cohortwatch.runtime import (
    make_temp_path,
    run_concurrently,
    get_shared_folder,
    ship_package,
)


def make_session_without_checkpoint_dir(master, configured_dir=None):
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = configured_dir
    return session


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session_without_checkpoint_dir("yarn"))


def test_uses_checkpoint_dir_from_session_config():
    session = make_session_without_checkpoint_dir("yarn", "hdfs:///shared")
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_temp_paths_are_unique_and_under_shared_folder(spark):
    first = make_temp_path(spark, "a")
    second = make_temp_path(spark, "a")
    assert first != second
    assert first.startswith(get_shared_folder(spark))


def test_ship_package_distributes_source_archive(spark):
    ship_package(spark)
    (archive_uri,) = (
        file for file in spark.sparkContext.listFiles if file.endswith(".zip")
    )
    with zipfile.ZipFile(SparkFiles.get(archive_uri.rpartition("/")[2])) as archive:
        assert "cohortwatch/runtime.py" in archive.namelist()


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(2).count, spark.range(1).count]) == [
        2,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
