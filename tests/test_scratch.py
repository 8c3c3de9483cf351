from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from tallyhouse.session import run_concurrently, use_default_settings
from tallyhouse.sources.scratch import (
    materialize,
    new_scratch_path,
    short_lived_scratch,
)


def local_path(uri):
    return Path(urlparse(uri).path)


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    scratch_dir = local_path(new_scratch_path(spark, "test"))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir.parent == local_path(checkpoint_dir)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = None
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "test")


def test_short_lived_scratch_deletes_only_files_materialized_in_its_scope(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_scratch():
        [scoped_df] = run_concurrently(spark, lambda: materialize(outer_df))
        files = [local_path(file) for file in scoped_df.inputFiles()]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert outer_df.count() == 3


def test_default_settings_apply_only_to_unset_keys_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.openCostInBytes"
    with use_default_settings(spark, {configured_key: 3, unset_key: 5}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )
