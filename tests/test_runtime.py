from __future__ import annotations

from types import SimpleNamespace

import pytest

from hiremart.runtime.filesystem import Location
from hiremart.runtime.scratch import materialize, scratch_scope, get_checkpoint_dir
from hiremart.runtime.session import default_settings, run_concurrently


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        [scoped_df] = run_concurrently(spark, [lambda: materialize(spark.range(3))])
        assert scoped_df.count() == 3
    assert Location(spark, unscoped_df.inputFiles()[0]).uri.startswith(
        Location(spark, get_checkpoint_dir(spark)).uri
    )
    assert unscoped_df.count() == 3
    assert not Location(spark, scoped_df.inputFiles()[0]).exists()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "99", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
