"""Tests for shared checkpoint storage, config overrides and concurrent Spark actions."""

from unittest.mock import Mock

import pytest

from quarterhouse.session import (
    checkpoint_rows,
    overridden,
    clone_session,
    get_shared_folder,
    run_concurrently,
)


def test_checkpoints_use_configured_directory(spark):
    checkpoint_rows(spark.range(1))
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    assert get_shared_folder(spark) in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head.example:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_directory(master):
    spark = Mock(**{"conf.get.return_value": None})
    spark.sparkContext = Mock(master=master, **{"getCheckpointDir.return_value": None})
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)


def test_overridden_config_is_restored_after_error(spark):
    with pytest.raises(ZeroDivisionError), overridden(
        spark, {"spark.sql.shuffle.partitions": 1, "spark.unset": 1}
    ):
        raise ZeroDivisionError
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("spark.unset", None),
    ) == ("8", None)


def test_cloned_session_inherits_config_and_isolates_overrides(spark):
    partitions_key = "spark.sql.shuffle.partitions"
    schema_key = "spark.quarterhouse.schema"
    cloned_session = clone_session(spark, {partitions_key: 3})
    assert (
        cloned_session.conf.get(partitions_key),
        spark.conf.get(partitions_key),
    ) == ("3", "8")
    assert cloned_session.conf.get(schema_key) == spark.conf.get(schema_key)


def test_failed_action_does_not_stop_concurrent_actions(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            {
                "fails": lambda: 1 / 0,
                "counts": lambda: counts.append(spark.range(3).count()),
            },
        )
    assert counts == [3]
