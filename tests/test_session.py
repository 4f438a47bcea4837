"""Tests for intermediate result storage and Spark session configuration."""

from unittest.mock import Mock

import pytest

from tradeloom.plans.streams import running_topic_counts
from tradeloom.session import RUNTIME_SETTINGS, get_missing_defaults
from tradeloom.workspace import materialize, get_shared_folder


def mock_unconfigured_session(cores: int) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.configure_mock(master="yarn", defaultParallelism=cores)
    return spark


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1).coalesce(1), "probe").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_checkpoint_dir_is_required_on_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_unconfigured_session(cores=2))


@pytest.mark.parametrize(("cores", "partitions"), [(2, "200"), (4000, "4000")])
def test_shuffle_partitions_scale_with_cluster_size(cores, partitions):
    assert (
        get_missing_defaults(mock_unconfigured_session(cores))[
            "spark.sql.shuffle.partitions"
        ]
        == partitions
    )


def test_aqe_initial_partition_count_is_high_on_cluster():
    defaults = get_missing_defaults(mock_unconfigured_session(4000))
    assert (
        defaults["spark.sql.adaptive.coalescePartitions.initialPartitionNum"]
        == "100000"
    )


def test_streaming_job_preserves_session_config(spark, tables):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.hugeMethodLimit", "9000")
    assert "spark.sql.codegen.hugeMethodLimit" not in get_missing_defaults(session)
    original_conf = {key: session.conf.get(key, None) for key in RUNTIME_SETTINGS}
    running_topic_counts(session, tables)
    assert {
        key: session.conf.get(key, None) for key in RUNTIME_SETTINGS
    } == original_conf
