from pathlib import Path
from unittest.mock import Mock

import pytest

from tailrace.session import tune_shuffle_partitions
from tailrace.sources.scratch import materialized, get_scratch_root


@pytest.fixture
def bare_cluster() -> Mock:
    """Return a mock SparkSession for an unconfigured 16-core cluster."""
    spark = Mock()
    spark.conf.get.return_value = None
    spark.sparkContext.configure_mock(master="yarn", defaultParallelism=16)
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.sparkContext.getConf().contains.return_value = False
    return spark


def test_materialized_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with materialized(spark, spark.range(3)) as df:
        file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert df.count() == 3
    assert not file.parent.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster(bare_cluster):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(bare_cluster)


@pytest.mark.parametrize(
    ("size", "partitions"), [(0, 16), (2**40, 32_768), (10**14, 200_000)]
)
def test_shuffle_partitions_scale_with_input_size(bare_cluster, size, partitions):
    tune_shuffle_partitions(bare_cluster, size)
    bare_cluster.conf.set.assert_called_once_with(
        "spark.sql.shuffle.partitions", partitions
    )


def test_configured_shuffle_partitions_are_not_overridden(spark):
    tune_shuffle_partitions(spark, 10**14)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
