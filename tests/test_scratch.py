"""Test scratch directory selection and that materialised results survive executor cache eviction."""

from pathlib import Path
from unittest.mock import MagicMock

import pytest

from earshot.sources.scratch import checkpoint, get_scratch_root, written


def session(master: str, checkpoint_dir: str | None) -> MagicMock:
    spark = MagicMock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = checkpoint_dir
    return spark


def test_uses_configured_checkpoint_dir():
    spark = session("yarn", "hdfs:///scratch")
    get_scratch_root(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(session(master, None))


def test_local_mode_falls_back_to_temp_dir():
    spark = session("local[2]", None)
    get_scratch_root(spark)
    assert Path(spark.sparkContext.setCheckpointDir.call_args.args[0]).is_dir()


@pytest.mark.parametrize("keep", [checkpoint, written])
def test_materialised_result_survives_source_truncation_and_cache_eviction(
    spark, tmp_path, keep
):
    source = tmp_path / "source.txt"
    source.write_text("a\nb\na\n")
    materialised_df = keep(spark.read.text(str(source)).groupBy("value").count())
    source.write_text("")
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert sorted(map(tuple, materialised_df.collect())) == [("a", 2), ("b", 1)]
