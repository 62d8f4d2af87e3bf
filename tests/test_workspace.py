from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import rand

from flowline import filesystem
from flowline.registry import JOBS
from flowline.workspace import materialize, get_checkpoint_dir, short_lived_scratch


def test_materialize_writes_files_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3).withColumn("chance", rand()))
    assert materialized_df.inputFiles()
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_context_deletes_only_its_own_files(spark):
    [outer_file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    with short_lived_scratch(spark):
        [scoped_file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert filesystem.exists(spark, outer_file) and not filesystem.exists(
        spark, scoped_file
    )


def test_iterative_job_retains_only_scratch_dirs_used_by_result(spark, awkward_dir):
    existing_dirs = set(filesystem.list_names(spark, get_checkpoint_dir(spark)))
    cycles_df = JOBS["lineage_cycles"](spark, awkward_dir)
    new_dirs = (
        set(filesystem.list_names(spark, get_checkpoint_dir(spark))) - existing_dirs
    )
    assert new_dirs == {Path(file).parent.name for file in cycles_df.inputFiles()}


def stub_session(master, conf):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_checkpoint_dir_is_read_from_spark_conf():
    session = stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///checkpoints/"})
    assert get_checkpoint_dir(session) == "hdfs:///checkpoints"


def test_local_session_defaults_to_temp_checkpoint_dir():
    session = stub_session("local[2]", {})
    assert Path(get_checkpoint_dir(session)).is_dir()
    assert get_checkpoint_dir(session) == get_checkpoint_dir(session)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(stub_session(master, {}))
