from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import current_timestamp

from tests.support import collect_tuples
from valuerank.errors import ValueRankError
from valuerank.scratch import Workspace, materialize, shared_folder
from valuerank.session import map_concurrently
from valuerank.sources.files import Location


def test_concurrent_steps_have_isolated_local_properties(spark):
    barrier = Barrier(2, timeout=60)

    def set_and_get_property(name):
        spark.sparkContext.setLocalProperty("step", name)
        barrier.wait()
        return spark.sparkContext.getLocalProperty("step")

    assert map_concurrently(spark, ["a", "b"], set_and_get_property) == {
        "a": "a",
        "b": "b",
    }


def test_materialize_computes_once_and_writes_to_shared_folder(spark):
    df = materialize(spark.range(5).withColumn("now", current_timestamp()))
    assert sorted(collect_tuples(df)) == sorted(collect_tuples(df.select("*")))
    assert all(
        shared_folder(spark).removeprefix("file:") in path for path in df.inputFiles()
    )


def test_workspace_cleans_up_only_its_own_tables(spark):
    with Workspace(spark) as workspace:
        dfs = [
            workspace.save(spark.range(3)),
            workspace.save(spark.range(4), compressed=False),
            materialize(spark.range(5)),
        ]
        files = [Location(spark, df.inputFiles()[0]) for df in dfs]
        workspace.discard(dfs[0])
        assert [file.exists() for file in files] == [False, True, True]
    assert [file.exists() for file in files] == [False, False, True]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        shared_folder(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared"}, sparkContext=context
            )
        )
        == "/shared"
    )
    with pytest.raises(ValueRankError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
