from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from gutlake.session import run_concurrently
from gutlake.storage import (
    SHUFFLE_CLEANUP_KEY,
    exists,
    unique_scratch_path,
    materialize,
    get_shared_folder,
    temporary_store,
)
from tests.helpers import settings


def session_without_a_shared_folder(master: str) -> SimpleNamespace:
    return SimpleNamespace(
        conf={}, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            folders = {unique_scratch_path(spark, "job") for _ in range(2)}
    assert len(folders) == 2
    assert all(Path(folder).is_relative_to(tmp_path) for folder in folders)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session_without_a_shared_folder(master))


def test_local_mode_falls_back_to_temporary_folder():
    session = session_without_a_shared_folder("local[4]")
    folder = get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder)


def test_materialize_uses_reliable_checkpoint(spark):
    df = materialize(spark.range(10))
    assert "ReliableCheckpointRDD" in df.rdd.toDebugString().decode()


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0])


def test_temporary_store_cleans_up_on_exit(spark):
    with temporary_store(spark) as store:
        stored_df = store(spark.range(10).repartition(3))
        files = stored_df.inputFiles()
        assert stored_df.count() == 10
    assert files and not any(exists(spark, file) for file in files)
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"
