from threading import Barrier
from unittest.mock import Mock

import pytest

from loadbay.filesystem import Location
from loadbay.workspace import (
    CHECKPOINT_SETTING,
    meanwhile,
    new_folder_path,
    get_shared_folder,
    stage,
    staging,
)
from tests.helpers import stop


def _mock_session(master: str, settings: dict[str, str]) -> Mock:
    return Mock(
        conf=settings, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_new_folder_paths_are_unique_and_under_configured_checkpoint_folder():
    session = _mock_session("yarn", {CHECKPOINT_SETTING: "hdfs://cluster/shared/"})
    assert new_folder_path(session, "lines").startswith("hdfs://cluster/shared/lines-")
    assert new_folder_path(session, "lines") != new_folder_path(session, "lines")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_without_shared_folder_raises(master):
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_folder(_mock_session(master, {}))


def test_local_mode_uses_temporary_checkpoint_folder():
    session = _mock_session("local[2]", {})
    folder = get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder)


def test_staging_context_cleans_up_only_its_own_files(spark):
    retained_df = stage(spark.range(3), "kept")
    with staging(spark):
        staged_file = Location(spark, stage(spark.range(3), "passing").inputFiles()[0])
        assert staged_file.exists()
    assert not staged_file.exists()
    assert retained_df.count() == 3


def test_background_task_runs_concurrently_and_shares_staging_context(spark):
    barrier = Barrier(2, timeout=30)

    def stage_in_background():
        barrier.wait()
        return stage(spark.range(3), "beside")

    with staging(spark):
        with meanwhile(spark, stage_in_background) as future:
            barrier.wait()
        assert future.done() and future.result().count() == 3
        staged_file = Location(spark, future.result().inputFiles()[0])
    assert not staged_file.exists()


def test_background_task_error_propagates_even_if_result_is_unused(spark):
    with pytest.raises(ConnectionError), meanwhile(spark, stop):
        pass


def test_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError), Location(
        spark, str(tmp_path)
    ).temporary_folder():
        pass
    assert tmp_path.exists()
