import threading
import time

import pytest

from cratehouse.session import BackgroundSteps, run_in_parallel, shared_folder


class FakeSession:
    """Minimal SparkSession stub for testing checkpoint directory selection on any master."""

    def __init__(
        self, master: str, conf: dict[str, str], checkpoint_dir: str | None = None
    ):
        self.sparkContext = self
        self.master = master
        self.conf = conf
        self.folder = checkpoint_dir

    def getCheckpointDir(self) -> str | None:
        return self.folder

    def setCheckpointDir(self, checkpoint_dir: str) -> None:
        self.folder = f"{checkpoint_dir}/application"


@pytest.mark.parametrize("in_use", [None, "file:/elsewhere/application"])
def test_configured_checkpoint_dir_is_used(in_use):
    session = FakeSession(
        "yarn", {"spark.checkpoint.dir": "hdfs://cluster/scratch"}, in_use
    )
    assert shared_folder(session) == "hdfs://cluster/scratch/application"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(FakeSession(master, {}))


def test_local_mode_reuses_one_temp_dir():
    session = FakeSession("local[2]", {})
    assert shared_folder(session) == shared_folder(session)


def test_steps_run_concurrently_and_can_wait_for_each_other(spark):
    barrier = threading.Barrier(2, timeout=30)

    def first_step() -> int:
        barrier.wait()
        return 1

    def second_step() -> int:
        barrier.wait()
        return steps["first"] + 1

    steps = BackgroundSteps(spark, {"first": first_step, "second": second_step})
    with steps:
        assert steps["second"] == 2


def test_error_is_raised_only_after_all_steps_finish(spark):
    completed = []

    def slow_step() -> None:
        time.sleep(0.3)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, [lambda: 1 / 0, slow_step])
    assert completed == ["slow"]
