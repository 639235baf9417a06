import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import write_corrupted_copy
from wardsight.session import build_session


def sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow two attempts per task so that tests can inject a task failure.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Sample tables with 1,000 training examples, enough for models to learn the signal."""
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory):
    return write_corrupted_copy(tiny_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def side_by_side(spark, data_dir, tmp_path_factory):
    """Provide a runner that executes slow jobs concurrently and returns a lookup from job to (result, output dir)."""

    def run_job(job, output_dir):
        return job(spark, data_dir, str(output_dir)).toArrow().to_pandas(), output_dir

    def run_concurrently(*jobs):
        with ThreadPoolExecutor(len(jobs)) as pool:
            futures = {
                job: pool.submit(run_job, job, tmp_path_factory.mktemp("job"))
                for job in jobs
            }
        return lambda job: futures[job].result()

    return run_concurrently
