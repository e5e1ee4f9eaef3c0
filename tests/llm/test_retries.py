"""Test that task retries, such as those after executor loss, do not change query results."""

import subprocess
import sys

import pytest

from tests.llm import failing_tasks


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def retried_dir(data_dir, tmp_path_factory, pytestconfig):
    # The task attempt limit is fixed at SparkSession startup, so this session needs a separate process.
    output_dir = tmp_path_factory.mktemp("retried")
    command = [sys.executable, "-m", failing_tasks.__name__, data_dir, str(output_dir)]
    result = subprocess.run(
        command, cwd=pytestconfig.rootpath, capture_output=True, text=True, timeout=900
    )
    assert (
        result.returncode == 0 and failing_tasks.ERROR in result.stderr
    ), result.stderr[-3000:]
    return output_dir


@pytest.mark.parametrize("query", failing_tasks.QUERIES)
def test_task_retries_do_not_change_results(spark, data_dir, retried_dir, query):
    retried_rows = spark.read.parquet(str(retried_dir / query.__name__)).collect()
    assert retried_rows and sorted(map(repr, retried_rows)) == sorted(
        map(repr, query(spark, data_dir).collect())
    )
