from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException

from blotter.workspace import (
    SHARED_FOLDER_SETTING,
    checkpoint,
    load_or_compute_table,
    get_shared_folder,
    materialize,
)


def test_intermediate_data_is_written_to_shared_folder(spark):
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    checkpoints_before = len(list(shared_dir.glob("*/rdd-*")))
    checkpoint(spark.range(3))
    assert len(list(shared_dir.glob("*/rdd-*"))) == checkpoints_before + 1
    assert all(
        path.startswith(shared_dir.as_uri())
        for path in materialize(spark.range(3), "numbers").inputFiles()
    )


def test_cluster_requires_shared_folder():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(mock_spark)


def test_table_is_recomputed_only_after_incomplete_write(spark, tmp_path):
    path = str(tmp_path / "table")
    failing_expr = "if(id = 7, raise_error('made-up failure'), id) AS id"
    with pytest.raises(SparkRuntimeException, match="made-up failure"):
        load_or_compute_table(
            spark, path, lambda: spark.range(8).selectExpr(failing_expr)
        )
    assert load_or_compute_table(spark, path, lambda: spark.range(3)).count() == 3
    assert (
        load_or_compute_table(
            spark, path, lambda: pytest.fail("computed twice")
        ).count()
        == 3
    )
