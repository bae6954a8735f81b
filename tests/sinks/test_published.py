import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error, when

from blotter.sinks import folders
from blotter.sinks.published import AtomicPublisher
from tests.support.compare import rows


def read_current_rows(spark, output_dir):
    return rows(spark.read.parquet(str(output_dir / "current")))


def test_single_run_retains_only_its_latest_snapshot(spark, tmp_path):
    publisher = AtomicPublisher(spark, str(tmp_path))
    for row_count in (3, 2, 1):
        publisher.publish_table(spark.range(row_count))
    assert read_current_rows(spark, tmp_path) == [(0,)]
    assert [path.name for path in tmp_path.iterdir()] == ["current"]


def test_snapshot_from_previous_run_is_hidden_but_not_deleted(spark, tmp_path):
    for row_count in (3, 1):
        AtomicPublisher(spark, str(tmp_path)).publish_table(spark.range(row_count))
    assert rows(spark.read.parquet(str(tmp_path), recursiveFileLookup=True)) == [(0,)]
    assert len(list((tmp_path / "_superseded").iterdir())) == 1


def test_failed_write_preserves_published_table(spark, tmp_path):
    AtomicPublisher(spark, str(tmp_path)).publish_table(spark.range(1))
    failing_df = spark.range(8).select(
        when(col("id") == 7, raise_error("made-up failure")).otherwise(1).alias("id")
    )
    with pytest.raises(SparkRuntimeException, match="made-up failure"):
        AtomicPublisher(spark, str(tmp_path)).publish_table(failing_df)
    assert read_current_rows(spark, tmp_path) == [(0,)]


def test_publish_interrupted_between_renames_is_completed_by_next_publish(
    spark, tmp_path, monkeypatch
):
    def fail_final_rename(session, source, target, original_move=folders.move):
        if target.endswith("/current"):
            raise OSError("made-up failure")
        original_move(session, source, target)

    AtomicPublisher(spark, str(tmp_path)).publish_table(spark.range(1))
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr(folders, "move", fail_final_rename)
        AtomicPublisher(spark, str(tmp_path)).publish_table(spark.range(2))
    AtomicPublisher(spark, str(tmp_path)).publish_table(spark.range(0), "other")
    assert read_current_rows(spark, tmp_path) == [(0,), (1,)]
