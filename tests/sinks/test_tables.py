import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, when

from blotter.sinks.log import BatchLog
from blotter.sinks.parquet import write_table
from blotter.sinks.table import VersionedTable, make_sum_merge
from tests.support.compare import rows
from tests.support.records import make_df

SCHEMA = "key string, amount bigint"


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: VersionedTable(spark, str(tmp_path), SCHEMA, make_sum_merge("key"))


def make_amounts_df(spark, **amounts_by_key):
    return make_df(spark, SCHEMA, list(amounts_by_key.items()))


def test_versions_are_merged_and_repeated_append_is_idempotent(spark, open_table):
    assert rows(open_table().read()) == []
    open_table().update(make_amounts_df(spark, a=1), 0)
    open_table().append(make_amounts_df(spark, a=2, b=5), 1)
    open_table().append(make_amounts_df(spark, a=2, b=5), 1)
    assert rows(open_table().read()) == [("a", 3), ("b", 5)]
    assert rows(open_table().read(before=1)) == [("a", 1)]


def test_replace_supersedes_all_previous_rows(spark, open_table):
    open_table().replace(make_amounts_df(spark, a=1))
    open_table().replace(make_amounts_df(spark, b=2))
    assert rows(open_table().read()) == [("b", 2)]


def test_failed_write_leaves_table_unchanged(spark, open_table):
    open_table().replace(make_amounts_df(spark, a=1))
    failing_amount = when(col("id") == 7, raise_error("made-up failure")).otherwise(
        col("id")
    )
    with pytest.raises(SparkRuntimeException, match="made-up failure"):
        open_table().replace(
            spark.range(8).select(lit("b").alias("key"), failing_amount.alias("amount"))
        )
    assert rows(open_table().read()) == [("a", 1)]


def test_long_running_writer_compacts_and_deletes_only_its_own_directories(
    spark, tmp_path, open_table
):
    open_table().append(make_amounts_df(spark, a=0), 0)
    (previous_run_dir,) = tmp_path.iterdir()
    table = open_table()
    for version in range(1, 20):
        table.append(make_amounts_df(spark, a=version), version)
    assert rows(table.read()) == [("a", sum(range(20)))]
    assert rows(table.read(before=12)) == [("a", sum(range(12)))]
    assert table.read_unmerged().count() == 6
    assert table.outdated_folders() == [str(previous_run_dir)]
    assert len(list(tmp_path.iterdir())) < 20


def test_log_append_is_idempotent_per_batch_id(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), SCHEMA)
    assert rows(log.read()) == []
    for batch_id in (0, 1, 1):
        log.append(make_amounts_df(spark, a=batch_id), batch_id)
    assert rows(log.read()) == [("a", 0), ("a", 1)]
    assert rows(log.read(1)) == [("a", 1)]


def test_write_table_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_table(make_amounts_df(spark, a=1), str(tmp_path))
    assert (tmp_path / "keep.txt").read_text() == "keep"


def test_write_table_preserves_column_order_with_special_characters_in_names(
    spark, tmp_path
):
    column_names = ["part", "page.url", "back`tick", "two words"]
    stored_df = write_table(
        spark.sql("SELECT 'a', 1, 2, 3").toDF(*column_names),
        str(tmp_path / "table"),
        "part",
    )
    assert stored_df.columns == column_names
    assert tuple(stored_df.first()) == ("a", 1, 2, 3)
