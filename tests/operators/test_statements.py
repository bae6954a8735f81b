from blotter.operators.statements import INPUT_VIEW, run_statement
from tests.support.compare import rows


def test_existing_temp_view_is_shadowed_and_restored(spark):
    spark.range(5).createTempView(INPUT_VIEW)
    try:
        assert rows(
            run_statement(spark.range(2), f"SELECT count(*) FROM {INPUT_VIEW}")
        ) == [(2,)]
        assert spark.table(INPUT_VIEW).count() == 5
    finally:
        spark.catalog.dropTempView(INPUT_VIEW)
