"""Helpers for comparing results regardless of row order."""

import duckdb
import pytest

from blotter.definitions import get_sql_definition
from blotter.schemas import TABLE_SCHEMAS
from blotter.sources.tables import get_table_path


def _sorted_rows(table):
    def sort_key(row):
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def rows(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    return _sorted_rows(df.select(*(columns or "*")).toArrow())


def run_sql(data_dir, statement):
    """Run a SQL statement in DuckDB against a dataset's tables."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{get_table_path(data_dir, name)}'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(df, job_name, data_dir):
    """Assert that column names, types and rows match the result of the SQL definition for ``job_name``."""
    actual = df.toArrow()
    expected = run_sql(data_dir, get_sql_definition(job_name))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        if actual_row != expected_row:
            approx_row = (
                (
                    pytest.approx(value, rel=1e-9, abs=1e-9)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )
            assert actual_row == tuple(approx_row)


def read_text_lines(directory):
    """Read the lines of all Spark part files under a directory, recursively and in path order."""
    contents = (
        path.read_text(encoding="utf-8") for path in sorted(directory.rglob("part-*"))
    )
    return [line for text in contents for line in text.split("\n")[:-1]]
