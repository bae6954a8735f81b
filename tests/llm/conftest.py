from pathlib import Path

import duckdb
import pytest

from blotter.definitions import get_sql_definition


@pytest.fixture(scope="session")
def small_dir(sample_dir):
    """Return the path to a realistic corpus of 200 documents."""
    return str(Path(sample_dir).with_name("sf0.001"))


@pytest.fixture(scope="session")
def defined_rows(small_dir):
    """Return a function that runs a SQL definition on the small corpus in DuckDB and returns the sorted rows."""

    def run_reference_query(name):
        with duckdb.connect() as connection:
            connection.execute(
                f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'"
            )
            return sorted(connection.sql(get_sql_definition(name)).fetchall())

    return run_reference_query
