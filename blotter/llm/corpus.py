"""Shared helpers for corpus operators: building document keys and adding result columns to the input DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    sequence,
    sha2,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from blotter.operators.columns import evaluate_once
from blotter.sources.tables import get_table_path
from blotter.workspace import scratch_tables, materialize

# Composite key that identifies a document without carrying its text. Neither column is ever null, and the text hash
# distinguishes documents that share an id.
DOC_KEY_COLUMNS = ["key_id", "key_text"]

_MAX_DOC_ID = 2**63 - 1


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``labels`` table, including any extra columns in the files."""
    return spark.read.parquet(get_table_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def doc_key_expressions() -> dict[str, Column]:
    """Return the expression that computes each column in ``DOC_KEY_COLUMNS``."""
    return dict(
        zip(
            DOC_KEY_COLUMNS,
            [
                coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID)),
                xxhash64(text_or_empty()),
            ],
        )
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``DOC_KEY_COLUMNS`` and ``text``, so operators can add columns without name collisions."""
    return docs.select(
        *(expr.alias(name) for name, expr in doc_key_expressions().items()),
        text_or_empty().alias("text"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def add_struct_fields(docs: DataFrame, result: Column) -> DataFrame:
    """Evaluate the struct ``result`` once per row and add its fields as top-level columns."""
    result_col = unique_column_name(docs, "_result")
    df = evaluate_once(docs, result_col, result)
    return df.withColumns(
        {
            field: col(result_col)[field]
            for field in df.schema[result_col].dataType.names
        }
    ).drop(result_col)


def apply_decisions(
    docs: DataFrame, decisions: DataFrame, build_result: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``decisions`` (at most one row per document key) and add the struct fields from ``build_result``.

    ``build_result`` receives a document's decision as a struct, or null if it has none. Texts are shuffled only if
    they are used downstream. Decisions are never broadcast: they grow with the corpus and are far larger in memory
    than the file size on which Spark bases its estimate.
    """
    keyed_docs, join_keys = _with_doc_key(docs)
    decision_col = unique_column_name(docs, "_decision")
    decision_struct = struct(
        *(column for column in decisions.columns if column not in DOC_KEY_COLUMNS)
    )
    joined = keyed_docs.join(
        decisions.select(*DOC_KEY_COLUMNS, decision_struct)
        .toDF(*join_keys, decision_col)
        .hint("merge"),
        join_keys,
        "left",
    )
    return add_struct_fields(joined, build_result(col(decision_col))).drop(
        *join_keys, decision_col
    )


def select_unique_docs(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Deduplicate documents by ``DOC_KEY_COLUMNS`` and keep those whose key is in ``keys``."""
    keyed_docs, join_keys = _with_doc_key(docs)
    selected_keys = keys.select(*DOC_KEY_COLUMNS).toDF(*join_keys).hint("merge")
    return (
        keyed_docs.dropDuplicates(join_keys)
        .join(selected_keys, join_keys, "left_semi")
        .drop(*join_keys)
    )


def _with_doc_key(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    key_exprs = {
        unique_column_name(docs, name): expr
        for name, expr in doc_key_expressions().items()
    }
    return docs.withColumns(key_exprs), list(key_exprs)


def find_exact_duplicates(keyed_texts: DataFrame) -> DataFrame:
    """Find rows in the output of ``select_keyed_texts`` whose text occurs more than once.

    Returns ``DOC_KEY_COLUMNS`` and ``first_id``, the minimum id in each row's duplicate group.
    """
    with scratch_tables(keyed_texts.sparkSession, "digests") as checkpoint:
        digests = checkpoint(
            keyed_texts.select(
                *DOC_KEY_COLUMNS, unhex(sha2("text", 256)).alias("digest")
            )
        )
        groups = digests.groupBy("digest").agg(
            F.min("key_id").alias("first_id"), F.count("*").alias("rows")
        )
        duplicates = digests.join(checkpoint(groups.filter(col("rows") > 1)), "digest")
        return materialize(duplicates.select(*DOC_KEY_COLUMNS, "first_id"), "copies")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda x: body(x))[0]


def index_range(count: Column) -> Column:
    """Return the array 0 .. ``count`` - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )
