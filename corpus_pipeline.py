"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The first four preserve
the input schema and update ``n_chars``. Null and short texts are dropped in the first stage and duplicate rows in
the third; nulls in other columns and any extra columns are passed through. Every stage accepts an empty
DataFrame.

When run as a script, it takes a dataset directory and an output directory, and prints per-stage retention statistics.
"""

from __future__ import annotations

import argparse
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    length,
    lit,
    octet_length,
    struct,
    zeroifnull,
)

from blotter.llm.corpus import read_corpus_table
from blotter.llm.decontamination import find_contamination
from blotter.llm.line_dedup import remove_repeated_lines
from blotter.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from blotter.llm.quality import clean_lines
from blotter.llm.queries import PACKING_END_ID, PACKING_VOCABULARY
from blotter.llm.simhash import drop_near_duplicates
from blotter.llm.tokenizer import resolve_tokenizer_path
from blotter.session import get_cluster_session
from blotter.workspace import load_or_compute_table, new_scratch_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules and remove failing lines from the rest."""
    scored_df = clean_lines(_wrap_row_struct(docs))
    return _unwrap_row_struct(
        scored_df.filter("kept").withColumn("text", col("clean_text"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each line and drop documents that contain only duplicate lines."""
    deduped_df = remove_repeated_lines(_wrap_row_struct(docs), min_run=1, gram=1)
    return _unwrap_row_struct(
        deduped_df.filter(
            (col("n_removed_lines") == 0) | (col("n_removed_lines") < col("n_lines"))
        )
    )


def deduplicate_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash cluster (4-word shingles, linked within Hamming distance 4)."""
    return drop_near_duplicates(docs, shingle=4, radius=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the dataset's ``benchmark`` table."""
    flagged_df = find_contamination(
        _wrap_row_struct(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _unwrap_row_struct(flagged_df.filter(~col("contaminated")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token ``ids`` and its position in a sequence of at most 2048 tokens."""
    chunks_df = tokenize_and_chunk(
        docs, resolve_tokenizer_path(PACKING_VOCABULARY), PACKING_END_ID
    )
    return pack_chunks(chunks_df).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in ``output/<stage>``.

    A stage's directory appears only once it is complete. Rerunning with the same ``output`` resumes after the last
    completed stage, so use a new path for different documents. The default is a new path in the shared directory.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = load_or_compute_table(
            spark, f"{output}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


def compute_funnel_stats(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Return ``documents`` and ``text_bytes`` totals for the input and after each filter stage of a completed run."""
    tables = {"input": read_corpus_table(spark, sf_dir)}
    tables |= {name: spark.read.parquet(f"{output}/{name}") for name, _ in STAGES[:-1]}
    agg_exprs = [
        count("*").alias("documents"),
        zeroifnull(F.sum(octet_length("text"))).alias("text_bytes"),
    ]
    stage_stats = (
        docs.select(lit(step).alias("step"), lit(name).alias("stage"), *agg_exprs)
        for step, (name, docs) in enumerate(tables.items())
    )
    return reduce(DataFrame.union, stage_stats).orderBy("step")


def main(arguments: list[str] | None = None) -> None:
    """Run or resume the pipeline, and write the finished training sequences to the output's folder "sequences"."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder for the result of every stage")
    args = parser.parse_args(arguments)
    spark = get_cluster_session("corpus-pipeline")
    packed_df = run(spark, args.data, args.output)
    load_or_compute_table(
        spark, f"{args.output}/sequences", partial(assemble_sequences, packed_df)
    )
    compute_funnel_stats(spark, args.data, args.output).show(truncate=False)


def _wrap_row_struct(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting all columns in a ``row`` struct so operators cannot overwrite them."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def _unwrap_row_struct(rows: DataFrame) -> DataFrame:
    row_struct = col("row").withField("text", col("text"))
    row_schema = rows.schema["row"].dataType
    if "n_chars" in row_schema.names:
        row_struct = row_struct.withField(
            "n_chars", length("text").cast(row_schema["n_chars"].dataType)
        )
    return rows.select(row_struct.alias("row")).select("row.*")


if __name__ == "__main__":
    main()
