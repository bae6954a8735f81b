"""Queries that run each corpus operator on a dataset's full ``documents`` table with production parameters.

When an operator produces text or token IDs, the query returns their checksums so that runs can be compared.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string, sha2, size

from blotter.llm.batches import as_objects, map_batches
from blotter.llm.corpus import read_corpus_table
from blotter.llm.decontamination import find_contamination
from blotter.llm.language import fit_language_model, identify_languages
from blotter.llm.packing import tokenize_and_chunk, pack_chunks
from blotter.llm.quality import clean_lines
from blotter.llm.simhash import cluster_near_duplicates
from blotter.llm.substring_dedup import remove_repeated_passages
from blotter.llm.suffix_dedup import remove_repeated_bytes
from blotter.llm.token_store import read_token_store, write_token_store
from blotter.llm.tokenizer import ID_TYPE, resolve_tokenizer_path
from blotter.llm.toxicity import fit_toxicity_model, score_toxicity
from blotter.workspace import new_scratch_path

STORE_VOCABULARY = "word_bpe_49k.json"
STORE_END_ID = 2
PACKING_VOCABULARY = "byte_bpe_50k.json"
PACKING_END_ID = 0


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir).select("doc_id", "text")


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` equals ``fold``. Null IDs match no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def stored_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus to ORC as token IDs, then read it back and return each document's offset, length and checksum."""

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            checksums = [
                zlib.crc32(ids.astype(ID_TYPE)) for ids in as_objects(batch["ids"])
            ]
            yield batch.drop_columns("ids").append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    path = output_dir or new_scratch_path(spark, "token-store")
    write_token_store(
        _read_texts(spark, data_dir),
        path,
        resolve_tokenizer_path(STORE_VOCABULARY),
        STORE_END_ID,
    )
    tokens_df = read_token_store(spark, path)
    return map_batches(
        tokens_df,
        compute_checksums,
        "doc_id long, start long, n_tokens long, ids_crc32 long",
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and line statistics, failed line counts per rule, and whether it is kept."""
    return clean_lines(_read_texts(spark, data_dir)).drop("text", "clean_text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, and return word counts and a hash of each remaining text."""
    deduped_df = remove_repeated_passages(_read_texts(spark, data_dir))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings, and return each document's removal counts and a hash of the remaining bytes."""
    return remove_repeated_bytes(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains ``benchmark`` items, which ones, and the minimum edit distance."""
    return find_contamination(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    ).drop("text")


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and the minimum ID in its cluster (Hamming radius 4)."""
    clusters_df = cluster_near_duplicates(_read_texts(spark, data_dir))
    return clusters_df.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of all but a ``held_out`` fifth of the IDs."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text", "lang")
    held_out = in_fold(5, 0)
    model = fit_toxicity_model(
        docs.filter(~held_out),
        read_corpus_table(spark, data_dir, "labels").filter(~held_out),
    )
    scored_df = score_toxicity(docs, model)
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        "threshold",
        "flagged",
    )


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages with a model trained on all but a ``held_out`` third of the IDs."""
    held_out = in_fold(3, 1)
    model = fit_language_model(read_corpus_table(spark, data_dir).filter(~held_out))
    predictions_df = identify_languages(_read_texts(spark, data_dir), model)
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "mixture"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2048-token sequences, and return each chunk's position and token ID checksum."""
    chunks_df = tokenize_and_chunk(
        _read_texts(spark, data_dir),
        resolve_tokenizer_path(PACKING_VOCABULARY),
        PACKING_END_ID,
    )
    return pack_chunks(chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))
