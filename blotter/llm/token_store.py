"""Store a tokenized corpus as ORC files, sorted by ascending ``doc_id``.

``ids/`` holds one file per range of documents. ORC stores the token ids with its integer run-length
encoding, in stripes that Spark reads in parallel. Each stripe has a row index with the min and max
``doc_id`` of every row group and a Bloom filter on that column, so a lookup skips all other row groups.
``shards/`` has one row per file, with the total token count of all preceding files.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    make_valid_utf8,
    spark_partition_id,
    xxhash64,
)

from blotter.llm.batches import map_batches, iter_slices
from blotter.llm.corpus import text_or_empty
from blotter.llm.tokenizer import broadcast_encoder
from blotter.operators.joins import join_lookup

_TOKEN_IDS_SCHEMA = (
    "doc_id long, shard int, shard_offset long, n_tokens long, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, shard_start long, n_tokens long, n_documents long, first_doc_id long, last_doc_id long"


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    *,
    stripe_bytes: int = 16 * 1024 * 1024,
    row_index_stride: int = 1000,
) -> None:
    """Tokenize each text in full, append ``eos_id``, and write the token ids to the new directory ``path``.

    Every row is stored, including duplicates. A null or empty text is stored as just ``eos_id``. Rows are sorted
    by ``doc_id``, nulls last, with ties broken by a hash of the text. Other columns are not stored.
    Empty input produces an empty store. ``shards/`` is written last, so a partially written store cannot be read.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_path)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            ids, offsets = get_encoder().encode(chunk["text"], eos_id)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "shard": chunk["shard"],
                    "shard_offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.ListArray.from_arrays(offsets, ids.view(np.int32)),
                }
            )
            tokens_written += len(ids)

    # Sort before encoding, or sampling the range partition bounds would encode the texts twice.
    # The last sort key lets duplicate rows spread across several partitions.
    sort_keys = [asc_nulls_last("doc_id"), "text_hash", "origin"]
    texts = docs.select(
        col("doc_id").cast("long"),
        make_valid_utf8(text_or_empty()).alias("text"),
        xxhash64(text_or_empty()).alias("text_hash"),
        spark_partition_id().alias("origin"),
    )
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = sorted_texts.select("doc_id", spark_partition_id().alias("shard"), "text")
    options = {
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": row_index_stride,
        "orc.create.index": True,
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    map_batches(shards, encode_shard, _TOKEN_IDS_SCHEMA).write.options(**options).orc(
        f"{path}/ids", compression="zstd"
    )
    _summarise_shards(
        spark.read.schema(_TOKEN_IDS_SCHEMA).orc(f"{path}/ids")
    ).write.orc(f"{path}/shards")


def _summarise_shards(tokens_df: DataFrame) -> DataFrame:
    shards = tokens_df.groupBy("shard").agg(
        F.sum("n_tokens").alias("n_tokens"),
        count("*").alias("n_documents"),
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
    )
    return shards.withColumn(
        "shard_start", F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to ORC, where the indexes and Bloom filters prune stripes and row groups.
    """
    shards = (
        spark.read.schema(_SHARDS_SCHEMA)
        .orc(f"{path}/shards")
        .select("shard", "shard_start")
    )
    tokens_df = join_lookup(
        spark.read.schema(_TOKEN_IDS_SCHEMA).orc(f"{path}/ids"), shards, ["shard"]
    )
    return tokens_df.select(
        "doc_id",
        (col("shard_start") + col("shard_offset")).alias("start"),
        "n_tokens",
        "ids",
    )
