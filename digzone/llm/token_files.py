"""Huffman-coded token files, stored as Parquet so that Spark handles commits and input splits.

A token file directory contains three tables:

- ``documents``: one row per document, sorted by ``doc_id``, with its encoded ``payload``, token
  count, block ``checkpoints``, partition id (``part``) and token offset within that partition;
- ``parts``: the global token offset of each partition;
- ``code``: the code length of each token id and the number of tokens per block. It is written
  last, so a directory without it is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from digzone.llm.batches import (
    numpy_to_binary,
    binary_to_numpy,
    sizes_to_offsets,
    slice_by_bytes,
)
from digzone.llm.huffman import EncodedBatch, HuffmanCode, compute_code_lengths
from digzone.llm.ranks import compute_block_offsets
from digzone.llm.tokenizing import TokenizedCorpus
from digzone.operators.lineage import materialize

DOCUMENTS_SCHEMA = (
    "doc_id bigint, part int, ids_before bigint, n_tokens bigint,"
    " checkpoints array<bigint>, payload binary"
)
ENCODE_BYTES = 1 << 18
DECODE_BYTES = 1 << 20


def write_token_files(
    corpus: TokenizedCorpus, path: str, max_bits: int = 18, block_ids: int = 256
) -> None:
    """Write the corpus to a new directory, using one Huffman code built from its token counts.

    Code lengths are limited to ``max_bits``, and each block of ``block_ids`` tokens in a document
    can be decoded independently. Documents with a null ``doc_id`` sort last. Documents with a
    duplicate ``doc_id`` are all written, ordered by a hash of their token ids. An empty corpus
    produces files with no documents.
    """
    spark = corpus.rows.sparkSession
    dtype = corpus.dtype
    df = materialize(corpus.rows, "zstd")
    code_lengths = compute_code_lengths(_count_token_ids(df, dtype), max_bits)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = HuffmanCode(code_lengths, block_ids)
        tokens_written = 0
        for batch in batches:
            for chunk in slice_by_bytes(batch, "ids", ENCODE_BYTES):
                ids, offsets = binary_to_numpy(chunk["ids"], dtype)
                encoded = codec.encode(ids, offsets)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "part": np.full(
                            len(chunk), TaskContext.get().partitionId(), np.int32
                        ),
                        "ids_before": tokens_written + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "checkpoints": pa.ListArray.from_arrays(
                            encoded.checkpoint_offsets, encoded.checkpoints
                        ),
                        "payload": numpy_to_binary(
                            encoded.payload, encoded.payload_offsets
                        ),
                    }
                )
                tokens_written += len(ids)

    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("ids")]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_df.mapInArrow(encode_partition, DOCUMENTS_SCHEMA).write.parquet(
        f"{path}/documents", compression="none"
    )

    partition_sizes = (
        _read_documents(spark, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("count"))
    )
    compute_block_offsets(partition_sizes, [], ["part"]).write.parquet(f"{path}/parts")
    spark.range(0, 1, numPartitions=1).select(
        lit(code_lengths.tobytes()).alias("lengths"), lit(block_ids).alias("block_ids")
    ).write.parquet(f"{path}/code")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, decoded token ``ids`` and global token offset ``start``.

    ``ids`` is a buffer of little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
    """
    code_lengths, block_ids = spark.read.parquet(f"{path}/code").first()

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = HuffmanCode(np.frombuffer(code_lengths, np.uint8), block_ids)
        for batch in batches:
            for chunk in slice_by_bytes(batch, "payload", DECODE_BYTES):
                checkpoints = chunk["checkpoints"]
                offsets = sizes_to_offsets(chunk["n_tokens"].to_numpy())
                encoded = EncodedBatch(
                    *binary_to_numpy(chunk["payload"]),
                    checkpoints.flatten().to_numpy(),
                    sizes_to_offsets(checkpoints.value_lengths().to_numpy()),
                )
                ids = numpy_to_binary(
                    codec.decode(encoded, offsets).astype("<u4", copy=False), offsets
                )
                yield chunk.select(["doc_id", "start"]).append_column("ids", ids)

    # Small enough to broadcast: one row per written partition.
    partition_offsets = broadcast(spark.read.parquet(f"{path}/parts"))
    return (
        _read_documents(spark, path)
        .join(partition_offsets, "part")
        .selectExpr(
            "doc_id",
            "start + ids_before AS start",
            "n_tokens",
            "checkpoints",
            "payload",
        )
        .mapInArrow(decode_partition, "doc_id bigint, start bigint, ids binary")
    )


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{path}/documents")


def _count_token_ids(df: DataFrame, dtype: str) -> np.ndarray:
    """Count each token id. Tasks pre-aggregate, so the vocabulary size bounds their output."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for chunk in slice_by_bytes(batch, "ids", DECODE_BYTES):
                new_counts = np.bincount(
                    binary_to_numpy(chunk["ids"], dtype)[0], minlength=len(counts)
                )
                new_counts[: len(counts)] += counts
                counts = new_counts
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = df.select("ids").mapInArrow(
        count_partition, "id bigint, count bigint"
    )
    ids, totals = (
        column.to_numpy()
        for column in partial_counts.groupBy("id").sum("count").toArrow().columns
    )
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = totals
    return counts
