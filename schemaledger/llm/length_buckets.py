"""Sequence packing by power-of-two decomposition (Pouransari et al., 2024).

Each document is split into chunks of the maximum sequence length, plus one chunk per set bit of the
remaining token count. Every chunk is its own sequence, so sequences never cross document boundaries
or need padding. Sequences of equal length form a bucket, from which batches are drawn.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit, xxhash64

from schemaledger.distributed.scratch import materialize
from schemaledger.llm.batches import RaggedArray, sizes_to_offsets
from schemaledger.llm.documents import doc_id
from schemaledger.llm.numbering import with_row_number
from schemaledger.llm.tokenization import TextEncoder

_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def tokenize_into_binary_chunks(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_length: int = 4096
) -> DataFrame:
    """Tokenize documents and split them into power-of-two chunks, longest first, without a shuffle.

    Returns one row per chunk: `doc_id`, `start` (token offset in the document), `length`,
    `doc_tokens` (including `end_id`) and `ids` (little-endian uint32 values). A null or empty text
    yields the single token `end_id`. Every row of `docs` is processed, including duplicates and
    rows with a null id. Other columns are ignored, and empty input produces empty output.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    encoder = docs.sparkSession.sparkContext.broadcast(
        TextEncoder(tokenizer_path, end_id)
    )
    bucket_lengths = max_length >> np.arange(max_length.bit_length())

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, token_ids in encoder.value.encode_batches(batches):
            chunk_counts = token_ids.sizes[:, None] // bucket_lengths
            chunk_counts[:, 1:] %= 2
            lengths = np.repeat(
                np.tile(bucket_lengths, len(batch)), chunk_counts.ravel()
            )
            doc_indices = np.repeat(np.arange(len(batch)), chunk_counts.sum(axis=1))
            chunks = RaggedArray(token_ids.values, sizes_to_offsets(lengths))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": chunks.bounds[:-1] - token_ids.bounds[doc_indices],
                    "length": lengths,
                    "doc_tokens": token_ids.sizes[doc_indices],
                    "ids": chunks.as_binary(),
                }
            )

    return docs.select(doc_id(), col("text").alias("text")).mapInArrow(
        split_into_chunks, _CHUNK_SCHEMA
    )


def bucket_by_length(
    chunks: DataFrame, batch_tokens: int = 2**19, seed: int = 0
) -> DataFrame:
    """Bucket chunks by `length`, in a pseudorandom order within each bucket determined by `seed`.

    Adds `sequence_id`, a zero-based index across all buckets (longest first), and `batch_no`, the
    batch index within a bucket. Every batch except a bucket's last holds `batch_tokens` tokens,
    provided that is a multiple of the length. The sort uses range partitioning, so a large bucket
    is spread across many tasks.
    """
    random_key = xxhash64(lit(seed), "doc_id", "start")
    sort_keys = [desc("length"), random_key, *chunks.columns]
    sequences = with_row_number(materialize(chunks), sort_keys, "sequence_id")
    # Only one row per power of two, so this is small enough to broadcast.
    bucket_starts = sequences.groupBy("length").agg(
        F.min("sequence_id").alias("first_id")
    )
    batch_no = expr(f"(sequence_id - first_id) * length DIV {batch_tokens}").alias(
        "batch_no"
    )
    joined_df = sequences.join(broadcast(bucket_starts), "length")
    return joined_df.select(*chunks.columns, "sequence_id", batch_no)


def write_buckets(
    chunks: DataFrame, path: str, batch_tokens: int = 2**19, seed: int = 0
) -> None:
    """Write the output of `bucket_by_length` as a new Parquet table partitioned by `length`."""
    bucket_by_length(chunks, batch_tokens, seed).write.partitionBy("length").parquet(
        path
    )
