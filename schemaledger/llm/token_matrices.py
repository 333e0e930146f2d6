"""Pack token ids into fixed-width sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than a sequence are split. Each task packs its own documents in pools of
millions of tokens, so no tokens are shuffled. Pools this large need barely more padding than
packing the whole dataset at once.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from schemaledger.llm.batches import (
    RaggedArray,
    binary_to_matrix,
    sizes_to_offsets,
    matrix_to_binary,
    concat_ranges,
)
from schemaledger.llm.documents import doc_id
from schemaledger.llm.tokenization import TextEncoder

_SEQUENCE_SCHEMA = (
    "n_tokens int, id_bytes int, input_ids binary, position_ids binary, cu_seqlens array<int>,"
    " doc_ids array<long>, doc_starts array<long>"
)
_OUTPUT_BATCH_TOKENS = 2**20


def pack_best_fit(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    width: int = 2048,
    pool_tokens: int = 2**23,
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and pack them into sequences of `width` ids.

    Returns one row per sequence:

    - `sequence_id`: unique but not consecutive. `n_tokens`: the token count, excluding padding.
    - `input_ids`: the token ids, padded with `end_id`. `position_ids`: the token positions, which
      restart at 0 for each segment and are 0 in the padding. Both are encoded as little-endian
      unsigned integers of `id_bytes` bytes: 2 if all values fit, otherwise 4.
    - `cu_seqlens`: the cumulative segment lengths, from 0 to `n_tokens`.
    - `doc_ids`, `doc_starts`: each segment's document id and token offset within that document.

    Null or empty text is encoded as a single `end_id`. All rows are packed, including duplicates
    and rows with a null id, and equal-length segments are placed in input order. Other columns are
    ignored, and empty input produces empty output.
    """
    if width < 1:
        raise ValueError(f"width must be positive, not {width}")
    encoder = TextEncoder(tokenizer_path, end_id)
    dtype = np.dtype("<u2" if max(encoder.largest_id, width - 1) < 2**16 else "<u4")
    encoder_bc = docs.sparkSession.sparkContext.broadcast(encoder)

    def pack(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids in _iter_token_pools(
            encoder_bc.value.encode_batches(rows), dtype, pool_tokens
        ):
            yield from _iter_packed_batches(doc_ids, token_ids, width, end_id)

    sequences = docs.select(doc_id(), col("text").alias("text")).mapInArrow(
        pack, _SEQUENCE_SCHEMA
    )
    return sequences.select(monotonically_increasing_id().alias("sequence_id"), "*")


def write_matrices(sequences: DataFrame, path: str) -> DataFrame:
    """Write packed sequences as a new Parquet table, one shard per file, and return the table."""
    # Nearly all rows are distinct, so Parquet would build a dictionary only to discard it.
    sequences.write.option("parquet.enable.dictionary", "false").parquet(path)
    return sequences.sparkSession.read.schema(sequences.schema).parquet(path)


def as_matrix(shard: pa.Table, column: str = "input_ids") -> np.ndarray:
    """Decode a written shard's `input_ids` or `position_ids` into a matrix for training."""
    if not len(shard):
        return np.empty((0, 0), "<u2")
    return binary_to_matrix(shard[column], np.dtype(f"<u{shard['id_bytes'][0]}"))


class CapacityTree:
    """Segment tree that indexes open bins by free space and tracks the maximum in each range.

    There is one leaf per amount of free space, so search cost is independent of the number of bins.
    """

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._first_leaf)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, bin_id: int, free_space: int) -> None:
        self._bins[free_space].append(bin_id)
        self._update(free_space)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for `size` and return its id and free space, or None if none fit."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._largest[2 * node] < size)
        free_space = node - self._first_leaf
        bin_id = self._bins[free_space].pop()
        self._update(free_space)
        return bin_id, free_space

    def _update(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        largest = free_space if self._bins[free_space] else 0
        while node and self._largest[node] != largest:
            self._largest[node] = largest
            node, largest = node // 2, max(largest, self._largest[node ^ 1])


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Assign items, largest first, to their best-fit bin and return the item indices per bin."""
    tree, bins = CapacityTree(capacity), []
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        bin_id, free_space = tree.take_tightest(size) or (len(bins), capacity)
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(item)
        tree.put(bin_id, free_space - size)
    return bins


def _iter_token_pools(
    encoded: Iterable[tuple[pa.RecordBatch, RaggedArray]],
    dtype: np.dtype,
    pool_tokens: int,
) -> Iterator[tuple[pa.Array, RaggedArray]]:
    """Buffer document and token ids, yielding a pool at `pool_tokens` tokens or at end of input."""

    def build_pool(parts: list[tuple]) -> tuple[pa.Array, RaggedArray]:
        doc_ids, values, sizes = zip(*parts)
        token_ids = RaggedArray(
            np.concatenate(values), sizes_to_offsets(np.concatenate(sizes))
        )
        return pa.concat_arrays(doc_ids), token_ids

    buffer, buffered_tokens = [], 0
    for batch, token_ids in encoded:
        # Copy the document ids, because a view would keep the batch's texts in memory.
        buffer.append(
            (
                pa.concat_arrays([batch["doc_id"]]),
                token_ids.values.astype(dtype),
                token_ids.sizes,
            )
        )
        buffered_tokens += len(token_ids.values)
        if buffered_tokens >= pool_tokens:
            yield build_pool(buffer)
            buffer, buffered_tokens = [], 0
    if buffer:
        yield build_pool(buffer)


def _iter_packed_batches(
    doc_ids: pa.Array, token_ids: RaggedArray, width: int, pad_id: int
) -> Iterator[pa.RecordBatch]:
    segment_counts = -(-token_ids.sizes // width)
    doc_indices = np.repeat(np.arange(len(segment_counts)), segment_counts)
    starts = concat_ranges(np.zeros_like(segment_counts), segment_counts) * width
    lengths = np.minimum(token_ids.sizes[doc_indices] - starts, width)
    segment_ranges = list(
        zip((token_ids.bounds[doc_indices] + starts).tolist(), lengths.tolist())
    )
    position_range = np.arange(width, dtype=token_ids.values.dtype)
    bins = best_fit_decreasing(lengths, width)
    batch_size = max(1, _OUTPUT_BATCH_TOKENS // width)
    for batch_bins in (
        bins[i : i + batch_size] for i in range(0, len(bins), batch_size)
    ):
        input_ids = np.full((len(batch_bins), width), pad_id, token_ids.values.dtype)
        position_ids = np.zeros_like(input_ids)
        cu_seqlens = [[0] for _ in batch_bins]
        for row, (segments, ends) in enumerate(zip(batch_bins, cu_seqlens)):
            for offset, length in map(segment_ranges.__getitem__, segments):
                ends.append(ends[-1] + length)
                input_ids[row, ends[-2] : ends[-1]] = token_ids.values[
                    offset : offset + length
                ]
                position_ids[row, ends[-2] : ends[-1]] = position_range[:length]
        segments = np.concatenate(batch_bins)
        offsets = sizes_to_offsets(list(map(len, batch_bins)))
        yield pa.record_batch(
            {
                "n_tokens": pa.array([ends[-1] for ends in cu_seqlens], pa.int32()),
                "id_bytes": np.full(len(batch_bins), input_ids.itemsize, np.int32),
                "input_ids": matrix_to_binary(input_ids),
                "position_ids": matrix_to_binary(position_ids),
                "cu_seqlens": pa.array(cu_seqlens, pa.list_(pa.int32())),
                "doc_ids": pa.ListArray.from_arrays(
                    offsets, doc_ids.take(doc_indices[segments])
                ),
                "doc_starts": pa.ListArray.from_arrays(offsets, starts[segments]),
            }
        )
