"""Vectorized helpers for Arrow record batches that avoid creating a Python object per word."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 constants.
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """Variable-length rows in one flat array: row i is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def as_binary(self) -> pa.Array:
        """Return an Arrow binary array with the raw bytes of each row."""
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        buffers = [None, offsets, pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(self.bounds) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Encode each matrix row as a binary value."""
    return RaggedArray(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).as_binary()


def binary_to_matrix(column: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Decode a non-empty column of equal-length binary values into matrix rows."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most `max_bytes` of `text`, plus one row of overflow."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        split_points = (
            np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // max_bytes)) + 1
        )
        for start, end in pairwise([0, *split_points, len(batch)]):
            release_memory()
            yield batch.slice(start, end - start)


def release_memory() -> None:
    """Return unused memory to the OS; a reused Python worker would otherwise stay at peak size."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per value of the numeric column `key`. The input must be sorted by it."""
    pending, current_key = [], None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        for start, end in pairwise(
            [0, *np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
        ):
            if pending and keys[start] != current_key:
                yield pending[0] if len(pending) == 1 else pa.concat_batches(pending)
                pending = []
            pending.append(batch.slice(start, end - start))
            current_key = keys[start]
    if pending:
        yield pa.concat_batches(pending)


def concat_texts(texts: pa.Array, terminator: str = "\n") -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets.

    Each text is followed by `terminator`. Nulls are treated as empty strings.
    """
    empty, suffix = (pa.scalar(value, pa.large_string()) for value in ("", terminator))
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.large_string()).fill_null(""), suffix, empty
    )
    _, offset_buffer, data = terminated.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(terminated) + 1)
    return data[: offsets[-1]].to_pybytes(), offsets


def split_at_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy string array of the UTF-8 bytes between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def build_byte_class_table(*classes: bytes) -> bytes:
    """Build a lookup table mapping each byte to its 1-based class id, or 0 if it has no class."""
    class_ids = {
        byte: class_id
        for class_id, members in enumerate(classes, 1)
        for byte in members
    }
    return bytes(class_ids.get(byte, 0) for byte in range(256))


def classify_bytes(data: bytes, class_table: bytes) -> np.ndarray:
    """Return the class id of each byte, using a table from `build_byte_class_table`."""
    return np.frombuffer(data.translate(class_table), np.uint8)


def find_class_runs(data: bytes, class_table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the maximal runs of bytes with the same nonzero class."""
    classes = np.frombuffer(b"\0" + data.translate(class_table) + b"\0", np.uint8)
    boundaries = np.flatnonzero(classes[1:] != classes[:-1])
    start_indices = np.flatnonzero(classes[boundaries + 1] != 0)
    return boundaries[start_indices], boundaries[start_indices + 1]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_tokens(texts: pa.Array, class_table: bytes) -> RaggedArray:
    """Return a 64-bit hash of each token, with one row per text.

    Tokens are the runs found by `find_class_runs`. The newline byte must have class 0.
    """
    data, offsets = concat_texts(texts)
    starts, ends = find_class_runs(data, class_table)
    windows = _sliding_uint64(data)

    def hash_chunks(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        remaining = end - start
        chunk = windows[start] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(chunk + remaining.view(np.uint64) * ODD_MULTIPLIER)

    hashes = hash_chunks(starts, ends)
    long_tokens = np.flatnonzero(ends - starts > 8)
    extra_chunks = (ends[long_tokens] - starts[long_tokens] - 1) // 8
    token_idx = np.repeat(long_tokens, extra_chunks)
    tail_hashes = hash_chunks(
        starts[token_idx] + 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks),
        ends[token_idx],
    )
    hashes[long_tokens] += np.add.reduceat(
        tail_hashes, sizes_to_offsets(extra_chunks)[:-1]
    )
    return RaggedArray(hashes, np.searchsorted(starts, offsets))


def hash_stems(
    texts: pa.Array, class_table: bytes, prefix_lengths: Sequence[int]
) -> RaggedArray:
    """Like `hash_tokens`, but hash each token's prefixes of the given lengths (up to 8 bytes)."""
    data, offsets = concat_texts(texts)
    starts, ends = find_class_runs(data, class_table)
    masks = _LOW_BYTE_MASKS[np.minimum.outer(ends - starts, prefix_lengths)]
    stems = _sliding_uint64(data)[starts, None] & masks
    return RaggedArray(mix64(stems), np.searchsorted(starts, offsets))


def _sliding_uint64(data: bytes) -> np.ndarray:
    """Return the 8 bytes at each offset as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
