"""Word shingle sets, MinHash signatures and exact intersection sizes, computed within a task."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from schemaledger.llm import batches
from schemaledger.llm.batches import RaggedArray

_IS_WORD_BYTE = batches.build_byte_class_table(
    bytes(set(range(256)) - set(b" \t\n\v\f\r"))
)
_MATMUL_BLOCK_COLUMNS = 2048
_MATMUL_PAIRS_PER_SET_THRESHOLD = 8


def build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's distinct shingles of `width` words as sorted 64-bit hashes.

    Texts are lowercased and split on ASCII whitespace. A text with at least one word but fewer than
    `width` produces a single shingle.
    """
    words = batches.hash_tokens(pc.utf8_lower(texts), _IS_WORD_BYTE)
    # Zero-pad each text so that a short text's shingle does not extend into the next text.
    padded = np.insert(words.values, np.repeat(words.bounds[1:], width - 1), 0)
    hashes = padded[: len(padded) - width + 1]
    for shift in range(1, width):
        hashes = hashes * batches.ODD_MULTIPLIER + padded[shift : shift + len(hashes)]
    counts = np.maximum(words.sizes - width + 1, words.sizes > 0)
    starts = words.bounds[:-1] + np.arange(len(texts)) * (width - 1)
    values = batches.mix64(hashes[batches.concat_ranges(starts, counts)])
    offsets = batches.sizes_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return RaggedArray(values[unique_indices], np.searchsorted(unique_indices, offsets))


def compute_digests(sets: RaggedArray) -> np.ndarray:
    """Return a digest of two 64-bit integers per set. Equal sets have equal digests."""
    is_nonempty = sets.sizes > 0
    digests = np.zeros((len(is_nonempty), 2), np.uint64)
    for i, values in enumerate([sets.values, batches.mix64(sets.values)]):
        digests[is_nonempty, i] = np.add.reduceat(values, sets.bounds[:-1][is_nonempty])
    return digests


def compute_minhashes(sets: RaggedArray, num_perm: int, seed: int) -> np.ndarray:
    """Return each set's MinHash signature as `num_perm` uniformly distributed 32-bit values."""
    is_nonempty = sets.sizes > 0
    starts = sets.bounds[:-1][is_nonempty]
    values = sets.values.astype(np.uint32)
    multipliers = (
        np.random.default_rng(seed).integers(2**32, size=num_perm, dtype=np.uint32) | 1
    )
    minima = np.zeros((len(is_nonempty), num_perm), np.uint64)
    minima[is_nonempty] = np.stack(
        [np.minimum.reduceat(values * m, starts) for m in multipliers], axis=1
    )
    return batches.mix64(minima).astype("<u4")


def count_shared_shingles(
    sets: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size for each pair of sets indexed by `left` and `right`."""
    n_sets = len(sets.sizes)
    if len(left) < _MATMUL_PAIRS_PER_SET_THRESHOLD * n_sets:
        shared = (
            np.intersect1d(sets.row(a), sets.row(b), True) for a, b in zip(left, right)
        )
        return np.fromiter(map(len, shared), np.int64, len(left))
    # With many pairs, an incidence matrix product is cheaper. Omit shingles unique to one set.
    order = np.argsort(sets.values)
    is_duplicate = np.concatenate([[False], np.diff(sets.values[order]) == 0, [False]])
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    rows = sets.owners()[order][is_shared]
    columns = np.cumsum(~is_duplicate[:-1][is_shared])
    splits = np.flatnonzero(np.diff(columns // _MATMUL_BLOCK_COLUMNS)) + 1
    counts = np.zeros((n_sets, n_sets), np.int32)
    for block_rows, block_columns in zip(
        np.split(rows, splits), np.split(columns, splits)
    ):
        incidence = np.zeros((n_sets, _MATMUL_BLOCK_COLUMNS), np.float32)
        incidence[block_rows, block_columns % _MATMUL_BLOCK_COLUMNS] = 1
        counts += (incidence @ incidence.T).astype(np.int32)
    return counts[left, right]
