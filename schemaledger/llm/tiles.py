"""Brute-force steps of the chosen-path similarity join, each applied to one tile of a bucket.

A tile pairs one block of a bucket with itself or with another block. Its rows arrive sorted by
`doc`, and each step returns at most one row per input row, never one per pair.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from schemaledger.llm import batches, shingles

_OUTPUT_BATCH_ROWS = 4096
_PAIRS_PER_STEP = 2**15
# Sketch filter margin in standard deviations. It misses about 1 in 10,000 pairs at the threshold.
_SKETCH_DEVIATIONS = 4
_ROUNDING_TOLERANCE = 1e-9


def map_tiles(
    func: Callable[[pa.RecordBatch], pa.RecordBatch | None],
    rows: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply `func` to each tile in a partition, keeping one input tile in memory at a time."""
    buffer, buffered_rows = [], 0
    for result in filter(None, map(func, batches.groups(rows, "tile"))):
        buffer.append(result)
        buffered_rows += len(result)
        if buffered_rows >= _OUTPUT_BATCH_ROWS:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def near_pivot(tile: pa.RecordBatch, width: int, threshold: float) -> pa.RecordBatch:
    """Return the sets close enough to the pivot that any two must meet the Jaccard threshold.

    The pivot is the tile's only row with zero `copies`.
    """
    sets = shingles.build_shingle_sets(tile["text"], width)
    copies = tile["copies"].to_numpy()
    pivot = sets.row(np.argmin(copies))
    is_shared = (
        pivot.take(np.searchsorted(pivot, sets.values), mode="clip") == sets.values
    )
    overlap = np.bincount(sets.owners(), is_shared, len(tile))
    distance = 1 - overlap / (sets.sizes + len(pivot) - overlap)
    is_near = (2 * distance + _ROUNDING_TOLERANCE <= 1 - threshold) & (copies > 0)
    return tile.select(["doc", "copies", "core"]).filter(is_near)


def screen(tile: pa.RecordBatch, threshold: float) -> pa.RecordBatch | None:
    """Return the sets in pairs that pass the size and sketch filters, with a `partners` bitmask.

    Pairs that also share an `earlier` bucket are handled in that bucket and skipped here, so each
    pair is counted once across all runs.
    """
    earlier_buckets = tile["earlier"].to_pylist()
    if set(earlier_buckets[0]).intersection(*earlier_buckets[1:]):
        return None
    sizes = tile["n_shingles"].to_numpy()
    sides = tile["side"].to_numpy()
    buckets, columns = np.unique(
        tile["earlier"].flatten().to_numpy(), return_inverse=True
    )
    incidence = np.zeros((len(tile), len(buckets)), np.float32)
    incidence[
        np.repeat(np.arange(len(tile)), list(map(len, earlier_buckets))), columns
    ] = 1
    is_eligible = (incidence @ incidence.T == 0) & (sides[:, None] == -sides)
    left, right = np.nonzero(np.triu(is_eligible, 1))

    sketches = batches.binary_to_matrix(tile["sketch"], np.uint8)
    expected = sketches.shape[1] * threshold
    min_matches = expected - _SKETCH_DEVIATIONS * np.sqrt(expected * (1 - threshold))
    is_candidate = np.zeros_like(is_eligible)
    for start in range(0, len(left), _PAIRS_PER_STEP):
        a = left[start : start + _PAIRS_PER_STEP]
        b = right[start : start + _PAIRS_PER_STEP]
        size_ok = (
            np.minimum(sizes[a], sizes[b]) / np.maximum(sizes[a], sizes[b]) >= threshold
        )
        is_candidate[a, b] = size_ok & (
            (sketches[a] == sketches[b]).sum(axis=1) >= min_matches
        )
    candidate_rows = np.flatnonzero(is_candidate.any(axis=0) | is_candidate.any(axis=1))
    if not len(candidate_rows):
        return None
    partners = np.packbits(is_candidate[candidate_rows][:, candidate_rows], axis=1)
    candidates = tile.select(["tile", "doc", "copies"]).take(candidate_rows)
    return candidates.append_column("partners", batches.matrix_to_binary(partners))


def verify(tile: pa.RecordBatch, width: int, threshold: float) -> pa.RecordBatch | None:
    """Verify `partners` by exact Jaccard similarity and return `links` and `root` per matched set.

    `links` counts the matching partners, including their copies. `root` is the smallest `doc` in
    the set's connected component.
    """
    partners = np.unpackbits(
        batches.binary_to_matrix(tile["partners"], np.uint8), axis=1
    )
    left, right = np.nonzero(partners)
    sets = shingles.build_shingle_sets(tile["text"], width)
    overlap = shingles.count_shared_shingles(sets, left, right)
    is_match = overlap / (sets.sizes[left] + sets.sizes[right] - overlap) >= threshold
    if not is_match.any():
        return None
    src = np.concatenate([left[is_match], right[is_match]], dtype=np.int32)
    dst = np.concatenate([right[is_match], left[is_match]], dtype=np.int32)
    degrees = np.bincount(src, tile["copies"].to_numpy()[dst]).astype(np.int64)
    roots = np.arange(len(tile), dtype=np.int32)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        roots = roots[roots]
    matched = np.flatnonzero(degrees)
    docs = tile["doc"]
    return pa.record_batch(
        {
            "doc": docs.take(matched),
            "links": degrees[matched],
            "root": docs.take(roots[matched]),
        }
    )
