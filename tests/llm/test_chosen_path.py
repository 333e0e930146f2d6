import random

import pytest

from schemaledger.llm import chosen_path
from schemaledger.llm.chosen_path import (
    SimilarityJoinConfig,
    drop_near_duplicates,
    compute_required_runs,
    cluster_near_duplicates,
)
from tests.llm.texts import to_multiset, random_prose, words


def brute_force(rows):
    def get_shingles(text):
        tokens = (text or "").lower().split()
        return {
            tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, bool(tokens)))
        }

    shingle_sets = [get_shingles(text) for _, text in rows]
    adjacency = [
        [
            n
            for n, b in enumerate(shingle_sets)
            if n != m and a and 5 * len(a & b) >= 4 * len(a | b)
        ]
        for m, a in enumerate(shingle_sets)
    ]
    cluster_ids, previous_ids = [doc_id for doc_id, _ in rows], None
    while cluster_ids != previous_ids:
        previous_ids = cluster_ids
        cluster_ids = [
            min(previous_ids[n] for n in [m, *neighbors])
            for m, neighbors in enumerate(adjacency)
        ]
    return to_multiset(
        (row[0], cluster_id, len(neighbors))
        for row, cluster_id, neighbors in zip(rows, cluster_ids, adjacency)
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)

    def mutate(original, num_edits):
        tokens = list(original)
        for position in rng.sample(range(len(tokens)), num_edits):
            tokens[position] = f"new{rng.random()}"
        return " ".join(tokens)

    skewed_tokens = words(rng, 150)
    boilerplate = random_prose(rng, 30)
    chain_tokens = words(rng, 400)
    texts = [mutate(skewed_tokens, rng.randint(0, 2)) for _ in range(120)]
    texts += [f"{boilerplate} {random_prose(rng, 60)}" for _ in range(60)]
    texts += [" ".join(chain_tokens[start : start + 100]) for start in range(0, 200, 8)]
    for original in (words(rng, 120) for _ in range(30)):
        texts += [mutate(original, num_edits) for num_edits in (0, 1, 4)]
    threshold_tokens = words(rng, 54)
    long_tokens = words(rng, 30_000)
    texts += [
        " ".join(threshold_tokens),
        " ".join(threshold_tokens[:44]),
        " ".join(threshold_tokens[11:]),
    ]
    texts += [None, None, "", " \n", "Two words", "two\nWORDS", "two"]
    texts += [mutate(long_tokens, 9), " ".join(long_tokens)]
    rng.shuffle(texts)
    return [*enumerate(texts), *[(900, "a row that is there twice")] * 2]


def test_clusters_and_neighbor_counts_match_brute_force(make_docs, rows):
    assert to_multiset(
        cluster_near_duplicates(make_docs(rows)).collect()
    ) == brute_force(rows)


def test_small_buckets_and_blocks_match_brute_force(make_docs, rows, spread_out):
    config = SimilarityJoinConfig(bucket_sets=12, block_sets=25)
    assert to_multiset(
        cluster_near_duplicates(make_docs(rows), config).collect()
    ) == brute_force(rows)


def test_large_near_duplicate_cluster_scales_linearly(make_docs, monkeypatch):
    rng = random.Random(4)
    original, num_docs = words(rng, 200), 3000
    rows = [(n, " ".join([*original, f"visitor{n}"])) for n in range(num_docs)]
    outlier = (num_docs, " ".join(original[:170]))
    tile_row_counts = []
    original_in_tiles = chosen_path._in_tiles

    def spy_in_tiles(tiled_df, *args):
        tile_row_counts.append(tiled_df.count())
        return original_in_tiles(tiled_df, *args)

    monkeypatch.setattr(chosen_path, "_in_tiles", spy_in_tiles)
    clusters_df = cluster_near_duplicates(
        make_docs([*rows, outlier]), SimilarityJoinConfig(block_sets=20)
    )
    assert to_multiset(clusters_df.collect()) == to_multiset(
        (n, 0, num_docs) for n in range(num_docs + 1)
    )
    # Comparing all block pairs would replicate each document to 150 tiles in each of its buckets.
    assert sum(tile_row_counts) < 5 * num_docs


def test_templated_documents_are_not_split_repeatedly(make_docs, monkeypatch):
    rng = random.Random(6)
    template, num_docs = words(rng, 200), 1500
    texts = [
        " ".join([*template, *(f"own{n}x{k}" for k in range(50))])
        for n in range(num_docs)
    ]
    duplicated_ids = range(0, num_docs, 100)
    rows = [
        *enumerate(texts),
        *((num_docs + n, f"{texts[n]} more") for n in duplicated_ids),
    ]
    split_row_counts = []
    original_children = chosen_path._children

    def spy_children(*args):
        children_df = original_children(*args)
        split_row_counts.append(children_df.count())
        # The first level alone assigns each document to one or two buckets per run.
        assert sum(split_row_counts) <= 2 * compute_required_runs(
            SimilarityJoinConfig(), chosen_path._PLANNED_DEPTH
        ) * len(rows)
        return children_df

    monkeypatch.setattr(chosen_path, "_children", spy_children)
    expected = to_multiset(
        (n, n % num_docs, int(n % num_docs in duplicated_ids)) for n, _ in rows
    )
    assert to_multiset(cluster_near_duplicates(make_docs(rows)).collect()) == expected
    assert split_row_counts


def test_sets_with_dissimilar_sizes_are_pruned_before_tiling(make_docs, monkeypatch):
    original = words(random.Random(5), 400)
    rows = [(size, " ".join(original[:size])) for size in (100, 200, 400)]
    tile_row_counts = []
    original_in_tiles = chosen_path._in_tiles

    def spy_in_tiles(tiled_df, *args):
        tile_row_counts.append(tiled_df.count())
        return original_in_tiles(tiled_df, *args)

    monkeypatch.setattr(chosen_path, "_in_tiles", spy_in_tiles)
    assert to_multiset(
        cluster_near_duplicates(make_docs(rows)).collect()
    ) == brute_force(rows)
    assert sum(tile_row_counts) == 0


def test_drop_near_duplicates_keeps_one_row_per_cluster(make_docs):
    text = random_prose(random.Random(2), 99)
    other_text = random_prose(random.Random(3), 99)
    expected = [
        (None, text),
        (2, other_text),
        (3, None),
        (4, None),
        (5, "alone"),
        (5, "its namesake"),
    ]
    docs_df = make_docs(
        [*expected, (1, f"{text} more"), (2, other_text), (6, other_text.upper())]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(row[:2] for row in deduplicated_df.collect()) == to_multiset(
        expected
    )


def test_required_runs_increase_with_depth_and_recall():
    assert (
        compute_required_runs(SimilarityJoinConfig(), 1)
        < compute_required_runs(SimilarityJoinConfig(), 12)
        < compute_required_runs(SimilarityJoinConfig(recall=0.9999), 12)
    )
    assert compute_required_runs(SimilarityJoinConfig(threshold=1.0), 12) == 1
