import random
import zlib
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from schemaledger.llm import tokenization
from schemaledger.llm.length_buckets import tokenize_into_binary_chunks, write_buckets
from schemaledger.llm.queries import packing_manifest
from schemaledger.llm.token_matrices import (
    as_matrix,
    best_fit_decreasing,
    pack_best_fit,
    write_matrices,
)
from schemaledger.llm.tokenization import TextEncoder, get_tokenizer_path
from tests.llm.texts import to_multiset, random_prose

FRAGMENTS = [*" \n\t.,!'|<1aZéßΣİ中😀\0\x1c\x85\xa0́ 　", " ", " ", "'s", "'ll", "word"]
FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "Привет"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    regular_rows = [(n, random_prose(rng, rng.randint(1, 150))) for n in range(150)]
    edge_case_rows = [
        (200, None),
        (201, ""),
        (None, "no id"),
        (202, random_prose(rng, 9000)),
        (203, "x" * 30_000),
    ]
    return [*regular_rows, *edge_case_rows, regular_rows[0]]


def reference_token_ids(tokenizer_name, rows, end_id):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for doc_id, text in rows
    }


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "prefix_space"]
)
def test_piecewise_encoding_matches_reference_tokenizer(name, tmp_path, monkeypatch):
    if name == "prefix_space":
        tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
        tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    else:
        tokenizer = Tokenizer.from_file(path := get_tokenizer_path(name))
    monkeypatch.setattr(tokenization, "_CACHE_BYTES", 100_000)
    encoder = TextEncoder(path, end_id=2)
    rng = random.Random(2)
    for batch_size in (0, 500, 1, 500, 500, 500):
        texts = [
            None,
            *(
                "".join(rng.choices(FRAGMENTS, k=rng.randrange(30)))
                for _ in range(batch_size)
            ),
        ]
        ids = encoder.encode(pa.array(texts, pa.string()))
        for n, text in enumerate(texts):
            expected = tokenizer.encode(text or "", add_special_tokens=False).ids
            assert ids.row(n).tolist() == [*expected, 2], repr(text)


@settings(deadline=None)
@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_segment_tree_bin_packing_matches_linear_search(case):
    capacity, sizes = case
    loads = []
    for size in sorted(sizes, reverse=True):
        feasible_loads = [load for load in loads if load + size <= capacity]
        loads.append(
            size
            + (loads.pop(loads.index(max(feasible_loads))) if feasible_loads else 0)
        )
    bins = best_fit_decreasing(np.array(sizes, int), capacity)
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))
    assert sorted(sum(sizes[item] for item in items) for items in bins) == sorted(loads)


@pytest.mark.parametrize("width", [256, 70_000])
def test_written_matrices_round_trip_all_documents(make_docs, rows, out, width):
    sequences_df = pack_best_fit(
        make_docs(rows), get_tokenizer_path("byte_bpe_50k.json"), 50256, width
    )
    write_matrices(sequences_df, out)
    shard = pq.read_table(out)
    ids = as_matrix(shard)
    positions = as_matrix(shard, "position_ids")
    assert ids.shape == (len(set(shard["sequence_id"].to_pylist())), width)
    segments = []
    for row, sequence in enumerate(shard.to_pylist()):
        assert sequence["cu_seqlens"][-1] == sequence["n_tokens"]
        assert set(ids[row, sequence["n_tokens"] :]) <= {50256}
        doc_spans = zip(
            sequence["doc_ids"],
            sequence["doc_starts"],
            pairwise(sequence["cu_seqlens"]),
        )
        for doc_id, doc_start, (start, end) in doc_spans:
            assert positions[row, start:end].tolist() == list(range(end - start))
            segments.append((doc_id, doc_start, *ids[row, start:end].tolist()))
    expected = reference_token_ids("byte_bpe_50k.json", rows, 50256)
    assert to_multiset(segments) == to_multiset(
        (doc_id, start, *expected[doc_id][start : start + width])
        for doc_id, _ in rows
        for start in range(0, len(expected[doc_id]), width)
    )
    assert sum(shard["n_tokens"].to_pylist()) > 0.95 * (len(shard) - 3) * width


def test_chunks_follow_binary_decomposition_of_document_length(make_docs, rows):
    ids = reference_token_ids("word_bpe_49k.json", rows, 2)
    expected = []
    for doc_id, _ in rows:
        start, total = 0, len(ids[doc_id])
        while start < total:
            length = min(4096, 2 ** ((total - start).bit_length() - 1))
            checksum = zlib.crc32(np.array(ids[doc_id][start : start + length], "<u4"))
            expected.append((doc_id, start, length, checksum, total))
            start += length
    chunks = packing_manifest(make_docs(rows)).orderBy("sequence_id").collect()
    assert to_multiset(chunk[:5] for chunk in chunks) == to_multiset(expected)
    assert [(c.sequence_id, c.offset) for c in chunks] == [
        (n, 0) for n in range(len(chunks))
    ]
    assert all(prev.length >= curr.length for prev, curr in pairwise(chunks))


def test_written_buckets_have_at_most_one_partial_batch(spark, make_docs, rows, out):
    chunks_df = tokenize_into_binary_chunks(
        make_docs(rows[:-1]), get_tokenizer_path("word_bpe_49k.json"), 2, 64
    )
    write_buckets(chunks_df, out, batch_tokens=128)
    written_df = spark.read.parquet(out)
    partial_batches_df = (
        written_df.groupBy("length", "batch_no").count().filter("length * count != 128")
    )
    assert max(to_multiset(partial_batches_df.select("length").collect()).values()) == 1
    token_ids_by_doc = defaultdict(list)
    for chunk in written_df.orderBy("start").collect():
        token_ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert token_ids_by_doc == reference_token_ids("word_bpe_49k.json", rows, 2)


def test_empty_input_yields_no_sequences_and_invalid_max_length_raises(make_docs, out):
    sequences_df = pack_best_fit(
        make_docs([]), get_tokenizer_path("byte_bpe_50k.json"), 50256
    )
    assert write_matrices(sequences_df, out).collect() == []
    with pytest.raises(ValueError, match="power of two"):
        tokenize_into_binary_chunks(
            make_docs([]), get_tokenizer_path("word_bpe_49k.json"), 2, max_length=100
        )
