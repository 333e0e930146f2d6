import random
import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from schemaledger.llm import queries
from schemaledger.llm.batches import RaggedArray, sizes_to_offsets
from schemaledger.llm.decontamination import (
    WORD_PATTERN,
    ContaminationConfig,
    decontaminate,
    find_contamination,
)
from schemaledger.llm.fm_index import FmIndex
from tests.compare import assert_same_table
from tests.llm.texts import to_multiset, random_prose

ITEM_SCHEMA = "item_id long, text string"
symbols = st.integers(1, 3)


@settings(deadline=None)
@given(
    st.lists(symbols, max_size=200),
    st.lists(st.lists(symbols, min_size=1, max_size=4), min_size=1),
    st.integers(1, 20),
)
def test_fm_index_finds_all_occurrences(text, phrases, sample_rate):
    text = [3, *text]
    patterns = RaggedArray(
        np.concatenate(phrases), sizes_to_offsets(list(map(len, phrases)))
    )
    matches = FmIndex(np.array(text), sample_rate).occurrences(patterns)
    assert sorted(zip(*matches)) == [
        (phrase_index, start)
        for phrase_index, phrase in enumerate(phrases)
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]


def brute_force(text, items, window):
    def tokenize(raw_text):
        return re.findall(WORD_PATTERN, (raw_text or "").encode().lower().decode())

    tokens = tokenize(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_tokens in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        ngrams = [
            item_tokens[n : n + window]
            for n in range(max(len(item_tokens) - window + 1, bool(item_tokens)))
        ]
        ngram_size = min(window, len(item_tokens))
        for start in range(len(tokens)):
            if tokens[start : start + ngram_size] in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                item_ids.add(item_id)
    is_contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
        tokens
    )
    return (
        len(tokens),
        len(matched_positions),
        is_contaminated,
        *sorted(map(str, item_ids - {None})),
    )


@pytest.mark.parametrize(
    "rule",
    [
        ContaminationConfig(window=5),
        ContaminationConfig(window=5, shard_words=40, block_bytes=150),
    ],
)
def test_contamination_matches_brute_force_across_shard_and_block_sizes(
    spark, make_docs, rule
):
    rng = random.Random(1)

    def random_text(num_words):
        return "".join(rng.choices(["a ", "A, ", "b\n", "É ", "é-", "7 "], k=num_words))

    rows = [(n, random_text(rng.randrange(60))) for n in range(80)]
    rows += [
        (90, None),
        (91, ""),
        (92, "?!"),
        (None, "rare"),
        (93, random_text(3000)),
        rows[0],
        rows[0],
    ]
    rows += [(94, "ends with two"), (95, "words here"), (96, "Two words")]
    items = [(n, random_text(12)) for n in (2, 10, 10)]
    items += [
        (3, None),
        (4, "..."),
        (None, "rare"),
        (5, "two words"),
        (11, "TWO, words"),
        items[0],
    ]
    result_df = find_contamination(
        make_docs(rows), spark.createDataFrame(items, ITEM_SCHEMA), rule
    )
    assert to_multiset(
        (*row[:4], *row.item_ids) for row in result_df.collect()
    ) == to_multiset(
        (doc_id, *brute_force(text, items, rule.window)) for doc_id, text in rows
    )


def test_drops_documents_at_five_percent_overlap_and_removes_matched_spans_below(
    spark, make_docs
):
    rng = random.Random(2)
    passage = random_prose(rng, 13)
    prefix = random_prose(rng, 200)
    suffix = random_prose(rng, 47)
    rows = [
        (1, f"{prefix} {passage}. {suffix}"),
        (2, f"{prefix} {passage}. {suffix} more"),
    ]
    docs_df = make_docs([*rows, (3, prefix), (4, None)])
    decontaminated_df = decontaminate(
        docs_df, spark.createDataFrame([(1, passage)], ITEM_SCHEMA)
    )
    assert decontaminated_df.columns == docs_df.columns
    assert {row[:2] for row in decontaminated_df.collect()} == {
        (2, f"{prefix} . {suffix} more"),
        (3, prefix),
        (4, None),
    }
    unchanged_df = decontaminate(docs_df, spark.createDataFrame([], ITEM_SCHEMA))
    assert to_multiset(unchanged_df.collect()) == to_multiset(docs_df.collect())


def test_contamination_report_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = pa.table(connection.sql(queries.CONTAMINATION_SQL))
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(queries.contamination(spark, sample_dir), expected)
